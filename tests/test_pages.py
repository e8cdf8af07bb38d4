"""HTML extraction on ordinary (not well-formed) saved pages."""

from ledgerflow.sources.html import available_days, links_within, table_cell_text


def test_links_inside_container_only():
    html = (
        '<nav><a href="/x_2019.zip">nav</a></nav>'
        '<table id="tabla-diccionario"><tr><td><a href="a_2019-01.zip">Z</a>'
        '<td><a href="/d.pdf">PDF</a> <a name="n"></a><a href="a&amp;b.zip">E</a>'
        "</table><footer><a href='/f_2019.zip'>f</a></footer>"
    )
    assert links_within(html, "tabla-diccionario") == ["a_2019-01.zip", "/d.pdf", "a&b.zip"]
    assert links_within("<p>no table</p>", "tabla-diccionario") == []


def test_available_days_direct_link_children():
    html = (
        '<table><tr><td title="Available"><a href="#">1</a></td>'
        '<td title="Unavailable"><span>2</span></td>'
        '<td title="Available"><span><a>3</a></span></td>'
        '<td title="Available"><a>4</a><td title="Available"><a>04</a></tr></table>'
    )
    assert available_days(html) == [1, 4]


def _quote_page(rows, tbody=True):
    body = "".join(f"<tr><td>C{i}</td><td>{v}</td><td>x</td></tr>" for i, v in enumerate(rows, 1))
    if tbody:
        body = f"<tbody>{body}</tbody>"
    return (
        "<html><body><div>a</div><div><div>1</div><div>2</div>"
        f"<div><div><table><thead><tr><th>M</th><th>C</th></tr></thead>{body}</table></div></div>"
        "</div></body></html>"
    )


def test_quote_cell_with_and_without_tbody():
    rows = [str(i) for i in range(1, 61)]
    rows[58] = " 6.123,45 "
    assert table_cell_text(_quote_page(rows)) == " 6.123,45 "
    assert table_cell_text(_quote_page(rows, tbody=False)) == " 6.123,45 "
    assert table_cell_text(_quote_page(rows[:10])) is None
    assert table_cell_text(None) is None
