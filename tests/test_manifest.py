"""Download manifest and archive counts checked against plain Python."""

from urllib.parse import urlsplit

from ledgerflow.plans import manifest
from ledgerflow.sources.html import links_within

YEARS = [str(y) for y in range(2019, 2026)]


def _expected(pages):
    rows = set()
    for p in pages:
        origin = "{0.scheme}://{0.netloc}".format(urlsplit(p.url))
        for pos, href in enumerate(links_within(p.html, "tabla-diccionario"), 1):
            for year in YEARS:
                if year in href and href.endswith(".zip"):
                    if href.startswith("http"):
                        url = href
                    else:
                        url = origin + ("" if href.startswith("/") else "/") + href
                    rows.add((p.page_id, year, pos, href, url, url.rsplit("/", 1)[-1]))
    return rows


def test_manifest_and_counts(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet").collect()
    want = _expected(pages)
    got = {tuple(r) for r in manifest.manifest_of(spark, sf001).collect()}
    assert got == want
    counts = {(r.page_id, r.year): (r.n_archives, r.complete) for r in manifest.archive_count_per_year(spark, sf001).collect()}
    assert len(counts) == len(pages) * len(YEARS)
    for (page_id, year), (n, complete) in counts.items():
        expected_n = sum(1 for w in want if w[0] == page_id and w[1] == year)
        assert n == expected_n and complete == (expected_n == 12)
