import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import chat

# Made-up texts that mix control strings, backslashes and ordinary characters.
pieces = st.sampled_from([*chat.CONTROL_STRINGS, "\\", "\n", "n", "<", "[", "|im_end|>", "<\\|im_end|>", "[\\/INST]", "a", " "])
texts = st.lists(pieces, max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=4))
def test_every_conversation_reads_back(turns):
    rendered = [chat.render_turn(role, text) for role, text in turns]
    whole = "".join(text for text, _, _ in rendered)
    assert [(role, text) for role, text, _, _ in chat.parse(whole)] == turns
    for (formatted, begin, end), (_, text) in zip(rendered, turns, strict=True):
        assert chat.unescape(formatted[begin:end]) == text
        assert not chat.CONTROL.search(formatted[begin:end])


def test_plain_text_is_not_escaped():
    assert chat.render_turn("user", "1 < 2 [sic]")[0] == "<|im_start|>user\n1 < 2 [sic]<|im_end|>\n"


def test_broken_text_is_refused():
    for broken in ("hello", "<|im_start|>user\nno end", "<|im_start|>user\na</s>b<|im_end|>\n"):
        with pytest.raises(ValueError):
            chat.parse(broken)


def test_odd_rows_and_loss_mask(spark):
    # Invented turns: null texts, roles and ids, a repeated turn, and a column named like a result.
    rows = [
        (1, 0, "user", "hi", "x"),
        (1, 1, "assistant", "a</s>b", "x"),
        (1, 1, "assistant", "a</s>b", "x"),
        (1, 2, "assistant", None, "x"),
        (2, 0, None, None, None),
        (None, None, "user", "lost", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    read = chat.read_conversations(chat.format_conversations(turns))
    assert sorted(map(str, read.select("conv_id", "turn", "role", "text").collect())) == sorted(
        map(str, turns.fillna("", ["role", "text"]).select("conv_id", "turn", "role", "text").collect())
    )
    digests = {row.conv_id: row for row in chat.conversation_digests(read).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (4, 12, 0)
    assert chat.conversation_digests(chat.read_conversations(chat.format_conversations(turns.limit(0)))).count() == 0
