"""The toxicity score: held-out accuracy, the automaton against plain edit distance, and quotation against abuse."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.queries import toxic_documents
from ledgerflow.llm.toxicity import END, Reader, TermAutomaton, ToxicityModel, learn_toxicity, quoted, score_toxicity


def edits(a, b):
    """Edit distance of two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    draw = random.Random(2)
    # Invented terms: whole words, short ones and beginnings of words.
    terms = {"".join(draw.choice("abc") for _ in range(draw.randint(3, 7))) + draw.choice([END, END, ""]) for _ in range(25)}
    automaton = TermAutomaton(terms)
    for _ in range(4000):
        word = "".join(draw.choice("abcd") for _ in range(draw.randint(1, 9)))
        exact = {t for t in terms if (word + END).startswith(t)}
        near = {t for t in terms if t.endswith(END) and len(t) > 5 and edits(word, t[:-1]) == 1}
        found = automaton.find(word)
        if exact:
            assert found[0] == 0 and found[1] in exact
        elif near:
            assert found[0] == 1 and found[1] in near
        else:
            assert found is None
    assert len(automaton.states) < 2000


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    scored = toxic_documents(spark, folder)
    assert scored.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).isEmpty()
    pairs = scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in pairs}
    right = counts[1, 1]
    assert right / (right + counts.get((0, 1), 0)) > 0.95
    assert right / (right + counts.get((1, 0), 0)) > 0.8


def test_quotation_and_misspellings(spark):
    # Invented insults; the model learns them from labels.
    draw = random.Random(4)
    insults, plain = ["blockhead", "nitwit"], [f"word{i}" for i in range(40)]

    def text(toxic):
        words = draw.choices(plain, k=30)
        return " ".join([*words[:10], *(draw.choices(insults, k=3) if toxic else []), *words[10:]])

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(240)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels)
    assert set(model.terms) == {f"{word}{END}" for word in insults}
    rest = " ".join(plain[:20])
    made = {
        "abuse": f"you nitwit blockhead {rest}",
        "misspelt": f"you nittwit bl0ckhead {rest}",
        "quotation": f'"you nitwit blockhead" {rest}',
        "clean": f"you {rest}",
        "empty": "",
        "none": None,
    }
    frame = spark.createDataFrame([(name, text, 1) for name, text in made.items()], "name string, text string, toxicity int")
    scores = {r.name: r.toxicity for r in score_toxicity(frame, model).collect()}
    assert scores["misspelt"].terms == ["bl0ckhead", "nittwit"]
    assert scores["abuse"].score > scores["misspelt"].score > scores["quotation"].score > scores["clean"].score
    assert scores["misspelt"].score > 0.7 > scores["quotation"].score and scores["clean"].score < 0.3
    assert scores["empty"].score == scores["none"].score < 0.3


@pytest.mark.parametrize(("text", "place", "inside"), [('he said "a b c" d', 3, True), ('he said "a b c" d', 5, False), ('"a" b "c"', 1, False), ('x "a" b', 1, True), ('say "a b', 2, False)])
def test_open_quotation_marks(text, place, inside):
    assert quoted(text.split(), place) == inside


def test_odd_documents(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = learn_toxicity(odd_docs, labels)
    scored = score_toxicity(odd_docs, model)
    assert scored.columns == [*odd_docs.columns, "toxicity"] and scored.count() == odd_docs.count()
    assert scored.where("toxicity.score >= 0.3 OR size(toxicity.terms) > 0").isEmpty()
    assert score_toxicity(no_docs, learn_toxicity(no_docs, labels)).count() == 0
    assert Reader(ToxicityModel()).read(None) == ([], [])
