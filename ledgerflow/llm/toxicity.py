"""Toxicity scores from a lexicon that is learned from labelled documents.

Terms are words, or beginnings of words, that set toxic documents apart. They
form a trie, and a Levenshtein automaton runs over text and trie at once, so
that misspelled terms are found as well. The words around each find tell abuse
from quotation, and a logistic model weighs what a document holds in all.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored, worker_state

# Labelled documents that a model is fitted on at most, and terms that it holds at most.
SAMPLE_DOCUMENTS = 20_000
MOST_TERMS = 2_000
# How surprising a difference between toxic and clean documents must be (twice the log likelihood ratio).
LEAST_EVIDENCE = 25.0
SHORTEST_TERM, LONGEST_TERM = 4, 16
# Whole words from this length on are also found with one letter missing, added or replaced.
MISSPELT_LENGTH = 5
WINDOW_WORDS = 6
# How far quotation marks around a term speak against abuse, as a log-odds.
QUOTED = -4.0
QUOTES = "\"'“”„‟«»‘’‹›"
EDGES = string.punctuation + QUOTES + "…–—·¡¿"
# Coefficients to start from, and to keep without labels: few documents are toxic.
NO_EVIDENCE = (-3.0, 0.0, 0.0, 0.0, 0.0)
END = "\0"
OTHER = "\1"


class TermAutomaton:
    """Finds the term that a word is, begins with or misspells, letter by letter.

    A state is a set of trie nodes with the edits needed to get there. States
    and their transitions are worked out when a text first needs them; there
    are no more than the terms allow, whatever the texts hold.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.terms[node] = term
        self.letters = {END, *(letter for child in self.children for letter in child)}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, str] | None] = []
        self.start = self.number(self.skipping({0: 0}))

    def skipping(self, state: dict[int, int]) -> dict[int, int]:
        """Add the nodes reached when the text lacks a letter of the term."""
        for node, edits in list(state.items()):
            if not edits:
                for letter, child in self.children[node].items():
                    if letter != END:
                        state.setdefault(child, 1)
        return state

    def number(self, state: dict[int, int]) -> int:
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(edits, self.terms[node]) for node, edits in state.items() if node in self.terms]
            self.found.append(min((end for end in ends if not end[0] or end[1][-1] == END and len(end[1]) > MISSPELT_LENGTH), default=None))
        return self.numbers[key]

    def step(self, at: int, letter: str) -> int:
        """The state after ``letter``."""
        after: dict[int, int] = {}
        for node, edits in self.states[at].items():
            for expected, child in self.children[node].items():
                cost = edits + (expected != letter)
                if cost <= 1 and (expected == letter or END not in (expected, letter)):
                    after[child] = min(after.get(child, 2), cost)
            if not edits and letter != END:
                after[node] = min(after.get(node, 2), 1)
        return self.number(self.skipping(after))

    def find(self, word: str) -> tuple[int, str] | None:
        """The edits (0 or 1) and the term that fit ``word`` best; None if no term does."""
        at, best = self.start, None
        for letter in word + END:
            if letter not in self.letters:
                letter = OTHER
            after = self.moves[at].get(letter)
            if after is None:
                after = self.moves[at][letter] = self.step(at, letter)
            at, end = after, self.found[after]
            if end and (best is None or end[0] <= best[0]):
                best = end
            if not self.states[at]:
                break
        return best


@dataclass
class ToxicityModel:
    """What is learned: weights of terms and of words around them, near spellings that are words of their own, coefficients."""

    terms: dict[str, float] = field(default_factory=dict)
    context: dict[str, float] = field(default_factory=dict)
    ordinary: set[str] = field(default_factory=set)
    coefficients: list[float] = field(default_factory=lambda: list(NO_EVIDENCE))


@dataclass
class Find:
    """A term in a text: its place, the term, how it is spelled there, and how likely it is meant as abuse."""

    place: int
    term: str
    word: str
    edits: int
    abuse: float


class Reader:
    """Reads texts with a model; words met before are looked up."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.automaton = model, TermAutomaton(model.terms)
        self.known: dict[str, tuple[int, str] | None] = {}

    def term_of(self, word: str) -> tuple[int, str] | None:
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.automaton.find(word)
            self.known[word] = None if found and found[0] and word in self.model.ordinary else found
        return self.known[word]

    def read(self, text: str | None) -> tuple[list[Find], list[str]]:
        """The terms in a whole text, and its words."""
        raw = (text or "").lower().split()
        words = [word.strip(EDGES) for word in raw]
        hits = {word: found for word in set(words) if (found := self.term_of(word))}
        finds = []
        for i, word in enumerate(words) if hits else ():
            if word in hits:
                edits, term = hits[word]
                around = {*words[max(0, i - WINDOW_WORDS) : i], *words[i + 1 : i + 1 + WINDOW_WORDS]} - hits.keys()
                odds = sum(self.model.context.get(near, 0.0) for near in around) + QUOTED * quoted(raw, i)
                finds.append(Find(i, term, word, edits, 1 / (1 + math.exp(-max(-30.0, min(30.0, odds + 2))))))
        return finds, words

    def features(self, finds: list[Find], words: list[str]) -> list[float]:
        """What the logistic model sees: a constant, the evidence of all terms, its density, the length, and the surest abuse."""
        evidence = sum(self.model.terms[find.term] * find.abuse * (0.5 if find.edits else 1.0) for find in finds)
        length = math.log1p(len(words))
        return [1.0, math.log1p(evidence), math.log1p(100 * evidence / (len(words) + 20)), length, max((find.abuse for find in finds), default=0.0)]


def quoted(raw: list[str], i: int) -> bool:
    """Whether quotation marks are open at the word ``i`` and closed there or after it, within the window."""

    def closes(word: str) -> bool:
        return len(word) > 1 and word.rstrip(".,;:!?")[-1:] in {*QUOTES}

    before, after = raw[max(0, i - WINDOW_WORDS) : i + 1], raw[i : i + 1 + WINDOW_WORDS]
    opened = max((k for k, word in enumerate(before) if word[0] in QUOTES), default=-1)
    closed = max((k for k, word in enumerate(before[:-1]) if closes(word)), default=-1)
    return opened >= 0 and opened > closed and any(map(closes, after))


def counted(kind: pa.DataType, toxic: Counter, clean: Counter) -> pa.RecordBatch:
    names = list(toxic.keys() | clean.keys())
    counts = [pa.array([counter[name] for name in names], pa.int64()) for counter in (toxic, clean)]
    return pa.RecordBatch.from_arrays([pa.array(names, kind), *counts], names=["name", "toxic", "clean"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each word and each beginning of a word stands; ``END`` closes a whole word."""
    for batch in batches:
        counters = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {word.strip(EDGES) for word in (text or "").lower().split()}
            closed = {word + END for word in words}
            counters[not toxic].update({word[:k] for word in closed for k in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1)})
        yield counted(pa.string(), *counters)


def evidence(toxic_documents: int, clean_documents: int):
    """How surprisingly the counts in ``toxic`` and ``clean`` differ: twice the log likelihood ratio."""
    whole = toxic_documents + clean_documents
    share = (F.col("toxic") + F.col("clean")) / F.lit(max(1, whole))

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    total = F.lit(0.0)
    for name, documents in (("toxic", toxic_documents), ("clean", clean_documents)):
        seen = F.col(name).cast("double")
        total = total + part(seen, documents * share) + part(documents - seen, documents * (1 - share))
    return 2 * total


def log_odds(toxic: int, clean: int, toxic_documents: int, clean_documents: int) -> float:
    return math.log((toxic + 0.5) / (toxic_documents + 1)) - math.log((clean + 0.5) / (clean_documents + 1))


def choose_terms(rows: list, documents: tuple[int, int]) -> dict[str, float]:
    """The weights of the best terms; of terms that begin with one another, only the best one is taken."""
    terms: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in rows:
        parts = [row.name[:k] for k in range(1, len(row.name) + 1)]
        if row.name not in beginnings and not terms.keys() & set(parts):
            terms[row.name] = log_odds(row.toxic, row.clean, *documents)
            beginnings.update(parts)
    return dict(list(terms.items())[:MOST_TERMS])


def fit_logistic(features: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps, held near the coefficients for no evidence."""
    start = np.array(NO_EVIDENCE)
    weights = start.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (chance - toxic) + 0.1 * (weights - start)
        hessian = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(start))
        change = np.linalg.solve(hessian, gradient)
        weights -= np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return weights.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit a model on at most SAMPLE_DOCUMENTS documents of ``labels`` (the id column and ``toxic``, 0 or 1).

    Beyond that number a random but repeatable choice is taken. An id that is
    labelled both ways counts as toxic; null ids and labels are left out.
    Without toxic documents the model finds nothing, and every score is low.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col(id_column).alias("labelled"))
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(SAMPLE_DOCUMENTS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most SAMPLE_DOCUMENTS ids, so the texts are not shuffled.
    sample = stored(texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("text", "toxic"), "toxicity")
    documents = tuple(sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first())
    more_toxic = F.col("toxic") * documents[1] > F.col("clean") * documents[0]
    counts = "name string, toxic long, clean long"
    terms = (
        sample.mapInArrow(count_terms, counts)
        .groupBy("name")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", evidence(*documents))
        .where(more_toxic & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), F.desc(F.length("name")), "name")
        .limit(10 * MOST_TERMS)
    )
    model = ToxicityModel(choose_terms(terms.collect(), documents))

    def count_finds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with misspelled terms (marked ``~``) and with each word around a term."""
        reader = Reader(model)
        for batch in batches:
            counters = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                finds, words = reader.read(text)
                places = {near for find in finds for near in range(max(0, find.place - WINDOW_WORDS), find.place + WINDOW_WORDS + 1)}
                around = {words[place] for place in places if place < len(words)} - {find.word for find in finds}
                counters[not toxic].update({"~" + find.word for find in finds if find.edits} | {"." + word for word in around} | ({""} if finds else set()))
            yield counted(pa.string(), *counters)

    found = stored(sample.mapInArrow(count_finds, counts).groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity")
    model.ordinary = {row.name[1:] for row in found.where("name LIKE '~%' AND clean > 1").collect()}
    with_finds = tuple((found.where("name = ''").select("toxic", "clean").first()) or (0, 0))
    telling = found.where("name LIKE '.%'").where(evidence(*with_finds) >= LEAST_EVIDENCE)
    model.context = {row.name[1:]: log_odds(row.toxic, row.clean, *with_finds) for row in telling.collect()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            rows = [reader.features(*reader.read(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["features", "toxic"])

    measured = sample.mapInArrow(measure, "features array<double>, toxic boolean").toArrow()
    if measured.num_rows:
        features = np.array(measured.column("features").to_pylist())
        order = np.lexsort(features.T)
        model.coefficients = fit_logistic(features[order], np.array(measured.column("toxic").to_pylist(), float)[order])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` to all rows: ``score`` (0 to 1) and ``terms``, the different words that count as toxic terms.

    A column of that name is replaced. Null and empty texts have the score of
    a text without terms. Whole texts are read, each once, without a shuffle.
    """
    name = f"toxicity {hash((tuple(model.terms), tuple(model.coefficients)))}"

    @F.arrow_udf("score double, terms array<string>")
    def score(column: pa.Array) -> pa.Array:
        state = worker_state()
        if name not in state:
            state[name] = Reader(model)
        return score_texts(state[name], column)

    return docs.select(*[c for c in docs.columns if c != "toxicity"], score(F.col(text_column)).alias("toxicity"))


def score_texts(reader: Reader, column: pa.Array) -> pa.Array:
    scores, terms = [], []
    for text in column:
        finds, words = reader.read(text.as_py())
        odds = sum(map(float.__mul__, reader.model.coefficients, reader.features(finds, words)))
        scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        terms.append(sorted({find.word for find in finds}))
    return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))], names=["score", "terms"])
