"""Which labels determine which codes, searched level by level with pruning."""

from __future__ import annotations

from itertools import combinations
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

# One row in so many belongs to the slice that is tried first.
SLICE = 64

Columns = tuple[str, ...]
FOUND_SCHEMA = "code_column string, n_labels int, determined_by array<string>"


def determined(rows: DataFrame, sets: Iterable[Columns], targets: Sequence[str]) -> dict[Columns, set[str]]:
    """For each set of up to two columns, the targets with one value only wherever the set's values agree.

    All columns hold whole numbers. One pass over ``rows`` serves all sets;
    each group is reduced to the least and greatest value of each target
    before anything is shuffled, so a very common label is no burden.
    """
    asked = list(sets)
    if not asked or not targets:
        return {columns: set() for columns in asked}
    parts = [[F.col(c) for c in columns] + [F.lit(0).cast("bigint")] * (2 - len(columns)) for columns in asked]
    keys = F.array(*[F.struct(F.lit(i).alias("nr"), a.alias("a"), b.alias("b")) for i, (a, b) in enumerate(parts)])
    groups = (
        rows.select(F.inline(keys), *[F.col(t).alias(f"t{i}") for i, t in enumerate(targets)])
        .groupBy("nr", "a", "b")
        .agg(*[(F.min(f"t{i}") == F.max(f"t{i}")).alias(f"t{i}") for i in range(len(targets))])
    )
    # One row per set of columns, however long the table is.
    verdicts = groups.groupBy("nr").agg(*[F.every(f"t{i}").alias(f"t{i}") for i in range(len(targets))]).collect()
    held = {row["nr"]: {t for i, t in enumerate(targets) if row[f"t{i}"]} for row in verdicts}
    return {columns: held.get(i, set(targets)) for i, columns in enumerate(asked)}


def code_dependencies(rows: DataFrame, codes: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """The smallest sets of up to two ``labels`` that determine each of ``codes`` in ``rows``.

    One row per code column and set: code_column, n_labels, determined_by. Each
    code has all sets of the least size that suffices: none of the labels for a
    code with one value only, else single labels, else pairs. A code that no
    two labels determine has a single row with NULL in both columns. NULL counts as a value like any other. Without
    rows, every code counts as having one value.

    Pairs are tried only where no single label suffices, and never with a
    label that the other one determines, as it can add nothing. They are first
    tried on a slice of the rows: what fails there fails for certain, and what
    is left is checked on all rows.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "code_dependencies")
    # Equal values have equal hashes, and NULL has one as well.
    names = list(dict.fromkeys([*codes, *labels]))
    rows.select(*[F.xxhash64(c).alias(c) for c in names]).distinct().write.parquet(path)
    lines = spark.read.parquet(path)

    constant = determined(lines, [()], names)[()]
    single = determined(lines, [(label,) for label in labels if label not in constant], names)
    found = {code: [()] if code in constant else [s for s in single if code in single[s]] for code in codes}

    open_codes = [code for code in codes if not found[code]]
    pairs = [(a, b) for (a,), (b,) in combinations(single, 2) if b not in single[a,] and a not in single[b,]]
    thin = lines.where(F.pmod(F.xxhash64(*names), F.lit(SLICE)) == 0)
    likely = {pair: held for pair, held in determined(thin, pairs, open_codes).items() if held}
    wanted = [code for code in open_codes if any(code in held for held in likely.values())]
    for pair, held in determined(lines, likely, wanted).items():
        for code in held:
            found[code].append(pair)

    result = [(code, len(s), list(s)) for code in codes for s in found[code]]
    result += [(code, None, None) for code in codes if not found[code]]
    return spark.createDataFrame(result, FOUND_SCHEMA)
