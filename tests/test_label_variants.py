"""Label variants checked against a brute-force fold of case and accents."""

import unicodedata
from collections import Counter, defaultdict

from ledgerflow.plans import jobs
from ledgerflow.schemas import TEXT_COLUMNS


def _fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def test_label_variants_brute_force(spark, sf001):
    pdf = jobs.staging_rows(spark, sf001).select(*TEXT_COLUMNS).toPandas()
    want = set()
    for column in TEXT_COLUMNS:
        counts = Counter(v for v in pdf[column] if v is not None)
        groups = defaultdict(list)
        for spelling, n in counts.items():
            groups[_fold(spelling)].append((spelling, n))
        for members in groups.values():
            if len(members) < 2:
                continue
            canonical = sorted(members, key=lambda m: (-m[1], m[0]))[0][0]
            want |= {(column, s, canonical, n) for s, n in members}
    got = {tuple(r) for r in jobs.label_variants(spark, sf001).collect()}
    assert got == want
