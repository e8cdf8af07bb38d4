"""Text matching and number parsing as native column expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._cols import as_col

# ICU collation that ignores case and accents, treats canonically equivalent
# forms (composed or decomposed accents) as equal and keeps spaces
# significant.
LABEL_COLLATION = "UNICODE_CI_AI"

# Characters that no case or accent folding can change. A label that starts
# with a run of them can only match values that start with the same run,
# which gives Parquet a prefix filter to push down before the collated test.
_FOLD_STABLE = set("0123456789-_/.:#")


def collated(c, collation: str = LABEL_COLLATION) -> Column:
    """``c`` under ``collation``: comparisons, grouping and joins follow its rules."""
    return F.collate(as_col(c), collation)


def _composed_letters() -> tuple[str, str]:
    """Small letters with accents in one character, and the letters beneath, by canonical decomposition."""
    composed, plain = [], []
    for character in map(chr, range(128, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", character)
        if marks and character == character.lower() and all(unicodedata.category(mark) == "Mn" for mark in marks):
            composed.append(character)
            plain.append(base)
    return "".join(composed), "".join(plain)


_COMPOSED, _PLAIN = _composed_letters()


def fold_letters(c) -> Column:
    """``c`` without case and accents; every other difference stays, spaces and look-alikes included."""
    bare = F.regexp_replace(F.lower(as_col(c)), r"\p{Mn}", "")
    return F.translate(bare, _COMPOSED, _PLAIN)


def _stable_prefix(label: str) -> str:
    prefix = []
    for ch in label:
        if ch not in _FOLD_STABLE:
            break
        prefix.append(ch)
    return "".join(prefix)


def label_equals(c, label: str, collation: str | None = LABEL_COLLATION) -> Column:
    """True where ``c`` equals ``label`` but for case and accents; NULL never matches.

    With ``collation=None`` the test is exact, code point by code point.
    Otherwise a plain prefix test on the fold-stable head of the label runs
    first: it is pushed to the Parquet scan and spares most rows the
    folded comparison.
    """
    col = as_col(c)
    # Plain conjuncts (never NULL: FALSE AND NULL is FALSE) so a filter
    # splits them and pushes the non-NULL, equality and prefix tests down.
    if collation is None:
        return col.isNotNull() & (col == F.lit(label))
    test = col.isNotNull()
    prefix = _stable_prefix(label)
    if prefix:
        test = test & col.startswith(prefix)
    return test & (fold_letters(col) == fold_letters(F.lit(label)))


# Leading and trailing white space, non-breaking spaces included (Java's
# Unicode white-space class plus the ASCII separators 0x1C-0x1F).
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"
# A plain decimal: optional sign, digits with an optional fraction, optional
# exponent. Excludes NaN, infinities and digit separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_locale_number(c) -> Column:
    """Parse a number written with '.' thousands and ',' decimals: '6.123,45' is 6123.45.

    Trims white space at both ends, deletes every '.', turns ',' into '.', and
    parses the result when it is a plain decimal; otherwise NULL. Every dot
    goes, so '6123.45' reads as 612345.
    """
    text = F.regexp_replace(as_col(c), _EDGE_SPACE, "")
    text = F.replace(text, F.lit("."), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
