"""Column functions: built-in Spark expressions that run inside whole-stage codegen."""

from ledgerflow.functions.text import (
    collated,
    label_equals,
    parse_locale_number,
    LABEL_COLLATION,
)
from ledgerflow.functions.money import safe_divide
from ledgerflow.functions.urls import resolve_url, url_basename, url_origin
from ledgerflow.functions.periods import calendar_period

__all__ = [
    "LABEL_COLLATION",
    "collated",
    "label_equals",
    "parse_locale_number",
    "safe_divide",
    "resolve_url",
    "url_basename",
    "url_origin",
    "calendar_period",
]
