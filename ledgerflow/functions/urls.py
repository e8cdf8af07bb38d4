"""URL helpers for download links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._cols import as_col


def url_origin(url) -> Column:
    """Scheme and host of ``url``, e.g. ``https://h.example``; empty when it has none."""
    return F.regexp_extract(as_col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def resolve_url(href, base) -> Column:
    """Absolute URL of a link.

    An href starting with ``http`` is kept as it is (so ``httpdocs/a.zip``
    counts as absolute); otherwise ``base`` is prefixed, with a ``/`` between
    them unless the href already starts with one. ``base`` is a Column or a
    literal URL string.
    """
    h = as_col(href)
    b = F.lit(base) if isinstance(base, str) else base
    return (
        F.when(h.startswith("http"), h)
        .when(h.startswith("/"), F.concat(b, h))
        .otherwise(F.concat(b, F.lit("/"), h))
    )


def url_basename(url) -> Column:
    """Text after the last ``/`` of ``url``."""
    return F.substring_index(as_col(url), "/", -1)
