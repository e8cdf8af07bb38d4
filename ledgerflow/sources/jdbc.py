"""Relational database sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 50_000,
    max_connections: int | None = None,
    properties: dict | None = None,
) -> None:
    """Append ``df`` to ``table`` by column name in batches of ``batch_size`` rows.

    Each partition opens one connection and commits per batch, so the append
    is not atomic across partitions; ``max_connections`` caps the partitions
    (and so the concurrent connections) used for the write.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    (
        out.write.mode("append")
        .option("batchsize", batch_size)
        .option("truncate", False)
        .jdbc(url, table, properties=properties or {})
    )


def write_staging_and_rates(
    staging: DataFrame, rates: DataFrame, url: str, staging_table: str, rates_table: str, properties: dict | None = None
) -> None:
    """Append staging rows in batches of at most 50,000 and the monthly rates in one call."""
    write_jdbc(staging, url, staging_table, batch_size=50_000, properties=properties)
    write_jdbc(rates.coalesce(1), url, rates_table, batch_size=50_000, properties=properties)
