"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

# Largest size a checked side may have to be broadcast: every executor and the
# driver hold a copy.
BROADCAST_BYTE_LIMIT = 64 << 20


def stored_bytes(df: DataFrame) -> int:
    """About how much memory the rows take: their values written out, and 16 bytes a column."""
    row = F.octet_length(F.to_json(F.struct("*"))) + 16 * len(df.columns)
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def sized(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Materialize a small-side candidate and tell whether it may be broadcast.

    The frame is checkpointed to the shared checkpoint folder (which also
    cuts its lineage, so a lost executor does not recompute the scan that
    produced it) and measured. Returns the checkpointed frame and whether it
    takes at most ``max_bytes`` bytes.
    """
    checkpoint_root(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    return frozen, stored_bytes(frozen) <= max_bytes


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its size allows.

    Beyond ``max_bytes`` the join is left to a shuffle join, where adaptive
    execution splits skewed keys.
    """
    frozen, small_enough = sized(small, max_bytes)
    return big.join(F.broadcast(frozen) if small_enough else frozen, on, how)
