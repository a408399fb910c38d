"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size a per-file or per-request side table may have to be broadcast, measured as JSON text.
BROADCAST_MAX_BYTES = 256 << 20


def catalog(df: DataFrame) -> DataFrame:
    """Broadcast a catalog table. Catalog tables describe feeds, not data, and stay small."""
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it; otherwise leave the join to a shuffle.

    The side is persisted first so that measuring does not compute it twice. Above the bound the
    plan falls back to a sort-merge join, where adaptive execution splits skewed keys.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    held = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if (held or 0) <= max_bytes:
        return F.broadcast(df)
    return df.hint("merge")
