"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import new_run_dir

# A side of a join is broadcast only after its rows were counted and their width is bounded: at
# most this many bytes of fixed-width values.
BROADCAST_MAX_BYTES = 32 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read the files instead of recomputing, also after executors were lost, and
    Spark knows the table's size when it plans joins.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_order() -> list[Column]:
    """Sort keys that give the rows of a table read from Parquet files the order they were written in."""
    name = F.col("_metadata.file_name")
    # Part numbers have five digits or more, so names alone would put part 100000 before part 20000.
    return [F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index")]


def broadcast_keys(df: DataFrame, row_bytes: int = 16) -> DataFrame:
    """Mark a written table of fixed-width columns for broadcast if it is small enough; else
    leave the join to a shuffle."""
    if df.count() * row_bytes <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def broadcast_measured(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if all its rows, as text, are small enough; else leave the join to a shuffle."""
    if (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
