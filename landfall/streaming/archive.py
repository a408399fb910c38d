"""Gather many text files, as they arrive, into few archive files of limited size.

New files below a folder are a stream. Each batch's lines get their place in one long running total of bytes, and every
half of ``max_bytes`` of that total is one archive file: a line belongs where it begins. So no archive file exceeds
``max_bytes``, and files roll by size alone, however the stream is cut into batches. Longer lines get a file of their own.

The last archive file of a batch is still open: the next batch writes it again with the lines that follow. A batch counts
once its row in ``commits`` is written. A batch that is run again after that does nothing, and what an aborted run left
behind is never read, so a restart neither loses nor repeats a line. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small
from landfall.session import is_missing_path, materialize
from landfall.sources.storage import list_files, read_lines
from landfall.sources.xml import running_totals
from landfall.streaming.spool import DEFAULT_MAX_FILE_AGE, _run

MAX_BYTES = 512 << 10
_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_COMMITS = "batch bigint, attempt string, total bigint"
_INDEX = ("dir_path string, file_name string, line_no bigint, archive_file string, archive_line bigint, place bigint, "
          "open_line string, attempt string")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that batches add to; empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def pack_lines(lines: DataFrame, carried: DataFrame, total: int, max_bytes: int) -> tuple[DataFrame, int]:
    """Give every line its archive file and its line number there; returns them with the new running total.

    ``carried`` holds the lines of the archive file that is still open, with their ``place`` in the total.
    """
    width = (max_bytes + 1) // 2
    size = F.octet_length("line") + 1
    short = size <= max_bytes - width + 1
    counted = running_totals(lines, ["dir_path", "file_name"], "line_no", {"bytes": F.when(short, size).otherwise(0).cast("bigint")})
    counted = materialize(counted)
    files = counted.groupBy("dir_path", "file_name").agg(F.sum("bytes").alias("held"))  # as many rows as a batch has files
    before = Window.orderBy("dir_path", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(files.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)) + total))
    placed = counted.join(broadcast_if_small(files), ["dir_path", "file_name"]).withColumn("place", F.col("before") + F.col("bytes_upto") - F.col("bytes"))
    total += files.agg(F.sum("held")).first()[0] or 0
    columns = ["dir_path", "file_name", "line_no", "line", "place"]
    every = placed.select(*columns).unionByName(carried.select(*columns))
    number = F.floor(F.col("place") / width)
    alone = F.concat_ws("-", F.lit("long"), F.hex(F.xxhash64("dir_path", "file_name")), "line_no")
    every = every.withColumn("archive_file", F.when(short, F.concat(F.lit("roll-"), number.cast("string"))).otherwise(alone))
    order = Window.partitionBy("archive_file").orderBy("place")  # at most max_bytes
    is_open = short & (number == total // width)
    return every.withColumns({"archive_line": F.row_number().over(order).cast("bigint"), "open_line": F.when(is_open, F.col("line"))}), total


def _add_batch(files: DataFrame, batch: int, root: str, archive: str, max_bytes: int) -> None:
    spark = files.sparkSession
    commits = _stored(spark, f"{archive}/commits", _COMMITS)
    last = commits.orderBy(F.desc("batch")).first()
    if last and last["batch"] >= batch:
        return
    index = _stored(spark, f"{archive}/index", _INDEX)
    carried = index.where((F.col("attempt") == (last["attempt"] if last else "")) & F.col("open_line").isNotNull())
    lines = read_lines(materialize(files), root)
    packed, total = pack_lines(lines, carried.withColumnRenamed("open_line", "line"), last["total"] if last else 0, max_bytes)
    packed, attempt = materialize(packed), f"try-{uuid.uuid4().hex}"
    (packed.repartition("archive_file").sortWithinPartitions("archive_file", "archive_line").select("archive_file", "line")
     .write.partitionBy("archive_file").text(f"{archive}/text/{attempt}"))
    rows = packed.withColumn("attempt", F.lit(attempt)).select("dir_path", "file_name", "line_no", "archive_file", "archive_line", "place", "open_line", "attempt")
    rows.write.mode("append").parquet(f"{archive}/index")
    spark.createDataFrame([(batch, attempt, total)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{archive}/commits")


def archive_text(spark: SparkSession, root: str, archive: str, checkpoint_dir: str, *, max_bytes: int = MAX_BYTES,
                 max_files_per_trigger: int = 10_000, available_now: bool = True):
    """Add all new text files below ``root`` to the archive. Names that begin with ``_`` or ``.`` are left out."""
    top = re.sub(r"^file:/*", "/", root).rstrip("/")
    path = F.substr(F.regexp_replace("path", "^file:/*", "/"), F.lit(len(top) + 1))
    name = F.substring_index(path, "/", -1)
    arriving = (spark.readStream.format("binaryFile").schema(_FILES).option("recursiveFileLookup", "true")
                .option("maxFileAge", DEFAULT_MAX_FILE_AGE).option("maxFilesPerTrigger", max_files_per_trigger).load(root))
    files = arriving.select(F.substr(path, F.lit(1), F.length(path) - F.length(name)).alias("dir_path"), name.alias("file_name"),
                            F.col("length").alias("size_bytes"))
    writer = files.writeStream.foreachBatch(lambda batch, number: _add_batch(batch, number, root, archive, max_bytes))
    return _run(writer.option("checkpointLocation", checkpoint_dir), available_now)


def archive_index(spark: SparkSession, archive: str) -> DataFrame:
    """Where each line lies: ``dir_path``, ``file_name``, ``line_no``, ``archive_file`` (a folder below ``text``) and ``archive_line``."""
    commits = _stored(spark, f"{archive}/commits", _COMMITS)
    last = commits.agg(F.max_by("attempt", "batch")).first()[0] or ""
    rows = _stored(spark, f"{archive}/index", _INDEX).join(commits.select("attempt"), "attempt", "left_semi")
    rows = rows.where(F.col("open_line").isNull() | (F.col("attempt") == last))
    return rows.select("dir_path", "file_name", "line_no", F.concat_ws("/", "attempt", F.concat(F.lit("archive_file="), "archive_file")).alias("archive_file"), "archive_line")


def restored_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived line, read back from the archive files, with the file and line number it came from."""
    files = list_files(spark, f"{archive}/text").where(F.col("file_name").startswith("part-"))
    text = read_lines(files, f"{archive}/text").select(
        F.btrim("dir_path", F.lit("/")).alias("archive_file"), F.col("line_no").alias("archive_line"), "line")
    # Spark can't know how much text comes out of the files and would take it for small, so no side may be broadcast.
    return archive_index(spark, archive).join(text.hint("merge"), ["archive_file", "archive_line"]).select(
        "dir_path", "file_name", "line_no", "line", "archive_file", "archive_line")
