"""Text deliveries on storage: the directory listing, and every file's lines with their numbers.

Files are read in blocks of bytes, so one large file spreads over many tasks. A block owns the lines that
begin in it. Their numbers follow from the line ends counted in the blocks before it, which takes one fast
pass over the bytes; the rows are the same for any block size. Only a newline ends a line.

Files are opened through ``pyarrow.fs``: local paths and the object stores and HDFS that pyarrow supports. Names
that begin with ``_`` or ``.`` are read like others, which Spark's own file sources leave out.

    files = list_files(spark, "s3://landing-zone")
    lines = read_lines(files, "s3://landing-zone")
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import materialize

FILES = "dir_path string, file_name string, size_bytes bigint, modified_ts timestamp_ntz"
LINES = "dir_path string, file_name string, line_no bigint, line string"
BLOCK_BYTES = 32 << 20
READ_BYTES = 4 << 20
BATCH_LINES = 10_000
# Directories that the driver looks for before tasks list what is below them.
LISTED_APART = 64

# Functions of this module travel to executors by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_storage(path: str):
    """The file system of a path and the path in it, without a slash at its end."""
    from pyarrow import fs

    scheme, found, rest = path.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if found else path).strip("/")
    if scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    filesystem, place = fs.FileSystem.from_uri(path)
    return filesystem, place.rstrip("/")


def _entries(root: str, below: str, recursive: bool) -> tuple[list[tuple], list[str]]:
    """Files of a directory as listing rows, and its directories; a missing directory has neither."""
    from pyarrow import fs

    filesystem, top = open_storage(root)
    found = filesystem.get_file_info(fs.FileSelector(f"{top}{below}".rstrip("/") or "/", allow_not_found=True, recursive=recursive))
    files, directories = [], []
    for info in found:
        path = "/" + info.path[len(top) :].strip("/")
        if info.type == fs.FileType.Directory:
            directories.append(f"{path}/")
        elif info.type == fs.FileType.File:
            at = info.mtime.replace(tzinfo=None) if info.mtime else None
            files.append((path.removesuffix(info.base_name), info.base_name, info.size, at))
    return files, directories


def list_files(spark: SparkSession, root: str, directories: DataFrame | None = None) -> DataFrame:
    """The files below ``root``, empty ones included: ``dir_path``, ``file_name``, ``size_bytes``, ``modified_ts``.

    ``dir_path`` is the path from ``root``, with a slash at both ends. ``directories(dir_path)`` restricts the listing to
    the files directly in them, and then nothing else is looked at.
    """
    def list_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["dir_path", "file_name", "size_bytes", "modified_ts"]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us")]
        for batch in batches:
            for directory in batch.column(0).to_pylist():
                files, _ = _entries(root, directory, recursive)
                columns = list(zip(*files, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)

    if directories is not None:
        recursive = False
        return directories.select("dir_path").dropna().distinct().mapInArrow(list_each, FILES)
    recursive, above, ahead = True, [], ["/"]
    while ahead and len(ahead) < LISTED_APART:  # a few levels, until there is enough to share out
        deeper = []
        for directory in ahead:
            files, below = _entries(root, directory, recursive=False)
            above += files
            deeper += below
        ahead = deeper
    files = spark.createDataFrame(above, FILES)
    if not ahead:
        return files
    apart = spark.createDataFrame([(one,) for one in ahead], "dir_path string").repartition(min(len(ahead), 1000), "dir_path")
    return files.unionByName(apart.mapInArrow(list_each, FILES))


def _chunks(source, start: int, end: int) -> Iterator[bytes]:
    while start < end:
        data = source.read_at(min(READ_BYTES, end - start), start)
        if not data:
            return
        yield data
        start += len(data)


def _count_ends(root: str):
    """Counts the line ends of each block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = open_storage(root)
        for batch in batches:
            ends = []
            for row in batch.to_pylist():
                with filesystem.open_input_file(f"{top}{row['dir_path']}{row['file_name']}") as source:
                    ends.append(sum(data.count(b"\n") for data in _chunks(source, row["start"], row["end"])))
            yield pa.record_batch([*batch.columns, pa.array(ends, pa.int64())], [*batch.schema.names, "line_ends"])

    return count


def _owned_lines(source, start: int, end: int, size: int) -> Iterator[bytes]:
    """The lines that begin from ``start`` to before ``end``; the first is None if the block begins inside a line."""
    place, rest = start, []
    inside = start > 0 and source.read_at(1, start - 1) != b"\n"
    for data in _chunks(source, start, size):
        pieces = data.split(b"\n")
        for piece in pieces[:-1]:
            yield None if inside else b"".join([*rest, piece])
            rest, inside = [], False
            place += len(piece) + 1
            if place >= end:
                return
        if pieces[-1]:
            place += len(pieces[-1])
            if not inside:
                rest.append(pieces[-1])
            elif place >= end:
                return  # the line goes on beyond the block
    if rest:
        yield b"".join(rest)


def _read_blocks(root: str):
    """Reads each block's lines, numbered on from the line ends before it."""
    def batch_of(row: dict, first: int, lines: list[bytes]) -> pa.RecordBatch:
        texts = [line.decode("utf-8", "replace") for line in lines]
        numbers = pa.array(range(first, first + len(lines)), pa.int64())
        return pa.record_batch([pa.array([row["dir_path"]] * len(lines)), pa.array([row["file_name"]] * len(lines)), numbers,
                                pa.array(texts, pa.string())], ["dir_path", "file_name", "line_no", "line"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = open_storage(root)
        for batch in batches:
            for row in batch.to_pylist():
                held, held_bytes, number = [], 0, row["ends_before"] + 1
                with filesystem.open_input_file(f"{top}{row['dir_path']}{row['file_name']}") as source:
                    for line in _owned_lines(source, row["start"], row["end"], row["size_bytes"]):
                        if line is None:
                            number += 1
                            continue
                        held.append(line)
                        held_bytes += len(line)
                        if len(held) == BATCH_LINES or held_bytes >= READ_BYTES:
                            yield batch_of(row, number, held)
                            held, held_bytes, number = [], 0, number + len(held)
                if held:
                    yield batch_of(row, number, held)

    return read


def read_lines(files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The lines of the listed ``files``: ``dir_path``, ``file_name``, ``line_no`` from 1, ``line`` without its newline.

    A last line without newline counts; empty files give no row. Bytes that aren't UTF-8 become replacement
    characters. ``files`` comes from ``list_files``, all of it or the part that is wanted.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.where("size_bytes > 0").select("dir_path", "file_name", "size_bytes", start.alias("start"))
    blocks = blocks.withColumn("end", F.least(F.col("start") + block_bytes, "size_bytes")).repartition("dir_path", "file_name", "start")
    schema = "dir_path string, file_name string, size_bytes bigint, start bigint, end bigint"
    counted = materialize(blocks.mapInArrow(_count_ends(root), f"{schema}, line_ends bigint"))
    before = Window.partitionBy("dir_path", "file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("ends_before", F.coalesce(F.sum("line_ends").over(before), F.lit(0)))
    return numbered.repartition("dir_path", "file_name", "start").mapInArrow(_read_blocks(root), LINES)
