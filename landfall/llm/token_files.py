"""Token ids of whole documents in Arrow files of equal-length sequences.

A file is an Arrow IPC file. Each row is one sequence: ``ids`` and ``mask`` are fixed-size lists of
``SEQUENCE`` values, so sequence *n* lies at a fixed place and can be memory-mapped without reading
or decoding the rest. The mask is false for padding. ``documents`` lists the ids of the documents that
end in the sequence and ``ends`` the places of their last tokens. Documents run on from one sequence to
the next; only the last sequence of a file is padded.

Files follow one another by ``doc_id``, or as the documents were stored. Each task writes files under names of its
own and returns manifest rows; only files in the manifest count, so a task that is run again after an
executor was lost leaves nothing behind that is read.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.shingles import blocks
from landfall.llm.tables import read_table, stored_order, written
from landfall.session import new_run_dir

SEQUENCE = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# Sequences per Arrow record batch, and remembered pieces of text per task.
_BATCH_ROWS = 256
_REMEMBERED = 600_000
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s \s?| \s")
_CUT = "\0"
# Parts that the tokenizer never merges with one another: runs of letters (Latin, Greek, Cyrillic), digits or signs, each
# with the space before it, and single line feeds. Apostrophes are left out, since they start contractions.
_RUNS = r"[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+"
_PLAIN = re.compile(rf" ?(?:{_RUNS}|(?<=\S)\n(?=\S))+")
_PART = re.compile(rf" ?(?:{_RUNS})|\n")
# The characters that stand for bytes in the vocabulary: printable ones for themselves, the others from 256 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(chr(256 + _UNPRINTED.index(byte) if byte in _UNPRINTED else byte) for byte in range(256))


class Encoder:
    """Encodes texts piece by piece, each distinct piece once.

    The tokenizer never joins characters across a single space between two other characters (the
    space belongs to what follows). Texts are cut there, so the pieces' ids put together are the ids of the whole
    text. Plain pieces are cut further into letters, digits and signs; these parts go straight to the tokenizer's
    merges, which takes half the time. Texts that hold one of the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.merges, self.code = self.tokenizer.model, np.dtype(self.kind).char

    def _merge(self, part: str) -> bytes:
        """Ids of a part that the tokenizer does not cut."""
        letters, _ = codecs.charmap_decode(part.encode(), "strict", _BYTE_LETTERS)
        return array(self.code, [token.id for token in self.merges.tokenize(letters)]).tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, one.ids).tobytes() for one in encoded]

    def _learn(self, pieces: list[str]) -> None:
        known, others = self.known, []
        for piece in pieces:
            if not _PLAIN.fullmatch(piece):
                others.append(piece)
                continue
            parts = _PART.findall(piece)
            for part in parts:
                if part not in known:
                    known[part] = self._merge(part)
            if len(parts) > 1:
                known[piece] = b"".join([known[part] for part in parts])
        known.update(zip(others, self._encode(others), strict=True))

    def _cut(self, text: str) -> str:
        return _LONE_SPACE.sub(f"{_CUT} ", text) if _ODD_SPACE.search(text) else text.replace(" ", f"{_CUT} ")

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn. Words repeat, so Arrow finds the distinct pieces of all texts, and numpy puts
        their ids back in order."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        whole = [_CUT in text or any(token in text for token in self.added) for text in texts]
        pieces = pc.split_pattern(pa.array(["" if odd else self._cut(text) for text, odd in zip(texts, whole, strict=True)], pa.string()), _CUT)
        coded = pieces.flatten().dictionary_encode()
        distinct, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn([piece for piece in distinct if piece not in self.known])
        found = [self.known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // np.dtype(self.kind).itemsize
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(found), dtype=self.kind)
        lengths = sizes[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ordered = ids[np.repeat(starts[place] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[pieces.offsets.to_numpy()]
        for text, odd, start, end in zip(texts, whole, bounds[:-1], bounds[1:], strict=True):
            yield np.frombuffer(self._encode([text])[0], dtype=self.kind) if odd else ordered[start:end]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, which keeps its known pieces from task to task."""
    return Encoder(path)


def id_type(vocabulary: int) -> type:
    """The smallest integer type that holds all ids."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def file_schema(kind: type) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE)),
        ("documents", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])


class _Packer:
    """Packs documents into sequences and writes them in batches of bounded size."""

    def __init__(self, sink: pa.NativeFile, kind: type):
        self.kind, self.schema, self.written = kind, file_schema(kind), 0
        self.writer = pa.ipc.new_file(sink, self.schema)
        self._start()

    def _start(self) -> None:
        self.ids, self.used = np.zeros(SEQUENCE * _BATCH_ROWS, dtype=self.kind), 0
        self.documents, self.ends = [[] for _ in range(_BATCH_ROWS)], [[] for _ in range(_BATCH_ROWS)]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        done = 0
        while done < len(ids):
            part = ids[done : done + len(self.ids) - self.used]
            self.ids[self.used : self.used + len(part)] = part
            self.used, done = self.used + len(part), done + len(part)
            if done == len(ids):
                row, place = divmod(self.used - 1, SEQUENCE)
                self.documents[row].append(doc_id)
                self.ends[row].append(place)
            if self.used == len(self.ids):
                self.flush()
        self.written += len(ids)

    def flush(self) -> None:
        rows = -(-self.used // SEQUENCE)
        if rows:
            mask = np.arange(rows * SEQUENCE) < self.used
            self.writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(self.ids[: rows * SEQUENCE]), SEQUENCE),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE),
                pa.array(self.documents[:rows], type=pa.list_(pa.int64())), pa.array(self.ends[:rows], type=pa.list_(pa.int32()))],
                schema=self.schema))
        self._start()


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path and the path in it. ``file:/a`` and ``file:///a`` are both local."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path) if "://" in path else (pa.fs.LocalFileSystem(), path)


class _Files:
    """The token files of one task, each a run of documents that follow one another."""

    def __init__(self, folder: str, kind: type):
        self.folder, self.kind, self.packer, self.manifest = folder, kind, None, []

    def start(self, part: int, source: str, first_row: int) -> None:
        self.close()
        path = f"{self.folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}.arrow"
        system, place = _open(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.sink = system.open_output_stream(place)
        self.packer = _Packer(self.sink, self.kind)
        self.manifest.append({"part": part, "source": source, "first_row": first_row, "path": path})

    def close(self) -> None:
        if self.packer:
            self.packer.flush()
            self.packer.writer.close()
            self.sink.close()
            self.manifest[-1]["n_ids"] = self.packer.written
            self.packer = None


_MANIFEST = pa.schema([("part", pa.int64()), ("source", pa.string()), ("first_row", pa.int64()), ("path", pa.string()), ("n_ids", pa.int64())])


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, in_place: bool = False) -> DataFrame:
    """Encode every whole text, end each document with id 0 and write the ids to ``folder``.

    Documents are put in the order of ``doc_id``, so that rows with equal ``doc_id`` follow one another. With
    ``in_place`` they keep the order in which Parquet files hold them, and no text is moved: each task writes
    a file for every run of rows it reads. Each row is a document of its own. Returns the manifest, a row per
    file: ``path``, ``n_ids``, and ``part``, ``source`` and ``first_row``, by which files follow one another. Null and
    empty texts give the end id alone. Other columns are not written. An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        files, after = _Files(folder, encode.kind), None
        for batch in batches:
            doc_ids, texts, parts, sources, rows = (column.to_pylist() for column in batch.columns)
            for first, block in blocks([text or "" for text in texts]):
                for at, ids in enumerate(encode(block), first):
                    if (parts[at], sources[at], rows[at]) != after:
                        files.start(parts[at], sources[at], rows[at])
                    after = parts[at], sources[at], rows[at] + in_place
                    files.packer.add(doc_ids[at], np.append(ids, encode.kind(END_ID)))
        files.close()
        yield pa.RecordBatch.from_pylist(files.manifest, schema=_MANIFEST)

    if in_place:
        texts = documents.select(F.col("doc_id").cast("long"), "text", *stored_order())
    else:
        keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash")).orderBy("doc_id", "_hash")
        texts = keyed.select("doc_id", "text", F.spark_partition_id().cast("long"), F.lit(""), F.lit(0).cast("long"))
    return written(texts.toDF("doc_id", "text", "part", "source", "row").mapInArrow(
        write, "part long, source string, first_row long, path string, n_ids long"), "token-manifest")


def _documents_of(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one file in order, as ``(doc_id, ids)``."""
    system, place = _open(path)
    with system.open_input_file(place) as source:
        reader, rest = pa.ipc.open_file(source), []
        for index in range(reader.num_record_batches):
            batch = reader.get_batch(index)
            ids = batch.column("ids").values.to_numpy()
            used = batch.column("mask").values.true_count
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("ends").offsets.to_numpy()))
            ends = rows * SEQUENCE + batch.column("ends").values.to_numpy() + 1
            start = 0
            for doc_id, end in zip(batch.column("documents").values.to_numpy(), ends, strict=True):
                yield int(doc_id), np.concatenate([*rest, ids[start:end]])
                rest, start = [], end
            if start < used:
                rest.append(ids[start:used].copy())


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file, counted from 0. A local file is memory-mapped, so that nothing else is read."""
    system, place = _open(path)
    with pa.memory_map(place) if isinstance(system, pa.fs.LocalFileSystem) else system.open_input_file(place) as source:
        batch = pa.ipc.open_file(source).get_batch(number // _BATCH_ROWS)
        ids, mask = (batch.column(name)[number % _BATCH_ROWS].values for name in ("ids", "mask"))
        return ids.to_numpy().copy(), mask.to_numpy(zero_copy_only=False)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part", "source", "first_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = written(manifest.select("path", before.alias("before")), "token-files")  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, start = [], row["before"]
                for doc_id, ids in _documents_of(row["path"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                columns = [pa.array(column, type=pa.int64()) for column in zip(*rows, strict=True)]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    return files.repartition(count, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(documents: DataFrame, tokenizer_folder: str | None = None, in_place: bool = False) -> DataFrame:
    """Write the documents' token files to a new folder in the shared folder and index them from there."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_files(write_token_files(documents, new_run_dir(documents.sparkSession, "tokens"), tokenizer, in_place))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: where its token ids lie, how many there are, and their checksum."""
    return token_index(read_table(spark, folder, "documents"))
