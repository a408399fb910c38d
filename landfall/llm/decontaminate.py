"""Find benchmark passages in training documents by winnowed fingerprints.

Every text is cut into grams of ``GRAM`` consecutive words. In each window of ``WINDOW``
consecutive grams the smallest gram hash is kept as a fingerprint. A passage of ``GRAM + WINDOW -
1`` = 10 shared words is exactly one such window, so both sides keep the same fingerprint for it:
no shared passage of ten or more words is missed. Fingerprints are joined first; only documents
with a common fingerprint then have every run of ten words looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import broadcast_keys, read_table, written
from landfall.llm.text import ascii_lower, covered, indices, let, neighbours

GRAM = 5
WINDOW = 6
SPAN = GRAM + WINDOW - 1
# What separates words once A-Z are lower-cased: every ASCII character but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def passage_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), BREAKS), "")


def _run_hashes(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, built from runs of half that size."""
    if size == 1:
        return hashes
    half = size // 2
    pairs = neighbours(_run_hashes(hashes, half), half, lambda a, b: F.xxhash64(a, b))
    if size % 2 == 0:
        return pairs
    return let(F.slice(hashes, F.lit(size), F.greatest(F.size(hashes) - (size - 1), F.lit(0))),
               lambda last: F.zip_with(F.slice(pairs, F.lit(1), F.size(last)), last, lambda a, b: F.xxhash64(a, b)))


def span_prints(words: Column, length: int) -> Column:
    """One fingerprint for every run of ``length`` words: the smallest gram hash in a full span,
    the hash of the run itself for the shorter spans of short benchmark items."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    if length < SPAN:
        return let(hashes, lambda values: _run_hashes(values, length))
    # The smallest of WINDOW = 6 neighbouring grams: of 2, then of 4, then of two overlapping 4s.
    smallest = let(hashes, lambda values: _run_hashes(values, GRAM))
    for distance in (1, 2, 2):
        smallest = neighbours(smallest, distance, lambda a, b: F.least(a, b))
    return smallest


def _runs(words: Column, length: int) -> Column:
    """Start, length, fingerprint and a hash of all words of every run of ``length`` words."""
    whole = let(F.transform(words, lambda word: F.xxhash64(F.lit("run"), word)), lambda values: _run_hashes(values, length))
    both = F.zip_with(span_prints(words, length), whole, lambda mark, run: F.struct(mark.alias("print"), run.alias("run")))
    return F.transform(both, lambda at, start: F.struct(
        start.alias("start"), F.lit(length).alias("length"), at["print"].alias("print"), at["run"].alias("run")))


def benchmark_spans(benchmark: DataFrame) -> DataFrame:
    """Every distinct span of the benchmark: ``length``, ``print``, ``run`` and the ``items`` that hold it.
    ``held`` is the same number for all spans of the same items."""
    items = benchmark.select("item_id", passage_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(SPAN)))
    spans = None
    for length in range(1, SPAN + 1):
        part = items.where(F.col("size") == length).select("item_id", F.explode(let(
            F.col("words"), lambda words: _runs(words, length))).alias("at"))
        spans = part if spans is None else spans.unionByName(part)
    found = spans.groupBy("at.length", "at.print", "at.run").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return found.withColumn("held", F.xxhash64("items"))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the benchmark, one row per row of ``documents``.

    A benchmark item is matched by any run of ten of its words, or by all of them if it has fewer.
    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside a matched run), ``hit_items`` (sorted
    ids of the matched items, as text), ``hit_spans`` (word positions, end exclusive).

    Null and empty texts have no words and match nothing; empty and null benchmark items match
    nothing; an empty benchmark leaves every document clean. Rows with equal ``doc_id`` count as
    one document: they all show the matches of the row with the most. Other columns are ignored.

    Runs of words are equal if their fingerprints and a second 64-bit hash of all their words are. Work grows with
    the words of the documents that hold a fingerprint, however much of a text the benchmark has.
    """
    spans = written(benchmark_spans(benchmark), "benchmark-spans")
    lengths = sorted(row["length"] for row in spans.select("length").distinct().collect())  # at most SPAN values
    nothing = F.array().cast("array<bigint>")
    marks = let(F.col("words"), lambda words: F.array_distinct(F.flatten(F.array(
        nothing, *[F.array_distinct(span_prints(words, length)) for length in lengths]))))
    texts = documents.select("doc_id", "text")
    printed = written(texts.select("doc_id", passage_words(F.col("text")).alias("words"))
                      .select("doc_id", F.size("words").cast("long").alias("n_words"), marks.alias("prints")), "fingerprints")
    prints = written(spans.select("print").distinct(), "benchmark-prints")
    suspects = written(printed.select("doc_id", F.explode("prints").alias("print")).join(broadcast_keys(prints), "print", "left_semi")
                       .select("doc_id").distinct(), "suspects")
    no_runs = F.array().cast("array<struct<start:int,length:int,print:bigint,run:bigint>>")
    runs = let(passage_words(F.col("text")), lambda words: F.flatten(F.array(no_runs, *[_runs(words, length) for length in lengths])))
    places = texts.join(broadcast_keys(suspects), "doc_id", "left_semi").select(
        "doc_id", F.xxhash64("text").alias("version"), F.explode(runs).alias("at")).select("doc_id", "version", "at.*")
    hits = written(places.join(broadcast_keys(spans.select("length", "print", "run", "held"), 32), ["length", "print", "run"])
                   .select("doc_id", "version", "start", (F.col("start") + F.col("length")).alias("end"), "held"), "hits")
    rows = hits.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hit_spans"))
    most = rows.groupBy("doc_id").agg(F.max(F.struct(covered(F.col("hit_spans")).alias("n_hit"), "hit_spans", "version")).alias("most"))
    most = written(most.select("doc_id", "most.*"), "most-hits")
    lists = spans.select("held", "items").dropDuplicates(["held"])
    items = (hits.select("doc_id", "version", "held").distinct().join(most.select("doc_id", "version"), ["doc_id", "version"], "left_semi")
             .join(lists, "held").select("doc_id", F.explode("items").alias("item")).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("item")).alias("hit_items")))
    return printed.select("doc_id", "n_words").join(most.drop("version").join(items, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"),
        F.coalesce("hit_spans", F.array().cast("array<struct<start:int,end:int>>")).alias("hit_spans"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    found = written(find_passages(documents, benchmark).where(F.col("n_hit") > 0).select("doc_id").distinct(), "contaminated")
    return documents.join(broadcast_keys(found), "doc_id", "left_anti").select(*documents.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its words, the words inside benchmark passages, and a digest
    of the benchmark items found."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
