"""Quality rules: repetition and boilerplate, judged by how often lines recur across documents.

Per source host, every normalised line is hashed and the distinct documents that hold it are
counted. A long line does not recur by chance, so it is boilerplate once more than ``LINE_DOCUMENTS``
documents hold it. Short ordinary lines recur the more often the larger the host is; they are
boilerplate when they also stand in more than ``LINE_PERCENT`` of its documents. Boilerplate is
removed; the first document that holds such a line keeps it, so one copy of every text stays.
Documents that lose most of their words this way are rejected, as are documents that fail the base
rules: too short, or made up of repeated word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import broadcast_keys, read_table, written
from landfall.llm.text import WORD, count_words, covered, let, neighbours, split_words

# A line is boilerplate only when more than this many distinct documents of one host hold it.
LINE_DOCUMENTS = 10
# A line of fewer words than this must also stand in more than this share of the host's documents.
LONG_LINE_WORDS = 10
LINE_PERCENT = 5
# A document is depleted when less than this share of its words is left without boilerplate.
LEAST_LEFT_PERCENT = 30
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
MOST_LOOKED_UP = 200
SYMBOLS = r"[#*$%&|<>]"


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def _line_hash(line: Column) -> Column:
    """Lines that differ only in case, digits or spacing hash alike."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", " ")))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""
    def by_sorting(marks: Column) -> Column:
        """Equal windows are neighbours once sorted; keep the places of those with an equal one."""
        def repeats(windows: Column) -> Column:
            last = F.size(windows) - 1
            return F.filter(F.transform(windows, lambda window, i: F.when(
                (F.get(windows, F.greatest(i - 1, F.lit(0)))["mark"] == window["mark"]) & (i > 0)
                | (F.get(windows, F.least(i + 1, last))["mark"] == window["mark"]) & (i < last), window["at"])), lambda at: at.isNotNull())

        return let(F.array_sort(F.transform(marks, lambda mark, i: F.struct(mark.alias("mark"), i.alias("at")))), repeats)

    def repeated_places(marks: Column) -> Column:
        """Where windows start that occur twice or more. A few repeated windows are looked up one by
        one, which is much faster; many would take quadratic time."""
        twice = F.array_distinct(F.filter(neighbours(F.sort_array(marks), 1, lambda a, b: F.when(a == b, a)), lambda mark: mark.isNotNull()))
        return let(twice, lambda known: F.when(F.size(known) == 0, F.array().cast("array<int>")).when(
            F.size(known) > MOST_LOOKED_UP, by_sorting(marks)).otherwise(F.filter(F.transform(marks, lambda mark, i: F.when(F.array_contains(known, mark), i)), lambda at: at.isNotNull())))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    pairs = let(hashes, lambda values: neighbours(values, 1, lambda a, b: F.xxhash64(a, b)))
    triples = let(F.struct(hashes.alias("one"), pairs.alias("two")), lambda both: F.zip_with(
        F.slice(both["two"], F.lit(1), F.greatest(F.size(both["two"]) - 1, F.lit(0))),
        F.slice(both["one"], F.lit(3), F.greatest(F.size(both["one"]) - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
    return covered(F.transform(let(triples, repeated_places), lambda at: F.struct(at.alias("start"), (at + REPEAT_WINDOW).alias("end"))))


def base_statistics(text: Column) -> dict[str, Column]:
    """Counts over one whole text. All are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    counts = let(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    return {
        "_counts": counts,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def boilerplate_lines(documents: DataFrame, host: str = "source", most_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``(doc_id, text_hash, removed, removed_words)``: the boilerplate line hashes of each document
    that has any, without those it is the first to hold, and how many of its words they take.

    Exact copies of a text count as one document. A null host is a host of its own.
    """
    host_key = F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")).alias("host")
    sizes = written(documents.select(host_key, F.xxhash64("text").alias("text_hash")).distinct()
                    .groupBy("host").agg(F.count("*").alias("host_documents")), "host-sizes")
    lines = documents.withColumn("_row", F.monotonically_increasing_id()).select("doc_id", "_row", host_key,
                             F.xxhash64("text").alias("text_hash"), F.explode(F.transform(_lines(F.col("text")), lambda line: F.struct(
                                 _line_hash(line).alias("line"), count_words(line).alias("words")))).alias("at"))
    lines = lines.select("doc_id", "_row", "host", "text_hash", "at.line", "at.words")
    frequent = (lines.groupBy("host", "line", "text_hash").agg(F.min("doc_id").alias("first"), F.max("words").alias("words"))
                .groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first"), F.max("words").alias("words"))
                .where(F.col("documents") > most_documents).join(broadcast_keys(sizes, 256), "host")
                .where((F.col("words") >= LONG_LINE_WORDS) | (100 * F.col("documents") > LINE_PERCENT * F.col("host_documents")))
                .select("host", "line", "first"))
    # Repeated rows lose the same lines each; what one of them loses is what the document loses.
    lost = (lines.join(frequent, ["host", "line"]).where("doc_id <> first").groupBy("doc_id", "text_hash", "_row")
            .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed")))
    return (lost.groupBy("doc_id", "text_hash").agg(F.max(F.struct("removed_words", "removed")).alias("most"))
            .select("doc_id", "text_hash", "most.removed", "most.removed_words"))


def judge_documents(documents: DataFrame, host: str = "source", most_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Add counts and a verdict to every document; all given columns are kept.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``removed`` (hashes of its boilerplate lines), ``removed_words`` and ``kept``.
    They replace given columns of the same name. Null and empty texts have no words and fail the base
    rules. Repeated rows are judged alike and count once towards a line's documents.
    """
    text = F.col("text")
    counted = documents.withColumns(base_statistics(text)).withColumns({"_text_hash": F.xxhash64("text")})
    counted = counted.withColumns({name: F.col("_counts")[name] for name in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")
    marks = boilerplate_lines(documents, host, most_documents).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"), F.col("removed_words").alias("_lost"))
    judged = counted.join(marks, (F.col("_doc") == counted["doc_id"]) & (F.col("_hash") == F.col("_text_hash")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = judged.withColumns({
        "base_failed": failed, "removed": F.coalesce("_removed", F.array().cast("array<bigint>")),
        "removed_words": F.coalesce("_lost", F.lit(0)).cast("long")})
    depleted = 100 * (F.col("n_words") - F.col("removed_words")) < LEAST_LEFT_PERCENT * F.col("n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("_doc", "_hash", "_text_hash", "_removed", "_lost")


def clean_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns given. A column
    ``n_chars`` is brought up to date."""
    judged = judge_documents(documents, host).where("kept")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col("removed"), _line_hash(line))), "\n")
    cleaned = judged.withColumn("text", F.when(F.size("removed") > 0, rest).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(*documents.columns)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its repetition counts and whether the quality rules keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
