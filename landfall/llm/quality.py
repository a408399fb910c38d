"""Text quality by a sparse ensemble of rules.

Small trees are grown over text statistics; every path from a root is a rule, a conjunction of
comparisons. A logistic model with a lasso penalty weighs the rules and drops most of them. What is left
is compiled into one column expression, so scoring needs no model objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import shingles
from landfall.llm.language import held_out
from landfall.llm.tables import read_table, written

STATISTICS = (
    "log_words", "letter_share", "upper_share", "digit_share", "symbol_share", "mark_share", "word_length",
    "distinct_word_share", "repeated_word_share", "distinct_pair_share", "distinct_line_share", "line_words")
TREES = 24
TREE_DEPTH = 3
LASSO = 0.0005
# Rules and weights are fitted on at most about this many labelled texts.
MOST_LABELS = 40_000
GOOD_SCORE = 0.7

_KINDS = np.zeros((256, 6), dtype=np.int64)
for _code in range(256):
    _char = chr(_code)
    _KINDS[_code] = (
        _char.isascii() and _char.isalpha() or _code >= 0xC0, "A" <= _char <= "Z", _char.isascii() and _char.isdigit(),
        _char in "#*$%&|<>", _char in "!?;:()[]{}/\\=+_~^@", _code == 10)


def _shares(values: np.ndarray, begins: np.ndarray) -> list[float]:
    """Distinct values as a share of all, per run."""
    return [len(np.unique(values[a:b])) / max(b - a, 1) for a, b in zip(begins[:-1], begins[1:], strict=True)]


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text. A text without words has zeros only."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    tallies = np.stack([np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) for text in encoded]) @ _KINDS
    letters, upper, digits, symbols, marks, breaks = tallies.T
    size = np.maximum([len(text) for text in encoded], 1)
    hashes, begins = shingles.word_hashes(texts)
    words = np.diff(begins)
    some = np.maximum(words, 1)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) else np.zeros(1, dtype=np.int64)
    pairs = shingles.mix(hashes * np.uint64(3) + np.roll(hashes, -1)) if len(hashes) else hashes
    lines = [(text or "").split("\n") for text in texts]
    columns = np.column_stack([
        np.log1p(words), letters / size, upper / np.maximum(letters, 1), digits / size, symbols / some, marks / some, size / some,
        _shares(hashes, begins), (same[begins[1:]] - same[begins[:-1]]) / some, _shares(pairs, begins),
        [len(set(own)) / len(own) for own in lines], words / (breaks + 1)])
    return np.where(words[:, None] > 0, columns, 0.0)


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in shingles.blocks(batch["text"].tolist()):
            frame = pd.DataFrame(text_statistics(texts), columns=list(STATISTICS))
            frame.insert(0, "doc_id", batch["doc_id"].iloc[first : first + len(texts)].to_numpy())
            yield frame


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text."""
    return documents.select("doc_id", "text").mapInPandas(_statistics, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


def tree_rules(node, path: tuple = ()) -> set[tuple]:
    """Every path from the root to a node below, as ``(statistic, above?, threshold)`` conditions."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), (*path, (name, False, threshold)))
        found |= tree_rules(node.rightChild(), (*path, (name, True, threshold)))
    return found


def rule_column(rule: tuple) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    holds = F.lit(True)
    for name, above, threshold in rule:
        holds = holds & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
    return F.when(holds, F.lit(1.0)).otherwise(F.lit(0.0))


def fit_rules(labelled: DataFrame) -> tuple[float, dict[tuple, float]]:
    """Intercept and weighted rules, learned from the statistics and a 0/1 ``label``.

    With labels of one kind only, or none, there are no rules and the intercept says how common
    label 1 is.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return float(np.log((good + 1) / (bad + 1))), {}
    every = max(1, -(-(good + bad) // MOST_LABELS))
    sample = written(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).orderBy("doc_id").coalesce(4), "labelled-statistics")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=7, featureSubsetStrategy="onethird", minInstancesPerNode=5)
    grown = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample))
    rules = sorted(set().union(*[tree_rules(tree._java_obj.rootNode()) for tree in grown.trees]))
    if not rules:
        return float(np.log(good / bad)), {}
    held = sample.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(held)
    return float(model.intercept), {rule: float(weight) for rule, weight in zip(rules, model.coefficients, strict=True) if weight}


def score_column(intercept: float, rules: dict[tuple, float]) -> Column:
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total = total + rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and the statistics, for every row of ``documents``.

    ``labels(doc_id, quality)`` are the examples; rows with a null label are ignored, and other columns
    of either table too. Null, empty and blank texts have statistics of 0 and are scored like any
    other. Repeated rows score alike. Without labels every score is 0.5.
    """
    statistics = written(measure(documents), "text-statistics")
    examples = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    intercept, rules = fit_rules(statistics.join(examples, "doc_id"))
    return statistics.withColumn("score", score_column(intercept, rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its quality score, learned from the labels not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
