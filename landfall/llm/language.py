"""Language of a text by the nearest centroid of character n-grams.

Texts become vectors of hashed three-character grams, weighted by how rare a gram is over all training
texts and scaled to length 1. Each language is described by a few centroids, found by clustering a
sample of its texts. A text gets the language of the centroid with the largest cosine; texts far
from all centroids are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm import shingles
from landfall.llm.tables import broadcast_measured, read_table, written

DIMENSIONS = 4096
CENTROIDS = 4
CLUSTER_ROUNDS = 12
# Centroids are fitted on at most this many texts per language; gram statistics use all texts.
SAMPLE_PER_LANGUAGE = 1000
# Texts that are turned into vectors together; a vector takes a few dozen kilobytes.
BLOCK_TEXTS = 256
# Texts with a smaller cosine to every centroid are rejected.
LEAST_SCORE = 0.1
UNDETERMINED = "und"
_GRAM = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
_LETTERS = np.array([chr(code).isalpha() for code in range(0xD800)])


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """One row per text: how often each hashed gram occurs. Everything but letters counts as a space."""
    parts = [(text or "").lower().encode("utf-32-le", "surrogatepass") for text in texts]
    codes = np.frombuffer(b"\0\0\0\0".join([b"", *parts, b""]), dtype=np.uint32)
    letters = np.where(codes < len(_LETTERS), _LETTERS[np.minimum(codes, len(_LETTERS) - 1)], True)
    codes = np.where(letters, codes, np.uint32(0))
    hashed = (codes[:-2] * _GRAM[0] + codes[1:-1] * _GRAM[1] + codes[2:] * _GRAM[2]) >> np.uint32(32 - 12)
    owner = np.repeat(np.arange(len(texts)), [len(part) // 4 + 1 for part in parts])[: len(codes) - 2]
    # A gram belongs to the text of its middle character, which has to be a letter.
    kept = letters[1:-1] & (codes[1:-1] != 0)
    return np.bincount(owner[kept] * DIMENSIONS + hashed[kept], minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each gram, summed over a partition."""
    texts, holders = 0, np.zeros(DIMENSIONS, dtype=np.int64)
    for batch in batches:
        for _, part in shingles.blocks(batch["text"].tolist(), BLOCK_TEXTS):
            holders += (gram_counts(part) > 0).sum(axis=0)
            texts += len(part)
    yield pd.DataFrame({"gram": np.arange(-1, DIMENSIONS), "texts": [texts, *holders]})


def _cluster(points: np.ndarray) -> np.ndarray:
    """Spherical k-means. Starts from spread-out points, so equal input gives equal centroids."""
    centres = [points.mean(axis=0)]
    for _ in range(min(CENTROIDS, len(points)) - 1):
        centres.append(points[np.argmin((points @ np.stack(centres).T).max(axis=1))])
    centres = np.stack(centres)
    for _ in range(CLUSTER_ROUNDS):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


class LanguageModel:
    """Centroids with their languages, and the weight of each gram."""

    def __init__(self, languages: list[str], centroids: np.ndarray, rarity: np.ndarray):
        self.languages, self.centroids, self.rarity = languages, centroids, rarity

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Nearest language of each text and the cosine to its centroid."""
        closeness = vectors(gram_counts(texts), self.rarity) @ self.centroids.T
        best = closeness.argmax(axis=1)
        return [self.languages[k] for k in best], np.clip(closeness[np.arange(len(texts)), best], 0.0, 1.0)


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model to ``labelled(doc_id, text, lang)``; None if no row has both a text and a language."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row["gram"]: row["texts"] for row in labelled.select("text").mapInPandas(_holders, "gram long, texts long")
              .groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}  # DIMENSIONS + 1 rows
    if not counts.get(-1):
        return None
    rarity = np.log((1 + counts[-1]) / (1 + np.array([counts[k] for k in range(DIMENSIONS)]))).astype(np.float32) + 0.1
    # Thin each language to about twice its sample before ranking, so that no task sorts a whole language.
    sizes = written(labelled.groupBy("lang").count(), "language-sizes")
    mark = F.xxhash64("doc_id", F.lit("sample"))
    thinned = labelled.join(broadcast_measured(sizes), "lang").where(F.pmod(mark, F.col("count")) < 2 * SAMPLE_PER_LANGUAGE)
    ranked = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(mark, "doc_id", "text")))
    sample = ranked.where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("lang", "text")

    def cluster(points: pd.DataFrame) -> pd.DataFrame:
        """The centroids of one language, from its sample."""
        own = np.stack([np.frombuffer(counts, dtype=np.float16) for counts in sorted(points["counts"])]).astype(np.float32)
        found = _cluster(vectors(np.expm1(own), rarity)).astype(np.float32)
        return pd.DataFrame({"lang": points["lang"].iloc[0], "place": range(len(found)), "centroid": [row.tobytes() for row in found]})

    points = sample.mapInPandas(_sample_vectors, "lang string, counts binary")
    found = points.groupBy("lang").applyInPandas(cluster, "lang string, place int, centroid binary").collect()  # CENTROIDS per language
    found = sorted(found, key=lambda row: (row["lang"], row["place"]))
    return LanguageModel([row["lang"] for row in found], np.stack([np.frombuffer(row["centroid"], dtype=np.float32) for row in found]), rarity)


def _sample_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in shingles.blocks(batch["text"].tolist(), BLOCK_TEXTS):
            logs = np.log1p(gram_counts(texts)).astype(np.float16)
            yield pd.DataFrame({"lang": batch["lang"].iloc[first : first + len(texts)].to_numpy(), "counts": [row.tobytes() for row in logs]})


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``documents``.

    Null texts and texts without a letter are ``und`` with score 0, and rejected; so is everything if
    there is no model. Empty tables give an empty result; repeated rows are predicted alike. Only
    the text is looked at.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in shingles.blocks(batch["text"].tolist(), BLOCK_TEXTS):
                part = batch.iloc[first : first + len(texts)]
                names, scores = model.predict(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
                known = part["lettered"].to_numpy()
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "lang_pred": np.where(known, names, UNDETERMINED),
                    "score": np.where(known, scores, 0.0), "rejected": ~known | (scores < LEAST_SCORE)})

    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column, folds: int = 4) -> Column:
    """A fixed part of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string")) % folds == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its predicted language, learned from the documents not held out."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return predict_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
