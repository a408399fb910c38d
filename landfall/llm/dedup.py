"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles. Two collections of ``GROUPS`` groups of
``GROUP_ROWS`` minimum hashes are computed per document; every pair of a group from the first and
one from the second collection forms a table key, so 2 * 10 groups give 100 keys. Two documents of
similarity s share a key with probability (1 - (1 - s^2)^10)^2: 0.9995 at s = 0.75, more above.

Documents that share a key are compared on their full shingle sets. Within a key the comparisons
go out from a few members, and members that are already known to belong together are not compared
again; the rounds go on until every key's members are one component or were all compared.

A passage that many documents quote gives them common keys although they are not similar. Documents of
such crowded keys are therefore dealt anew by their rarest shingles: of n shingles, two similar documents
cannot differ in all of the first n - 0.75 n + 1, whatever order both are sorted in. The first one they
share also leaves room for all they must have in common, which rules out most pairs unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm import shingles
from landfall.llm.tables import broadcast_keys, read_table, written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
GROUPS = 10
GROUP_ROWS = 2
# A table key or shingle with more documents than this is crowded.
CROWD = 50
# Members of a key that the others are compared with, in the first round and from round to round.
FIRST_PIVOTS = 2
PIVOT_GROWTH = 4

_SIGNATURE = "doc_id long, n_shingles long, set_hi long, set_lo long, first array<long>, second array<long>"
_FACTORS = np.random.Generator(np.random.PCG64(75)).integers(1, 2**62, 2 * GROUPS * GROUP_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(1, 2 * GROUPS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 14


def _group_hashes(values: np.ndarray) -> np.ndarray:
    """The minimum hashes of one set, folded into one value per group."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), _PIECE):
        piece = values[None, start : start + _PIECE] * _FACTORS[:, None]
        lowest = np.minimum(lowest, (piece ^ (piece >> np.uint64(32))).min(axis=1))
    folded = _PLACES.copy()
    for row in range(GROUP_ROWS):
        folded = shingles.mix(folded + lowest[row::GROUP_ROWS])
    return folded.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, values in zip(batch["doc_id"], shingles.shingle_sets(batch["text"].tolist(), SHINGLE_WORDS), strict=True):
            if len(values) == 0:
                rows.append((doc_id, 0, 0, 0, [], []))
                continue
            groups = _group_hashes(values)
            hi, lo = values.sum(dtype=np.uint64), shingles.mix(values).sum(dtype=np.uint64)
            rows.append((doc_id, len(values), int(hi.view(np.int64)), int(lo.view(np.int64)), groups[:GROUPS], groups[GROUPS:]))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hi", "set_lo", "first", "second"])


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in shingles.blocks(batch["text"].tolist()):
            sets = [values.view(np.int64) for values in shingles.shingle_sets(texts, SHINGLE_WORDS)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(), "shingles": sets})


def _table_keys(sets: DataFrame) -> DataFrame:
    """``(key, doc_id, n_shingles)`` for every table key that at least two documents share.

    A key can only be shared where both of its groups are, so groups that a single document holds
    are dropped before pairs are formed.
    """
    halves = sets.select("doc_id", "n_shingles", F.posexplode(F.concat("first", "second")).alias("place", "value"))
    shared = halves.groupBy("place", "value").count().where("count > 1").drop("count")
    kept = halves.join(shared, ["place", "value"]).groupBy("doc_id", "n_shingles").agg(
        F.collect_list(F.when(F.col("place") < GROUPS, F.col("value"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= GROUPS, F.col("value"))).alias("second"))
    pairs = F.flatten(F.transform("first", lambda one: F.transform("second", lambda two: F.xxhash64(one, two))))
    keys = written(kept.select("doc_id", "n_shingles", F.explode(pairs).alias("key")), "table-keys")
    return keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key")


def _spread_crowds(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Replace crowded keys by the rarest shingles of their documents; no similar pair is parted."""
    crowds = written(members.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded-keys")
    crowded = written(members.join(broadcast_keys(crowds), "key", "left_semi").select("doc_id").distinct(), "crowded-documents")
    texts = sets.join(broadcast_keys(crowded), "doc_id", "left_semi")
    each = texts.select("doc_id", F.explode("shingles").alias("key"))
    common = written(each.groupBy("key").count().where(F.col("count") > CROWD), "common-shingles")
    held = each.join(broadcast_keys(common), "key").groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("count", "key"))), lambda at: at["key"]).alias("held"))
    held = texts.join(held, "doc_id", "left").withColumn("held", F.coalesce("held", F.array().cast("array<bigint>")))
    rarest = F.slice(F.concat(F.array_except("shingles", "held"), "held"), F.lit(1), F.expr(f"size(shingles) * {100 - SIMILAR_PERCENT} div 100 + 1").cast("int"))
    dealt = held.select(F.posexplode(rarest).alias("place", "key"), "doc_id", F.size("shingles").cast("long").alias("n_shingles"))
    dealt = written(dealt.select("key", "doc_id", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("room")), "rarest-shingles")
    # Whoever has too little room even for the smallest document of the key is similar to none of them.
    fitting = dealt.join(dealt.groupBy("key").agg(F.min("n_shingles").alias("least"), F.count("*").alias("held")).where("held > 1"), "key").where(
        (100 + SIMILAR_PERCENT) * F.col("room") >= SIMILAR_PERCENT * (F.col("n_shingles") + F.col("least")))
    dealt = written(fitting.select(*dealt.columns), "fitting-shingles")
    dealt = dealt.join(dealt.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")
    others = members.join(broadcast_keys(crowds), "key", "left_anti").withColumn("room", F.col("n_shingles"))
    return written(others.select(*dealt.columns).unionByName(dealt), "spread-members")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it can reach.

    Each pass ties all neighbours of a node to its smallest neighbour, first the larger and then
    the smaller ones, until nothing changes; the number of passes grows with the logarithm of the
    longest path. Every pass is an aggregation and a join, so a node with very many links is
    pre-aggregated and its rows can be split.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(large.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = written(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if after.agg(*digest).first() == edges.agg(*digest).first():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = after


def _similar(one: Column, other: Column) -> Column:
    common = F.size(F.array_intersect(one, other))
    return 100 * common >= SIMILAR_PERCENT * (F.size(one) + F.size(other) - common)


def _link_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of all documents in ``members``, linked where their sets are similar.

    ``room`` in ``members`` is the most that a document can share with others of a key.
    """
    labels = members.select("doc_id").distinct().withColumn("component", F.col("doc_id"))
    compared, pivots = None, FIRST_PIVOTS
    while True:
        # Documents of small components come first: they still have to be compared with the rest.
        weight = labels.groupBy("component").agg(F.count("*").alias("weight"))
        placed = members.join(labels.join(weight, "component"), "doc_id")
        open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = written(placed.join(open_keys.select("key"), "key"), "open-keys")
        order = Window.partitionBy("key").orderBy("weight", "doc_id")
        chosen = placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= pivots)
        one, other = chosen.alias("one"), placed.alias("other")
        pairs = one.join(other, F.col("one.key") == F.col("other.key")).where(
            (F.col("one.component") != F.col("other.component"))
            & ((100 + SIMILAR_PERCENT) * F.least("one.room", "other.room") >= SIMILAR_PERCENT * (F.col("one.n_shingles") + F.col("other.n_shingles"))))
        pairs = pairs.select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = written(pairs, "pairs")
        if pairs.isEmpty():
            # The pivots may only have met documents of other sizes; those behind them still count.
            if placed.groupBy("key").count().where(F.col("count") > pivots).isEmpty():
                return labels
            pivots *= PIVOT_GROWTH
            continue
        compared = pairs if compared is None else compared.unionByName(pairs)
        first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
        second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
        links = pairs.join(first, "a").join(second, "b").where(_similar(F.col("one"), F.col("other"))).select("a", "b")
        # Link whole components: the graph shrinks from round to round.
        tied = links.join(labels.withColumnsRenamed({"doc_id": "a", "component": "ca"}), "a").join(
            labels.withColumnsRenamed({"doc_id": "b", "component": "cb"}), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
        merged = connected_components(tied).select(F.col("component").alias("merged"), F.col("node").alias("component"))
        labels = written(labels.join(merged, "component", "left").select(
            "doc_id", F.coalesce("merged", "component").alias("component")), "components")
        pivots *= PIVOT_GROWTH


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets are similar by 75 % or more.

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that can
    be reached over links. A text of fewer than five words has one shingle, its whole word sequence. Null,
    empty and blank texts have none and are linked with nothing. Equal sets are grouped before any
    comparison, however many there are. Repeated rows stay repeated and count as one document.
    Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    signatures = written(texts.mapInPandas(_signatures, _SIGNATURE), "signatures")
    same_set = signatures.where("n_shingles > 0").groupBy("n_shingles", "set_hi", "set_lo").agg(F.min("doc_id").alias("leader"))
    classed = written(signatures.select("doc_id", "n_shingles", "set_hi", "set_lo")
                      .join(same_set, ["n_shingles", "set_hi", "set_lo"], "left")
                      .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")), "equal-sets")
    leaders = classed.where("doc_id = leader and n_shingles > 0").select("doc_id").distinct()
    members = written(_table_keys(signatures.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "table-members")
    needed = written(members.select("doc_id").distinct(), "compared-documents")
    sets = written(texts.join(broadcast_keys(needed), "doc_id", "left_semi").mapInPandas(
        _shingle_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "shingle-sets")
    components = _link_sets(_spread_crowds(members, sets), sets).withColumnsRenamed({"doc_id": "leader", "component": "component_id"})
    return classed.join(components, "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "leader").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``, with all
    its columns. A document that is given several times stays once. Documents without words are no
    duplicates of one another and stay."""
    groups = near_duplicates(documents)
    copies = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = documents.join(broadcast_keys(copies), "doc_id", "left_anti")
    repeated = written(groups.where("n_shingles > 0 and doc_id = component_id").groupBy("doc_id").count()
                       .where("count > 1").select("doc_id"), "repeated-documents")
    if not repeated.isEmpty():
        again = broadcast_keys(repeated)
        once = kept.join(again, "doc_id", "left_semi").withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"])
        kept = kept.join(again, "doc_id", "left_anti").unionByName(once.drop("_text_hash"))
    return kept.select(*documents.columns)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its shingles, its group of near-duplicates, and whether it is
    the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
