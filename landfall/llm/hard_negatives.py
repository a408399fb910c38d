"""Hard negatives for training embeddings, by exact search in a tree of hyperplanes.

An anchor's positives are its best-scoring rows of the same label. A hard negative of a positive is a
row of another label that scores high, but clearly below the positive (nearer ones are often unmarked
positives). The score of two rows is the inner product of their vectors in fixed-point numbers, so ties
and limits are exact.

The tree splits rows by the nearest of several split points. Each split point keeps, for every subtree
beside it, the range of its angles to the rows there. A search for scores in a window is a search for
angles in an annulus around the anchor: a subtree is left out when no row in its ranges can lie there.
The tree's shape comes from a bounded sample; its ranges cover all rows. Leaves are scored in full, in
blocks of rows against blocks of anchors, so results are exact and no task holds a whole leaf, however many
equal vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.tables import written

SCALE = 256  # steps of a fixed-point component
FAN, LEVELS = 8, 3  # split points of a node, nodes above a leaf
SAMPLE_ROWS = 4096  # rows that shape the tree and give searches their first limits
LEAF_ROWS = 4096  # nodes with more rows than this are split
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4096  # what one group of the search scores
_SLACK = 1e-6  # rounding of angles
_CHUNK = 128  # anchors scored at once


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Stored vectors as rows of a matrix; shorter ones end in zeros."""
    data = b"".join([vector.ljust(8 * width, b"\0") for vector in vectors])
    return np.frombuffer(data, dtype="<f8").reshape(len(vectors), width)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _angles(directions: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ points.T, -1, 1))


@dataclass
class Node:
    """Split points with the subtrees of the rows nearest to each; a subtree is a node or a leaf's number."""

    points: np.ndarray
    subtrees: list[Node | int] = field(default_factory=list)
    near: np.ndarray | None = None  # angles between a subtree's rows (first axis) and a split point
    far: np.ndarray | None = None
    short: np.ndarray | None = None  # lengths of a subtree's rows
    long: np.ndarray | None = None


class Tree:
    """The split points over all rows, and a sample of the rows with labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rows: int):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.width, self.leaves = vectors.shape[1], 0
        directions, _ = _directions(self.vectors)
        self.root = self._grow(directions, rows / max(1, len(ids)), 0)

    def _grow(self, directions: np.ndarray, weight: float, level: int) -> Node | int:
        points = self._spread(directions) if level < LEVELS and len(directions) * weight > LEAF_ROWS else ()
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        nearest = _angles(directions, points).argmin(axis=1)
        return Node(points, [self._grow(directions[nearest == place], weight, level + 1) for place in range(len(points))])

    @staticmethod
    def _spread(directions: np.ndarray) -> np.ndarray:
        """Split points far from one another; fewer where the rows have fewer directions."""
        chosen, away = [0], _angles(directions, directions[:1])[:, 0]
        while len(chosen) < FAN and away.max() > 1e-3:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _angles(directions, directions[chosen[-1:]])[:, 0])
        return directions[chosen]

    def place(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's leaf, and its angles to the split points passed on the way."""
        leaf = np.zeros(len(directions), dtype=np.int32)
        passed = np.zeros((len(directions), LEVELS * FAN))
        ahead = [(self.root, np.arange(len(directions)), 0)]
        while ahead:
            node, rows, level = ahead.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            angles = _angles(directions[rows], node.points)
            passed[rows, level * FAN : level * FAN + len(node.points)] = angles
            nearest = angles.argmin(axis=1)
            ahead += [(subtree, rows[nearest == place], level + 1) for place, subtree in enumerate(node.subtrees)]
        return leaf, passed

    def measure(self, leaves: dict[int, Row], node: Node | int | None = None, level: int = 0) -> tuple:
        """Set every split point's ranges from those of the leaves below."""
        node = self.root if node is None else node
        if isinstance(node, int):
            if node not in leaves:
                return np.full(LEVELS * FAN, np.inf), np.full(LEVELS * FAN, -np.inf), np.inf, 0.0
            return np.array(leaves[node]["near"]), np.array(leaves[node]["far"]), leaves[node]["short"], leaves[node]["long"]
        near, far, short, long = map(np.array, zip(*[self.measure(leaves, one, level + 1) for one in node.subtrees], strict=True))
        here = slice(level * FAN, level * FAN + len(node.points))
        node.near, node.far, node.short, node.long = near[:, here], far[:, here], short, long
        return near.min(axis=0), far.max(axis=0), short.min(), long.max()

    def reach(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that may hold rows scoring from ``low`` to ``high`` with a vector, and for which vectors."""
        directions, norms = _directions(vectors)
        ahead = [(self.root, np.flatnonzero(low <= high))]
        while ahead:
            node, rows = ahead.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            angles = _angles(directions[rows], node.points)[:, None, :]
            closest = np.maximum(node.near - angles, angles - node.far).max(axis=2)
            widest = np.minimum(angles + node.far, 2 * math.pi - angles - node.near).min(axis=2)
            floor, ceiling, norm = low[rows, None], high[rows, None], norms[rows, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                top = ceiling / (norm * np.where(ceiling >= 0, node.short, node.long))
                bottom = floor / (norm * np.where(floor >= 0, node.long, node.short))
            zero = (norm == 0) | (node.short == 0)  # a vector of zeros has no direction
            inner = np.where(zero, 0, np.arccos(np.clip(top, -1, 1))) - _SLACK
            outer = np.where(zero, math.pi, np.arccos(np.clip(bottom, -1, 1))) + _SLACK
            may = (node.long >= node.short) & (zero | ((closest <= outer) & (widest >= inner)))
            ahead += [(subtree, rows[may[:, place]]) for place, subtree in enumerate(node.subtrees)]


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's best, second best, ... allowed score; of equal ones the first column."""
    left, rows = np.where(allowed, scores, -np.inf), np.arange(len(scores))
    for _ in range(count if scores.shape[1] else 0):
        places = left.argmax(axis=1)
        found = left[rows, places] > -np.inf
        yield rows[found], places[found]
        left[rows, places] = -np.inf


def _limit(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Each row's allowed score of rank ``count``; minus infinity where there are fewer."""
    limit = np.full(len(scores), -np.inf)
    for rank, (rows, places) in enumerate(_best(scores, allowed, count), 1):
        if rank == count:
            limit[rows] = scores[rows, places]
    return limit


def _whole(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


class _Positives:
    """Best rows of the anchor's own label."""

    columns, schema = [], "anchor_id long, positive_id long, positive_score long"

    def __init__(self, count: int):
        self.count = count

    def windows(self, anchors: pd.DataFrame, tree: Tree, scores: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        low = _limit(scores, self._allowed(anchors, tree.ids, tree.labels), self.count)
        yield low, np.full(len(anchors), np.inf)

    def _allowed(self, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (anchors["label"].to_numpy()[:, None] == labels) & (anchors["anchor_id"].to_numpy()[:, None] != ids)

    def found(self, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        for rows, places in _best(scores, self._allowed(anchors, ids, labels), self.count):
            yield pd.DataFrame({"anchor_id": anchors["anchor_id"].to_numpy()[rows], "positive_id": ids[places],
                                "positive_score": _whole(scores[rows, places])})


class _Negatives:
    """Best rows of other labels whose score is a given part of a positive's."""

    columns = ["positive_ids", "positive_scores"]
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"

    def __init__(self, count: int, least: int, most: int):
        self.count, self.least, self.most = count, least, most

    def _each(self, anchors: pd.DataFrame, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        other = anchors["label"].to_numpy()[:, None] != labels
        known = anchors["positive_scores"].map(len).to_numpy()
        for place in range(known.max(initial=0)):
            rows = np.flatnonzero(known > place)
            positive = np.array([anchors["positive_scores"].iloc[row][place] for row in rows], dtype=np.float64)
            share = 100 * scores[rows]
            yield place, rows, positive, other[rows] & (share >= self.least * positive[:, None]) & (share <= self.most * positive[:, None])

    def windows(self, anchors: pd.DataFrame, tree: Tree, scores: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, rows, positive, allowed in self._each(anchors, tree.labels, scores):
            low, high = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
            low[rows] = np.maximum(_limit(scores[rows], allowed, self.count), self.least * positive / 100)
            high[rows] = self.most * positive / 100
            yield low, high

    def found(self, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        for place, rows, positive, allowed in self._each(anchors, labels, scores):
            positive_ids = np.array([anchors["positive_ids"].iloc[row][place] for row in rows], dtype=np.int64)
            for some, places in _best(scores[rows], allowed, self.count):
                yield pd.DataFrame({
                    "anchor_id": anchors["anchor_id"].to_numpy()[rows[some]], "positive_id": positive_ids[some],
                    "positive_score": _whole(positive[some]), "negative_id": ids[places],
                    "negative_score": _whole(scores[rows[some], places])})


def fixed_point(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """One row per ``vec_id`` that takes part: ``vec_id``, ``label``, ``anchor`` and the vector as bytes."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    once = whole.groupBy(F.col("vec_id").cast("long"), is_anchor.alias("anchor")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["vector"] = [np.floor(SCALE * np.asarray(values, dtype=np.float64)).astype("<f8").tobytes()
                               for values in frame.pop("embedding")]
            yield frame

    return once.select("vec_id", F.coalesce("anchor", F.lit(False)).alias("anchor"), "row.*").mapInPandas(
        encode, "vec_id long, anchor boolean, label long, vector binary")


def _index(rows: DataFrame) -> tuple[DataFrame, Tree, dict[int, Row]]:
    """Place all rows in a tree: the rows with their ``leaf``, the tree, and each leaf's ranges."""
    count, size = rows.agg(F.count("*"), F.max(F.length("vector"))).first()
    part = min(1.0, SAMPLE_ROWS / max(1, count))
    drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(part * (1 << 30))
    sample = rows.where(drawn).select("vec_id", "label", "vector").toPandas()
    width = max(1, (size or 0) // 8)
    tree = Tree(sample["vec_id"].to_numpy(np.int64), sample["label"].to_numpy(np.int64), _matrix(sample["vector"], width), count)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            directions, norms = _directions(_matrix(frame["vector"], width))
            leaf, passed = tree.place(directions)
            yield frame.assign(leaf=leaf, norm=norms, passed=list(passed))

    placed = written(rows.mapInPandas(place, "vec_id long, anchor boolean, label long, vector binary, leaf int, norm double, passed array<double>"), "vector-leaves")
    ranges = placed.groupBy("leaf").agg(
        F.count("*").alias("rows"), F.min("norm").alias("short"), F.max("norm").alias("long"),
        *[merge(F.get("passed", F.lit(place))).alias(f"{name}{place}")
          for name, merge in (("near", F.min), ("far", F.max)) for place in range(LEVELS * FAN)])
    ranges = ranges.select("leaf", "rows", "short", "long", *[
        F.array(*[f"{name}{place}" for place in range(LEVELS * FAN)]).alias(name) for name in ("near", "far")])
    leaves = {row["leaf"]: row for row in ranges.collect()}  # at most FAN ** LEVELS
    tree.measure(leaves)
    return placed, tree, leaves


def _search(anchors: DataFrame, placed: DataFrame, tree: Tree, leaves: dict[int, Row], wanted: _Positives | _Negatives) -> DataFrame:
    """Candidates of all anchors: the best of every block of rows that the tree doesn't rule out."""
    parts = [-(-leaves[leaf]["rows"] // BLOCK_ROWS) if leaf in leaves else 1 for leaf in range(tree.leaves)]
    packs = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for first in range(0, len(whole), _CHUNK):
                frame = whole.iloc[first : first + _CHUNK]
                vectors = _matrix(frame["vector"], tree.width)
                visits: dict[int, list[np.ndarray]] = {}
                for low, high in wanted.windows(frame, tree, vectors @ tree.vectors.T):
                    for leaf, rows in tree.reach(vectors, low, high):
                        visits.setdefault(leaf, []).append(rows)
                for leaf, rows in visits.items():
                    chosen = frame.iloc[np.unique(np.concatenate(rows))]
                    for part in range(parts[leaf]):
                        yield chosen.assign(leaf=leaf, part=part)

    def score(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], tree.width)
        found = [pd.DataFrame(columns=[name.split()[0] for name in wanted.schema.split(", ")])]
        for first in range(0, len(anchors) if len(rows) else 0, _CHUNK):
            chunk = anchors.iloc[first : first + _CHUNK]
            found += wanted.found(chunk, ids, labels, _matrix(chunk["vector"], tree.width) @ vectors.T)
        return pd.concat(found[1:] or found)

    block = ["leaf", "part", "pack"]
    asked = anchors.select("anchor_id", "label", "vector", *wanted.columns)
    visits = asked.mapInPandas(visit, ", ".join([f"{name} {kind}" for name, kind in asked.dtypes] + ["leaf int, part int"]))
    visits = visits.withColumn("pack", F.pmod(F.xxhash64("anchor_id"), F.lit(packs)).cast("int"))
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(parts), F.col("leaf"))).cast("int")
    rows = placed.select("vec_id", "label", "vector", "leaf", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"))
    return visits.groupBy(*block).cogroup(rows.groupBy(*block)).applyInPandas(score, wanted.schema)


def _first(candidates: DataFrame, group: list[str], score: str, other: str, count: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
         most_percent: int = 95) -> DataFrame:
    """Hard negatives of all rows of ``vectors(vec_id, label, embedding)`` for which ``is_anchor`` holds.

    For each anchor and each of its first ``positives`` rows of the same label, the first ``negatives`` rows of
    other labels that score from ``least_percent`` to ``most_percent`` of the positive's score:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    Higher scores come first, equal ones by ``vec_id``. Fewer where there are fewer.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. A ``vec_id`` given
    several times counts once, with its least label and vector. Shorter vectors end in zeros. An
    empty table gives no rows. Other columns are ignored. Scores are exact up to 2**53.
    """
    rows = written(fixed_point(vectors, is_anchor), "fixed-point-vectors")
    placed, tree, leaves = _index(rows)
    anchors = placed.where("anchor").withColumnRenamed("vec_id", "anchor_id")
    near = _first(_search(anchors, placed, tree, leaves, _Positives(positives)), ["anchor_id"], "positive_score", "positive_id", positives)
    known = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    known = written(known.select("anchor_id", F.col("found.positive_id").alias("positive_ids"),
                                 F.col("found.positive_score").alias("positive_scores")), "positives")
    wanted = _Negatives(negatives, least_percent, most_percent)
    hard = _search(anchors.join(known, "anchor_id"), placed, tree, leaves, wanted)
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
