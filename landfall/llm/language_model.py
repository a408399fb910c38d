"""Log-probability of texts under a log-bilinear language model.

The model predicts a word from the two before it: their vectors, weighted by place, give a predicted
vector whose product with each word's own vector, plus a bias, is that word's score. The ``OWN_WORDS`` most
common words have vectors of their own. All others are dealt by their hash into ``SHARED`` groups, each of which
has vectors that its words learn together, and a word's probability in its group follows from its count. So no word
is left out, and a worker's memory stays the same however large the corpus and its vocabulary are.

Words and groups form classes, one each for the most common and runs of equally common ones for the rest: a
probability is that of the class times that within the class. Both are normalised exactly over some hundred scores.

Parameters are learned by noise-contrastive estimation: every partition of the corpus goes once
through all its tokens, from the same start, and each word's results are averaged by how often it
occurred. Word counts and training cover the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import shingles
from landfall.llm.language import held_out
from landfall.llm.tables import read_table, written

END = 0
# How many words at most have vectors of their own, how many groups the others share, and how many of the most
# common are a class each.
OWN_WORDS, SHARED = 1 << 16, 1 << 15
COMMON_WORDS = 128
WIDTH = 16
# Noise classes of a step, and noise words of each token within its class.
NOISE, WORD_NOISE = 32, 8
STEP_TOKENS = 4096
RATE = 0.05
# Parameters are one table: a row per word, then one per class, then the weights of the two places.
# Tokens scored together, few enough for their scores to stay in the processor's cache.
_SCORED_ROWS = 256
# Tokens whose predicted vectors are held at once.
_PREDICTED = 1 << 18


def shared_group(word: Column) -> Column:
    """The group of a word without vectors of its own, by its hash."""
    return F.pmod(F.shiftrightunsigned(word, 20), F.lit(SHARED))


class Vocabulary:
    """Numbers and classes of words and groups, and totals over all training tokens.

    Number 0 is the end of a text; words and groups follow in falling order of their counts. A class is a run of numbers,
    so its members are about equally common. ``spread`` is what a word's log10 share of its group is taken from:
    the group's tokens and distinct words, and one for a word never seen. It is 0 for words with own vectors.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, group_tokens: np.ndarray, group_words: np.ndarray, texts: int):
        every = np.concatenate([counts, group_tokens])
        number = np.empty(len(every), dtype=np.int64)
        number[np.lexsort([np.arange(len(every)), -every])] = np.arange(1, len(every) + 1)
        order = np.argsort(words)
        self.words, self.counts, self.numbers = words[order], counts[order], number[: len(words)][order]
        self.groups, self.size = number[len(words) :], len(every) + 1
        self.spread = np.zeros(self.size)
        self.spread[self.groups] = np.log10(group_tokens + group_words + 1)
        common = min(len(every), COMMON_WORDS)
        run = max(1, math.isqrt(len(every) - common))
        self.firsts = np.concatenate([np.arange(common + 1), np.arange(common + 1, self.size, run)])
        self.sizes = np.diff(self.firsts, append=self.size)
        self.class_of = np.repeat(np.arange(len(self.firsts)), self.sizes)
        self.texts, self.tokens = texts, texts + int(every.sum())
        self.distinct = len(words) + int(group_words.sum()) + (texts > 0)
        own = np.zeros(self.size)
        own[0], own[number] = texts, every
        of_class = np.add.reduceat(own, self.firsts)
        self.share = (of_class + 1) / (of_class.sum() + len(of_class))
        self.share_within = (own + 1) / (of_class + self.sizes)[self.class_of]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word or of its group, and the count of words with own vectors, 0 for others."""
        group = self.groups[(hashes.view(np.uint64) >> np.uint64(20)).astype(np.int64) % len(self.groups)]
        if len(self.words) == 0:
            return group, np.zeros(len(hashes), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        return np.where(known, self.numbers[place], group), np.where(known, self.counts[place], 0)


def start_parameters(vocabulary: Vocabulary) -> np.ndarray:
    draw = np.random.Generator(np.random.PCG64(11))
    table = draw.standard_normal((vocabulary.size + len(vocabulary.share) + 1, 2 * WIDTH + 1), dtype=np.float32) * np.float32(0.1)
    table[:-1, -1] = np.log(np.concatenate([vocabulary.share_within, vocabulary.share]))
    table[-1] = np.repeat([1, 0.5, 0], [WIDTH, WIDTH, 1])
    return table


def _contexts(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token of its text and the one before that; ends of texts come first."""
    near, far = np.concatenate([[END], words[:-1]]), np.concatenate([[END, END], words[:-2]])[: len(words)]
    near[begins], far[begins] = END, END
    far[np.minimum(begins + 1, len(words) - 1)] = END
    return near, far


def _with_ends(words: np.ndarray, begins: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end`` behind each text's words; also where each text now begins."""
    return np.insert(words, begins[1:], end), begins[:-1] + np.arange(len(begins) - 1)


def _expected(context: np.ndarray, places: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Predicted vectors."""
    return context.take(near, axis=0) * places[:WIDTH] + context.take(far, axis=0) * places[WIDTH:]


def _split(table: np.ndarray) -> list[np.ndarray]:
    """Context vectors, target vectors, target biases, and the weights of the two places."""
    return [np.ascontiguousarray(part) for part in (table[:-1, :WIDTH], table[:-1, WIDTH:-1], table[:-1, -1], table[-1:, :-1])]


def _true_share(scores: np.ndarray) -> np.ndarray:
    """How likely words of these scores are to be true ones and not noise."""
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, several times faster: each row is copied as one item."""
    if table.ndim > 1:
        item = np.dtype((np.void, table[0].nbytes))
        table, values = table.view(item)[:, 0], values.view(item)[:, 0]
    table[rows] = values


class Trainer:
    """Noise-contrastive estimation with steps that shrink by how much a parameter has moved."""

    def __init__(self, vocabulary: Vocabulary, start: np.ndarray, seed: int):
        self.vocabulary, self.draw = vocabulary, np.random.Generator(np.random.PCG64(seed))
        self.now = _split(start)
        self.moved = [np.full_like(part, 1e-6) for part in self.now]
        self.seen, self.last = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int32)
        self.noise_level = np.log(NOISE * vocabulary.share).astype(np.float32)
        self.noise_level_within = np.log(WORD_NOISE / vocabulary.sizes).astype(np.float32)

    def parameters(self) -> np.ndarray:
        context, target, bias, places = self.now
        return np.concatenate([np.concatenate([context, target, bias[:, None]], axis=1), np.append(places, np.float32(0))[None]])

    def learn(self, word: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Go once through all tokens in random order."""
        order = self.draw.permutation(len(word))
        for first in range(0, len(order), STEP_TOKENS):
            chosen = order[first : first + STEP_TOKENS]
            self.step(word[chosen], near[chosen], far[chosen])
        self.seen += np.bincount(np.concatenate([word, self.vocabulary.size + self.vocabulary.class_of[word]]), minlength=len(self.seen))
        self.seen[-1] += len(word)

    def _move(self, part: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move distinct rows of a part along their slopes."""
        now, moved = self.now[part], self.moved[part]
        far = moved.take(rows, axis=0) + slopes * slopes
        _put(moved, rows, far)
        _put(now, rows, now.take(rows, axis=0) + RATE * slopes / np.sqrt(far))

    def _move_by(self, rows: np.ndarray, slopes: dict[int, np.ndarray]) -> None:
        """Move rows, which may repeat, along the sums of their slopes in each part. Overwrites the slopes."""
        places = np.arange(len(rows))
        self.last[rows] = places
        last = self.last[rows]
        once, again = np.flatnonzero(last == places), np.flatnonzero(last != places)
        again = again[np.argsort(last[again])]
        starts = np.flatnonzero(np.diff(last[again], prepend=-1))
        for part, every in slopes.items():
            if len(again):
                more = every.take(again, axis=0)
                # Vectors are added two numbers at a time.
                more = more.view(np.complex64) if more.ndim > 1 else more
                to = last[again[starts]]
                _put(every, to, every.take(to, axis=0) + np.add.reduceat(more, starts, axis=0).view(np.float32))
            self._move(part, rows[once], every.take(once, axis=0))

    def _learn_words(self, word: np.ndarray, own: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Move words and noise words of their classes; returns the slopes of the predicted vectors."""
        known, target, bias = self.vocabulary, self.now[1], self.now[2]
        noise = (self.draw.random((len(own), WORD_NOISE)) * known.sizes[own, None]).astype(np.int64) + known.firsts[own, None]
        words = np.concatenate([word[:, None], noise], axis=1)
        vectors = target.take(words, axis=0)
        pull = -_true_share(np.einsum("njk,nk->nj", vectors, asked) + bias.take(words) - self.noise_level_within[own, None])
        pull[:, 0] += 1
        self._move_by(words.ravel(), {1: np.einsum("nj,nk->njk", pull, asked).reshape(-1, WIDTH), 2: pull.flatten()})
        return np.einsum("nj,njk->nk", pull, vectors)

    def step(self, word: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        known, (context, target, bias, places) = self.vocabulary, self.now
        places = places[0].copy()
        one, two = context.take(near, axis=0), context.take(far, axis=0)
        expected = one * places[:WIDTH] + two * places[WIDTH:]
        # The class, against noise classes shared by all tokens of the step.
        own, noise = known.class_of[word], self.draw.choice(len(known.share), NOISE, p=known.share)
        rows = known.size + np.concatenate([own, noise])
        level = bias[rows] - self.noise_level[rows - known.size]
        true, false = target.take(rows[: len(own)], axis=0), target.take(rows[len(own) :], axis=0)
        up = 1 - _true_share(np.einsum("nk,nk->n", expected, true) + level[: len(own)])
        down = -_true_share(expected @ false.T + level[len(own) :])
        back = up[:, None] * true + down @ false
        self._move_by(rows, {1: np.concatenate([up[:, None] * expected, down.T @ expected]), 2: np.concatenate([up, down.sum(axis=0)])})
        # The word within its class, against other words of the class.
        inner = np.flatnonzero(known.sizes[own] > 1)
        if len(inner):
            back[inner] += self._learn_words(word[inner], own[inner], expected[inner])
        self._move_by(np.concatenate([near, far]), {0: np.concatenate([back * places[:WIDTH], back * places[WIDTH:]])})
        self._move(3, np.zeros(1, dtype=np.int64), np.concatenate([(back * one).sum(axis=0), (back * two).sum(axis=0)])[None])


class LogBilinearModel:
    """Trained parameters; probabilities over the whole vocabulary add up to 1 in every context."""

    def __init__(self, vocabulary: Vocabulary, parameters: np.ndarray):
        self.vocabulary, self.parameters = vocabulary, _split(parameters)

    def log_probabilities(self, word: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        known, (context, target, bias, places) = self.vocabulary, self.parameters
        expected, own = _expected(context, places[0], near, far), known.class_of[word]
        logs, weights = np.empty(len(word)), np.exp(bias)

        def log_shares(rows: np.ndarray | slice, chosen: np.ndarray, targets: slice) -> np.ndarray:
            scores = expected[rows] @ target[targets].T
            picked = scores[np.arange(len(chosen)), chosen].astype(np.float64) + bias[targets][chosen]
            return picked - np.log(np.exp(scores, out=scores) @ weights[targets])

        for first in range(0, len(word), _SCORED_ROWS):
            rows = slice(first, first + _SCORED_ROWS)
            logs[rows] = log_shares(rows, own[rows], slice(known.size, None))
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(len(known.sizes) + 1))
        for one in np.flatnonzero((known.sizes > 1) & (np.diff(cuts) > 0)):
            begin, end = known.firsts[one], known.firsts[one] + known.sizes[one]
            for first in range(cuts[one], cuts[one + 1], _SCORED_ROWS):
                rows = order[first : min(first + _SCORED_ROWS, cuts[one + 1])]
                logs[rows] += log_shares(rows, word[rows] - begin, slice(begin, end))
        return logs


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, texts in shingles.blocks(batch["text"].tolist()):
            words, counts = np.unique(shingles.word_hashes(texts)[0].view(np.int64), return_counts=True)
            yield pd.DataFrame({"word": words, "n": counts})


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often every word, by its hash, occurs in all of ``texts``."""
    return texts.select("text").mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _merged(rows: np.ndarray, seen: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per parameter row: the average of its values, weighted by how often each was seen."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    total = np.add.reduceat(seen[order], starts)
    sums = np.add.reduceat(values[order] * seen[order, None], starts, axis=0)
    return rows[order][starts], total, (sums / total[:, None]).astype(np.float32)


def _parameter_batch(rows: np.ndarray, seen: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.record_batch({"row": rows, "seen": seen, "values": pa.ListArray.from_arrays(offsets, values.ravel())})


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, seen, values = batch.columns
            yield _parameter_batch(*_merged(row.to_numpy(), seen.to_numpy(), values.flatten().to_numpy().reshape(batch.num_rows, -1)))


def _learn_from(texts: DataFrame, vocabulary: Vocabulary, start: np.ndarray) -> np.ndarray:
    """Parameters after every partition went through its texts from ``start``."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(vocabulary, start, TaskContext.get().partitionId())
        for batch in batches:
            for _, part in shingles.blocks(batch.column("text").to_pylist()):
                hashes, begins = shingles.word_hashes(part)
                word, begins = _with_ends(vocabulary.look_up(hashes.view(np.int64))[0], begins, END)
                trainer.learn(word, *_contexts(word, begins))
        rows, learned = np.flatnonzero(trainer.seen), trainer.parameters()
        for first in range(0, len(rows), STEP_TOKENS):
            some = rows[first : first + STEP_TOKENS]
            yield _parameter_batch(some, trainer.seen[some], learned[some])

    schema = "row long, seen long, values array<float>"
    # Sorted, a row's values from all partitions meet in one batch or a few, which are merged here.
    learned = (texts.select("text").mapInArrow(learn, schema).repartition("row").sortWithinPartitions("row")
               .mapInArrow(_average, schema).toArrow().combine_chunks())
    parameters = start.copy()
    if learned.num_rows:
        values = np.concatenate([chunk.flatten().to_numpy() for chunk in learned["values"].chunks]).reshape(-1, start.shape[1])
        rows, _, values = _merged(learned["row"].to_numpy(), learned["seen"].to_numpy(), values)
        parameters[rows] = values
    return parameters


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of all counted words: as many as fit have their own vectors, equally common ones alike."""
    step = F.floor(8 * F.log2("n"))
    taken, limit = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 512 steps
        taken += row["count"]
        if taken > OWN_WORDS:
            break
        limit = row["step"]
    own = F.lit(False) if limit is None else step >= limit
    known = counts.where(own).toArrow()
    shared = counts.where(~own).groupBy(shared_group(F.col("word")).alias("group")).agg(
        F.sum("n").alias("tokens"), F.count("*").alias("words")).toArrow()
    group_tokens, group_words = np.zeros(SHARED, dtype=np.int64), np.zeros(SHARED, dtype=np.int64)
    group_tokens[shared["group"].to_numpy()], group_words[shared["group"].to_numpy()] = shared["tokens"].to_numpy(), shared["words"].to_numpy()
    return Vocabulary(known["word"].to_numpy(), known["n"].to_numpy(), group_tokens, group_words, texts)


def train(texts: DataFrame, counts: DataFrame) -> tuple[Vocabulary, LogBilinearModel]:
    """Learn from every row of ``texts``, whose word counts are given."""
    vocabulary = build_vocabulary(counts, texts.count())
    return vocabulary, LogBilinearModel(vocabulary, _learn_from(texts, vocabulary, start_parameters(vocabulary)))


def score_texts(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinearModel) -> DataFrame:
    """Score every whole text; one row per row of ``documents``.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and ``score`` (by the
    model). Null and empty texts are an end alone. Repeated rows score alike. Other columns are ignored.
    """
    smoothed = np.log10(vocabulary.tokens + vocabulary.distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, part in shingles.blocks(batch["text"].tolist()):
                hashes, begins = shingles.word_hashes(part)
                hashes = hashes.view(np.int64)
                numbers, seen = vocabulary.look_up(hashes)
                word, starts = _with_ends(numbers, begins, END)
                own, _ = _with_ends(seen, begins, vocabulary.texts)
                logs, contexts = np.log10(own + 1), _contexts(word, starts)
                scores = np.concatenate([
                    model.log_probabilities(word[at : at + _PREDICTED], *[one[at : at + _PREDICTED] for one in contexts])
                    for at in range(0, len(word), _PREDICTED)]) / np.log(10) - vocabulary.spread[word]
                sizes = np.diff(starts, append=len(word))
                sums = [np.add.reduceat(values, starts) for values in ((own > 0).astype(np.int64), logs - smoothed, scores)]
                rows = []
                for doc_id, a, b, size, known, base, score in zip(
                        batch["doc_id"].iloc[first : first + len(part)], begins[:-1], begins[1:], sizes, *sums, strict=True):
                    rows.append((first_row, doc_id, int(size), int(known), float(base), float(score), hashes[a:b][seen[a:b] == 0]))
                    first_row += 1
                yield pd.DataFrame(rows, columns=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = written(documents.select("doc_id", "text").mapInPandas(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "text-scores")
    # Rare words add the same amount to both scores.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra")))
    extra = F.coalesce("extra", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + extra).alias("base_score"), (F.col("score") + extra).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot: its log-probability, learned from the documents not held out."""
    documents = read_table(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 7)
    training = documents.where(~held)
    counts = written(count_words(training), "word-counts")
    scores = score_texts(documents, counts, *train(training, counts))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
