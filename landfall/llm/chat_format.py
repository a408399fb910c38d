"""Chats as token sequences in which conversations that begin alike share their first turns.

A turn is written ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. In roles and texts every
``<|`` becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so no text can pass for a mark; reading undoes it.

Conversations are sorted by their turns, which lines them up as the branches of a prefix tree in depth-first
order. A turn that a conversation shares with the one before it is not written again. Each written turn is a
node with the position its first token has in its conversations, and the intervals of the tree's tokens that
its own may attend to besides one another: those of the turns before it. A tree takes no more conversations once
it holds ``max_tokens`` tokens, so trees fit a training sequence and a very common first turn makes no giant one.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.shingles import blocks
from landfall.llm.tables import written
from landfall.llm.token_files import TOKENIZER_FILE, encoder

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
MAX_TOKENS = 16_384
SORTED_TURNS = 32  # turns that line conversations up; neighbours share any further ones too
NODES = ("tree long, node int, depth int, conv_id long, start long, position long, ids array<int>, text_start int, "
         "text_end int, loss boolean, sees array<struct<start: long, end: long>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


class _Turn(NamedTuple):
    """A turn on the path from the root to the turn last written."""

    content: str
    node: int
    length: int  # tokens of the conversation up to its end
    sees: list[tuple[int, int]]  # the tree's tokens that the next turn may attend to


class _Forest:
    """Writes conversations, given turn by turn in sorted order, as nodes of trees."""

    def __init__(self, first_tree: int, max_tokens: int):
        self.tree, self.max_tokens, self.conv_id = first_tree, max_tokens, None
        self.path: list[_Turn] = []
        self.nodes = self.tokens = self.place = 0
        self.shared = True

    def end(self) -> Iterator[tuple]:
        """A row without tokens that says at which node the conversation ends."""
        if self.conv_id is not None:
            yield (self.tree, self.path[self.place - 1].node, self.place, self.conv_id, *[None] * 7)

    def turn(self, conv_id: int, content: str, ids: tuple, loss: bool) -> Iterator[tuple]:
        if conv_id != self.conv_id:
            yield from self.end()
            self.conv_id, self.place, self.shared = conv_id, 0, True
            if self.tokens >= self.max_tokens:
                self.tree, self.path, self.nodes, self.tokens = self.tree + 1, [], 0, 0
        self.shared = self.shared and self.place < len(self.path) and self.path[self.place].content == content
        if not self.shared:
            del self.path[self.place :]
            before = self.path[-1] if self.path else _Turn("", -1, 0, [])
            head, text, tail = ids
            every, start = [*head, *text, *tail], self.tokens
            yield (self.tree, self.nodes, self.place + 1, None, start, before.length, every, len(head), len(head) + len(text), loss,
                   before.sees)
            sees = [*before.sees]
            if sees and sees[-1][1] == start:  # the turn follows the one before it directly
                start = sees.pop()[0]
            self.tokens += len(every)
            self.path.append(_Turn(content, self.nodes, before.length + len(every), [*sees, (start, self.tokens)]))
            self.nodes += 1
        self.place += 1


def format_chats(turns: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token trees of all conversations in ``turns(conv_id, turn, role, text)``.

    A row is a node or the end of a conversation. Nodes, numbered depth-first within a ``tree``, hold the turn's
    ``ids``, where its text lies in them (``text_start``, ``text_end``), whether the text is learned (``loss``: the assistant's),
    the place of the first token in the tree (``start``) and in its conversations (``position``), and the token intervals of
    the tree that it ``sees`` besides itself. Ends hold the ``conv_id`` and its last ``node`` alone.

    Turns are taken by ``turn``, null first, those of equal ``turn`` as they come in the table; repeated rows are
    turns of their own. Null roles and texts are empty. Rows without ``conv_id`` take no part, other
    columns are ignored, an empty table gives no rows. Workers hold one turn's text at a time.
    """
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *text, F.monotonically_increasing_id().alias("row"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "row")
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    path = F.collect_list(F.when(F.col("place") <= SORTED_TURNS, F.xxhash64("content"))).over(
        Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lined_up = placed.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id", "place")

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, columns = encoder(tokenizer_path), [part.split()[0] for part in re.split(r", (?![^<]*>)", NODES)]
        forest, tail = _Forest(TaskContext.get().partitionId() << 32, max_tokens), [int(one) for one in next(encode([END]))]
        heads: dict[str, list[int]] = {}
        for frame in frames:
            for role in set(frame["role"]).difference(heads):
                heads[role] = next(encode([f"{BEGIN}{escape(role)}\n"])).tolist()
            for first, texts in blocks(frame["text"].tolist()):
                part, out = frame.iloc[first : first + len(texts)], []
                encoded = encode([escape(text) for text in texts])
                for conv_id, role, content, ids in zip(part["conv_id"], part["role"], part["content"], encoded, strict=True):
                    out += forest.turn(conv_id, content, (heads[role], ids.tolist(), tail), role == LEARNED_ROLE)
                yield pd.DataFrame(out, columns=columns).astype({name: "Int64" for name in (
                    "conv_id", "start", "position", "text_start", "text_end")} | {"loss": "boolean"})
        yield pd.DataFrame(list(forest.end()), columns=columns)

    return lined_up.select("conv_id", "role", "text", "content").mapInPandas(build, NODES)


class _Read:
    """What the turns from the root to a node say."""

    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def then(self, head: str, text: str, tail: str, loss: bool) -> _Read:
        said, new = unescape(text), _Read()
        role = unescape(head.removeprefix(BEGIN).removesuffix("\n"))
        new.turns, new.learned, new.n_turns = self.turns.copy(), self.learned.copy(), self.n_turns + 1
        new.turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
        new.loss_chars, new.formatted_chars = self.loss_chars, self.formatted_chars + len(head) + len(text) + len(tail)
        if loss:
            new.learned.update(said.encode("utf-8", "surrogatepass"))
            new.loss_chars += len(said)
        return new


def read_chats(nodes: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back: one row each with ``n_turns``, ``turns_sha256`` of all roles and texts
    with a line break after each, ``loss_chars`` and ``loss_sha256`` of the texts to learn, and ``formatted_chars``, marks included."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = encoder(tokenizer_path).tokenizer.decode_batch
        path = [_Read()]
        for frame in frames:
            out = []
            written_turn = frame["ids"].notna()
            parts = [part for ids, start, end in frame.loc[written_turn, ["ids", "text_start", "text_end"]].itertuples(index=False)
                     for part in (ids[: int(start)], ids[int(start) : int(end)], ids[int(end) :])]
            texts = iter(decode(parts, skip_special_tokens=False))
            for depth, conv_id, is_turn, loss in zip(frame["depth"], frame["conv_id"], written_turn, frame["loss"], strict=True):
                if is_turn:
                    del path[depth:]
                    path.append(path[-1].then(next(texts), next(texts), next(texts), loss))
                else:
                    one = path[depth]
                    out.append((int(conv_id), one.n_turns, one.turns.hexdigest(), one.loss_chars, one.learned.hexdigest(), one.formatted_chars))
            yield pd.DataFrame(out, columns=names)

    by_tree = nodes.repartition("tree").sortWithinPartitions("tree", "node", F.col("conv_id").asc_nulls_first())
    slim = by_tree.select("depth", F.col("conv_id").cast("string").alias("conv_id"), "ids", "text_start", "text_end", "loss")
    return slim.mapInPandas(read, ", ".join(f"{name} {'string' if 'sha' in name else 'long'}" for name in names))


def chat_digests(turns: DataFrame, tokenizer_folder: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Format all conversations, store the trees in the shared folder and read them back from there."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_chats(written(format_chats(turns, tokenizer, max_tokens), "chats"), tokenizer)
