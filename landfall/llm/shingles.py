"""Word and shingle hashes of whole texts, computed with numpy for a batch of texts at a time.

Words are runs of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return), with A-Z lower-cased. Every word gets a 64-bit hash, every run of
``size`` consecutive words a 64-bit shingle hash. Equal words always hash equally, on any machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)
_WHITE = re.compile(r"[\x09-\x0D\x20]")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Texts are hashed in blocks of about this many bytes, which bounds the working memory.
BLOCK_BYTES = 1 << 21


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _TABLES or len(_TABLES["up"]) < count:
        size = max(count, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _TABLES["up"], _TABLES["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces of about ``BLOCK_BYTES`` characters, cut at white space."""
    start = 0
    while start < len(text):
        white = _WHITE.search(text, start + BLOCK_BYTES)
        end = white.end() if white else len(text)
        yield text[start:end]
        start = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more
    entry than texts). A long text by itself is hashed piece by piece."""
    if len(texts) == 1 and len(texts[0] or "") > 2 * BLOCK_BYTES:
        hashes = np.concatenate([word_hashes([piece])[0] for piece in _pieces(texts[0])])
        return hashes, np.array([0, len(hashes)])
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    return hashes, np.searchsorted(starts, np.concatenate([[0], text_ends]))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence when it is shorter."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for place in range(width):
        total += words[place : place + count] * _PLACE_VALUES[place]
    return mix(total)


def blocks(texts: list[str | None], most: int | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a list of texts into runs of at most about ``BLOCK_BYTES`` characters and ``most`` texts, with their
    first index. A longer text is a run of its own."""
    first, held = 0, 0
    for index, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > BLOCK_BYTES or index - first == most:
            yield first, texts[first:index]
            first, held = index, 0
        held += size
    if first < len(texts):
        yield first, texts[first:]


def text_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for _, part in blocks(texts):
        hashes, begins = word_hashes(part)
        for index in range(len(part)):
            yield hashes[begins[index] : begins[index + 1]]


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in turn (empty for a text without words)."""
    for words in text_words(texts):
        yield np.unique(windows(words, size))
