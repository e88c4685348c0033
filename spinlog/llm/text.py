"""Words and shingles of texts, computed from their UTF-8 bytes.

A word is a run of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An odd factor and its inverse modulo 2**64, for rolling hashes.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are ASCII white space."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    if not len(texts):
        return pa.array([], pa.int64())
    data, ends = bytes_of(texts)
    counts = np.zeros(len(texts), np.int64)
    filled = ends[1:] > ends[:-1]
    if filled.any():
        begins = ~is_space(data)
        firsts = ends[:-1][filled]
        at_first = begins[firsts]
        begins[1:] &= ~begins[:-1]
        begins[firsts] = at_first
        counts[filled] = np.add.reduceat(begins, firsts, dtype=np.int64)
    return pa.array(counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes of the words of a text, by differences of one rolling hash."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 16)
            for name, factor in (("powers", FACTOR), ("inverses", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """One hash for each word of the UTF-8 bytes ``data``, in order."""
        word = np.zeros(len(data) + 2, np.int8)
        word[1:-1] = ~is_space(data)
        edges = np.flatnonzero(word[1:] != word[:-1])
        if not len(edges):
            return np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        rolled = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=rolled[1:])
        begins, ends = edges[::2], edges[1::2]
        return mixed((rolled[ends] - rolled[begins]) * self.inverses[begins])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = (total + words[at : at + count]) * np.uint64(FACTOR)
    return mixed(total + np.uint64(size))


# Bytes of words that anything but ASCII white space belongs to.
NOT_BLANK = ~is_space(np.arange(256, dtype=np.uint8))


@dataclass
class WordTable:
    """The words of several texts, one after another.

    ``data`` holds each word's bytes and one space; ``starts`` says where each
    word begins, and where the last one's space ends. ``firsts`` has the number
    of every text's first word, and the number of all words. ``ids`` are equal
    for equal words only.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    ids: np.ndarray


def word_table(texts: pa.Array, inside: np.ndarray = NOT_BLANK, folded: np.ndarray | None = None) -> WordTable:
    """Words of texts without nulls: runs of the bytes that ``inside`` marks.

    ``folded`` says which byte each of the 256 becomes first, as for lower case.
    """
    data, ends = bytes_of(texts)
    if folded is not None:
        data = folded[data]
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    begins = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    lengths = stops - begins
    starts = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(lengths + 1, out=starts[1:])
    joined = np.full(starts[-1], 32, np.uint8)
    spaced = np.ones(starts[-1], bool)
    spaced[starts[1:] - 1] = False
    joined[spaced] = data[inside]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(starts), pa.py_buffer(joined)])
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return WordTable(joined, starts, np.searchsorted(begins, ends), ids)


def text_groups(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts, nulls as empty ones, in groups of about ``size`` bytes; a longer text is a group."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts[at:stop]
        at = stop
