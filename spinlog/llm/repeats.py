"""Periodic runs in texts: stretches of words that repeat with a period.

A run is a stretch of consecutive words with smallest period q that is at
least 2q and ``MIN_LENGTH`` words long and that no neighbouring word extends.
Where a run of period p lies, some multiple of p on a grid of step p has the
same word as the place one step on. Each such grid point is extended to both
sides by asking how long two places of the text continue alike.

Those questions are answered from a difference cover: any two places reach
sampled places together after a few words, which are compared one by one, and
the rest of the answer is the least common prefix between two sampled suffixes
in sorted order, from a sparse table. Only sampled suffixes are sorted. Several
texts are handled at once, set apart by words that occur nowhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlog.llm.text import WordTable, text_groups, word_table

MIN_LENGTH = 12
GROUP_BYTES = 3 << 20

# Differences of these residues give every residue of the step.
COVER_STEP = 13
COVER = (0, 1, 3, 9)


def _shifts() -> np.ndarray:
    """For two residues, the fewest places to go on until both are in the cover."""
    table = np.zeros((COVER_STEP, COVER_STEP), np.int64)
    for a in range(COVER_STEP):
        for b in range(COVER_STEP):
            table[a, b] = next(k for k in range(COVER_STEP) if (a + k) % COVER_STEP in COVER and (b + k) % COVER_STEP in COVER)
    return table


SHIFTS = _shifts()


class CommonExtensions:
    """How many words from two places on are the same.

    ``words`` are positive numbers, one of a kind at the end.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.padded = np.concatenate([words, np.zeros(2 * COVER_STEP, words.dtype)])
        places = [np.arange(residue, len(words), COVER_STEP) for residue in COVER]
        self.place = np.concatenate(places)
        self.count = len(self.place)
        # A sampled place and the one a step on are neighbours; the last of its residue has none.
        self.last = np.repeat(np.cumsum([len(p) for p in places]), [len(p) for p in places])
        self.last = np.append(self.last, 0)
        self.number = np.zeros(len(words) + 2 * COVER_STEP, np.int64)
        self.number[self.place] = np.arange(self.count)
        order, ranks = self._sorted_suffixes()
        self.rank = np.empty(self.count, np.int64)
        self.rank[order] = np.arange(self.count)
        self.least = self._sparse_table(self._neighbours_alike(order, ranks))

    def _ahead(self, samples: np.ndarray, steps: int) -> np.ndarray:
        """The samples so many cover steps on; the number of samples where the text ends."""
        ahead = samples + steps
        return np.where(ahead < self.last[samples], ahead, self.count)

    def _sorted_suffixes(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Samples in the order of their suffixes, and their ranks by the first 13, 26, 52, ... words."""
        bits = max(int(self.padded.max(initial=1)).bit_length(), 1)
        columns = []
        for first in range(0, COVER_STEP, 63 // bits):
            packed = np.zeros(self.count, np.int64)
            for at in range(first, min(first + 63 // bits, COVER_STEP)):
                packed = (packed << bits) | self.padded[self.place + at]
            columns.append(packed)
        order = np.lexsort(columns[::-1])
        changes = np.zeros(self.count, bool)
        for column in columns:
            changes[1:] |= column[order][1:] != column[order][:-1]
        ranks, steps = [], 1
        while True:
            changes[:1] = True
            # A rank is one more than the slot in which its group of equals begins.
            group = np.maximum.accumulate(np.where(changes, np.arange(self.count), 0))
            rank = np.zeros(self.count + 1, np.int64)
            rank[order] = group + 1
            ranks.append(rank)
            tied = np.flatnonzero(~(changes & np.append(changes[1:], True)))
            if not len(tied):
                return order, ranks
            samples = order[tied]
            code = rank[samples] * (self.count + 1) + rank[self._ahead(samples, steps)]
            by_code = np.argsort(code, kind="stable")
            order[tied] = samples[by_code]
            changes[tied[1:]] |= np.diff(code[by_code]) != 0
            steps *= 2

    def _neighbours_alike(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """How many words each sorted suffix shares with the next one."""
        one, other = order[:-1], order[1:]
        alike = np.zeros(len(one), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][one] == ranks[level][other]
            one = np.where(same, self._ahead(one, 1 << level), one)
            other = np.where(same, self._ahead(other, 1 << level), other)
            alike += np.where(same, COVER_STEP << level, 0)
        more, _ = self._compare(self.place[order[:-1]] + alike, self.place[order[1:]] + alike, np.full(len(alike), COVER_STEP))
        return alike + more

    def _compare(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words compared one by one, up to ``most``: how many are the same, and which pairs got there."""
        same = np.zeros(len(one), np.int64)
        going = np.arange(len(one))
        for at in range(int(most.max(initial=0))):
            going = going[most[going] > at]
            going = going[self.padded[one[going] + at] == self.padded[other[going] + at]]
            same[going] += 1
        return same, np.flatnonzero(same == most)

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        """Least values of all stretches of 1, 2, 4, ... values."""
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The common extension of each pair of different places."""
        shift = SHIFTS[one % COVER_STEP, other % COVER_STEP]
        alike, synchronised = self._compare(one, other, shift)
        here = [self.rank[self.number[places[synchronised] + shift[synchronised]]] for places in (one, other)]
        low, high = np.minimum(*here), np.maximum(*here)
        level = np.frexp(high - low)[1] - 1
        rest = np.zeros(len(low), np.int64)
        for exponent in np.unique(level).tolist():
            rows = np.flatnonzero(level == exponent)
            table = self.least[exponent]
            rest[rows] = np.minimum(table[low[rows]], table[high[rows] - (1 << exponent)])
        alike[synchronised] += rest
        return alike


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and then period.

    ``words`` are positive numbers; those that set texts apart, at both ends
    too, occur once. ``longest`` is the most words of any text.
    """
    grid, steps = [], []
    for period in range(1, longest // 2 + 1):
        hits = np.flatnonzero(words[:-period:period] == words[period::period])
        if len(hits):
            grid.append(hits * period)
            steps.append(np.full(len(hits), period))
    if not grid:
        return (np.zeros(0, np.int64),) * 3
    here, period = np.concatenate(grid), np.concatenate(steps)
    onward = CommonExtensions(words)(here, here + period)
    # In the reversed text, the word before a place comes where the place's distance from the end says.
    back = CommonExtensions(words[::-1])(len(words) - here, len(words) - here - period)
    found = onward + back >= np.maximum(period, min_length - period)
    start, length, period = (here - back)[found], (onward + back + period)[found], period[found]
    # Multiples of a period find the same stretch again; the smallest one is its own.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(table: WordTable, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> pa.Array:
    """Each text's words, without those of runs after the first period, joined by one space."""
    dropping = np.zeros(len(table.ids) + 1, np.int64)
    np.add.at(dropping, starts + periods, 1)
    np.add.at(dropping, starts + lengths, -1)
    stays = np.cumsum(dropping[:-1]) == 0
    sizes = np.diff(table.starts)
    chosen = np.repeat(stays, sizes)
    # A text's last word that stays loses its space.
    upto = np.concatenate([[0], np.cumsum(stays)])[table.firsts]
    filled = np.diff(upto) > 0
    chosen[table.starts[np.flatnonzero(stays)[upto[1:][filled] - 1] + 1] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(chosen)])[table.starts[table.firsts]]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table.data[chosen])]
    return pa.Array.from_buffers(pa.large_string(), len(filled), buffers).cast(pa.string())


RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs_of_texts(texts: pa.Array, min_length: int) -> pa.Array:
    table = word_table(texts)
    count, kinds = len(texts), int(table.ids.max(initial=-1)) + 1
    # Every text is followed, and the first one preceded, by a word of its own.
    text = np.repeat(np.arange(count), np.diff(table.firsts))
    words = np.arange(kinds + 1, kinds + 1 + len(table.ids) + count + 1)
    words[np.arange(len(text)) + text + 1] = table.ids + 1
    start, length, period = find_runs(words, int(np.diff(table.firsts).max(initial=0)), min_length)
    own = np.searchsorted(table.firsts + np.arange(count + 1), start, "left") - 1
    start = start - own - 1
    columns = [pa.array(start - table.firsts[own]), pa.array(length), pa.array(period)]
    offsets = pa.array(np.searchsorted(own, np.arange(count + 1)).astype(np.int32))
    runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE)))
    return pa.StructArray.from_arrays([runs, _collapse(table, start, length, period)], names=["runs", "collapsed"])


def periodic_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """A struct for each text: its runs, and the text with every run cut to one period.

    ``runs`` holds (start, length, period) in words, by start and then period.
    ``collapsed`` joins the remaining words by one space. Null and empty texts
    have no runs and collapse to ''. Whole texts are searched; a task holds one
    text, or a few megabytes of shorter ones, at a time.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("runs", pa.list_(RUN_TYPE)), ("collapsed", pa.string())])
        parts = [_runs_of_texts(group, min_length).cast(kind) for group in text_groups(texts, GROUP_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return search(text)
