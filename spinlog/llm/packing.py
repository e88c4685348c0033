"""Packing tokenised documents into sequences of a fixed length.

Bounded-space online best-fit: a task keeps a fixed number of open sequences,
found by their free space through a bitset. A piece goes to the open sequence
with the least room that still holds it; where none does, a new one is opened,
and the fullest is closed first when too many are open. A task holds its open
sequences' free space and nothing else, however many documents it packs.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = "{key} {type}, piece int, start long, length long, ids binary, sequence_id long, offset long"

# A space after other white space: there, words are not tokenised one by one.
WIDE_GAP = re.compile(r"\s ")
# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies spell the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, by a tokenizers file.

    The file's byte-level BPE vocabulary is run by tiktoken, whose ids are the
    same and which is several times faster. Special tokens inside a text get
    their own ids, as the file says. The entries are the ids of words after a space; the table is
    started anew when it holds ``remembered`` of them.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 150_000):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        spelled = byte_characters()
        ranks = {bytes(map(spelled.__getitem__, t)): n for t, n in model["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.remembered = remembered

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._ids(" " + word)
        return found

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        if WIDE_GAP.search(text):
            return self._ids(text)
        if len(self) > self.remembered:
            self.clear()
        first, *others = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, others))


@functools.cache
def encoder_of(tokenizer_file: str) -> Encoder:
    """The file's encoder, loaded once in each Python process."""
    return Encoder(tokenizer_file)


class OpenSequences:
    """Open sequences of one task, by free space."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.with_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.bits = 0  # bit r is set if some open sequence has r places left
        self.open = self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``size`` and the place in it."""
        fits = self.bits >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open >= self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
            room, number = self.length, self.opened
            self.opened += 1
        if left := room - size:
            self.with_room[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.length - room

    def _take(self, room: int) -> int:
        number = self.with_room[room].pop()
        if not self.with_room[room]:
            self.bits &= ~(1 << room)
        self.open -= 1
        return number


def cut(size: int, length: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be short."""
    at = 0
    while at < size:
        step = (size - at) % length or length
        yield at, step
        at += step


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], bytes]],
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    most_open: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: the key, piece, start, length, ids, sequence_id, offset.

    ``encoder`` is called once per task and gives a function from text to
    little-endian 32-bit ids; ``end_id`` closes every document, so an empty
    or null text is one token. Longer documents than ``length`` are cut into
    full pieces after a first, shorter one. Each task packs the documents it
    reads, without a shuffle; a lost task packs its own sequences anew.
    Repeated rows are packed like others. ``ids`` are the tokens themselves.
    """
    rows = docs.select(docs[key].alias("k"), docs[text].alias("t"))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = encoder(), OpenSequences(length, most_open)
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                out: tuple[list, ...] = ([], [], [], [], [], [], [])
                for k, t in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encode(t.as_py() or "") + end
                    for piece, (start, size) in enumerate(cut(len(ids) // 4, length)):
                        number, offset = sequences.place(size)
                        row = (k, piece, start, size, ids[4 * start : 4 * (start + size)], first + number, offset)
                        for column, value in zip(out, row, strict=True):
                            column.append(value)
                kinds = (part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                names = (key, "piece", "start", "length", "ids", "sequence_id", "offset")
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], names=list(names))

    return rows.mapInArrow(pack, PIECES.format(key=f"`{key}`", type=rows.schema["k"].dataType.simpleString()))
