"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle is a run of five words; it weighs one plus the logarithm of how
often it occurs. Its occurrences arrive as a Poisson process at the rate of
its weight, each at a random register, and every register keeps the shingle
that arrives first. Two texts agree in a register with the probability Jaccard
similarity of their weighted shingles. Arrivals are drawn only until all
registers are filled. A text that repeats shingles is signed a second time with
equal weights, as a passage that only one of two texts repeats would otherwise
hide how much they share.

Texts that agree in a whole band of registers are compared by the exact
Jaccard similarity of their distinct shingles. Texts with equal shingles are
one class throughout. In each band bucket, members are first compared with its
centre, the member that shares most with others, which joins most of a large
group of near copies at one comparison each. All texts that met one centre
then form a cluster; where a cluster still holds several components, its
members are compared across them in blocks of bounded size, and only links
that join components leave a block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.llm.components import connected_components
from spinlog.llm.text import WordHasher, mixed, shingles
from spinlog.session import materialise

STEP = np.uint64(0xD1342543DE82EF95)
BLOCK_ROWS = 1024  # of a cluster, compared with each other block of it


def first_arrivals(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first at each register (uint64 hashes)."""
    until = registers * (math.log(registers) + 3) / weights.sum()
    while True:
        mean = until * weights.sum() / len(elements)
        block = max(1, round(1.5 * mean))
        ids, rates, at, drawn = elements, weights, np.zeros(len(elements)), 0
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(ids):
            steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * STEP
            bits = mixed(ids[:, None] + steps)
            gaps = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / rates[:, None]
            times = at[:, None] + np.cumsum(gaps, axis=1)
            soon = times <= until
            who, which = np.nonzero(soon)
            found.append((times[who, which], mixed(bits[who, which]) % np.uint64(registers), ids[who]))
            alive = soon[:, -1]
            ids, rates, at, drawn = ids[alive], rates[alive], times[alive, -1], drawn + block
        times, places, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(-times)
        result, filled = np.zeros(registers, np.uint64), np.zeros(registers, bool)
        result[places[order]] = ids[order]  # the earliest is written last
        filled[places] = True
        if filled.all():
            return result
        until *= 2


def sign_documents(docs: DataFrame, doc_id: str, text: str, words: int, bands: int, band_rows: int) -> DataFrame:
    """(doc_id, print, content, size, near, far, buckets) of every document.

    ``print`` hashes the text, ``content`` its set of shingles (null without
    words), ``size`` counts them; ``near`` and ``far`` hold one bit of every
    register under equal weights, ``buckets`` the distinct hashes of all bands.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_print(F.col(text)).alias("print"))
    registers = bands * band_rows
    schema = "print long, content binary, size int, near long, far long, buckets array<long>"
    kinds = [("print", pa.int64()), ("content", pa.binary()), ("size", pa.int32()), ("near", pa.int64()), ("far", pa.int64()), ("buckets", pa.list_(pa.int64()))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        factors = mixed(np.arange(1, band_rows + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = np.arange(bands, dtype=np.uint64) * STEP
        half = np.uint64(1) << np.arange(registers // 2, dtype=np.uint64) % np.uint64(64)
        for batch in batches:
            out: dict[str, list] = {name: [] for name, _ in kinds}
            out["print"] = batch.column(2).to_pylist()
            for value in batch.column(1):
                found = shingles(hasher(np.frombuffer(value.as_py().encode(), np.uint8)), words) if value.is_valid else ()
                if not len(found):
                    row = (None, 0, None, None, None)
                else:
                    distinct, counts = np.unique(found, return_counts=True)
                    kept = first_arrivals(distinct, np.ones(len(distinct)), registers)
                    signed = [kept] if counts.max() == 1 else [kept, first_arrivals(distinct, 1 + np.log(counts), registers)]
                    buckets = np.unique([mixed((k.reshape(bands, band_rows) * factors).sum(axis=1) + numbers) for k in signed])
                    bit = (kept >> np.uint64(7)) & np.uint64(1)
                    sides = [int((bit[at::2][: len(half)] * half).sum().view(np.int64)) for at in (0, 1)]
                    row = (hashlib.blake2b(distinct.tobytes(), digest_size=16).digest(), len(distinct), *sides, buckets.view(np.int64))
                for name, value in zip(("content", "size", "near", "far", "buckets"), row, strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(out[name], kind) for name, kind in kinds]], names=["doc_id", *[name for name, _ in kinds]]
            )

    return rows.mapInArrow(sign, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def text_print(text: Column) -> Column:
    """A hash that tells rows of one id with different texts apart."""
    return F.xxhash64(text)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(content, shingles) from (content, text): the sorted distinct hashes as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [np.unique(shingles(hasher(np.frombuffer(t.as_py().encode(), np.uint8)), words)).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["content", "shingles"])

    return docs.select("content", "text").mapInArrow(sets, "content binary, shingles binary")


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of two sorted sets of 64-bit hashes."""
    found = []
    for a, b in zip(left, right, strict=True):
        x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        both = np.concatenate([x, y])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        found.append(shared / (len(both) - shared))
    return pa.array(found, pa.float64())


def links_across(table: pa.Table, similarity: float) -> pa.Table:
    """Links that join the parts of a block of texts, each join once.

    ``table`` has content, part and shingles; pairs within a part are left out.
    """
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    parts = np.unique(np.array([x.hex() for x in table["part"].to_pylist()]), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = uses[column] > 1
    owner, column = owner[kept], np.unique(column[kept], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 2048):
        here = slice(*np.searchsorted(column, [first, first + 2048]))
        slab = np.zeros((len(sets), 2048), np.float32)
        slab[owner[here], column[here] - first] = 1
        shared += slab @ slab.T
    links = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared)
    found = []
    for a, b in zip(*np.nonzero(np.triu(links & (parts[:, None] != parts[None, :]))), strict=True):
        if parts[a] != parts[b]:
            found.append((a, b))
            parts[parts == parts[b]] = parts[a]
    content = table["content"].combine_chunks()
    return pa.table({name: content.take(pa.array([f[n] for f in found], pa.int64())) for n, name in enumerate("ab")})


def _texts(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """(content, text) of the documents that stand for the ``wanted`` classes."""
    named = docs.select(F.col(doc_id).alias("i"), F.col(text).alias("text")).withColumn("p", text_print(F.col("text")))
    ids = wanted.select("content", F.col("doc_id").alias("j"), F.col("print").alias("q"))
    return named.join(ids, F.col("i").eqNullSafe(F.col("j")) & (F.col("p") == F.col("q"))).dropDuplicates(["i", "p"]).select("content", "text")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    bands: int = 24,
    band_rows: int = 5,
) -> DataFrame:
    """One row per document: doc_id, print, group_id, group_rows, kept.

    Documents are linked whose distinct shingles have a Jaccard similarity of
    ``similarity`` or more; ``group_id`` is the least id reachable by links,
    and the document with that id is ``kept``. Texts shorter than ``words``
    are one shingle. Null texts and texts without words link with nothing.
    Of rows that repeat an id, those with the group's least id and text are
    all marked kept. With 24 bands of 5, a pair at 0.8 is missed with a
    probability below one in ten thousand.
    """
    signed = materialise(sign_documents(docs, doc_id, text, words, bands, band_rows))
    unnamed = F.col("doc_id").isNull().alias("unnamed")  # such rows name a group only if all its rows lack an id
    whole = F.struct(unnamed, "doc_id", "print", "size", "near", "far", "buckets")
    classes = materialise(signed.filter("content is not null").groupBy("content").agg(F.min(whole).alias("r")).select("content", "r.*"))
    placed = classes.select(F.explode("buckets").alias("bucket"), "content")
    full = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialise(placed.join(full, "bucket"))
    known = shared.groupBy("content").agg(F.sum("n").alias("met"))
    ranked = shared.join(known, "content").groupBy("bucket").agg(F.max(F.struct("met", "content")).alias("c"))
    met = materialise(
        shared.join(ranked, "bucket").select("content", F.col("c.content").alias("centre")).filter("content <> centre").distinct()
    )
    sets = materialise(shingle_sets(_texts(docs, doc_id, text, classes.join(known, "content", "left_semi")), words))

    def part_of(rows: DataFrame, side: str, parts: DataFrame, name: str) -> DataFrame:
        found = parts.select(F.col("node").alias("k"), F.col("component").alias(name))
        return rows.join(found, F.col(side) == F.col("k"), "left").drop("k").withColumn(name, F.coalesce(name, side))

    traits = classes.select("content", "size", "near", "far")
    to_centre = met.join(traits, "content").join(traits.select([F.col(c).alias(f"{c}2") for c in traits.columns]), F.col("centre") == F.col("content2"))
    differ = F.bit_count(F.col("near").bitwiseXOR(F.col("near2"))) + F.bit_count(F.col("far").bitwiseXOR(F.col("far2")))
    alike = (F.least("size", "size2") >= F.greatest("size", "size2") * F.lit(similarity)) & (differ <= F.lit(0.3 * bands * band_rows))
    near = to_centre.filter(alike).select("content", "centre")
    near = near.join(sets, "content").join(sets.select(F.col("content").alias("centre"), F.col("shingles").alias("others")), "centre")
    links = materialise(near.filter(jaccard("shingles", "others") >= F.lit(similarity)).select(F.col("content").alias("a"), F.col("centre").alias("b")))
    parts = connected_components(links, "a", "b")

    inside = part_of(met, "content", parts, "part")
    several = inside.groupBy("centre").agg(F.min("part").alias("x"), F.max("part").alias("y"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    clusters = inside.join(several.filter("x <> y").drop("x", "y"), "centre").withColumn("block", F.pmod(F.xxhash64("content"), "blocks"))
    paired = clusters.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "centre", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "content", "part"
    )

    def compare(table: pa.Table) -> pa.Table:
        return links_across(table, similarity)

    more = materialise(paired.join(sets, "content").groupBy("centre", "p", "q").applyInArrow(compare, "a binary, b binary"))
    if not more.isEmpty():
        parts = connected_components(links.union(more), "a", "b")

    grouped = part_of(classes.select("content", "unnamed", "doc_id", "print"), "content", parts, "part")
    least = grouped.groupBy("part").agg(F.min(F.struct("unnamed", "doc_id", "print")).alias("first"))
    named = grouped.join(least, "part").select("content", "first")
    found = signed.select("doc_id", "print", "content").join(named, "content", "left")
    alone = F.col("first").isNull()
    return found.select(
        "doc_id",
        "print",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"),
        (alone | (F.struct(unnamed, "doc_id", "print") == F.col("first"))).alias("kept"),
    )
