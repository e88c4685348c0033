"""Exact top-k search by inner product over a bit-sliced index.

The index cuts rows into blocks. In a block, every attribute's whole numbers
are shifted to start at zero and their most significant bits are kept as
bitmaps, one bit per row. A query's inner product with all rows of a block is
the sum of these bitmaps at the weights of the query's own bits, added up by
bitmap arithmetic. The resulting score slices are read from the most
significant one down to find the k-th score; rows that the dropped low bits
could still lift to it are few, and their scores are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spinlog.session import materialise

BLOCK_ROWS = 16_384
SLICES = 8
QUERY_ROWS = 128  # of a query block
QUERY_BLOCKS = 8  # that meet the index together


def whole_numbers(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors count, their components as floor(scale * x)).

    Null and empty vectors and those with null or non-finite components don't
    count; shorter vectors end in zeros.
    """
    rows = [None if v is None else np.array(v, np.float64) for v in vectors.to_pylist()]
    counts = np.array([r is not None and len(r) > 0 and bool(np.isfinite(r).all()) for r in rows], bool)
    kept = [r for r, c in zip(rows, counts, strict=True) if c]
    result = np.zeros((len(kept), max(map(len, kept), default=0)), np.int64)
    for number, row in enumerate(kept):
        result[number, : len(row)] = np.floor(scale * row)
    return counts, result


class Block:
    """Bitmaps of one block's attributes, and its rows' numbers."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.rows, width = values.shape
        self.low = values.min(axis=0)
        shifted = values - self.low
        self.dropped = max(0, int(shifted.max(initial=0)).bit_length() - SLICES)
        bits = np.zeros((width, SLICES, -(-self.rows // 64) * 64), bool)
        for at in range(SLICES):
            bits[:, at, : self.rows] = ((shifted >> (self.dropped + at)) & 1).T
        slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64).reshape(width * SLICES, -1)
        self.slices = np.concatenate([slices, ~slices])  # the complements serve negative factors
        self.all = np.packbits(np.arange(bits.shape[2]) < self.rows, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the shifted inner products, the least significant first."""
        factors = np.abs(query)
        inverted = np.where(query < 0, len(self.slices) // 2, 0)
        waiting: list[list[np.ndarray]] = [[] for _ in range(SLICES + int(factors.max(initial=0)).bit_length())]
        for bit in range(int(factors.max(initial=0)).bit_length()):
            chosen = np.flatnonzero((factors >> bit) & 1)
            for at in range(SLICES):
                waiting[bit + at].append(self.slices[inverted[chosen] + chosen * SLICES + at])
        result, weight = [], 0
        while weight < len(waiting):
            maps = np.concatenate(waiting[weight]) if waiting[weight] else np.zeros((0, len(self.all)), np.uint64)
            carried = []
            while len(maps) > 1:
                # Three maps of one weight make one of it and one of the next.
                third = -(-len(maps) // 3)
                a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third :]
                c = np.concatenate([c, np.zeros((third - len(c), maps.shape[1]), np.uint64)])
                odd = a ^ b
                carried.append((a & b) | (odd & c))
                maps = odd ^ c
            result.append(maps[0] & self.all if len(maps) else np.zeros_like(self.all))
            if carried:
                if weight + 1 == len(waiting):
                    waiting.append([])
                waiting[weight + 1] += carried
            weight += 1
        return result

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k highest inner products."""
        if self.rows <= k:
            return np.arange(self.rows)
        slices = self.sums(query)
        above, level, least = np.zeros_like(self.all), self.all, 0
        for weight in range(len(slices) - 1, -1, -1):
            higher = level & slices[weight]
            if int(np.bitwise_count(above | higher).sum()) >= k:
                level, least = higher, least | 1 << weight
            else:
                above, level = above | higher, level & ~slices[weight]
        # The dropped bits of a row can add less than this to its score.
        least -= int(np.abs(query).sum()) * (2**self.dropped - 1) // 2**self.dropped + 1
        if least <= 0:
            return np.arange(self.rows)
        above, level = np.zeros_like(self.all), self.all
        for weight in range(max(len(slices), least.bit_length()) - 1, -1, -1):
            here = slices[weight] if weight < len(slices) else np.zeros_like(self.all)
            if least >> weight & 1:
                level = level & here
            else:
                above, level = above | (level & here), level & ~here
        return np.flatnonzero(np.unpackbits((above | level).view(np.uint8), bitorder="little")[: self.rows])

    def top(self, query: np.ndarray, keys: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(keys, scores) of the k best rows but those with the key ``own``."""
        width = min(len(query), self.values.shape[1])  # shorter vectors end in zeros
        whole = np.zeros(self.values.shape[1], np.int64)
        whole[:width] = query[:width]
        same = int((keys == own).sum())
        rows = self.candidates(whole, k + same)
        rows = rows[keys[rows] != own]
        scores = self.values[rows] @ whole
        best = np.lexsort((keys[rows], -scores))[:k]
        return keys[rows[best]], scores[best]


def build_index(rows: DataFrame, key: str, vector: str, scale: float = 1024.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(keys, values): blocks of up to ``block_rows`` whole-number rows as bytes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0

        def block() -> pa.RecordBatch:
            width = max(v.shape[1] for v in values)
            whole = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in values])
            columns = [pa.array([x.tobytes()], pa.binary()) for x in (np.concatenate(keys), whole)]
            return pa.RecordBatch.from_arrays(columns, names=["keys", "values"])

        for batch in batches:
            for at in range(0, batch.num_rows, block_rows // 4):
                part = batch.slice(at, block_rows // 4)
                counts, found = whole_numbers(part.column(1), scale)
                if len(found):
                    keys.append(part.column(0).to_numpy(zero_copy_only=False)[counts].astype(np.int64))
                    values.append(found)
                    held += len(found)
                if held > block_rows * 3 // 4:
                    yield block()
                    keys, values, held = [], [], 0
        if held:
            yield block()

    found = rows.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("k"), F.col(vector).alias("v"))
    return found.mapInArrow(blocks, "keys binary, values binary")


def top_k(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """(query_id, rank, key, score): the k highest scores of every query.

    ``index`` comes from ``build_index``. Queries meet all rows in blocks:
    each pair of a query block and an index block is one task's work and
    leaves k rows per query. Ties go to smaller keys, and a query does not find
    its own key. Vectors that don't count take no part on either side.
    """
    asked = materialise(build_index(queries, key, vector, scale, QUERY_ROWS))
    parts = -(-asked.count() // QUERY_BLOCKS)
    if not parts:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, key long, score long")
    asked = asked.select(F.pmod(F.hash("keys"), F.lit(parts)).alias("part"), F.col("keys").alias("qkeys"), F.col("values").alias("qvalues"))
    met = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(asked, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.int64)
                block = Block(np.frombuffer(row["values"], np.int64).reshape(len(keys), -1))
                asked = np.frombuffer(row["qkeys"], np.int64)
                found = [(own, *block.top(q, keys, own, k)) for own, q in zip(asked, np.frombuffer(row["qvalues"], np.int64).reshape(len(asked), -1), strict=True)]
                columns = [np.concatenate([np.full(len(x), own) for own, x, _ in found]), *(np.concatenate([f[n] for f in found]) for n in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "key", "score"])

    spread = met.select("keys", "values", "qkeys", "qvalues").repartition(F.xxhash64("keys", "qkeys"))
    best = spread.mapInArrow(search, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "key", "score")
