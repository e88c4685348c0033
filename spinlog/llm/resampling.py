"""Importance resampling of documents towards a target collection.

Every run of one to three words is a feature and falls into a bucket by its
checksum. A bucket's gain is the log ratio of its share in the target to its
share in the documents; a document's weight is the sum over its features. The
documents with the highest weight plus Gumbel noise are drawn, which samples
without replacement in proportion to the exponential of the weights.

Checksums are computed for the distinct features of a group of texts only:
features of equal length form a matrix of bytes, and one pass over its columns
updates the checksums of all its rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.text import WordTable, text_groups, word_table
from spinlog.operators.indexing import index_within
from spinlog.session import materialise

BUCKETS = 10_000
LONGEST_RUN = 3
GROUP_BYTES = 2 << 20
# Features longer than this are few and take their checksum one by one.
MATRIX_WIDTH = 128

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Digits, small letters and everything outside ASCII.
WORD_BYTES = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def _crc_steps() -> np.ndarray:
    """What each low byte of a CRC-32 adds when a byte is shifted out."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


CRC_STEPS = _crc_steps()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``, slices of equal length at a time."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, counts = np.unique(lengths, return_counts=True)
    stops = np.cumsum(counts)
    for size, rows in ((n, order[b - c : b]) for n, b, c in zip(sizes.tolist(), stops, counts, strict=True)):
        if size > MATRIX_WIDTH:
            found[rows] = [zlib.crc32(data[at : at + size]) for at in starts[rows].tolist()]
            continue
        matrix = data[np.arange(size)[:, None] + starts[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_STEPS[crc.astype(np.uint8) ^ column] ^ (crc >> np.uint32(8))
        found[rows] = ~crc
    return found


def feature_buckets(words: WordTable, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 and 3 words: the number of each run's first word, and its bucket."""
    count = len(words.ids)
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    begins, codes, distinct = np.arange(count), words.ids, words.ids.max(initial=0) + 1
    found, starts, lengths = [], [], []
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            within = np.flatnonzero(begins + size - 1 < count)
            within = within[text[begins[within]] == text[begins[within] + size - 1]]
            begins, codes = begins[within], codes[within] * distinct + words.ids[begins[within] + size - 1]
            codes = pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
        example = np.zeros(codes.max(initial=-1) + 1, np.int64)
        example[codes] = begins
        found.append((begins, codes))
        starts.append(words.starts[example])
        lengths.append(words.starts[example + size] - 1 - words.starts[example])
    crcs = checksums(words.data, np.concatenate(starts), np.concatenate(lengths)) % np.uint32(buckets)
    for (begins, codes), own in zip(found, np.split(crcs, np.cumsum([len(s) for s in starts])[:-1]), strict=True):
        yield begins, own[codes]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many features of all ``texts`` fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0), GROUP_BYTES):
                for _, found in feature_buckets(word_table(group, WORD_BYTES, LOWER), buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    parts = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """The gain of every bucket in thousandths, rounded down, with one feature added to each bucket."""
    sides = []
    for texts in (documents, target):
        counts = np.zeros(buckets)
        for row in bucket_counts(texts, text, buckets).collect():  # at most one row a bucket
            counts[row["bucket"]] = row["n"]
        sides.append(counts)
    raw, wanted = sides
    ratio = (wanted + 1) * (raw.sum() + buckets) / ((raw + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weight(text: Column, gains: np.ndarray) -> Column:
    """A struct (n_words, n_features, weight) for each text; zeros for null."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] * 3]
        for group in text_groups(texts, GROUP_BYTES):
            words = word_table(group, WORD_BYTES, LOWER)
            sizes = np.diff(words.firsts)
            gained = np.zeros(len(words.ids) + 1, np.int64)
            for begins, found in feature_buckets(words, len(gains)):
                gained[begins + 1] += gains[found]
            upto = np.cumsum(gained)[words.firsts]
            features = sum(np.maximum(sizes - less, 0) for less in range(LONGEST_RUN))
            parts.append([sizes, features, np.diff(upto)])
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that only the id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """One row per document: its id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents with ``min_words`` or more words are drawn,
    those of the highest scores, ties to the smaller id; ``rank`` counts them
    from 1 and is null for the rest. Null texts have no words, null ids share
    their noise and come first among ties, and repeated rows are rows of their
    own. An empty target gives rarer features more weight. Only the gains, one
    number a bucket, pass through the driver.
    """
    gains = bucket_gains(documents, target, text)
    weighed = documents.select(F.col(doc_id).alias("id"), document_weight(F.col(text), gains).alias("w")).select("id", "w.*")
    scored = materialise(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    long_enough = F.col("n_words") >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    placed = index_within(
        scored.withColumn("candidate", long_enough).withColumn("descending", -F.col("score")), "candidate", ["descending", "id"], "place"
    )
    rank = F.when(F.col("candidate") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select(F.col("id").alias(doc_id), "n_words", "n_features", "weight", "score", rank.alias("rank"))
