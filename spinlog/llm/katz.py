"""Scoring of texts by a Katz backoff bigram model.

Seen bigrams have Good-Turing discounted counts; what a context loses by that
goes to the words never seen after it, in proportion to their own discounted
frequencies and normalised exactly. One unknown word shares the vocabulary.

Counts and scores come from one table of postings: every token with the token
before it and its document, dealt to slices by the word. A slice counts its
bigrams and scores them as far as it can; what depends on the context alone is
kept by slices of contexts. Words that make up more than a thousandth of all
tokens are dealt by word and context, so no slice holds all of one. A slice
knows only the texts that have a word in it, so its size does not grow with the
number of texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.text import WordHasher, mixed
from spinlog.session import materialise

CLASSES = 5  # counts up to this one are discounted by Good-Turing
KEPT = 0.999  # share that larger counts keep, so that every context can back off
END = np.uint64(1)
SHORT = np.uint64((1 << 48) - 1)
# A text's place in its chunk takes 15 bits; the 16th marks texts held out.
CHUNK_TOKENS, CHUNK_DOCS = 2_000_000, 30_000
HELD = 1 << 15
# Bytes of text for each group that counts words.
COUNTED_BYTES = 500_000_000
SLICE_TOKENS = 3_000_000
PAIR = np.uint64(0x9E3779B97F4A7C15)


def six_bytes(values: np.ndarray) -> bytes:
    """48-bit numbers as bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def from_six_bytes(data: list[bytes]) -> np.ndarray:
    found = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    result = np.zeros((len(found), 8), np.uint8)
    result[:, :6] = found
    return result.view("<u8").ravel().astype(np.uint64)


def joined(data: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(data), kind)


def groups(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(part, its positions in rising order) for every part that occurs."""
    order = np.argsort(parts, kind="stable")
    found, begins = np.unique(parts[order], return_index=True)
    return zip(found.tolist(), np.split(order, begins[1:]), strict=False)


def count_classes(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... up to one more than the discounted ones."""
    return np.bincount(counts[(counts > 0) & (counts <= CLASSES + 1)].astype(np.int64), minlength=CLASSES + 2)[1:]


def discounts(classes: np.ndarray) -> np.ndarray:
    """The share that counts 0 (unused), 1, ..., CLASSES and larger ones keep.

    Katz's formula over the numbers of n-grams of each count; where these are
    too few or uneven for it, one absolute discount from the first two.
    """
    n = np.maximum(np.asarray(classes, float), 0)
    r = np.arange(1, CLASSES + 1)
    with np.errstate(all="ignore"):
        last = (CLASSES + 1) * n[CLASSES] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - last) / (1 - last)
    if not (np.isfinite(found).all() and (found > 0.01).all() and (found < 1).all()):
        found = 1 - min(0.9, max(0.1, n[0] / max(1.0, n[0] + 2 * n[1]))) / r
    return np.array([1.0, *found, KEPT])


def class_of(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, CLASSES + 1).astype(np.int64)


@dataclass
class Words:
    """What is known of single words: totals, discounts, and the counts of frequent ones."""

    tokens: int
    distinct: int
    kept: np.ndarray
    unknown: float
    frequent: np.ndarray
    uses: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by how often training texts use them."""
        return np.where(counts > 0, self.kept[class_of(counts)] * counts / max(1, self.tokens), self.unknown)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which words are frequent, their counts)."""
        if not len(self.frequent):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.searchsorted(self.frequent, words).clip(max=len(self.frequent) - 1)
        return self.frequent[at] == words, self.uses[at]


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(ids, held out, tokens, their documents' places) of runs of documents.

    Upper-case ASCII letters are lowered; an end follows every document.
    """
    hasher = WordHasher()
    ids, held, found, size = [], [], [], 0

    def chunk() -> tuple:
        lengths = np.array([len(x) for x in found])
        return pa.chunked_array(ids).combine_chunks(), np.concatenate(held), np.concatenate(found), np.repeat(np.arange(len(found)), lengths)

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            ids.append(part.column(0))
            held.append(part.column(1).to_numpy(zero_copy_only=False).astype(bool))
            for value in part.column(2):
                data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                words = hasher(data | (((data - np.uint8(65)) < 26) * np.uint8(32))) & SHORT
                found.append(np.append(words, END))
                size += len(words) + 1
            if size >= CHUNK_TOKENS or len(found) > CHUNK_DOCS - 256:
                yield chunk()
                ids, held, found, size = [], [], [], 0
    if found:
        yield chunk()


def learn_words(rows: DataFrame, slices: int) -> tuple[Words, int]:
    """Counts over the training texts of (id, held_out, text), and the number of all tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held, tokens, places in read_chunks(batches):
            words, uses = np.unique(tokens[~held[places]], return_counts=True)
            part = (words % np.uint64(slices)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(slices + 1))
            out = [(s, six_bytes(words[order[a:b]]), uses[order[a:b]].astype("<u4").tobytes(), 0) for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
            out.append((0, b"", b"", len(tokens)))
            kinds = (("slice", pa.int32()), ("words", pa.binary()), ("uses", pa.binary()), ("tokens", pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*out, strict=True), kinds, strict=True)], names=[n for n, _ in kinds])

    schema = pa.schema([("all", pa.int64()), ("tokens", pa.int64()), ("classes", pa.list_(pa.int64())), ("kept", pa.list_(pa.int64())), ("frequent", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64()))])

    def total(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        words, where = np.unique(from_six_bytes(data["words"]), return_inverse=True)
        uses = np.bincount(where, joined(data["uses"], "<u4"), len(words)).astype(np.int64)
        top = np.argsort(-uses)[:1000]
        sums = np.bincount(class_of(uses), uses, CLASSES + 2).astype(np.int64)
        classes = [int((uses > 0).sum()), *count_classes(uses).tolist()]
        row = {"all": sum(data["tokens"]), "tokens": int(uses.sum()), "classes": classes, "kept": sums.tolist(), "frequent": words[top].astype(np.int64).tolist(), "uses": uses[top].tolist()}
        return pa.Table.from_pylist([row], schema=schema)

    counted = rows.mapInArrow(count, "slice int, words binary, uses binary, tokens long").groupBy("slice")
    spark_schema = "all long, tokens long, classes array<long>, kept array<long>, frequent array<long>, uses array<long>"
    found = materialise(counted.applyInArrow(total, spark_schema))
    adds = [F.sum(F.col(c)[n]).alias(f"{c}{n}") for c, size in (("classes", CLASSES + 2), ("kept", CLASSES + 2)) for n in range(size)]
    sums = found.agg(F.sum("all").alias("all"), F.sum("tokens").alias("tokens"), *adds).first().asDict()
    tokens = sums["tokens"] or 0
    kept = discounts(np.array([sums[f"classes{n}"] or 0 for n in range(1, CLASSES + 2)]))
    left = 1 - sum(kept[n] * (sums[f"kept{n}"] or 0) for n in range(1, CLASSES + 2)) / max(1, tokens)
    # At most a thousand words can make up a thousandth of the tokens each.
    often = found.select(F.explode(F.arrays_zip("frequent", "uses")).alias("w")).select("w.*").filter(F.col("uses") * 1000 > tokens)
    listed = sorted((r["frequent"], r["uses"]) for r in often.collect())
    frequent, uses = (np.array([x[n] for x in listed], np.int64) for n in (0, 1))
    return Words(tokens, sums["classes0"] or 0, kept, left, frequent.astype(np.uint64), uses), sums["all"] or 0


def score_texts(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from texts that are not ``held_out``. Scores are log10
    probabilities; ``base_score`` is that of add-one word frequencies. Null and
    wordless texts are their end alone. Rows that repeat a key are scored each.
    Without training texts, every word is unknown and certain.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known, everything = learn_words(rows, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // COUNTED_BYTES))
    slices = max(1, -(-everything // SLICE_TOKENS))
    id_kind = rows.schema["id"].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, (ids, held, tokens, places) in enumerate(read_chunks(batches)):
            before = np.concatenate([[END], tokens[:-1]])  # an end also opens the next document
            often, _ = known.find(tokens)
            dealt = np.where(often, mixed(tokens * PAIR + before), mixed(tokens)) % np.uint64(slices)
            order = np.lexsort((tokens, dealt)) if slices > 1 else np.argsort(tokens)
            bounds = np.searchsorted(dealt[order], np.arange(slices + 1, dtype=np.uint64))
            chunk = (TaskContext.get().partitionId() << 24) + number
            marked = (places + held[places] * HELD).astype("<u2")
            for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                first = s == chunk % slices  # the ids travel once
                if a == b and not first:
                    continue
                mine = order[a:b]
                begins = np.flatnonzero(np.diff(tokens[mine], prepend=np.uint64(0)) != 0)
                runs = np.diff(np.append(begins, len(mine)))
                blobs = (six_bytes(tokens[mine][begins]), runs.astype("<u4").tobytes(), six_bytes(before[mine]), marked[mine].tobytes(), np.packbits(held).tobytes() if first else None)
                columns = [pa.array([s], pa.int32()), pa.array([chunk], pa.int64()), *(pa.array([x], pa.binary()) for x in blobs)]
                columns.append(pa.array([ids.to_pylist() if first else None], pa.list_(ids.type)))
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "chunk", "words", "runs", "before", "places", "held", "ids"])

    part_schema = f"kind string, to long, ids array<{id_kind}>, held binary, a binary, b binary, c binary, classes array<long>"

    def weigh(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        runs = joined(data["runs"], "<u4").astype(np.int64)
        marked = joined(data["places"], "<u2").astype(np.int64)
        trained = marked < HELD
        row = np.repeat(np.arange(len(data["places"])), [len(p) // 2 for p in data["places"]])
        # Only texts with a word of this slice take part: (row of their chunk, place in it).
        texts, place = np.unique(row * HELD + marked % HELD, return_inverse=True)
        first = np.searchsorted(texts, np.arange(len(data["places"]) + 1) * HELD)
        del marked, row
        named, word = np.unique(from_six_bytes(data["words"]), return_inverse=True)
        word = np.repeat(word, runs)
        uses = np.bincount(word, trained, len(named)).astype(np.int64)
        often, listed = known.find(named)
        uses = np.where(often, listed, uses)
        before = from_six_bytes(data["before"])
        _, index, pair = np.unique(mixed(named[word] * PAIR + before), return_index=True, return_inverse=True)
        pairs = np.bincount(pair, trained, len(index)).astype(np.int64)
        count, met = uses[word], pairs[pair]
        seen = met > 0
        total = len(texts)
        value = np.where(seen, np.log10(np.maximum(met, 1)), np.log10(np.maximum(known.chance(uses), 1e-300))[word]) - np.log10(np.maximum(count, 1))
        sums = [np.bincount(place, value, total), np.bincount(place, np.log10(count + 1), total)]
        counts = [np.bincount(place, minlength=total), np.bincount(place, count > 0, total), *(np.bincount(place[class_of(met) == r], minlength=total) for r in range(1, CLASSES + 2))]
        sums, counts = np.stack(sums), np.stack(counts).astype("<u4")
        out = []
        for n, chunk in enumerate(data["chunk"]):
            here = slice(first[n], first[n + 1])
            out.append({"kind": "texts", "to": chunk, "ids": data["ids"][n], "held": data["held"][n], "a": sums[:, here].tobytes(), "b": zlib.compress(counts[:, here].tobytes(), 1), "c": (texts[here] % HELD).astype("<u2").tobytes(), "classes": None})
        out[0]["classes"] = count_classes(pairs).tolist()
        # For every context here: its bigrams by count, their sum, and the chance of their words.
        kept = np.flatnonzero(pairs)
        contexts, where = np.unique(before[index[kept]], return_inverse=True)
        found = pairs[kept]
        chance = np.bincount(where, known.chance(uses)[word[index[kept]]], len(contexts))
        numbers = np.stack([np.bincount(where, found, len(contexts)), *(np.bincount(where[found == r], minlength=len(contexts)) for r in range(1, CLASSES + 1))]).astype("<u4")
        asked = np.flatnonzero(~seen)
        for s, mine in groups((contexts % np.uint64(slices)).astype(np.int64)):
            out.append({"kind": "contexts", "to": s, "a": six_bytes(contexts[mine]), "b": zlib.compress(numbers[:, mine].tobytes(), 1), "c": chance[mine].astype("<f8").tobytes()})
        chunks = np.array(data["chunk"])
        for s, mine in groups((before[asked] % np.uint64(slices)).astype(np.int64)):
            text = texts[place[asked[mine]]]
            where_to = np.stack([chunks[text // HELD], text % HELD])
            out.append({"kind": "asked", "to": s, "a": six_bytes(before[asked[mine]]), "b": zlib.compress(where_to.astype("<i8").tobytes(), 1)})
        return pa.Table.from_pylist(out, schema=result_schema(data_type))

    data_type = _arrow_type(rows)
    posted = rows.mapInArrow(post, f"slice int, chunk long, words binary, runs binary, before binary, places binary, held binary, ids array<{id_kind}>")
    parts = materialise(posted.groupBy("slice").applyInArrow(weigh, part_schema))
    classes = parts.filter("classes is not null").agg(*[F.sum(F.col("classes")[n]).alias(f"n{n}") for n in range(CLASSES + 1)]).first()
    shares = discounts(np.array([x or 0 for x in classes]))

    def back_off(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        mine = [n for n, kind in enumerate(data["kind"]) if kind == "contexts"]
        asked = [n for n, kind in enumerate(data["kind"]) if kind == "asked"]
        contexts, where = np.unique(from_six_bytes([data["a"][n] for n in mine]), return_inverse=True)
        numbers = np.concatenate([np.frombuffer(zlib.decompress(data["b"][n]), "<u4").reshape(CLASSES + 1, -1) for n in mine], axis=1) if mine else np.zeros((CLASSES + 1, 0))
        total, *by_count = (np.bincount(where, x, len(contexts)) for x in numbers)
        chance = np.bincount(where, joined([data["c"][n] for n in mine], "<f8"), len(contexts))
        small = sum(r * n for r, n in enumerate(by_count, 1))
        left = sum(r * (1 - shares[r]) * n for r, n in enumerate(by_count, 1)) + (1 - KEPT) * (total - small)
        # log10 of the context's count times its backoff weight
        weight = np.log10(left / np.maximum(1 - chance, 1e-12))
        wanted = from_six_bytes([data["a"][n] for n in asked])
        to = np.concatenate([np.frombuffer(zlib.decompress(data["b"][n]), "<i8").reshape(2, -1) for n in asked], axis=1) if asked else np.zeros((2, 0), np.int64)
        at = np.searchsorted(contexts, wanted).clip(max=max(0, len(contexts) - 1))
        value = np.where(contexts[at] == wanted, weight[at], 0.0) if len(contexts) else np.zeros(len(wanted))
        out = []
        for chunk, here in groups(to[0]):
            places, which = np.unique(to[1][here], return_inverse=True)
            out.append({"kind": "more", "to": chunk, "a": places.astype("<i8").tobytes(), "b": np.bincount(which, value[here]).tobytes()})
        return pa.Table.from_pylist(out, schema=result_schema(data_type))

    answers = parts.filter("kind in ('contexts', 'asked')").groupBy("to").applyInArrow(back_off, part_schema)

    def finish(table: pa.Table) -> pa.Table:
        data = table.to_pydict()
        listed = next(n for n, ids in enumerate(data["ids"]) if ids is not None)
        ids = data["ids"][listed]
        held = np.unpackbits(np.frombuffer(data["held"][listed], np.uint8), count=len(ids)).astype(bool)
        sums, counts = np.zeros((2, len(ids))), np.zeros((CLASSES + 3, len(ids)), np.int64)
        for n, kind in enumerate(data["kind"]):
            if kind == "texts":
                places = np.frombuffer(data["c"][n], "<u2")
                sums[:, places] += np.frombuffer(data["a"][n]).reshape(2, -1)
                counts[:, places] += np.frombuffer(zlib.decompress(data["b"][n]), "<u4").reshape(CLASSES + 3, -1)
            else:
                sums[0][np.frombuffer(data["a"][n], "<i8")] += np.frombuffer(data["b"][n])
        score = sums[0] + np.log10(shares[1:]) @ counts[2:]
        base = sums[1] - counts[0] * np.log10(known.tokens + known.distinct + 1)
        columns = [pa.array(ids, data_type), pa.array(held), pa.array(counts[0]), pa.array(counts[1]), pa.array(np.full(len(ids), known.tokens, np.int64)), pa.array(base), pa.array(score)]
        return pa.Table.from_arrays(columns, names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    whole = parts.filter("kind = 'texts'").union(answers).groupBy("to")
    scored = whole.applyInArrow(finish, f"id {id_kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", key)


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)


def result_schema(id_type: pa.DataType) -> pa.Schema:
    """Columns of what slices hand on; which are filled depends on the kind."""
    binary = [(n, pa.binary()) for n in ("held", "a", "b", "c")]
    return pa.schema([("kind", pa.string()), ("to", pa.int64()), ("ids", pa.list_(id_type)), *binary, ("classes", pa.list_(pa.int64()))])
