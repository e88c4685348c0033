"""Named queries over a folder of tables: each applies one operator of this
package to the whole of its table and derives digest columns from the result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import (
    bit_sliced,
    chat,
    embedding_dedup,
    html_text,
    katz,
    minhash,
    mixing,
    packing,
    repeats,
    resampling,
    sharding,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str, parts: int) -> Column:
    """Whether a row is kept from training, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 2


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    machine = toxicity.learn_toxicity(docs, labels.filter(~held_out("doc_id", 4)))
    scored = docs.select(
        "doc_id", F.coalesce(held_out("doc_id", 4), F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), machine).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document by a bigram model of six sevenths of them."""
    return katz.score_texts(_table(spark, folder, "documents"), "doc_id", "text", held_out("doc_id", 7))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one kept."""
    return minhash.near_duplicates(_table(spark, folder, "documents")).drop("print")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight equal shards by id, and where a ninth shard would put them."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sized, "doc_id", dict.fromkeys(range(8), 1.0))
    grown = sharding.rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(9), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.plan_mix(docs))
    return mixed.select(
        "doc_id",
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__size") * F.col("__copies")).alias("taken"),
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, one row per piece."""
    file = tokenizer_file()
    packed = packing.pack_documents(_table(spark, folder, "documents"), lambda: packing.encoder_of(file))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product of every hundredth vector."""
    rows = _table(spark, folder, "embeddings")
    found = bit_sliced.top_k(bit_sliced.build_index(rows, "vec_id", "embedding"), rows.filter("vec_id % 100 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), "score")


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.learn_layouts(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the drawn ones."""
    found = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page by its URL: by a rule, or by trees that learnt from the rules."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.learn_urls(url_filter.rule_labels(pages, URL_RULES))
    judged = url_filter.judge_urls(pages, URL_RULES, model)
    return judged.select("page_id", *[F.col(f"__{name}").alias(name) for name in ("host", "path", "rule", "verdict")])


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Digests of the periodic runs of every document, and its longest run.

    One row per document: doc_id, n_runs, then start, length, period and
    exponent_milli of the longest run (ties: smallest start, then period; null
    without runs), runs_sha256 over all runs as lines, and collapsed_sha256.
    """
    found = docs.select("doc_id", repeats.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.runs", "r.collapsed")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    length, start, period = best["length"], -best["before"], -best["shorter"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def summarise_chats(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text.

    One row per conversation: conv_id, n_turns, turns_sha256 over role and text
    of each turn, loss_chars and loss_sha256 over what the loss covers, and
    formatted_chars. Digests grow turn by turn, so that no conversation is held.
    """
    formatted = chat.format_turns(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list | None = None

        def done(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*([r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows), strict=True))
            kinds = [schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        schema = None
        for batch in batches:
            schema, ready = batch.schema, []
            for conversation, rendered, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != conversation:
                    if current:
                        ready.append(current)
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in chat.parse(rendered):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                if length:
                    covered = chat.unescape(rendered[start : start + length])
                    current[3] += len(covered)
                    current[4].update(covered.encode())
                current[5] += len(rendered)
            if ready:
                yield done(ready, schema)
        if current:
            yield done([current], schema)

    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
