"""Stages of the document pipeline: each takes (spark, docs, folder).

``docs`` has the columns of the documents table, and possibly more; ``folder``
holds the other tables. All stages but the last return columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import minhash, mixing, packing, toxicity
from spinlog.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a machine trained on the labels does not call toxic.

    Null and empty texts stay.
    """
    machine = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity.toxicity(F.col("text"), machine) < toxicity.TOXIC)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; repeated rows become one.

    Documents without words are no copies of each other and stay.
    """
    kept = minhash.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("__id"), F.col("print").alias("__kept")).distinct()
    printed = docs.withColumn("__print", minhash.text_print(F.col("text")))
    found = printed.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__kept")), "left_semi")
    return found.dropDuplicates(["doc_id", "__print"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them, up to twice."""
    mixed = mixing.mix_sources(docs, mixing.plan_mix(docs)).filter("__copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048 tokens."""
    file = tokenizer_file()
    return packing.pack_documents(docs, lambda: packing.encoder_of(file))
