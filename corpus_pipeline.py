"""The document pipeline: filter, de-duplicate, mix, pack.

Each stage takes (spark, docs, folder) and returns the documents it keeps, but
for the last, which returns packed pieces. ``run`` writes every stage's result
as Parquet under the session's checkpoint folder and reads it back for the
next, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.llm import stages
from spinlog.session import new_run_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{place}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
