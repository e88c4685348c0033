"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC instants; make the session zone agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage is cut there (``DataFrame.checkpoint``) and scratch outputs of a
    run live under it, so they survive the loss of any executor. Where the
    setting is absent, the SparkContext's own checkpoint folder is used.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark_context(spark)
        root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; the jobs need a shared folder for "
            "checkpoints and run outputs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/spinlog/{purpose}-{uuid.uuid4().hex}"


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage in the shared checkpoint folder.

    Used before writing to a table the plan also reads, and wherever two
    branches must see the same rows. The SparkContext takes its checkpoint
    folder from the session setting when it has none yet.
    """
    sc = spark_context(df.sparkSession)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stage(df: DataFrame, purpose: str, **measures: Column) -> tuple[DataFrame, dict]:
    """``df`` computed once into a Parquet folder under the checkpoint root, and measures of it.

    Like :func:`materialise`, for wide rows of which later steps read a few
    columns. ``measures`` are aggregates, taken while the rows are written.
    """
    path, seen = new_run_dir(df.sparkSession, purpose), Observation()
    measured = df.observe(seen, *[value.alias(name) for name, value in measures.items()]) if measures else df
    measured.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), dict(seen.get) if measures else {}
