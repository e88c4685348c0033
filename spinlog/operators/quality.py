"""Key, uniqueness and foreign-key checks of the stored tables.

Parquet tables enforce no constraints, so the loads keep them by construction
(anti-joins, one writer) and this check counts what slipped through. Every
rule is an aggregate over the key columns only; the result is one row per
rule, zeros included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.schemas import PRIMARY_KEYS
from spinlog.sources.tables import TableStore


def _key_violations(df: DataFrame, keys: list[str], table: str, rule: str, nulls_count: bool) -> DataFrame:
    """Rows with a null key (when ``nulls_count``) plus non-null rows beyond the first per key."""
    keyed = df.select(*keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    dups = (
        keyed.where(~any_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select((F.col("n") - 1).alias("v"))
    )
    parts = dups
    if nulls_count:
        parts = parts.unionByName(keyed.where(any_null).select(F.lit(1).cast("long").alias("v")))
    return parts.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def check_constraints(store: TableStore) -> DataFrame:
    """table_name, rule, violations for every primary key, unique MBID and the genres foreign key."""
    results = [
        _key_violations(store.table(table), keys, table, "primary_key", nulls_count=True)
        for table, keys in PRIMARY_KEYS.items()
    ]
    results.append(
        _key_violations(store.table("acousticbrainz_data"), ["mbid"], "acousticbrainz_data", "unique_mbid", False)
    )
    genres = store.scan("genres", ["artist_id"]).where(F.col("artist_id").isNotNull())
    orphans = genres.join(store.scan("artist_data", ["artist_id"]).distinct(), "artist_id", "left_anti")
    results.append(
        orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit("genres").alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"
        )
    )
    return reduce(DataFrame.unionByName, results)
