"""Row numbers within a group that do not put a whole group in one task.

``row_number()`` over ``partitionBy(group)`` sends every row of a group to
one task; a listener holding a third of all plays would then be numbered by a
single core. Here rows are range-partitioned on (group, order...), which
splits a large group over several partitions at sampled boundaries; rows are
numbered by their place in the sorted partition, and each (partition, group)
slice is shifted by its start and the sizes of the group's earlier slices.

The sampled boundaries depend on the order rows arrive in, which can change
between two evaluations of a shuffled input, so the numbered rows are
stored once in the shared folder before shifts are derived from them. Only the
shifts (at most partitions + groups rows) are joined back; they are stored
too, so that Spark sees how few they are and leaves the numbered rows in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.session import stage

_PLACE = "_slice_place"
_SIZE = "_slice_size"
_FIRST = "_slice_first"


def index_within(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str,
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group`` value, ascending by ``order``.

    ``order`` must make rows unique within a group. ``partitions`` defaults
    to the session's shuffle partitions. ``distinct`` takes equal rows once,
    without a shuffle of their own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k).asc_nulls_first() for k in (group, *order)]
    dealt = df.repartitionByRange(n, *keys)
    ordered = (dealt.distinct() if distinct else dealt).sortWithinPartitions(*keys)
    placed, _ = stage(ordered.withColumn(_PLACE, F.monotonically_increasing_id()), "slices")
    part = F.shiftright(_PLACE, 33)  # these ids count up from partition * 2^33
    slices = placed.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.min(_PLACE).alias(_FIRST), F.count(F.lit(1)).alias(_SIZE)
    )
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)) - F.col(_FIRST)
    shifts, _ = stage(slices.select("_part", "_group", shift.alias("_shift")), "shifts")
    numbered = placed.join(shifts, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return numbered.select(*df.columns, (F.col(_PLACE) + F.col("_shift")).cast("long").alias(name))
