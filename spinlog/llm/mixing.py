"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target size in words. Complete epochs over the source come
first; the rest of the target is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until their sizes reach the rest.

The sample of a source is described by one cut: the last key taken. Finding it
sorts only the slice of keys in which the running size reaches the rest, and
applying it needs one row per source. Those rows go to the documents while the
sources, which are counted first, are few; beyond that, each source's documents
are split over tasks. So no source is sorted or gathered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spinlog.llm.text import word_count
from spinlog.session import materialise

SLICE_ROWS = 50_000
# Up to this many sources, their rows (some 100 bytes each) are sent to every task.
FEW_SOURCES = 100_000
SPLITS = 32


def quality_weight(text: Column, words: Column) -> Column:
    """A weight from 0.25 to 1 by characters per word: prose has 4 to 10, with the space."""
    mean = F.coalesce(F.length(text), F.lit(0)) / F.greatest(words, F.lit(1))
    return F.when(mean.between(4, 10), 1.0).when(mean.between(3, 14), 0.5).otherwise(0.25)


def join_sources(docs: DataFrame, source: str, spread: str, sources: DataFrame, key: str) -> DataFrame:
    """``docs`` with their source's row of ``sources``, a materialised table with one row per ``key``.

    Null is a source. Documents whose source is not listed stay, with nulls.
    If there are many sources, the column ``spread`` tells documents apart.
    """
    same = F.col(source).eqNullSafe(F.col(key))
    if sources.count() <= FEW_SOURCES:
        return docs.join(F.broadcast(sources), same, "left")
    salted = docs.withColumn("__split", F.pmod(F.xxhash64(spread), F.lit(SPLITS)).cast("int"))
    copies = sources.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    return salted.join(copies, same & (F.col("__split") == F.col("__copy")), "left").drop("__split", "__copy")


def draw_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential key that only the id, the weight and the seed decide."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11)
    return -F.log((bits.cast("double") + 0.5) / F.lit(float(2**53))) / weight


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets from one row per source: (source, source_size, ...).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes; a target stops at ``most`` times its source's
    size and the excess is shared by weight among the rest. With sources in
    the order of cap to weight, each is capped exactly if an equal level over
    it and all later ones would exceed its cap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights))))).withColumn(
        "most", F.col("source_size") * F.lit(float(most))
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(later))
    capped = F.col("level") * F.col("weight") >= F.col("most")
    common = F.max(F.when(~capped, F.col("level"))).over(everything)
    return level.withColumn("common", common).withColumn(
        "target", F.when(capped, F.col("most")).otherwise(F.col("common") * F.col("weight"))
    ).drop("weight", "most", "level", "common")


def plan_mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """One row per source: source, source_size, target, epochs, cut_key, cut_id.

    ``quality`` is a positive weight of each document, such as a score of a
    column of ``docs``: twice the weight makes the partial selection take it
    earlier. Null weighs 1. Without it the form of the text decides. Documents
    with equal ids and weights share one draw, so ids should be distinct.

    A document is taken ``epochs`` times, and once more if (its key, its id)
    is not above (cut_key, cut_id); a null cut takes none. Documents without
    words have size 0 and never move a cut.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"), word_count(F.col(text)).alias("size"), _given(quality).alias("quality")
    )
    key = draw_key(F.col("doc_id"), F.coalesce("quality", quality_weight(F.col("text"), F.col("size"))), seed)
    keyed = materialise(sized.select("doc_id", "source", "size", key.alias("key")))
    per_source = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(per_source, weights, share, most)
    targets = materialise(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("slices", F.ceil(F.col("docs") / SLICE_ROWS))
    )
    here = join_sources(keyed, "source", "key", targets.select(F.col("source").alias("its"), "rest", "slices"), "its").filter("rest > 0")
    # Exponential keys rise through these slices, each about as full as the next.
    sliced = here.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * F.col("slices")))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .filter("before < rest and before + size >= rest")
        .select(F.col("source").alias("s"), F.col("slice").alias("p"), "before")
    )
    inside = sliced.join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
    ordered = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # The document that crosses the rest is taken if at most half of it is over.
    cuts = (
        inside.withColumn("upto", F.col("before") + F.sum("size").over(ordered))
        .withColumn("over", F.col("upto") - F.col("rest"))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("over") * 2 <= F.col("size"), F.struct("key", "doc_id"))).alias("last"),
            F.min(F.struct("key", "doc_id")).alias("first"),
        )
        # If even the first of the slice is too much, the cut lies just before it.
        .select(
            F.col("source").alias("c"),
            F.coalesce(F.col("last.key"), F.col("first.key")).alias("cut_key"),
            F.when(F.col("last").isNotNull(), F.col("last.doc_id")).alias("cut_id"),
        )
    )
    planned = targets.join(cuts, F.col("source").eqNullSafe(F.col("c")), "left").select(
        "source", "source_size", "target", F.col("epochs").cast("long").alias("epochs"), "cut_key", "cut_id"
    )
    return materialise(planned)


def _given(quality: Column | None) -> Column:
    """A caller's weights, 1 where they are null; all null if there are none."""
    return F.lit(None).cast("double") if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """``docs`` with __size, __copies and their source's row of ``plan`` (as __source_size, __target).

    Seed, columns and quality must be those of the plan. Null texts have size 0,
    null sources are a source.
    """
    sized = docs.withColumn("__size", word_count(F.col(text)))
    weight = F.coalesce(_given(quality), quality_weight(F.col(text), F.col("__size")))
    keyed = sized.withColumn("__key", draw_key(F.col(doc_id), weight, seed))
    cuts = plan.select(*[F.col(c).alias(f"__{c}") for c in plan.columns])
    joined = join_sources(keyed, source, "__key", cuts, "__source")
    drawn = (F.col("__key") < F.col("__cut_key")) | ((F.col("__key") == F.col("__cut_key")) & (F.col(doc_id) <= F.col("__cut_id")))
    copies = F.col("__epochs") + F.when(drawn, 1).otherwise(0)
    return joined.withColumn("__copies", copies).drop("__key", "__source", "__epochs", "__cut_key", "__cut_id")
