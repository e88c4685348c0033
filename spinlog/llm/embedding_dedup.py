"""Near-duplicate vectors by spherical k-means cells and blocked cosines.

Centroids are learnt from a bounded sample. A vector lives in the cell of its
nearest centroid and visits those whose border is near enough for a linked
vector to lie beyond it. Within a cell, residents
are compared with residents and visitors in blocks of bounded size; a cell
that holds most of the vectors is many blocks, and so many tasks. Equal
vectors are one throughout and counted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.components import connected_components
from spinlog.session import materialise

BLOCK_ROWS = 1024
SAMPLE_ROWS = 20_000


def spherical_k_means(points: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Unit centroids of unit ``points``; fewer if there are fewer points."""
    random = np.random.default_rng(3)
    centroids = points[random.permutation(len(points))[:cells]]
    for _ in range(steps):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def border_reach(sample: np.ndarray, similarity: float) -> float:
    """How near to a border a vector must be to visit the cell beyond it.

    Two linked vectors differ by at most sqrt(2 - 2 * similarity), so one of
    them is within half of that of any border between them. Where vectors
    spread over many dimensions, a difference has only a small part along the
    line between two centroids: 3.5 standard deviations of it are enough then,
    and the cells visited stay few. Up to 12 dimensions nothing is taken off.
    """
    spread = sample.T @ sample
    dimensions = np.trace(spread) ** 2 / max((spread**2).sum(), 1e-300)
    return math.sqrt(max(2 - 2 * similarity, 0)) / 2 * min(1.0, 3.5 / math.sqrt(max(dimensions, 1.0)))


def visited(units: np.ndarray, centroids: np.ndarray, reach: float) -> np.ndarray:
    """Which cells each unit vector lives in or visits."""
    near = units @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    return near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-9


def linked_pairs(units: np.ndarray, home: np.ndarray, blocks: np.ndarray, cell: int, centroids: np.ndarray, similarity: float, reach: float) -> np.ndarray:
    """Which vectors of one pair of blocks are linked and not counted in another cell.

    Two residents meet here alone. A resident and a visitor are counted here
    unless they also meet in the visitor's own cell and that has a smaller number.
    """
    links = units @ units.T >= similarity
    np.fill_diagonal(links, False)
    if blocks.min() != blocks.max():
        links &= blocks[:, None] != blocks[None, :]
    here = home == cell
    visits = visited(units, centroids, reach)[:, home] if not here.all() else None
    if visits is not None:
        once = here[:, None] & ~here[None, :] & ~(visits & (home < cell)[None, :])
        links &= (here[:, None] & here[None, :]) | once | once.T
    return links


def spanning_labels(links: np.ndarray) -> np.ndarray:
    """For each row, the number of the first row that links reach."""
    labels = np.arange(len(links))
    while True:
        least = np.minimum(labels, np.where(links, labels[None, :], len(links)).min(axis=1, initial=len(links)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def near_duplicate_vectors(
    rows: DataFrame, key: str, vector: str, group: str, similarity: float = 0.93
) -> DataFrame:
    """One row per vector: the key, n_links, component_id, kept.

    Vectors of one ``group`` value are linked if their cosine, in double
    precision, is at least ``similarity``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the least key reachable and the
    vector with that key is ``kept``. Vectors that are null, empty or zero, that
    hold null or non-finite components, or whose group is null link with
    nothing. Shorter vectors count as filled up with zeros. Links between cells
    are complete for vectors that spread over up to 12 dimensions; beyond that,
    fewer than one in a thousand of those across a border can be missed.
    """
    base = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.col("group").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf))), F.lit(False))
    usable = sound & F.exists("v", lambda x: x != 0)
    classes = materialise(
        base.filter(usable).groupBy("group", "v").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    total, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    cells = max(1, round(math.sqrt(total) / 16))
    sample = classes.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE_ROWS).toArrow()["v"].to_pylist()

    def unit(vectors: list) -> np.ndarray:
        points = np.zeros((len(vectors), width))
        for number, v in enumerate(vectors):
            points[number, : len(v)] = v
        points /= np.maximum(np.abs(points).max(axis=1, keepdims=True), 1e-300)  # so that squares neither vanish nor overflow
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)

    points = unit(sample)
    centroids = spherical_k_means(points, cells) if sample else points
    reach = border_reach(points, similarity)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                units = unit(part.column("v").to_pylist())
                near = units @ centroids.T
                who, cell = np.nonzero(visited(units, centroids, reach))
                columns = [part.column(n).take(pa.array(who)) for n in ("group", "node", "copies")]
                homes = pa.array(near.argmax(axis=1)[who], pa.int32())
                data = pa.array([units[i].tobytes() for i in who], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cell, pa.int32()), homes, data], names=["group", "node", "copies", "cell", "home", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    placed = materialise(
        classes.mapInArrow(assign, f"group {kinds['group']}, node {kinds['node']}, copies long, cell int, home int, unit binary")
    )
    # A cell of n rows is cut into blocks, and every pair of its blocks is one group.
    sizes = placed.groupBy("group", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocked = placed.join(sizes, ["group", "cell"]).withColumn("block", F.pmod(F.xxhash64("node", "unit"), "blocks"))
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", "cell", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "copies", "home", "unit"
    )

    def compare(table: pa.Table) -> pa.Table:
        units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(table), -1)
        home, blocks, cell = table["home"].to_numpy(), table["block"].to_numpy(), table["cell"][0].as_py()
        links = linked_pairs(units, home, blocks, cell, centroids, similarity, reach)
        counts = links @ table["copies"].to_numpy()
        first = spanning_labels(links)
        found = np.flatnonzero(counts)
        nodes = table["node"]
        return pa.table({"node": nodes.take(pa.array(found)), "n": pa.array(counts[found], pa.int64()), "first": nodes.take(pa.array(first[found]))})

    node = kinds["node"]
    links = materialise(paired.groupBy("group", "cell", "a", "b").applyInArrow(compare, f"node {node}, n long, first {node}"))
    parts = connected_components(links, "node", "first")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    named = (
        classes.join(counts, "node", "left").join(parts, "node", "left")
        .select("group", "v", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    found = base.filter(usable).join(named, ["group", "v"]).select("key", "n", "component")
    alone = base.filter(~usable).select("key", F.lit(0).cast("long").alias("n"), F.col("key").alias("component"))
    return found.union(alone).select(
        F.col("key").alias(key), F.col("n").alias("n_links"), F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept")
    )
