"""Vector search and vector near-duplicates against comparing all pairs."""

import numpy as np
import pytest

from spinlog.llm import bit_sliced, embedding_dedup

ROWS = "vec_id long, embedding array<float>, label int"


def vectors(count=400, width=12):
    """Random unit vectors, a third of them near or exact copies, and odd rows."""
    draw = np.random.default_rng(3)
    found = draw.normal(size=(count, width))
    for n in range(0, count, 3):
        found[n] = found[n % 30] + draw.normal(size=width) * (0.0 if n % 2 else 0.1)
    found /= np.linalg.norm(found, axis=1)[:, None]
    rows = [(n, [float(x) for x in v.astype(np.float32)], n % 2) for n, v in enumerate(found)]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width]
    return rows + [(count + n, v, 0) for n, v in enumerate(odd)] + [(count + 50, rows[0][1], None)]


@pytest.mark.parametrize("block_rows", [16_384, 64])
def test_search_equals_sorting_all_scores(spark, monkeypatch, block_rows):
    rows = vectors()
    frame = spark.createDataFrame(rows, ROWS).repartition(3)
    index = bit_sliced.build_index(frame, "vec_id", "embedding", block_rows=block_rows)
    found = {}
    for r in bit_sliced.top_k(index, frame.filter("vec_id % 50 = 0"), "vec_id", "embedding").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.key, r.score))
    usable = {n: np.floor(1024 * np.array(v, float)).astype(int) for n, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    for n in (n for n in usable if n % 50 == 0):
        best = sorted(((-int(usable[n] @ v), m) for m, v in usable.items() if m != n))[:10]
        assert sorted(found.pop(n)) == [(rank, m, -s) for rank, (s, m) in enumerate(best, 1)]
    assert not found


@pytest.mark.parametrize("block_rows", [1024, 50])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = vectors()
    frame = spark.createDataFrame(rows, ROWS)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame, "vec_id", "embedding", "label").collect()}
    assert len(found) == len(rows)
    unit = {n: (np.array(v) / np.linalg.norm(v), g) for n, v, g in rows if v and None not in v and np.isfinite(v).all() and any(v) and g is not None}
    links = {n: [m for m, (w, h) in unit.items() if m != n and g == h and v @ w >= 0.93] for n, (v, g) in unit.items()}
    least = {n: n for n in found}
    for _ in range(len(rows)):
        now = {n: min([least[n], *(least[m] for m in links.get(n, []))]) for n in found}
        if now == least:
            break
        least = now
    for n, r in found.items():
        assert (r.n_links, r.component_id, r.kept) == (len(links.get(n, [])), least[n], least[n] == n)


@pytest.mark.parametrize("lengths", [(2,), (2, 3, 5)])
def test_no_link_is_lost_at_the_borders_of_cells(spark, lengths):
    draw = np.random.default_rng(8)
    points = [draw.normal(size=lengths[n % len(lengths)]).round(3) for n in range(3000)]
    frame = spark.createDataFrame([(n, p.tolist(), 0) for n, p in enumerate(points)], ROWS)
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(frame, "vec_id", "embedding", "label").collect()}
    filled = np.zeros((len(points), max(lengths)))
    for n, p in enumerate(points):
        filled[n, : len(p)] = p / np.linalg.norm(p)
    assert found == dict(enumerate(((filled @ filled.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_empty_tables(spark):
    frame = spark.createDataFrame([], ROWS)
    assert embedding_dedup.near_duplicate_vectors(frame, "vec_id", "embedding", "label").count() == 0
    assert bit_sliced.top_k(bit_sliced.build_index(frame, "vec_id", "embedding"), frame, "vec_id", "embedding").count() == 0
