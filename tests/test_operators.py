"""Operators checked against brute-force versions on small inputs with odd rows."""

import json
from datetime import datetime, timedelta, timezone

from spinlog.operators import enrich as E
from spinlog.operators import plays as P
from spinlog.operators.indexing import index_within
from spinlog.sources import lookups
from spinlog.sources import pages as pages_source


def test_index_within_takes_equal_rows_once(spark):
    df = spark.createDataFrame([(g, o) for g in (None, "a") for o in range(40)] * 3, "g string, o int").repartition(5)
    rows = index_within(df, "g", ["o"], "idx", partitions=7, distinct=True).collect()
    assert len(rows) == 80 and all(r.o == r.idx for r in rows)


def test_index_within_splits_a_hot_group(spark):
    # One listener holds most rows, so it spans several range partitions.
    rows = [(1, i, f"t{i:05d}") for i in range(3000)] + [(2, i, f"t{i:05d}") for i in range(40)] + [(3, 5, "a")]
    df = spark.createDataFrame(rows, "g long, o long, t string")
    got = {(r.g, r.o): r.idx for r in index_within(df, "g", ["o", "t"], "idx", partitions=7).collect()}
    for g in (1, 2, 3):
        ordered = sorted((o, t) for gg, o, t in rows if gg == g)
        for i, (o, _) in enumerate(ordered):
            assert got[(g, o)] == i


# Pages, tracks and lookup responses in these tests are made up for the tests.


def _page(listener, fetched, items):
    return (listener, fetched, json.dumps({"items": items}))


def _item(played_at, tid, name="n", artists=(("a1", "A"),)):
    track = None if tid is ... else {"id": tid, "name": name, "artists": [{"id": i, "name": n} for i, n in artists]}
    return {"played_at": played_at, "track": track}


def test_play_items_and_rejects(spark):
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    pages = spark.createDataFrame(
        [
            _page(1, t0, [_item("2024-01-01T01:00:00Z", "x"), _item("2024-01-01T00:30:00Z", ""), _item("bad", "y")]),
            _page(1, t0, [_item("2024-01-01T01:00:00Z", "x"), _item("2024-01-01T00:30:00Z", ""), _item("bad", "y")]),
            _page(2, t0, [_item("2024-01-01T01:00:00Z", ...), _item("2024-01-01T02:00:00Z", None)]),
            (3, t0, '{"items": [{"played_at": "2024-01-01T01:00:00Z", "tr'),
            _page(4, t0, []),
        ],
        "listener_id bigint, fetched_at timestamp, body string",
    )
    items = pages_source.play_items(pages)
    rejects = {(r.listener_id, r.pos): r.reason for r in P.rejected_items(items).collect()}
    assert rejects == {(1, 1): "empty_id", (2, 0): "no_track", (2, 1): "no_id"}
    flat = P.flatten_plays(items).collect()
    assert sorted((r.listener_id, r.pos) for r in flat) == [(1, 0), (1, 2)]
    assert pages_source.unparseable_pages(pages_source.parse_play_pages(pages)).count() == 1
    valid = pages_source.valid_items(pages)
    assert valid.count() == 2


def test_collapse_and_new_plays(spark):
    t0 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    t1 = t0 + timedelta(hours=1)
    pages = spark.createDataFrame(
        [
            _page(1, t1, [_item("2024-01-01T10:00:00.000Z", "late-name"), _item("2024-01-01T09:00:00Z", "b")]),
            _page(1, t0, [_item("2024-01-01T10:00:00Z", "first"), _item("2024-01-01T08:00:00Z", "c")]),
            _page(2, t0, [_item("2024-01-01T10:00:00Z", "other-listener")]),
        ],
        "listener_id bigint, fetched_at timestamp, body string",
    )
    valid = pages_source.valid_items(pages)
    collapsed = {(r.listener_id, r.played_at): r.track_id for r in P.collapse_plays(valid).collect()}
    assert collapsed == {
        (1, "2024-01-01T10:00:00Z"): "first",
        (1, "2024-01-01T09:00:00Z"): "b",
        (1, "2024-01-01T08:00:00Z"): "c",
        (2, "2024-01-01T10:00:00Z"): "other-listener",
    }
    stored = spark.createDataFrame(
        [(1, "2024-01-01T09:00:00Z", "b", datetime(2024, 1, 1, 9, tzinfo=timezone.utc))],
        "listener_id bigint, played_at string, track_id string, played_ts timestamp",
    )
    new = P.newer_than_marks(valid, stored)
    assert sorted((r.listener_id, r.track_id) for r in new.collect()) == [(1, "first"), (1, "late-name"), (2, "other-listener")]
    check = P.validate_batch(new).first()
    assert (check.n_items, check.n_plays, check.n_conflicts, check.verdict) == (3, 2, 1, "conflict")


def test_decisions_follow_the_first_answer(spark):
    log = spark.createDataFrame(
        [
            ("A", 1, 429, None),
            ("A", 2, 200, '{"recordings": [{"id": "m1"}, {"id": "m2"}]}'),
            ("A", 2, 200, '{"recordings": [{"id": "m1"}, {"id": "m2"}]}'),
            ("B", 1, 429, None),
            ("C", 1, 503, None),
            ("C", 2, 200, '{"recordings": [{"id": "m1"}]}'),
            ("D", 1, 200, '{"recordings": []}'),
            ("E", 1, 200, '{"recor'),
        ],
        "isrc string, attempt int, status int, body string",
    )
    recordings = lookups.read_recording_lookups(log)
    out = {r.isrc: (r.outcome, r.mbid, r.attempt) for r in E.resolve_recordings(recordings).collect()}
    assert out == {
        "A": ("resolved", "m1", 2),
        "B": ("pending", None, None),
        "C": ("error", None, 1),
        "D": ("no_recording", None, 1),
        "E": ("no_recording", None, 1),
    }
    retry = {r.isrc: r.outcome for r in E.resolve_recordings(recordings, retry_server_errors=True).collect()}
    assert retry["C"] == "resolved"
    owners = {r.mbid: (r.isrc, r.n_isrcs) for r in E.mbid_to_isrc(E.resolve_recordings(recordings, True)).collect()}
    assert owners == {"m1": ("C", 2)}
    tries = {r.key: r.tries for r in E.settle_attempts(recordings, "isrc", "isrc").collect()}
    assert tries == {"A": 2, "C": 1, "D": 1, "E": 1}
