"""Repairs, second chances for failed lookups and publishing, on small made-up tables."""

import json
from datetime import date, datetime, timezone

import pytest

from spinlog import jobs, schemas
from spinlog.plans import repair
from spinlog.sources.tables import TableStore, init_tables

AT = datetime(2024, 1, 7, 20, 0, tzinfo=timezone.utc)


def _play(listener, text, track):
    return listener, text, track, AT, date(2024, 1, 7)


def _song(track, artist, isrc=None):
    return track, f"song {track}", "", None, None, 1, artist, None, isrc


def _features(isrc, mbid, danceability=None):
    return isrc, mbid, danceability, None, None, None, None, None, None


def _store(spark, root, **tables):
    store = TableStore(spark, str(root))
    init_tables(store)
    with store.commit() as change:
        for name, rows in tables.items():
            change.append(name, spark.createDataFrame(rows, schemas.STORED_TABLES[name]))
    return store


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_repair_stores_plays_once_and_recovers_what_pages_hold(spark, tmp_path):
    store = _store(
        spark,
        tmp_path / "store",
        plays=[_play(1, "x", "t1"), _play(1, "x", "t1"), _play(2, "x", "t2"), _play(2, "y", "t3")],
        song_data=[_song("t1", "a1")],
        genres=[("a9", "pop")],
    )
    items = [
        {"played_at": "2024-01-07T19:00:00Z", "track": {"id": "t2", "name": "first", "artists": [{"id": "a2", "name": "A2"}]}},
        {"played_at": "2024-01-07T20:00:00Z", "track": {"id": "t2", "name": "later", "artists": [{"id": "a1", "name": "A1"}]}},
    ]
    pages = spark.createDataFrame([(1, AT, json.dumps({"items": items}))] * 2, schemas.PLAY_PAGES)
    artists = spark.createDataFrame([(AT, json.dumps({"artists": [{"id": "a2", "genres": ["rock"]}]}))], schemas.ARTIST_PAGES)
    lost = [("artist", "a9", "lost", None), ("song", "t3", "lost", None)]
    found = [("artist", "a1", "recovered", "A1"), ("artist", "a2", "recovered", "A2"), ("song", "t2", "recovered", "first")]
    assert _rows(repair.repair_tables(store, pages, artists)) == sorted(lost + found)
    assert store.table("plays").count() == 3
    assert _rows(store.scan("song_data", ["track_id", "artist_id"])) == [("t1", "a1"), ("t2", "a2")]
    assert _rows(store.table("genres")) == [("a2", "rock"), ("a9", "pop")]
    assert _rows(repair.repair_tables(store, pages, artists)) == lost


def test_written_off_recordings_come_back_once(spark, tmp_path):
    store = _store(
        spark,
        tmp_path / "store",
        acousticbrainz_data=[_features("i1", "m1", "danceable"), _features("i2", "m2"), _features("i9", "m9")],
        failed_isrcs=[("i3", AT), ("i4", AT)],
        invalid_mbids=[("m5", "i5", AT), ("m6", "i1", AT)],
    )
    found = json.dumps({"highlevel": {"danceability": {"value": "danceable"}}})
    recordings = [("i3", 1, 500, None), ("i3", 2, 200, '{"recordings": [{"id": "m5"}]}'), ("i4", 1, 200, '{"recordings": []}')]
    # i3 and i5 share m5; i1 already has features; m9 was answered without any feature.
    features = [("m2", 1, 200, found), ("m2", 2, 429, None), ("m5", 1, 404, None), ("m5", 2, 200, found), ("m6", 1, 200, found), ("m9", 1, 200, "{}")]
    logs = [spark.createDataFrame(recordings, schemas.RECORDING_LOOKUPS), spark.createDataFrame(features, schemas.FEATURE_LOOKUPS)]
    back = [_features("i2", "m2", "danceable"), _features("i5", "m5", "danceable")]
    assert _rows(repair.recover_failures(store, *logs)) == back
    assert _rows(store.table("acousticbrainz_data")) == [_features("i1", "m1", "danceable"), *back, _features("i9", "m9")]
    assert _rows(store.scan("failed_isrcs", ["isrc"])) == [("i3",), ("i4",)]
    assert _rows(store.scan("invalid_mbids", ["mbid"])) == [("m6",)]
    assert repair.recover_failures(store, *logs).count() == 0


def test_scorable_plays_and_their_hours(spark, tmp_path):
    half = (None, None, None, None)
    rows = {
        "plays": [_play(1, "x", "t1"), _play(1, "y", "t2"), _play(1, "z", "t3")],
        "song_data": [_song("t1", "a", "i1"), _song("t2", "a", "i2"), _song("t3", "a", "i3")],
        "acousticbrainz_data": [("i1", "m1", "danceable", *half, "dark", None), ("i2", "m2", "danceable", *half, None, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.STORED_TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [(r.played_at, r.isrc) for r in jobs.filter_scorable(spark, str(tmp_path)).collect()] == [("x", "i1")]
    (hour,) = jobs.order_report(spark, str(tmp_path)).collect()
    assert tuple(hour) == (22, 0)
