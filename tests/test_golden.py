"""A small end-to-end case worked out by hand: two ingest batches, a replay,
one enrichment and the reports.

All pages, IDs and lookup responses below are made up for the test.
"""

import json
from contextlib import contextmanager
from datetime import datetime, timezone

import pytest
from spinlog.sources.tables import TableStore, init_tables

RUN_TS = datetime(2024, 1, 9, 12, 0, tzinfo=timezone.utc)


def _track(tid, name, ms=None, artists=(), isrc=None, album=None, url=None):
    t = {"id": tid, "name": name, "artists": [{"id": a, "name": n} for a, n in artists]}
    if ms is not None:
        t["duration_ms"] = ms
    if isrc is not None:
        t["external_ids"] = {"isrc": isrc}
    if album is not None:
        t["album"] = album
    if url is not None:
        t["external_urls"] = {"spotify": url}
    return t


BATCH1 = {
    "items": [
        {"played_at": "2024-01-07T23:10:00.000Z", "track": _track("tr3", "Three", 200400, [("ar2", "Bay")], "I3")},
        {
            "played_at": "2024-01-07T22:30:00.000Z",
            "track": _track("tr2", "Two", 3500, [("ar1", "Ash"), ("ar2", "Bay"), ("ar3", "Cove")], "I2"),
        },
        {"played_at": "2024-01-07T22:20:00.000Z", "track": {"id": None, "name": "Local file"}},
        {"played_at": "2024-01-07T22:10:00.000Z", "track": _track("tr1", "One (renamed)", 2500, [("ar1", "Ash")], "I1")},
        {
            "played_at": "2024-01-07T22:00:00Z",
            "track": _track(
                "tr1", "One", 2500, [("ar1", "Ash")], "I1",
                album={"name": "First", "release_date": "1999"}, url="https://example.org/tr1",
            ),
        },
        {"played_at": "2024-01-07T09:00:00.000Z", "track": _track("tr4", "Four", None, [("ar4", "Dune")])},
    ]
}
BATCH2 = {
    "items": [
        {"played_at": "2024-01-08T10:40:00.000Z", "track": _track("tr7", "Seven", 7000, [("ar2", "Bay")], "I7")},
        {"played_at": "2024-01-08T10:20:00.000Z", "track": _track("tr6", "Six", 6000, [("ar2", "Bay")], "I6")},
        {"played_at": "2024-01-08T10:00:00.000Z", "track": _track("tr5", "Five", 5000, [("ar5", "Elm")], "I5")},
        {"played_at": "2024-01-07T23:10:00.000Z", "track": _track("tr3", "Three", 200400, [("ar2", "Bay")], "I3")},
        {"played_at": "2024-01-07T12:00:00.000Z", "track": _track("tr1", "One", 2500, [("ar1", "Ash")], "I1")},
    ]
}
ARTISTS1 = {"artists": [{"id": "ar1", "genres": ["rock", "pop"]}, {"id": "ar2", "genres": ["jazz"]}, {"id": "ar4", "genres": []}]}
ARTISTS2 = {
    "artists": [{"id": "ar1", "genres": ["rock", "pop"]}, {"id": "ar2", "genres": ["jazz", "soul"]}, {"id": "ar5", "genres": ["folk"]}]
}
RECORDINGS = [
    ("I1", 1, 429, None),
    ("I1", 2, 200, {"recordings": [{"id": "M1"}, {"id": "M9"}]}),
    ("I2", 1, 200, {"recordings": [{"id": "M2"}]}),
    ("I3", 1, 200, {"recordings": [{"id": "M3"}]}),
    ("I5", 1, 200, {"recordings": []}),
    ("I6", 1, 200, {"recordings": [{"id": "M6"}]}),
    ("I7", 1, 200, {"recordings": [{"id": "M7"}]}),
]
FEATURES = [
    (
        "M1", 1, 200,
        {"highlevel": {
            "danceability": {"value": "danceable"}, "timbre": {"value": "bright"},
            "gender": {"value": "male", "probability": 0.75},
            "voice_instrumental": {"value": "voice", "probability": 0.875}, "tonal_atonal": {"value": "tonal"},
        }},
    ),
    ("M2", 1, 200, {"highlevel": {
        "danceability": {"value": "not_danceable"}, "timbre": {"value": "bright"},
        "gender": {"value": "female", "probability": 0.5},
    }}),
    ("M3", 1, 200, {"highlevel": {"danceability": {"value": "danceable"}, "timbre": {"value": "dark"}}}),
    ("M6", 1, 404, None),
    ("M7", 1, 500, None),
]


def _pages(spark, body, fetched):
    return spark.createDataFrame([(0, fetched, json.dumps(body))], "listener_id bigint, fetched_at timestamp, body string")


def _artist_pages(spark, body, fetched):
    return spark.createDataFrame([(fetched, json.dumps(body))], "fetched_at timestamp, body string")


def _log(spark, rows, key):
    data = [(k, a, s, None if b is None else json.dumps(b)) for k, a, s, b in rows]
    return spark.createDataFrame(data, f"{key} string, attempt int, status int, body string")


def _counts(result):
    c = result.counts
    return (c["new_plays"], c["new_songs"], c["new_artists"], c["new_genres"])


class _Crash(RuntimeError):
    pass


class _CrashingStore(TableStore):
    """A store whose write fails for one table, as if the job died there; None: just before the commit."""

    def __init__(self, spark, root, fail_on):
        super().__init__(spark, root)
        self.fail_on = fail_on

    @contextmanager
    def commit(self):
        with super().commit() as change:
            append = change.append

            def crashing(name, rows):
                if name == self.fail_on:
                    raise _Crash(name)
                return append(name, rows)

            change.append = crashing
            yield change
            if self.fail_on is None and change.counts:
                raise _Crash("commit")


def _snapshot(store):
    tables = ("plays", "song_data", "artist_data", "genres", "acousticbrainz_data", "failed_isrcs", "invalid_mbids")
    out = {}
    for t in tables:
        df = store.table(t)
        if "last_attempt" in df.columns:
            df = df.drop("last_attempt")
        out[t] = sorted(tuple(r) for r in df.collect())
    return out


def test_replaced_rows_vanish_and_others_commits_are_seen_after_a_refresh(spark, tmp_path):
    snapshot = tmp_path / "given"
    spark.createDataFrame([("a", "rock")], "artist_id string, genre string").write.parquet(str(snapshot / "genres.parquet"))
    store, other = (TableStore(spark, str(tmp_path / "own"), str(snapshot)) for _ in range(2))
    assert other.table("genres").count() == 1
    store.append("genres", spark.createDataFrame([("b", "pop")], "artist_id string, genre string"))
    with store.commit() as change:
        kept = change.replace("genres", store.table("genres").where("genre = 'pop'"))
        assert kept.count() == 1 and store.table("genres").count() == 2
    assert [tuple(r) for r in store.table("genres").collect()] == [("b", "pop")]
    assert other.table("genres").count() == 1
    other.refresh()
    assert [tuple(r) for r in other.table("genres").collect()] == [("b", "pop")]
