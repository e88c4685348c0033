"""Table store, exports and the two streams, with round trips and restarts."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from spinlog.operators.quality import check_constraints
from spinlog.sources import export as export_sink
from spinlog.sources.tables import TableStore, init_tables

PAGES_DDL = "listener_id bigint, fetched_at timestamp, body string"


def test_init_tables_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    first = {r.table_name: (r.existing, r.rows) for r in init_tables(store).collect()}
    assert len(first) == 7 and all(v == (False, 0) for v in first.values())
    second = {r.table_name: (r.existing, r.rows) for r in init_tables(store).collect()}
    assert all(v == (True, 0) for v in second.values())
    assert store.table("plays").columns == ["listener_id", "played_at", "track_id", "played_ts", "play_date"]


def test_append_by_name_and_constraints(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "db"))
    init_tables(store)
    store.append("artist_data", spark.createDataFrame([("g", "x"), (None, "a")], "artist_genre string, artist_id string"))
    store.append("genres", spark.createDataFrame([("a", "rock"), ("a", "rock"), ("zz", "pop")], "artist_id string, genre string"))
    rows = {r.artist_id: (r.artist_name, r.artist_genre) for r in store.table("artist_data").collect()}
    assert rows == {"x": (None, "g"), "a": (None, None)}
    found = {(r.table_name, r.rule): r.violations for r in check_constraints(store).collect()}
    assert found[("genres", "primary_key")] == 1
    assert found[("genres", "foreign_key")] == 1
    assert found[("plays", "primary_key")] == 0
    with pytest.raises(ValueError):
        store.append("genres", spark.createDataFrame([("a", "b", "c")], "artist_id string, genre string, extra string"))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_round_trip_keeps_nulls_and_empty_text(spark, tmp_path, fmt):
    df = spark.createDataFrame(
        [(0, 0.5, None, "", 3), (1, None, 0.25, None, 4), (2, 1.0, 1.0, 'a "quoted", text', 5)],
        "hour_of_day int, a double, b double, genre string, entries bigint",
    )
    run_ts = datetime(2026, 3, 30, 12, 0, 5, tzinfo=timezone.utc)
    path = export_sink.export_report(df, "data_by_hour", str(tmp_path / "out"), run_ts, fmt)
    assert path.endswith("data_by_hour_20260330_120005")
    back = sorted(tuple(r) for r in export_sink.read_report(spark, path, df.schema, fmt).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    with pytest.raises(Exception):
        export_sink.export_report(df, "data_by_hour", str(tmp_path / "out"), run_ts, fmt)


def _pages(spark, n_pages, start, listeners=(1, 2)):
    """Made-up overlapping polls: each page repeats most of the previous page's plays."""
    rows = []
    for p in range(n_pages):
        fetched = start + timedelta(hours=p)
        for lid in listeners:
            items = [
                {"played_at": (fetched - timedelta(minutes=10 * k)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                 "track": {"id": f"t{(p + k) % 5}", "name": "n", "artists": [{"id": f"a{lid}", "name": "A"}]}}
                for k in range(8)
            ]
            rows.append((lid, fetched + timedelta(seconds=lid), json.dumps({"items": items})))
    return rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, PAGES_DDL).coalesce(1).write.parquet(f"{folder}/{name}")


def _brute_force_runs(page_rows, stored_plays):
    """Apply every fetched_at group as one load run, in order, one row at a time."""
    marks = {}
    for lid, ts in stored_plays:
        marks[lid] = max(marks.get(lid, ts), ts)
    appended = {}
    seen = set()
    for fetched in sorted({r[1] for r in page_rows}):
        group = []
        for lid, f, body in page_rows:
            if f != fetched or (lid, f) in seen:
                continue
            seen.add((lid, f))
            try:
                doc = json.loads(body)
            except ValueError:
                continue
            if not isinstance(doc, dict):
                continue
            for pos, item in enumerate(doc.get("items") or []):
                track = item.get("track") or {}
                text = item.get("played_at")
                if not track.get("id") or not text:
                    continue
                try:
                    ts = datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
                except ValueError:
                    continue
                group.append((lid, ts, pos, text, track["id"]))
        new = {}
        for lid, ts, pos, text, tid in sorted(group):
            if lid in marks and ts <= marks[lid]:
                continue
            new.setdefault((lid, ts), (text, tid))
        for (lid, ts), (text, tid) in new.items():
            appended[(lid, ts)] = (text, tid)
            marks[lid] = max(marks.get(lid, ts), ts)
    return appended
