"""One odd value costs its own field only. All pages and texts here are made up."""

import json

from pyspark.sql import functions as F

from spinlog.functions import columns as C
from spinlog.sources import export, lookups
from spinlog.sources import pages as pages_source

PAGES = "listener_id long, fetched_at timestamp, body string"


def test_odd_durations_keep_their_page(spark):
    lengths = [1000.5, "2500", 10**13, 10**40, "long", None, 3500]
    items = [{"played_at": f"2026-01-05T10:00:0{n}Z", "track": {"id": str(n), "duration_ms": ms}} for n, ms in enumerate(lengths)]
    pages = spark.sql("select timestamp'2026-01-06' t").select(
        F.lit(1).cast("long").alias("listener_id"), F.col("t").alias("fetched_at"), F.lit(json.dumps({"items": items})).alias("body")
    )
    found = {r.track_id: r.duration_sec for r in pages_source.valid_items(pages).collect()}
    assert found == {"0": 1, "1": 2, "2": 0, "3": 0, "4": 0, "5": 0, "6": 4}


def test_only_what_is_not_json_is_set_aside_with_its_text(spark):
    bodies = ['{"items": [{"tra', "[1]", '{"items": 3}', '{"items": []}', None]
    pages = spark.createDataFrame([(n, None, b) for n, b in enumerate(bodies)], PAGES)
    bad = pages_source.unparseable_pages(pages_source.parse_play_pages(pages))
    assert {(r.listener_id, r.body) for r in bad.collect()} == {(0, bodies[0]), (1, "[1]"), (4, None)}


def test_a_textual_probability_keeps_the_other_labels(spark):
    body = {"highlevel": {"gender": {"value": "male", "probability": "high"}, "timbre": {"value": "dark", "probability": "0.5"}}}
    log = spark.createDataFrame([("m", 1, 200, json.dumps(body))], "mbid string, attempt int, status int, body string")
    (row,) = lookups.read_feature_lookups(log).collect()
    assert {k: (v.value, v.probability) for k, v in row.highlevel.items()} == {"gender": ("male", None), "timbre": ("dark", 0.5)}


def test_only_whole_instants_parse(spark):
    texts = ["2024", "2024-01-07", "10:00:00", "", "2024-02-30T10:00:00Z", "2024-01-07T10:00:00", "2024-01-07T10:00:00.5Z", "2024-01-07T10:00:00+02:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.parse_played_at(F.col("t")).isNotNull().alias("ok"))
    assert [r.t for r in rows.collect() if r.ok] == texts[-2:]


def test_genres_lose_all_kinds_of_space_after_a_comma(spark):
    (row,) = spark.createDataFrame([("a, b,　 c ,d",)], "g string").select(C.split_genre_string(F.col("g")).alias("g")).collect()
    assert row.g == ["a", "b", "c ", "d"]


def test_csv_exports_keep_every_text(spark, tmp_path):
    from datetime import datetime

    texts = [None, "", " edge ", "two\nlines", "cr\rlf\r\n", 'quo"te"', "\\N", "\\\\N", "back\\slash\\", "a,b", '"', "\\", "é　"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").coalesce(1)
    path = export.export_report(rows, "texts", str(tmp_path), datetime(2026, 1, 1))
    assert {r.n: r.t for r in export.read_report(spark, path, rows.schema).collect()} == dict(enumerate(texts))


def test_unparseable_pages_are_counted_while_items_are_read(spark):
    from pyspark.sql import Observation

    bodies = ['{"items": [{"played_at": "x"}, null]}', '{"items": [', "[]", None, "{}"]
    pages = spark.createDataFrame([(n, None, b) for n, b in enumerate(bodies)], "listener_id bigint, fetched_at timestamp, body string")
    seen = Observation()
    assert pages_source.play_items(pages, seen).count() == 2
    assert seen.get == {"unparseable_pages": 3}
