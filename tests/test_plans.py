"""Plan shape and order properties of the reports."""

import contextlib
import io
import os

import pytest

from spinlog import jobs
from spinlog.sources.export import export_report

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "hourly_profile",
        "hourly_profile_by_listener",
        "wide_plays",
        "weekday_profile",
        "cap_recent_plays",
        "first_per_key",
        "settle_attempts",
        "new_songs",
        "check_constraints",
    ],
)
def test_plans_have_no_python_or_cartesian_nodes(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [node for node in BAD_NODES if node in plan]


def test_hourly_report_reads_in_utc_hour_order(spark, data_dir):
    rows = jobs.hourly_profile(spark, os.path.join(data_dir, "sf0.01")).collect()
    utc_hours = [(r.hour_of_day - 2) % 24 for r in rows]
    assert utc_hours == sorted(utc_hours)
    assert len(set(utc_hours)) == len(utc_hours)
    assert sum(r.entries for r in rows) == jobs.filter_scorable(spark, os.path.join(data_dir, "sf0.01")).count()


def test_partition_count_does_not_change_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.hourly_profile_by_listener(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.hourly_profile_by_listener(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_top_per_listener_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.cap_recent_plays(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name", ["hourly_profile", "hourly_profile_by_listener", "hourly_profile_from_column", "join_hour_genre"]
)
def test_hourly_report_scans_plays_once(spark, data_dir, name):
    """Scores and genres share one scan and one shuffle of the plays."""
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("plays.parquet") == 1
    assert "ReusedExchange" in plan
