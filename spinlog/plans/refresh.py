"""The whole refresh: ingest landed pages, enrich, then export both reports."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinlog.plans import enrich as enrich_plan
from spinlog.plans import ingest as ingest_plan
from spinlog.plans import reports as report_plans
from spinlog.plans import summary
from spinlog.session import materialise
from spinlog.sources import export as export_sink
from spinlog.sources.tables import TableStore

COUNT_ORDER = [
    "new_plays",
    "new_songs",
    "new_artists",
    "new_genres",
    "rejected_items",
    "pending_isrcs",
    "features_added",
    "failed_isrcs_added",
    "invalid_mbids_added",
    "still_pending",
]


@dataclass
class RefreshResult:
    """The refreshed hourly report, the export folders and the run counts."""

    hourly: DataFrame
    exports: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def ingest_and_enrich(
    store: TableStore,
    play_pages: DataFrame | None,
    artist_pages: DataFrame | None,
    recording_log: DataFrame | None,
    feature_log: DataFrame | None,
    run_ts: datetime,
) -> dict[str, int]:
    """Run the ingest (when pages are given), then the enrichment (when logs are given).

    Counts come from the deltas each run materialised and wrote, never from
    re-reading the tables afterwards. A failing step raises and stops the refresh.
    """
    counts: dict[str, int] = {}
    if play_pages is not None and artist_pages is not None:
        counts.update(ingest_plan.ingest_plays(store, play_pages, artist_pages).counts)
    if recording_log is not None and feature_log is not None:
        counts.update(enrich_plan.enrich_recordings(store, recording_log, feature_log, run_ts).counts)
    return counts


def daily_refresh(
    store: TableStore,
    play_pages: DataFrame,
    artist_pages: DataFrame,
    recording_log: DataFrame,
    feature_log: DataFrame,
    run_ts: datetime,
) -> RefreshResult:
    """Load newly landed pages, enrich, and return the hourly report as it stands then.

    Pass only the pages landed since the last refresh. The report comes from
    the stored counts of plays, so earlier plays are read by the first refresh
    alone; what this run adds to songs, genres and features counts for them too.
    """
    summary.start_counts(store)
    counts = ingest_and_enrich(store, play_pages, artist_pages, recording_log, feature_log, run_ts)
    return RefreshResult(hourly=summary.hourly_profile(store), counts=counts)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The run counts as rows (metric, n)."""
    rows = [(m, int(counts.get(m, 0))) for m in COUNT_ORDER]
    return spark.createDataFrame(rows, "metric string, n bigint")


def refresh_and_export(
    store: TableStore,
    play_pages: DataFrame | None,
    artist_pages: DataFrame | None,
    recording_log: DataFrame | None,
    feature_log: DataFrame | None,
    run_ts: datetime,
    out_dir: str,
    fmt: str = "csv",
) -> RefreshResult:
    """Ingest, enrich, then write data_by_hour and large_sheet under ``out_dir``.

    Pass ``None`` for the pages or the logs to switch a step off; the reports
    are then computed on the tables as they stand.
    """
    counts = ingest_and_enrich(store, play_pages, artist_pages, recording_log, feature_log, run_ts)
    hourly = materialise(report_plans.hourly_profile(store))  # exported and returned
    wide = report_plans.wide_plays_indexed(store)
    exports = {
        "data_by_hour": export_sink.export_report(hourly, "data_by_hour", out_dir, run_ts, fmt),
        "large_sheet": export_sink.export_report(wide, "large_sheet", out_dir, run_ts, fmt),
    }
    return RefreshResult(hourly=hourly, exports=exports, counts=counts)
