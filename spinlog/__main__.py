"""Command line for the jobs.

    python -m spinlog refresh --tables s3://b/music/tables --landed s3://b/music/landed \\
        --exports s3://b/music/exports

or the same arguments after ``spark-submit --py-files spinlog.zip spinlog/__main__.py``.

Subcommands: init, ingest, enrich, report, refresh, daily, repair, publish. The session must
name a shared checkpoint folder (spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.plans import enrich, ingest, publish, refresh, repair, reports, summary
from spinlog.session import use_utc
from spinlog.sources import export
from spinlog.sources.tables import TableStore, init_tables, read_landed


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinlog", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("init", "ingest", "enrich", "report", "refresh", "daily", "repair", "publish"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="root folder of the stored tables")
        if name in ("ingest", "enrich", "refresh", "daily", "repair"):
            p.add_argument("--landed", required=True, help="folder of the landed <name>.parquet responses")
        if name == "publish":
            p.add_argument("--url", required=True, help="JDBC URL of the database, with user and password")
        if name in ("report", "refresh", "daily"):
            p.add_argument("--exports", required=True, help="folder that receives the report folders")
            p.add_argument("--format", choices=export.FORMATS, default="csv")
        if name == "ingest":
            p.add_argument("--keep-late", action="store_true", help="backfill: keep late plays never stored")
        if name in ("ingest", "refresh", "daily"):
            p.add_argument("--since", type=datetime.fromisoformat, help="read only pages fetched from this time on")
        if name == "enrich":
            p.add_argument("--retry-server-errors", action="store_true", help="leave 5xx lookups pending")
        if name == "report":
            p.add_argument("--by-listener", action="store_true")
            p.add_argument("--tz", default=None, help="local time zone instead of the +2 shift")
        if name == "refresh":
            p.add_argument("--skip-ingest", action="store_true")
            p.add_argument("--skip-enrich", action="store_true")
    return parser


def _pages(spark: SparkSession, landed: str, since: datetime | None) -> list[DataFrame]:
    """The landed play and artist pages, or those fetched from a time on."""
    pages = [read_landed(spark, landed, name) for name in ("play_pages", "artist_pages")]
    return [p.where(F.col("fetched_at") >= F.lit(since).cast("timestamp")) for p in pages] if since else pages


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"spinlog-{args.command}").getOrCreate()
    use_utc(spark)
    store = TableStore(spark, args.tables)
    run_ts = datetime.now(timezone.utc)
    if args.command == "init":
        init_tables(store).show(truncate=False)
        return
    landed = getattr(args, "landed", None)
    if args.command == "ingest":
        result = ingest.ingest_plays(
            store,
            *_pages(spark, landed, args.since),
            late_data="keep" if args.keep_late else "drop",
        )
        print(json.dumps(result.counts))
    elif args.command == "enrich":
        result = enrich.enrich_recordings(
            store,
            read_landed(spark, landed, "recording_lookups"),
            read_landed(spark, landed, "feature_lookups"),
            run_ts,
            retry_server_errors=args.retry_server_errors,
        )
        print(json.dumps(result.counts))
    elif args.command == "report":
        by = ("listener_id",) if args.by_listener else ()
        hourly = reports.hourly_profile(store, by=by, tz=args.tz)
        print(export.export_report(hourly, "data_by_hour", args.exports, run_ts, args.format))
        wide = reports.wide_plays_indexed(store)
        print(export.export_report(wide, "large_sheet", args.exports, run_ts, args.format))
    elif args.command == "refresh":
        result = refresh.refresh_and_export(
            store,
            *((None, None) if args.skip_ingest else _pages(spark, landed, args.since)),
            None if args.skip_enrich else read_landed(spark, landed, "recording_lookups"),
            None if args.skip_enrich else read_landed(spark, landed, "feature_lookups"),
            run_ts,
            args.exports,
            args.format,
        )
        print(json.dumps({"exports": result.exports, "counts": result.counts}))
    elif args.command == "daily":
        logs = [read_landed(spark, landed, name) for name in ("recording_lookups", "feature_lookups")]
        result = refresh.daily_refresh(store, *_pages(spark, landed, args.since), *logs, run_ts)
        for name, report in (("data_by_hour", result.hourly), ("data_by_day", summary.weekday_profile(store))):
            print(export.export_report(report, name, args.exports, run_ts, args.format))
        print(json.dumps(result.counts))
    elif args.command == "repair":
        repair.repair_tables(store, *_pages(spark, landed, None)).groupBy("kind", "outcome").count().show()
        logs = [read_landed(spark, landed, name) for name in ("recording_lookups", "feature_lookups")]
        print(json.dumps({"recovered_features": repair.recover_failures(store, *logs).count()}))
    elif args.command == "publish":
        publish.publish_database(store, args.url).show(truncate=False)


if __name__ == "__main__":
    main()
