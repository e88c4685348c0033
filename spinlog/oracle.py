"""Reference SQL of the jobs whose result plain SQL can state.

Each statement is a ``.sql`` file beside the module that implements the job,
named after the job. It is written for DuckDB over the landed and stored
tables registered as views under their own names, and the tests compare
each job's rows with it.
"""

from __future__ import annotations

from importlib import resources

# Job name -> package holding its reference SQL file.
SQL_HOMES = {
    "append_table": "spinlog.operators",
    "cap_recent_plays": "spinlog.operators",
    "check_constraints": "spinlog.operators",
    "classify_feature_lookups": "spinlog.operators",
    "database_round_trip": "spinlog.sources",
    "distinct_keys": "spinlog.operators",
    "duration_seconds": "spinlog.operators",
    "enrich_recordings": "spinlog.plans",
    "enrich_recordings_retry": "spinlog.plans",
    "explode_artist_genres": "spinlog.operators",
    "export_report": "spinlog.plans",
    "export_row_index": "spinlog.operators",
    "failed_isrc_rows": "spinlog.operators",
    "feature_candidates": "spinlog.operators",
    "feature_requests": "spinlog.operators",
    "featured_artists_text": "spinlog.operators",
    "filter_has_genre": "spinlog.operators",
    "filter_lookback": "spinlog.operators",
    "filter_new_plays": "spinlog.operators",
    "first_per_key": "spinlog.operators",
    "flatten_features": "spinlog.operators",
    "flatten_plays": "spinlog.operators",
    "genre_counts": "spinlog.operators",
    "high_water_mark": "spinlog.operators",
    "hourly_profile": "spinlog.plans",
    "hourly_profile_by_listener": "spinlog.plans",
    "hourly_profile_from_column": "spinlog.plans",
    "hourly_profile_in_zone": "spinlog.plans",
    "hourly_scores": "spinlog.operators",
    "ingest_plays": "spinlog.plans",
    "ingest_plays_keep_late": "spinlog.plans",
    "init_tables": "spinlog.sources",
    "invalid_mbid_rows": "spinlog.operators",
    "join_hour_genre": "spinlog.operators",
    "join_play_artists": "spinlog.operators",
    "join_play_features": "spinlog.operators",
    "label_score": "spinlog.operators",
    "lookup_artist_genres": "spinlog.operators",
    "lookup_requests": "spinlog.operators",
    "mbid_to_isrc": "spinlog.operators",
    "new_artists": "spinlog.operators",
    "new_features": "spinlog.operators",
    "new_genres": "spinlog.operators",
    "new_songs": "spinlog.operators",
    "normalize_batch": "spinlog.operators",
    "parse_played_at": "spinlog.operators",
    "pending_isrcs": "spinlog.operators",
    "primary_artist": "spinlog.operators",
    "read_artist_pages": "spinlog.sources",
    "read_feature_lookups": "spinlog.sources",
    "read_play_pages": "spinlog.operators",
    "read_recording_lookups": "spinlog.sources",
    "recover_failures": "spinlog.plans",
    "repair_tables": "spinlog.plans",
    "reject_missing_track": "spinlog.operators",
    "resolve_recordings": "spinlog.operators",
    "round_score": "spinlog.operators",
    "refresh_and_export": "spinlog.plans",
    "run_counts": "spinlog.plans",
    "scan_table": "spinlog.operators",
    "settle_attempts": "spinlog.operators",
    "shift_hour": "spinlog.operators",
    "signed_probability": "spinlog.operators",
    "sort_plays": "spinlog.operators",
    "split_genre_string": "spinlog.operators",
    "stream_dedup_plays": "spinlog.operators",
    "time_parts": "spinlog.operators",
    "top_genre_per_hour": "spinlog.operators",
    "validate_batch": "spinlog.operators",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(SQL_HOMES[name]).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Every job's reference SQL, keyed by job name."""
    return {name: reference_sql(name) for name in SQL_HOMES}
