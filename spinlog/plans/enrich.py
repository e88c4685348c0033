"""Enrichment: resolve pending ISRCs to recordings and audio features.

Pending ISRCs are those of stored songs that neither the feature table nor a
failure ledger holds. The two lookup logs are joined to them, decided, and
turned into three deltas: feature rows, failed ISRCs and invalid MBIDs, which
one commit adds to the store together.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from spinlog import schemas
from spinlog.operators import enrich as E
from spinlog.session import materialise
from spinlog.sources import lookups
from spinlog.sources.tables import TableStore

ENRICH_TABLES = ("acousticbrainz_data", "failed_isrcs", "invalid_mbids")


@dataclass
class EnrichResult:
    """What one enrichment run appended, with its counts."""

    features: DataFrame
    failed_isrcs: DataFrame
    invalid_mbids: DataFrame
    still_pending: DataFrame
    counts: dict[str, int] = field(default_factory=dict)



def pending_in(store: TableStore) -> DataFrame:
    """ISRCs of the store's songs that still need enrichment."""
    return E.pending_isrcs(
        store.table("song_data"),
        store.table("acousticbrainz_data"),
        store.table("failed_isrcs"),
        store.table("invalid_mbids"),
    )


def enrichment_deltas(
    store: TableStore,
    recording_log: DataFrame,
    feature_log: DataFrame,
    run_ts: datetime,
    retry_server_errors: bool = False,
    pending: DataFrame | None = None,
    materialise=lambda df: df,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(feature rows, failed ISRC rows, invalid MBID rows) for the pending ISRCs.

    Each log is cut to the keys this run needs before any body is parsed:
    recording lines of pending ISRCs, feature lines of their kept recordings.
    ``materialise`` is applied to the shared intermediates (outcomes, kept
    pairs, decided feature lines) so the three deltas do not recompute them.
    """
    if pending is None:
        pending = pending_in(store)
    recordings = lookups.read_recording_lookups(recording_log.join(pending, "isrc", "left_semi"))
    resolved = materialise(E.resolved_pending(pending, recordings, retry_server_errors))
    kept = materialise(
        E.drop_stored_mbids(E.kept_mappings(resolved), store.table("acousticbrainz_data"), store.table("invalid_mbids"))
    )
    features = lookups.read_feature_lookups(feature_log.join(kept.select("mbid"), "mbid", "left_semi"))
    decided = materialise(E.decided_lines(features, "mbid", retry_server_errors))
    feature_rows = E.feature_rows(E.candidates_from_decided(kept, decided))
    invalid_rows = E.invalid_from_decided(kept, decided, run_ts)
    failed_rows = E.failed_isrc_rows(resolved, run_ts)
    return feature_rows, failed_rows, invalid_rows


def enrich_recordings(
    store: TableStore,
    recording_log: DataFrame,
    feature_log: DataFrame,
    run_ts: datetime,
    retry_server_errors: bool = False,
) -> EnrichResult:
    """Append feature rows and both failure ledgers for the pending ISRCs.

    ``retry_server_errors=True`` treats 5xx like 429: those keys stay pending
    instead of being written off. Returns early, writing nothing, when no
    ISRC is pending. ``still_pending`` lists the ISRCs left pending.
    """
    store.create(*ENRICH_TABLES)
    pending = materialise(pending_in(store))
    n_pending = pending.count()
    if n_pending == 0:
        spark = pending.sparkSession
        return EnrichResult(
            features=spark.createDataFrame([], schemas.ACOUSTICBRAINZ_DATA),
            failed_isrcs=spark.createDataFrame([], schemas.FAILED_ISRCS),
            invalid_mbids=spark.createDataFrame([], schemas.INVALID_MBIDS),
            still_pending=pending,
            counts={
                "pending_isrcs": 0,
                "features_added": 0,
                "failed_isrcs_added": 0,
                "invalid_mbids_added": 0,
                "still_pending": 0,
            },
        )
    feature_rows, failed_rows, invalid_rows = enrichment_deltas(
        store, recording_log, feature_log, run_ts, retry_server_errors, pending, materialise
    )
    with store.commit() as change:
        invalid_rows = change.append("invalid_mbids", invalid_rows)
        failed_rows = change.append("failed_isrcs", failed_rows)
        feature_rows = change.append("acousticbrainz_data", feature_rows)

    settled = (
        feature_rows.select("isrc")
        .unionByName(failed_rows.select("isrc"))
        .unionByName(invalid_rows.select("isrc"))
    )
    still = materialise(pending.join(settled, "isrc", "left_anti"))
    counts = {
        "pending_isrcs": n_pending,
        "features_added": change.counts["acousticbrainz_data"],
        "failed_isrcs_added": change.counts["failed_isrcs"],
        "invalid_mbids_added": change.counts["invalid_mbids"],
        "still_pending": still.count(),
    }
    return EnrichResult(feature_rows, failed_rows, invalid_rows, still, counts)

