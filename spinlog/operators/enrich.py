"""Lookup decisions and the enrichment deltas.

Enrichment goes ISRC -> recording (MBID) -> high-level audio features. Both
lookups are logged with their attempt number and HTTP status; a rate-limit
refusal (429) means "ask again", so a key's decision is its lowest attempt
whose status is not a retry status. Keys with no decision stay pending.
Decisions are one aggregate per key, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions import columns as C

RATE_LIMITED = (429,)

# Classifier names under highlevel, and the stored column each label goes to.
LABELS = {
    "danceability": "danceability",
    "instrumentality": "voice_instrumental",
    "gender": "gender",
    "timbre": "timbre",
    "tonality": "tonal_atonal",
}
# Stored probability columns and their classifiers.
PROBABILITIES = {
    "instrumentality_prob": "voice_instrumental",
    "gender_prob": "gender",
}

FEATURE_COLUMNS = [
    "danceability",
    "instrumentality",
    "instrumentality_prob",
    "gender",
    "gender_prob",
    "timbre",
    "tonality",
]


def is_retry(status: Column, retry_server_errors: bool = False) -> Column:
    """True for statuses that mean "not decided yet": 429, and 5xx when retrying them."""
    retry = status.isin(*RATE_LIMITED)
    if retry_server_errors:
        retry = retry | status.between(500, 599)
    return retry


def decisions(log: DataFrame, key: str, carry: Iterable[str], retry_server_errors: bool = False) -> DataFrame:
    """The deciding line of every key with one: key, attempt, status, carried columns.

    Keys answered only with retry statuses have no row.
    """
    carry = list(carry)
    decided = log.where(~is_retry(F.col("status"), retry_server_errors))
    pick = F.min(F.struct("attempt", "status", *carry))
    return decided.groupBy(key).agg(pick.alias("d")).select(key, "d.*")


def decided_lines(log: DataFrame, key: str, retry_server_errors: bool = False) -> DataFrame:
    """The whole deciding log line of every decided key (key, attempt, status, other columns).

    Used where a carried column cannot be ordered (a map), so it is joined
    back by (key, attempt) instead of riding through the aggregate.
    """
    decided = decisions(log, key, [], retry_server_errors)
    return decided.join(log.drop("status"), [key, "attempt"])


def settle_attempts(log: DataFrame, key: str, kind: str, retry_server_errors: bool = False) -> DataFrame:
    """kind, key, attempt and status of the deciding line, and tries.

    tries counts the distinct attempts at or below the deciding one.
    """
    decided = decisions(log, key, [], retry_server_errors)
    lines = log.select(key, F.col("attempt").alias("_a")).distinct()
    tries = (
        lines.join(decided.select(key, F.col("attempt").alias("_d")), key)
        .where(F.col("_a") <= F.col("_d"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("tries"))
    )
    return decided.join(tries, key).select(
        F.lit(kind).alias("kind"), F.col(key).alias("key"), "attempt", "status", "tries"
    )


def resolve_recordings(recordings: DataFrame, retry_server_errors: bool = False) -> DataFrame:
    """Each ISRC's outcome: isrc, outcome, mbid, attempt.

    'resolved' (200 with recordings; mbid is the first one's id),
    'no_recording' (200 without recordings or with an unparseable body),
    'error' (any other decided status) or 'pending' (no decision).
    """
    keys = recordings.select("isrc").distinct()
    decided = decisions(recordings, "isrc", ["recording_ids"], retry_server_errors)
    joined = keys.join(decided, "isrc", "left")
    has_recordings = F.coalesce(F.size("recording_ids") > 0, F.lit(False))
    outcome = (
        F.when(F.col("status").isNull(), F.lit("pending"))
        .when((F.col("status") == 200) & has_recordings, F.lit("resolved"))
        .when(F.col("status") == 200, F.lit("no_recording"))
        .otherwise(F.lit("error"))
    )
    mbid = F.when(outcome == F.lit("resolved"), F.get("recording_ids", 0))
    return joined.select("isrc", outcome.alias("outcome"), mbid.alias("mbid"), "attempt")


def classify_feature_lookups(features: DataFrame, retry_server_errors: bool = False) -> DataFrame:
    """Each MBID's outcome: mbid, outcome ('found', 'invalid', 'error', 'pending'), attempt, status."""
    keys = features.select("mbid").distinct()
    decided = decisions(features, "mbid", [], retry_server_errors)
    joined = keys.join(decided, "mbid", "left")
    outcome = (
        F.when(F.col("status").isNull(), F.lit("pending"))
        .when(F.col("status") == 200, F.lit("found"))
        .when(F.col("status") == 404, F.lit("invalid"))
        .otherwise(F.lit("error"))
    )
    return joined.select("mbid", outcome.alias("outcome"), "attempt", "status")


def feature_values(highlevel: Column) -> list[Column]:
    """The seven stored feature columns from a highlevel map; absent paths give null."""
    out = []
    for name in FEATURE_COLUMNS:
        if name in LABELS:
            out.append(highlevel[LABELS[name]]["value"].alias(name))
        else:
            out.append(highlevel[PROBABILITIES[name]]["probability"].cast("float").alias(name))
    return out


def flatten_features(features: DataFrame) -> DataFrame:
    """Found feature documents as the seven stored columns: mbid, danceability, ...

    One row per MBID whose decision has status 200; an unparseable body gives
    seven nulls.
    """
    decided = decided_lines(features, "mbid").where(F.col("status") == 200)
    return decided.select("mbid", *feature_values(F.col("highlevel")))


def pending_isrcs(
    song_data: DataFrame, features: DataFrame, failed_isrcs: DataFrame, invalid_mbids: DataFrame
) -> DataFrame:
    """Distinct non-null ISRCs of songs that no ledger holds yet (exact matching)."""
    isrcs = song_data.select("isrc").where(F.col("isrc").isNotNull()).distinct()
    for ledger in (features, failed_isrcs, invalid_mbids):
        isrcs = isrcs.join(ledger.select("isrc").where(F.col("isrc").isNotNull()), "isrc", "left_anti")
    return isrcs


def mbid_to_isrc(resolved: DataFrame) -> DataFrame:
    """One ISRC per resolved MBID: the greatest by code point; n_isrcs counts them all."""
    hits = resolved.where((F.col("outcome") == "resolved") & F.col("mbid").isNotNull())
    return hits.groupBy("mbid").agg(F.max("isrc").alias("isrc"), F.count(F.lit(1)).alias("n_isrcs"))


def resolved_pending(pending: DataFrame, recordings: DataFrame, retry_server_errors: bool = False) -> DataFrame:
    """Recording outcomes of the pending ISRCs only: isrc, outcome, mbid, attempt."""
    outcomes = resolve_recordings(recordings, retry_server_errors)
    return outcomes.join(pending, "isrc")


def kept_mappings(resolved: DataFrame) -> DataFrame:
    """(isrc, mbid) pairs that survive: one ISRC per MBID, the greatest."""
    return mbid_to_isrc(resolved).select("isrc", "mbid")


def feature_candidates(kept: DataFrame, features: DataFrame, retry_server_errors: bool = False) -> DataFrame:
    """Kept (isrc, mbid) pairs whose MBID is decided other than 404: isrc, mbid, outcome, highlevel.

    outcome is 'found' for 200 and 'error' for any other decided status.
    """
    return candidates_from_decided(kept, decided_lines(features, "mbid", retry_server_errors))


def candidates_from_decided(kept: DataFrame, decided: DataFrame) -> DataFrame:
    """As :func:`feature_candidates`, from already decided feature lines."""
    outcome = F.when(F.col("status") == 200, F.lit("found")).otherwise(F.lit("error"))
    return (
        kept.join(decided.where(F.col("status") != 404), "mbid")
        .select("isrc", "mbid", outcome.alias("outcome"), "highlevel")
    )


def drop_stored_mbids(rows: DataFrame, features: DataFrame, invalid_mbids: DataFrame) -> DataFrame:
    """Rows whose MBID neither the feature table nor the invalid ledger holds."""
    for ledger in (features, invalid_mbids):
        rows = rows.join(ledger.select("mbid").where(F.col("mbid").isNotNull()), "mbid", "left_anti")
    return rows


def feature_rows(candidates: DataFrame) -> DataFrame:
    """Candidates as acousticbrainz_data rows; an error outcome gives seven nulls."""
    hl = F.when(F.col("outcome") == "found", F.col("highlevel"))
    return candidates.select("isrc", "mbid", *feature_values(hl))


def invalid_mbid_rows(kept: DataFrame, features: DataFrame, run_ts: datetime, retry_server_errors: bool = False) -> DataFrame:
    """Kept MBIDs decided 404, with their ISRC and the run time: mbid, isrc, last_attempt."""
    return invalid_from_decided(kept, decisions(features, "mbid", [], retry_server_errors), run_ts)


def invalid_from_decided(kept: DataFrame, decided: DataFrame, run_ts: datetime) -> DataFrame:
    """As :func:`invalid_mbid_rows`, from already decided feature lines."""
    invalid = decided.where(F.col("status") == 404).select("mbid")
    return kept.join(invalid, "mbid").select("mbid", "isrc", F.lit(run_ts).cast("timestamp").alias("last_attempt"))


def failed_isrc_rows(resolved: DataFrame, run_ts: datetime) -> DataFrame:
    """Pending ISRCs whose recording lookup failed, stamped with the run time: isrc, last_attempt."""
    failed = resolved.where(F.col("outcome").isin("no_recording", "error"))
    return failed.select("isrc", F.lit(run_ts).cast("timestamp").alias("last_attempt"))


def lookup_requests(pending: DataFrame, base: str) -> DataFrame:
    """The request worklist: isrc, url = base + encoded ISRC + '&fmt=json'."""
    url = F.concat(F.lit(base), C.url_encode_path(F.col("isrc")), F.lit("&fmt=json"))
    return pending.select("isrc", url.alias("url"))


def feature_requests(kept: DataFrame, features: DataFrame, base: str, retry_server_errors: bool = False) -> DataFrame:
    """The feature lookup worklist: kept (isrc, mbid) pairs whose MBID has no decision yet.

    url = base + MBID + '/high-level'. MBIDs answered only with retry
    statuses, or never asked, are listed; decided ones are not.
    """
    decided = decisions(features, "mbid", [], retry_server_errors).select("mbid")
    todo = kept.join(decided, "mbid", "left_anti")
    url = F.concat(F.lit(base), C.url_encode_path(F.col("mbid")), F.lit("/high-level"))
    return todo.select("mbid", "isrc", url.alias("url"))
