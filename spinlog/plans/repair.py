"""Repairs of stored tables: repeated plays, missing songs and artists, and written-off lookups.

Both repairs read the store, work out every change first and put all of them
in one commit, so that a repair that dies can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.operators import enrich as E
from spinlog.operators import plays as P
from spinlog.plans.enrich import ENRICH_TABLES
from spinlog.plans.ingest import NEW_ROWS, stage_items
from spinlog.session import stage
from spinlog.sources import lookups
from spinlog.sources import pages as pages_source
from spinlog.sources.tables import TableStore


def _missing(ids: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return ids.where(F.col(key).isNotNull()).distinct().join(table.select(key), key, "left_anti")


def repair_tables(store: TableStore, play_pages: DataFrame, artist_pages: DataFrame) -> DataFrame:
    """Store each play once and bring back songs and artists that tables refer to but lack.

    Missing are tracks of plays without a song, and artists of genres and songs
    without an artist row. Each is described by the earliest landed item that
    carries it. Returns one row per missing one: kind ('song' or 'artist'), id,
    outcome ('recovered', or 'lost' when no page has it) and name. Plays are
    written anew only if one is stored twice.
    """
    store.create(*NEW_ROWS)
    items, _, _ = stage_items(play_pages)
    valid = items.where(F.col("reject").isNull() & F.col("played_ts").isNotNull())
    plays, songs, artists = (store.table(name) for name in ("plays", "song_data", "artist_data"))

    tracks = _missing(plays.select("track_id"), songs, "track_id")
    carry = [c for c in P.SONG_COLUMNS if c != "track_id"]
    described = P.first_per_track(valid.join(tracks, "track_id", "left_semi"), carry)
    found_songs, new_songs = stage(described.select(*P.SONG_COLUMNS), "songs", n=F.count(F.lit(1)))

    named = store.scan("genres", ["artist_id"]).unionByName(songs.select("artist_id")).unionByName(found_songs.select("artist_id"))
    ids, _ = stage(_missing(named, artists, "artist_id"), "artists")
    first = F.min(F.struct(*P.ORDER_OF_FIRST, "artist_name"))
    listed = valid.join(ids, "artist_id", "left_semi").groupBy("artist_id").agg(first.alias("f"))
    found_artists, new_artists = stage(listed.select("artist_id", "f.artist_name"), "artists", n=F.count(F.lit(1)))

    def report(kind: str, missing: DataFrame, found: DataFrame, key: str, name: str) -> DataFrame:
        known = found.select(key, F.col(name).alias("name"), F.lit("recovered").alias("outcome"))
        outcome = F.coalesce("outcome", F.lit("lost")).alias("outcome")
        return missing.join(known, key, "left").select(F.lit(kind).alias("kind"), F.col(key).alias("id"), outcome, "name")

    lines = report("song", tracks, found_songs, "track_id", "song_name").unionByName(
        report("artist", ids, found_artists, "artist_id", "artist_name")
    )
    result, _ = stage(lines, "repair")

    repeated = plays.groupBy("listener_id", "played_at").count().where("count > 1")
    with store.commit() as change:
        if not repeated.isEmpty():
            change.replace("plays", P.one_per_key(plays, ["listener_id", "played_at"]))
        if new_songs["n"]:
            change.append("song_data", found_songs)
        if new_artists["n"]:
            latest = pages_source.latest_artist_genres(artist_pages, only=found_artists)
            change.append("artist_data", found_artists)
            change.append("genres", P.new_genres(latest, store.table("genres")))
    return result


def _latest_answers(log: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """The answer of each key's last attempt that was not refused for its rate."""
    answered = log.where(~E.is_retry(F.col("status")))
    return answered.groupBy(key).agg(F.max(F.struct("attempt", "status", *carry)).alias("a")).select(key, "a.*")


def recover_failures(store: TableStore, recording_log: DataFrame, feature_log: DataFrame) -> DataFrame:
    """Store features that later lookups found for recordings once written off.

    Written off are failed ISRCs, invalid MBIDs and feature rows without any
    feature. A recording comes back if the last answer for it has a feature and
    no other feature row has its ISRC or MBID. An ISRC keeps its smallest MBID,
    then an MBID its greatest ISRC. Returns the feature rows stored; recovered
    keys leave both ledgers in the same commit.
    """
    store.create(*ENRICH_TABLES)
    features, failed, invalid = (store.table(name) for name in ENRICH_TABLES)
    empty = F.coalesce(*[F.col(c).cast("string") for c in E.FEATURE_COLUMNS]).isNull()

    answers = lookups.read_recording_lookups(recording_log.join(failed.select("isrc"), "isrc", "left_semi"))
    resolved = _latest_answers(answers, "isrc", ["recording_ids"]).where((F.col("status") == 200) & (F.size("recording_ids") > 0))
    pairs = (
        resolved.select("isrc", F.get("recording_ids", 0).alias("mbid"))
        .unionByName(invalid.select("isrc", "mbid"))
        .unionByName(features.where(empty).select("isrc", "mbid"))
        .where(F.col("isrc").isNotNull() & (F.col("mbid") != ""))
        .distinct()
    )
    # A pair's own row without features is no obstacle; any other row with its ISRC or MBID is.
    held = features.select(F.col("isrc").alias("_isrc"), F.col("mbid").alias("_mbid"), empty.alias("_empty"))
    for key, other in (("isrc", "mbid"), ("mbid", "isrc")):
        own = F.col("_empty") & F.col(f"_{other}").eqNullSafe(F.col(other))
        pairs = pairs.join(held, (F.col(key) == F.col(f"_{key}")) & ~own, "left_anti")
    pairs, _ = stage(pairs, "pairs")

    documents = lookups.read_feature_lookups(feature_log.join(pairs.select("mbid"), "mbid", "left_semi"))
    values = documents.select("mbid", "attempt", "status", *E.feature_values(F.col("highlevel")))
    found = _latest_answers(values, "mbid", E.FEATURE_COLUMNS).where((F.col("status") == 200) & ~empty)
    by_isrc = pairs.join(found.select("mbid"), "mbid", "left_semi").groupBy("isrc").agg(F.min("mbid").alias("mbid"))
    kept = by_isrc.groupBy("mbid").agg(F.max("isrc").alias("isrc"))
    rows, seen = stage(kept.join(found, "mbid").select("isrc", "mbid", *E.FEATURE_COLUMNS), "recovered", n=F.count(F.lit(1)))
    if seen["n"]:
        with store.commit() as change:
            others = features.join(rows.select("isrc"), "isrc", "left_anti")
            change.replace("acousticbrainz_data", others.unionByName(rows))
            change.replace("failed_isrcs", failed.join(rows.select("isrc"), "isrc", "left_anti"))
            change.replace("invalid_mbids", invalid.join(rows.select("mbid"), "mbid", "left_anti"))
    return rows
