"""Play items to plays, songs, artists and genres: the ingest building blocks.

A play is identified by (listener_id, played_ts). Successive 24-hour polls
overlap, so one play recurs in several pages; its repeats collapse to one,
taking the played_at text and track from the earliest poll. Per-key choices
are plain aggregates over a struct that sorts by the tie-break order, so Spark
combines them before the shuffle and a hot track or listener costs one row per
task rather than one task for the whole key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.operators.indexing import index_within
from spinlog.session import stage
from spinlog.sources.pages import ITEM_KEY, distinct_items

PLAY_ID = ["listener_id", "played_ts"]

SONG_COLUMNS = [
    "track_id",
    "song_name",
    "featured_artists",
    "album_name",
    "release_date",
    "duration_sec",
    "artist_id",
    "spotify_url",
    "isrc",
]

FLAT_COLUMNS = [
    "listener_id",
    "fetched_at",
    "pos",
    "played_at",
    "song_name",
    "artist_name",
    "featured_artists",
    "album_name",
    "release_date",
    "duration_sec",
    "track_id",
    "artist_id",
    "spotify_url",
    "isrc",
]


def _first_by(order: list[str], carry: list[str]) -> Column:
    """min over a struct of the order columns followed by the carried columns."""
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry]))


def one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One of the rows that share ``keys``: the one whose other columns sort first."""
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.distinct()
    return rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("f")).select(*keys, "f.*").select(*rows.columns)


def flatten_plays(items: DataFrame) -> DataFrame:
    """Items with a usable track ID as the eleven play, song and artist columns (plus keys)."""
    return distinct_items(items.where(F.col("reject").isNull()).select(*FLAT_COLUMNS))


def rejected_items(items: DataFrame) -> DataFrame:
    """Items without a usable track ID, with the reason: the quarantine of the flattener."""
    rejects = items.where(F.col("reject").isNotNull()).select(
        *ITEM_KEY, "played_at", F.col("reject").alias("reason")
    )
    return distinct_items(rejects)


def filter_lookback(items: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Items played strictly after ``as_of`` minus ``hours``; unparseable times are dropped."""
    bound = F.lit(as_of).cast("timestamp") - F.make_interval(hours=F.lit(hours))
    kept = items.where(F.col("played_ts") > bound).select(
        *ITEM_KEY, "played_at", "played_ts", "track_id"
    )
    return distinct_items(kept)


def high_water_marks(plays: DataFrame) -> DataFrame:
    """Each listener's newest stored play: listener_id, mark, mark_text.

    Instants are compared, never text, so '...:00Z' does not outrank a later
    '...:00.500Z'. mark_text is the smallest played_at text at that instant.
    """
    pick = F.min(F.struct((-F.unix_micros("played_ts")).alias("neg"), F.col("played_at").alias("text")))
    return plays.groupBy("listener_id").agg(pick.alias("m")).select(
        "listener_id",
        F.timestamp_micros(-F.col("m.neg")).alias("mark"),
        F.col("m.text").alias("mark_text"),
    )


def newer_than_marks(valid: DataFrame, plays: DataFrame) -> DataFrame:
    """Items strictly later than their listener's newest stored play.

    Listeners without stored plays keep every item; an item equal to the mark
    is dropped. Only the marks (one row per listener) meet the items; they are
    stored first, so that Spark sees how few they are and sends them to the
    items instead of shuffling those. Kept
    items are dealt out by play afterwards, so that a busy listener's are
    spread over tasks; the join before can then split them as well.
    """
    marks, _ = stage(plays.groupBy("listener_id").agg(F.max("played_ts").alias("_mark")), "marks")
    joined = valid.join(marks, "listener_id", "left")
    kept = joined.where(F.col("_mark").isNull() | (F.col("played_ts") > F.col("_mark")))
    return kept.drop("_mark").repartition(*PLAY_ID)


def not_stored(valid: DataFrame, plays: DataFrame) -> DataFrame:
    """Items whose (listener_id, played_ts) is not stored yet, whatever their age."""
    stored = plays.select(*PLAY_ID).distinct()
    return valid.join(stored, PLAY_ID, "left_anti")


def collapse_plays(items: DataFrame) -> DataFrame:
    """One row per play (listener_id, played_ts) from the earliest poll holding it.

    Carries every flattened column of that earliest item, so songs can be
    described from it: listener_id, played_ts, fetched_at, pos, played_at,
    track_id and the song columns.
    """
    carry = ["played_at", *[c for c in SONG_COLUMNS], "artist_name"]
    picked = items.groupBy(*PLAY_ID).agg(_first_by(["fetched_at", "pos"], carry).alias("f"))
    return picked.select(*PLAY_ID, "f.*")


def collapse_and_check(items: DataFrame) -> DataFrame:
    """As :func:`collapse_plays`, with conflict: whether :func:`validate_batch` would count the play.

    A play's pages are aggregated first and then the play, both within one
    shuffle on the play key.
    """
    carry = ["played_at", *SONG_COLUMNS, "artist_name"]
    per_page = items.groupBy(*PLAY_ID, "fetched_at").agg(
        _first_by(["pos"], carry).alias("f"),
        F.max("pos").alias("last_pos"),
        F.min("track_id").alias("lo"),
        F.max("track_id").alias("hi"),
    )
    first = F.min(F.struct("fetched_at", F.col("f.pos").alias("pos"), *[F.col(f"f.{c}").alias(c) for c in carry]))
    conflict = F.max(F.col("last_pos") > F.col("f.pos")) | (F.min("lo") != F.max("hi"))
    return per_page.groupBy(*PLAY_ID).agg(first.alias("f"), conflict.alias("conflict")).select(*PLAY_ID, "f.*", "conflict")


def plays_rows(collapsed: DataFrame) -> DataFrame:
    """Collapsed plays as stored rows: listener_id, played_at, track_id, played_ts, play_date."""
    return collapsed.select(
        "listener_id",
        "played_at",
        "track_id",
        "played_ts",
        F.to_date("played_ts").alias("play_date"),
    )


def validate_batch(new_items: DataFrame) -> DataFrame:
    """One row: n_items, n_plays, n_conflicts, verdict ('empty', 'conflict' or 'ok').

    A conflict is a play key that occurs twice within one page or carries two
    different track IDs; the same play on several pages is not one.

    Copies of an item come from copies of a whole page, so they share their
    play key too: after one hash partitioning on the play key, removing
    copies and both groupings below run without another shuffle, and a busy
    listener's plays still spread over all tasks.
    """
    items = (
        new_items.select(*ITEM_KEY, "played_ts", "track_id")
        .repartition(*PLAY_ID)
        .dropDuplicates([*ITEM_KEY, "played_ts"])
    )
    per_page = items.groupBy(*PLAY_ID, "fetched_at").agg(
        F.count(F.lit(1)).alias("k"), F.min("track_id").alias("lo"), F.max("track_id").alias("hi")
    )
    per_play = per_page.groupBy(*PLAY_ID).agg(
        F.sum("k").alias("k"),
        F.max("k").alias("most_in_page"),
        (F.min("lo") != F.max("hi")).alias("two_tracks"),
    )
    totals = per_play.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("n_items"),
        F.count(F.lit(1)).cast("long").alias("n_plays"),
        F.count_if((F.col("most_in_page") > 1) | F.col("two_tracks")).cast("long").alias("n_conflicts"),
    )
    verdict = (
        F.when(F.col("n_items") == 0, F.lit("empty"))
        .when(F.col("n_conflicts") > 0, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return totals.withColumn("verdict", verdict)


ORDER_OF_FIRST = ["played_ts", "listener_id", "fetched_at", "pos"]


def first_per_track(items: DataFrame, carry: list[str]) -> DataFrame:
    """The earliest played item of every track (least played_ts, listener_id, fetched_at, pos)."""
    picked = items.groupBy("track_id").agg(_first_by(ORDER_OF_FIRST, carry).alias("f"))
    return picked.select("track_id", "f.*")


def new_songs(new_plays: DataFrame, song_data: DataFrame) -> DataFrame:
    """Tracks of the new plays not yet stored, each described by its earliest new play.

    Also carries artist_name and the ordering columns, which new_artists needs.
    """
    carry = [c for c in SONG_COLUMNS if c != "track_id"] + ["artist_name"]
    firsts = first_per_track(new_plays, carry)
    return firsts.join(song_data.select("track_id"), "track_id", "left_anti")


def new_artists(songs: DataFrame, artist_data: DataFrame) -> DataFrame:
    """First-listed artists of new songs that are not stored yet: artist_id, artist_name.

    Each comes from the new song whose earliest item comes first. '' is an id
    like any other.
    """
    picked = songs.groupBy("artist_id").agg(_first_by(ORDER_OF_FIRST, ["artist_name"]).alias("f"))
    fresh = picked.select("artist_id", "f.artist_name")
    return fresh.join(artist_data.select("artist_id"), "artist_id", "left_anti")


def batch_artists(track_items: DataFrame) -> DataFrame:
    """Distinct non-empty first-listed artist IDs of the batch's items."""
    ids = track_items.select("artist_id").where(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
    return ids.distinct()


def lookup_artist_genres(artists: DataFrame, latest_genres: DataFrame) -> DataFrame:
    """Batch artists with their newest genre list; an artist on no page gets []."""
    joined = artists.join(latest_genres, "artist_id", "left")
    return joined.select("artist_id", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))


def genre_pairs(artist_genres: DataFrame) -> DataFrame:
    """(artist_id, genre) rows of genre lists; an empty list gives none."""
    return artist_genres.select("artist_id", F.explode("genres").alias("genre")).distinct()


def new_genres(artist_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs from the batch's genre lists that the genres table does not hold yet."""
    return genre_pairs(artist_genres).join(genres.select("artist_id", "genre"), ["artist_id", "genre"], "left_anti")


def cap_recent_plays(collapsed: DataFrame, limit: int = 50) -> DataFrame:
    """At most the ``limit`` newest plays of each listener.

    Spark limits each listener's rows inside every task before the shuffle
    (a window group limit), so a busy listener moves at most ``limit`` rows
    per task.
    """
    w = Window.partitionBy("listener_id").orderBy(F.col("played_ts").desc())
    ranked = collapsed.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= limit).select("listener_id", "played_ts", "played_at", "track_id")


def sort_plays(collapsed: DataFrame) -> DataFrame:
    """New plays in listener then time order, with seq: the 0-based position per listener."""
    rows = collapsed.select("listener_id", "played_ts", "played_at", "track_id")
    indexed = index_within(rows, "listener_id", ["played_ts"], "seq")
    return indexed.orderBy("listener_id", "played_ts").select(
        "listener_id", "played_ts", "played_at", "track_id", "seq"
    )
