"""Report building blocks over the stored tables.

The play table is the only large input. Every report first reduces it to
counts per (grouping keys, hour, track) with a partially combined aggregate,
and only then joins songs, features, artists and genres. A track that holds
a tenth of all plays therefore becomes at most 24 rows per listener group
before any join, and scores are weighted means over those counts. Plays
repeated by a crashed rerun are read once per (listener_id, played_at).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions import columns as C

PLAY_KEY = ["listener_id", "played_at"]


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Stored plays read once per (listener_id, played_at).

    Rows sharing that key are copies left by a rerun, so a plain distinct of
    the four columns suffices; it runs as a hash aggregate.
    """
    return plays.select("listener_id", "played_at", "track_id", "played_ts").distinct()


def hourly_track_counts(
    plays: DataFrame, by: Sequence[str] = (), tz: str | None = None, hour_name: str = "h"
) -> DataFrame:
    """Plays per (by..., hour, track_id): the reduced fact every report starts from."""
    return (
        distinct_plays(plays)
        .groupBy(*by, C.hour_of(F.col("played_ts"), tz).alias(hour_name), "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def track_time_counts(plays: DataFrame) -> DataFrame:
    """Plays per (track_id, weekday, hour) in UTC: sums that add up over separate loads."""
    hour, weekday = C.hour_of(F.col("played_ts")), C.weekday_of(F.col("played_ts"))
    grouped = distinct_plays(plays).groupBy("track_id", weekday.alias("weekday"), hour.alias("hour"))
    return grouped.agg(F.count(F.lit(1)).alias("n"))


def scorable_tracks(song_data: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks whose recording has both a danceability and a timbre label.

    Columns: track_id, dance2 and bright2 (label scores in half units: 2, 0
    or 1), male (signed gender probability, null when it must be skipped).
    """
    songs = song_data.select("track_id", "isrc").where(F.col("isrc").isNotNull())
    feats = features.select("isrc", "danceability", "timbre", "gender", "gender_prob").where(
        F.col("danceability").isNotNull() & F.col("timbre").isNotNull()
    )
    joined = songs.join(feats, "isrc")
    return joined.select(
        "track_id",
        (C.label_score(F.col("danceability"), "danceable", "not_danceable") * 2).cast("long").alias("dance2"),
        (C.label_score(F.col("timbre"), "bright", "dark") * 2).cast("long").alias("bright2"),
        C.signed_probability(F.col("gender"), F.col("gender_prob")).alias("male"),
    )


def score_counts(counts: DataFrame, song_data: DataFrame, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scores and entries per ``keys`` from reduced counts (keys..., track_id, n).

    danceability and brightness are exact ratios of integers rounded half
    away from zero; male_score is the mean of the non-null signed
    probabilities, rounded the same way, null when none remain.
    """
    scored = counts.join(scorable_tracks(song_data, features), "track_id")
    n = F.col("n")
    agg = scored.groupBy(*keys).agg(
        F.sum(n).alias("entries"),
        F.sum(n * F.col("dance2")).alias("dance_units"),
        F.sum(n * F.col("bright2")).alias("bright_units"),
        F.sum(F.when(F.col("male").isNotNull(), n * F.col("male"))).alias("male_sum"),
        F.sum(F.when(F.col("male").isNotNull(), n)).alias("male_n"),
    )
    male_mean = F.when(F.col("male_n") > 0, F.col("male_sum") / F.col("male_n"))
    return agg.select(
        *keys,
        C.ratio_half_away(F.col("dance_units"), F.col("entries") * 2).alias("danceability_score"),
        C.ratio_half_away(F.col("bright_units"), F.col("entries") * 2).alias("brightness_score"),
        C.round_half_away(male_mean).alias("male_score"),
        F.col("entries").cast("long").alias("entries"),
    )


def genre_rows_from_table(genres: DataFrame) -> DataFrame:
    """(artist_id, genre) pairs of the genres table, each pair once."""
    return genres.select("artist_id", "genre").distinct()


def genre_rows_from_column(artist_data: DataFrame) -> DataFrame:
    """(artist_id, genre) tokens of artist_data.artist_genre, repeats kept.

    Null and '' genre texts give nothing; any other text splits at each comma
    and the whitespace after it.
    """
    return artist_data.where(F.col("artist_genre") != F.lit("")).select(
        "artist_id", F.explode(C.split_genre_string(F.col("artist_genre"))).alias("genre")
    )


def genre_counts_from(counts: DataFrame, song_data: DataFrame, genre_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Plays per (keys..., genre); a play counts once for each genre row of its artist."""
    per_artist = (
        counts.join(song_data.select("track_id", "artist_id"), "track_id")
        .groupBy(*keys, "artist_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_artist.join(genre_rows, "artist_id")
        .groupBy(*keys, "genre")
        .agg(F.sum("n").cast("long").alias("plays"))
    )


def top_genre(genre_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The genre with most plays per ``keys``; ties go to the smallest string.

    A plain aggregate (min over (-plays, genre)), so no window and no sort of
    the whole input.
    """
    pick = F.min(F.struct((-F.col("plays")).alias("neg"), F.col("genre").alias("genre")))
    return genre_counts.groupBy(*keys).agg(pick.alias("p")).select(
        *keys, F.col("p.genre").alias("most_common_genre"), (-F.col("p.neg")).alias("plays")
    )


def hourly_profile_rows(
    plays: DataFrame,
    song_data: DataFrame,
    features: DataFrame,
    genre_rows: DataFrame,
    by: Sequence[str] = (),
    offset: int | None = 2,
    tz: str | None = None,
) -> DataFrame:
    """The hour-of-day report of plays, ordered by the hour before the display shift.

    With ``tz`` the hour is local time in that zone and no shift is applied.
    """
    counts = hourly_track_counts(plays, by, tz)
    return profile_of_counts(counts, song_data, features, genre_rows, by, None if tz is not None else offset)


def profile_of_counts(
    counts: DataFrame,
    song_data: DataFrame,
    features: DataFrame,
    genre_rows: DataFrame,
    by: Sequence[str] = (),
    offset: int | None = 2,
) -> DataFrame:
    """The hour-of-day report from plays per (by..., h, track_id).

    Scores and entries cover scorable plays; the genre covers every play whose
    artist has genres. Hours without a scorable play have no row.

    Both sides start from the same reduced counts, so plays are scanned and
    shuffled once and the second side reuses that exchange. The keys come
    from never-null play columns; joining them null-safely keeps the
    optimizer from adding not-null filters to one side only, which would
    make the two scans differ.
    """
    keys = [*by, "h"]
    scores = score_counts(counts, song_data, features, keys).alias("s")
    top = top_genre(genre_counts_from(counts, song_data, genre_rows, keys), keys).alias("t")
    same_keys = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    joined = scores.join(top, same_keys, "left").select("s.*", "t.most_common_genre")
    shown = F.col("h").cast("int") if offset is None else C.shift_hour(F.col("h"), offset)
    return joined.orderBy(*by, "h").select(
        *by,
        shown.alias("hour_of_day"),
        "brightness_score",
        "danceability_score",
        "most_common_genre",
        "male_score",
        "entries",
    )


def weekday_rows(plays: DataFrame, song_data: DataFrame, features: DataFrame) -> DataFrame:
    """Scorable plays per UTC weekday (Sunday 0), ascending."""
    counts = (
        distinct_plays(plays)
        .groupBy(C.weekday_of(F.col("played_ts")).alias("weekday"), "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return weekdays_of_counts(counts, song_data, features)


def weekdays_of_counts(counts: DataFrame, song_data: DataFrame, features: DataFrame) -> DataFrame:
    """The weekday report from plays per (weekday, track_id)."""
    scorable = scorable_tracks(song_data, features).select("track_id")
    return (
        counts.join(scorable, "track_id")
        .groupBy("weekday")
        .agg(F.sum("n").cast("long").alias("entries"))
        .orderBy("weekday")
        .select(F.col("weekday").cast("int").alias("weekday"), "entries")
    )


def artist_genre_text(genres: DataFrame) -> DataFrame:
    """Each artist's distinct genres, sorted by code point and joined with ', '."""
    return genres.groupBy("artist_id").agg(
        F.array_join(F.array_sort(F.collect_set("genre")), ", ").alias("artist_genre")
    )


WIDE_COLUMNS = [
    "listener_id",
    "played_at",
    "track_id",
    "song_name",
    "featured_artists",
    "album_name",
    "release_date",
    "duration_sec",
    "artist_id",
    "spotify_url",
    "isrc",
    "artist_name",
    "artist_genre",
    "mbid",
    "danceability",
    "instrumentality",
    "instrumentality_prob",
    "gender",
    "gender_prob",
    "timbre",
    "tonality",
]


def track_dimension(
    song_data: DataFrame, artist_data: DataFrame, genres: DataFrame, features: DataFrame
) -> DataFrame:
    """Songs with their artist, genre text and features: one row per enriched track.

    Built from the small tables first so that the play table is joined once,
    on track_id, instead of three times.
    """
    artists = artist_data.select("artist_id", "artist_name").join(
        artist_genre_text(genres), "artist_id", "left"
    )
    feats = features.select(
        "isrc",
        "mbid",
        "danceability",
        "instrumentality",
        "instrumentality_prob",
        "gender",
        "gender_prob",
        "timbre",
        "tonality",
    )
    return song_data.join(artists, "artist_id").join(feats, "isrc")


def wide_rows(
    plays: DataFrame,
    song_data: DataFrame,
    artist_data: DataFrame,
    genres: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Every enriched play with its song, artist, genres and features (inner joins)."""
    facts = distinct_plays(plays).select("listener_id", "played_at", "track_id", "played_ts")
    dim = track_dimension(song_data, artist_data, genres, features)
    return facts.join(dim, "track_id").select(*WIDE_COLUMNS, "played_ts")


def scored_hours_in_order(plays: DataFrame, song_data: DataFrame, features: DataFrame) -> DataFrame:
    """UTC hours with a scorable play: hour_of_day (shifted by 2) and position.

    position is the rank of the UTC hour among those hours, so a full day
    reads 2 to 23, then 0 and 1. The at most 24 hours are gathered into one
    sorted array and numbered by position, with no global window.
    """
    counts = hourly_track_counts(plays)
    hours = counts.join(scorable_tracks(song_data, features).select("track_id"), "track_id").select("h")
    ordered = hours.agg(F.array_sort(F.collect_set("h")).alias("hs"))
    return ordered.select(F.posexplode("hs").alias("position", "h")).select(
        C.shift_hour(F.col("h"), 2).alias("hour_of_day"), F.col("position").cast("int").alias("position")
    )
