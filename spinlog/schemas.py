"""Schemas of the stored tables and of the landed API response bodies.

Response bodies are always parsed with these explicit schemas, never with
inference: inference would scan the data twice and drift with the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables. listener_id, played_ts and play_date extend the single-user
# play log so that one table serves many listeners.
PLAYS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("played_ts", T.TimestampType()),
        T.StructField("play_date", T.DateType()),
    ]
)

SONG_DATA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("featured_artists", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("spotify_url", T.StringType()),
        T.StructField("isrc", T.StringType()),
    ]
)

ARTIST_DATA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_genre", T.StringType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]
)

ACOUSTICBRAINZ_DATA = T.StructType(
    [
        T.StructField("isrc", T.StringType()),
        T.StructField("mbid", T.StringType()),
        T.StructField("danceability", T.StringType()),
        T.StructField("instrumentality", T.StringType()),
        T.StructField("instrumentality_prob", T.FloatType()),
        T.StructField("gender", T.StringType()),
        T.StructField("gender_prob", T.FloatType()),
        T.StructField("timbre", T.StringType()),
        T.StructField("tonality", T.StringType()),
    ]
)

FAILED_ISRCS = T.StructType(
    [
        T.StructField("isrc", T.StringType()),
        T.StructField("last_attempt", T.TimestampType()),
    ]
)

INVALID_MBIDS = T.StructType(
    [
        T.StructField("mbid", T.StringType()),
        T.StructField("isrc", T.StringType()),
        T.StructField("last_attempt", T.TimestampType()),
    ]
)

STORED_TABLES: dict[str, T.StructType] = {
    "plays": PLAYS,
    "song_data": SONG_DATA,
    "artist_data": ARTIST_DATA,
    "genres": GENRES,
    "acousticbrainz_data": ACOUSTICBRAINZ_DATA,
    "failed_isrcs": FAILED_ISRCS,
    "invalid_mbids": INVALID_MBIDS,
}

# What loads set aside: items without a usable track or time, and bodies that do not parse.
QUARANTINE_TABLES: dict[str, T.StructType] = {
    "rejected_items": T.StructType(
        [
            T.StructField("listener_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("played_at", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "unparseable_pages": T.StructType(
        [
            T.StructField("listener_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}

# Counts that every load adds to, so that reports need not read the plays again.
SUMMARY_TABLES: dict[str, T.StructType] = {
    "play_counts": T.StructType(
        [
            T.StructField("track_id", T.StringType()),
            T.StructField("weekday", T.IntegerType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("n", T.LongType()),
        ]
    ),
}

# What became of response files: every play response, and files that could not be read.
RESPONSE_TABLES: dict[str, T.StructType] = {
    "responses": T.StructType(
        [
            T.StructField("listener_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("readable", T.BooleanType()),
            T.StructField("items", T.LongType()),
            T.StructField("rejected", T.LongType()),
            T.StructField("new_plays", T.LongType()),
        ]
    ),
    "unreadable_files": T.StructType([T.StructField("file", T.StringType()), T.StructField("number", T.IntegerType())]),
}

# Everything a store can hold.
ALL_TABLES = STORED_TABLES | QUARANTINE_TABLES | SUMMARY_TABLES | RESPONSE_TABLES

# One line for each folder that a commit adds to a table or takes from it.
COMMIT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("added", T.BooleanType()),
    ]
)

# Partition columns of the stored tables. plays is by far the largest and is
# read by time range (marks, reports), so it is laid out by UTC play date.
PARTITION_COLUMNS: dict[str, list[str]] = {"plays": ["play_date"]}

# Primary keys of the stored tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "plays": ["listener_id", "played_at"],
    "song_data": ["track_id"],
    "artist_data": ["artist_id"],
    "genres": ["artist_id", "genre"],
    "acousticbrainz_data": ["isrc"],
    "failed_isrcs": ["isrc"],
    "invalid_mbids": ["mbid"],
}

# Landed responses: an envelope of columns plus the raw JSON body text.
PLAY_PAGES = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTIST_PAGES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RECORDING_LOOKUPS = T.StructType(
    [
        T.StructField("isrc", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_LOOKUPS = T.StructType(
    [
        T.StructField("mbid", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDED_TABLES: dict[str, T.StructType] = {
    "play_pages": PLAY_PAGES,
    "artist_pages": ARTIST_PAGES,
    "recording_lookups": RECORDING_LOOKUPS,
    "feature_lookups": FEATURE_LOOKUPS,
}

# Name of the field that receives a body's text when it is not a JSON object.
CORRUPT = "_corrupt"

# Body of a recently-played response: only the fields the loads read. Numbers
# are read as text, so that one of an unexpected form costs its own field only.
PLAY_BODY = (
    "items ARRAY<STRUCT<played_at: STRING, track: STRUCT<id: STRING, name: STRING, "
    "duration_ms: STRING, album: STRUCT<name: STRING, release_date: STRING>, "
    "artists: ARRAY<STRUCT<id: STRING, name: STRING>>, external_urls: STRUCT<spotify: STRING>, "
    "external_ids: STRUCT<isrc: STRING>>>>, "
    f"{CORRUPT} STRING"
)

# Body of a batched artist lookup.
ARTIST_BODY = f"artists ARRAY<STRUCT<id: STRING, genres: ARRAY<STRING>>>, {CORRUPT} STRING"

# Body of an ISRC search response.
RECORDING_BODY = f"recordings ARRAY<STRUCT<id: STRING>>, {CORRUPT} STRING"

# Body of a high-level audio feature response, keyed by classifier name.
FEATURE_BODY = (
    "highlevel MAP<STRING, STRUCT<value: STRING, probability: STRING>>, "
    f"{CORRUPT} STRING"
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
