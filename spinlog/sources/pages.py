"""Landed recently-played and artist lookup responses.

A play page is one API response (up to 50 play items) with the listener it
was polled for and the poll time. Successive polls overlap, the same page can
land twice, and a few bodies are truncated. Bodies are parsed once with an
explicit schema; a body that is not a JSON object is quarantined instead of
yielding partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spinlog import schemas
from spinlog.functions import columns as C

ITEM_KEY = ["listener_id", "fetched_at", "pos"]


def with_document(rows: DataFrame, schema: str) -> DataFrame:
    """``rows`` with doc: their body parsed by ``schema``, null unless it is a JSON object.

    A field of an unexpected type is null and leaves the others as they are.
    The body is parsed once, into a column of its own; only bodies that the
    parser finds damaged are looked at again.
    """
    parsed = rows.withColumn("_parsed", F.from_json("body", schema, schemas.JSON_OPTIONS))
    whole = F.col("_parsed")[schemas.CORRUPT].isNull() | C.is_json_object(F.col("body"))
    return parsed.withColumn("doc", F.when(whole, F.col("_parsed"))).drop("_parsed")


def parse_play_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed items: listener_id, fetched_at, parsed, items, bad_body.

    ``parsed`` is false for bodies that are null, truncated or not a JSON
    object; their ``items`` are null and ``bad_body`` keeps their text.
    """
    docs = with_document(pages.select("listener_id", "fetched_at", "body"), schemas.PLAY_BODY)
    ok = F.col("doc").isNotNull()
    return docs.select(
        "listener_id", "fetched_at", ok.alias("parsed"), F.col("doc.items").alias("items"), F.when(~ok, F.col("body")).alias("bad_body")
    )


def unparseable_pages(parsed: DataFrame) -> DataFrame:
    """Distinct pages whose body does not parse, with its text, from :func:`parse_play_pages`."""
    return parsed.where(~F.col("parsed")).select("listener_id", "fetched_at", F.col("bad_body").alias("body")).distinct()


def _track_state(track: Column) -> Column:
    return (
        F.when(track.isNull(), F.lit("no_track"))
        .when(track["id"].isNull(), F.lit("no_id"))
        .when(track["id"] == F.lit(""), F.lit("empty_id"))
    )


def play_items(pages: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One row per element of ``items`` of every parseable landed page, flattened.

    ``seen`` gets unparseable_pages, the landed pages whose body does not
    parse, once the rows have been computed.
    """
    return items_of(parse_play_pages(pages), seen)


def items_of(parsed: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One row per element of ``items`` of every parseable page, flattened.

    Columns: listener_id, fetched_at, pos (0-based), played_at (as given),
    played_ts (parsed instant, null if the text is not one), reject (null,
    or 'no_track', 'no_id', 'empty_id'), track_id, song_name, artist_name,
    featured_artists, album_name, release_date, duration_ms, duration_sec,
    artist_id, spotify_url, isrc.

    Repeated pages are not removed here: consumers that aggregate absorb them,
    and item-level consumers call :func:`distinct_items` on the narrow
    projection they need, which shuffles far less than de-duplicating bodies.
    """
    entries = flat_entries(parsed)
    if seen is not None:
        entries = entries.observe(seen, F.count_if(~F.col("parsed")).alias("unparseable_pages"))
    return entries.where(F.col("pos").isNotNull()).drop("parsed", "bad_body")


def flat_entries(parsed: DataFrame) -> DataFrame:
    """As :func:`items_of`, with parsed and bad_body, and one row without a pos for a page without items.

    Pages without items are left out of the explosion only afterwards: a
    filter ahead of it would parse every body again.
    """
    exploded = parsed.select("listener_id", "fetched_at", "parsed", "bad_body", F.posexplode_outer("items").alias("pos", "item"))
    item = F.col("item")
    track = item["track"]
    artists = track["artists"]
    return exploded.select(
        "listener_id",
        "fetched_at",
        "parsed",
        "bad_body",
        F.col("pos").cast("int").alias("pos"),
        item["played_at"].alias("played_at"),
        C.parse_played_at(item["played_at"]).alias("played_ts"),
        _track_state(track).alias("reject"),
        track["id"].alias("track_id"),
        track["name"].alias("song_name"),
        C.primary_artist(artists, "name").alias("artist_name"),
        C.featured_artists(artists).alias("featured_artists"),
        track["album"]["name"].alias("album_name"),
        track["album"]["release_date"].alias("release_date"),
        C.whole_number(track["duration_ms"]).alias("duration_ms"),
        C.duration_seconds(C.whole_number(track["duration_ms"])).alias("duration_sec"),
        C.primary_artist(artists, "id").alias("artist_id"),
        track["external_urls"]["spotify"].alias("spotify_url"),
        track["external_ids"]["isrc"].alias("isrc"),
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """Items of pages that landed more than once, read once (by listener, poll time, position)."""
    return items.dropDuplicates(ITEM_KEY)


def track_items(pages: DataFrame) -> DataFrame:
    """Items that carry a usable track ID (not null, absent or '')."""
    return play_items(pages).where(F.col("reject").isNull())


def valid_items(pages: DataFrame) -> DataFrame:
    """Items with a usable track ID and a played_at that names an instant."""
    return track_items(pages).where(F.col("played_ts").isNotNull())


def parse_artist_pages(artist_pages: DataFrame) -> DataFrame:
    """One row per artist entry of each parseable artist page: artist_id, fetched_at, genres.

    Null entries and entries without an id are skipped; a missing or null
    genres list reads as empty and null genre names are dropped.
    """
    parsed = with_document(artist_pages.select("fetched_at", "body"), schemas.ARTIST_BODY)
    entries = parsed.select("fetched_at", F.explode_outer("doc.artists").alias("a")).where(F.col("a.id").isNotNull())
    genres = F.filter(F.coalesce(F.col("a.genres"), F.array().cast("array<string>")), lambda g: g.isNotNull())
    return entries.select(F.col("a.id").alias("artist_id"), "fetched_at", genres.alias("genres"))


def latest_artist_genres(artist_pages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One genre list per artist: artist_id, genres.

    The list comes from the newest page holding the artist; pages fetched at
    the same instant are broken by the list that sorts first. Repeats are
    removed keeping the first. One aggregate per artist, partially combined
    before the shuffle, so an artist on every page costs one row per task.
    ``only`` (a DataFrame with artist_id) limits the work to those artists.
    """
    entries = parse_artist_pages(artist_pages)
    if only is not None:
        entries = entries.join(only.select("artist_id"), "artist_id", "left_semi")
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("newest"), F.col("genres").alias("genres")))
    return entries.groupBy("artist_id").agg(pick.alias("p")).select(
        "artist_id", F.array_distinct("p.genres").alias("genres")
    )
