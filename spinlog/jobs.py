"""Named jobs: each takes a SparkSession and a folder of tables and returns a DataFrame.

The folder holds the landed responses (``play_pages``, ``artist_pages``,
``recording_lookups``, ``feature_lookups``) and the stored tables as
``<name>.parquet``. Read-only jobs read it directly. Jobs that load or export
never write into it: they layer a fresh store under the session's shared
checkpoint folder on top of it, write there, and return what they appended or
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spinlog import schemas
from spinlog.functions import columns as C
from spinlog.operators import enrich as E
from spinlog.operators import habits as H
from spinlog.operators import plays as P
from spinlog.operators import reports as R
from spinlog.operators.indexing import index_within
from spinlog.operators.quality import check_constraints as constraint_violations
from spinlog.plans import enrich as enrich_plan
from spinlog.plans import ingest as ingest_plan
from spinlog.plans import publish as publish_plan
from spinlog.plans import refresh as refresh_plan
from spinlog.plans import repair as repair_plan
from spinlog.plans import reports as report_plans
from spinlog.session import materialise, new_run_dir, stage, use_utc
from spinlog.sources import export as export_sink
from spinlog.sources import jdbc
from spinlog.sources import lookups
from spinlog.sources import pages as pages_source
from spinlog.sources.tables import TableStore, init_tables as create_tables, read_landed
from spinlog.streaming import dedup as stream_dedup
from spinlog.streaming import ingest as stream_load

AS_OF = datetime(2026, 3, 30, 0, 0, tzinfo=timezone.utc)
RUN_TS = datetime(2026, 3, 30, 12, 0, tzinfo=timezone.utc)
# The last load's time in ingest_new_pages, a day before the run.
SINCE = datetime(2026, 3, 29, 12, 0, tzinfo=timezone.utc)
# Search address of the recording lookup, ending where the ISRC goes.
RECORDING_SEARCH = "https://musicbrainz.org/ws/2/recording/?query=isrc:"
# Address of the audio feature lookup, ending where the recording ID goes.
FEATURE_LOOKUP = "https://acousticbrainz.org/api/v1/"


def _store(spark: SparkSession, tables_dir: str) -> TableStore:
    use_utc(spark)
    return TableStore(spark, None, tables_dir)


def _writable_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    use_utc(spark)
    return TableStore(spark, new_run_dir(spark, purpose), tables_dir)


def _landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_landed(spark, tables_dir, name)


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_source.play_items(_landed(spark, tables_dir, "play_pages"))


def _valid_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir)
    return items.where(F.col("reject").isNull() & F.col("played_ts").isNotNull())


def _new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.newer_than_marks(_valid_items(spark, tables_dir), _store(spark, tables_dir).table("plays"))


# Landed play pages ---------------------------------------------------------


def read_play_pages(spark: SparkSession, tables_dir: str, seen: Observation | None = None) -> DataFrame:
    """One row per play item of every parseable page, repeated pages read once.

    ``seen`` counts the pages whose body does not parse (unparseable_pages)
    while the rows are computed.
    """
    items = pages_source.play_items(_landed(spark, tables_dir, "play_pages"), seen).select(
        *pages_source.ITEM_KEY, "played_at", "track_id", "song_name", "isrc"
    )
    return pages_source.distinct_items(items)


def filter_lookback(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, hours: int = 24) -> DataFrame:
    """Play items from the ``hours`` before ``as_of``, as one poll's lookback returns."""
    return P.filter_lookback(_items(spark, tables_dir), as_of, hours)


def reject_missing_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play items without a usable track ID, with the reason, as the quarantine holds them."""
    return P.rejected_items(_items(spark, tables_dir))


def flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play items with a track ID flattened into play, song and artist columns."""
    return P.flatten_plays(_items(spark, tables_dir))


def filter_new_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play items strictly later than their listener's newest stored play."""
    kept = _new_items(spark, tables_dir).select(
        *pages_source.ITEM_KEY, "played_at", "played_ts", "track_id"
    )
    return pages_source.distinct_items(kept)


def normalize_batch_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The batch's play, song and artist projections of one flattened and stored batch."""
    flat, _ = stage(P.flatten_plays(_items(spark, tables_dir)), "batch")
    plays = flat.select(*pages_source.ITEM_KEY, "played_at", "track_id")
    songs = flat.select(*P.SONG_COLUMNS)
    artists = flat.select("artist_id", "artist_name")
    return plays, songs, artists


def normalize_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play projection of the flattened batch (songs and artists come with it)."""
    return normalize_batch_parts(spark, tables_dir)[0]


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest played item of every track, so one version of each song loads."""
    firsts = P.first_per_track(_valid_items(spark, tables_dir), ["played_at", "song_name"])
    return firsts.select("track_id", "listener_id", "played_ts", "played_at", "song_name")


def cap_recent_plays(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The newest ``limit`` plays of each listener, as one poll returns them."""
    return P.cap_recent_plays(P.collapse_plays(_valid_items(spark, tables_dir)), limit)


def sort_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New plays in listener and time order with their position per listener."""
    return P.sort_plays(P.collapse_plays(_new_items(spark, tables_dir)))


def duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track durations in milliseconds and whole seconds (half to even)."""
    items = _items(spark, tables_dir).where(F.col("reject").isNull())
    return items.select("track_id", "duration_ms", "duration_sec").distinct()


def primary_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's first-listed artist ID and name ('' when none)."""
    items = _items(spark, tables_dir).where(F.col("reject").isNull())
    return pages_source.distinct_items(items.select(*pages_source.ITEM_KEY, "artist_id", "artist_name"))


def featured_artists_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's other artists joined with ', '."""
    items = _items(spark, tables_dir).where(F.col("reject").isNull())
    return pages_source.distinct_items(items.select(*pages_source.ITEM_KEY, "featured_artists"))


def parse_played_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct played_at text with the instant it names (null if none)."""
    items = _items(spark, tables_dir).where(F.col("played_at").isNotNull())
    return items.select("played_at", "played_ts").distinct()


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's check of its new items: counts and the verdict."""
    return P.validate_batch(_new_items(spark, tables_dir))


def new_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks of the new plays that song_data lacks, from their earliest new play."""
    store = _store(spark, tables_dir)
    songs = P.new_songs(_new_items(spark, tables_dir), store.table("song_data"))
    return songs.select(*P.SONG_COLUMNS)


def new_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-listed artists of the new songs that artist_data lacks."""
    store = _store(spark, tables_dir)
    songs = P.new_songs(_new_items(spark, tables_dir), store.table("song_data"))
    return P.new_artists(songs, store.table("artist_data"))


def _batch_artist_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    track_items = _items(spark, tables_dir).where(F.col("reject").isNull())
    latest = pages_source.latest_artist_genres(_landed(spark, tables_dir, "artist_pages"))
    return P.lookup_artist_genres(P.batch_artists(track_items), latest)


def lookup_artist_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's first-listed artists with their newest genre lists."""
    return _batch_artist_genres(spark, tables_dir)


def new_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist-genre pairs from the batch's artist lookups that genres lacks."""
    return P.new_genres(_batch_artist_genres(spark, tables_dir), _store(spark, tables_dir).table("genres"))


def read_artist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One genre list per artist, the newest fetch winning."""
    return pages_source.latest_artist_genres(_landed(spark, tables_dir, "artist_pages"))


def explode_artist_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per artist and genre of each artist's newest list."""
    return P.genre_pairs(read_artist_pages(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lookup keys: batch artist IDs, stored ISRCs and invalid MBIDs."""
    track_items = _items(spark, tables_dir).where(F.col("reject").isNull())
    artists = P.batch_artists(track_items).select(F.lit("artist_id").alias("kind"), F.col("artist_id").alias("key"))
    songs = _store(spark, tables_dir).scan("song_data", ["isrc"])
    isrcs = songs.where(F.col("isrc").isNotNull()).select(F.lit("isrc").alias("kind"), F.col("isrc").alias("key"))
    outcomes = E.classify_feature_lookups(lookups.read_feature_lookups(_landed(spark, tables_dir, "feature_lookups")))
    invalid = outcomes.where(F.col("outcome") == "invalid").select(
        F.lit("invalid_mbid").alias("kind"), F.col("mbid").alias("key")
    )
    return artists.unionByName(isrcs).unionByName(invalid).distinct()


# Lookup logs ----------------------------------------------------------------


def _recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.read_recording_lookups(_landed(spark, tables_dir, "recording_lookups"))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.read_feature_lookups(_landed(spark, tables_dir, "feature_lookups"))


def read_recording_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISRC search log with statuses and recording IDs."""
    return _recordings(spark, tables_dir)


def read_feature_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audio feature log as classifier maps."""
    return _features(spark, tables_dir)


def settle_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding response of every lookup key in both logs."""
    isrc = E.settle_attempts(_recordings(spark, tables_dir), "isrc", "isrc")
    mbid = E.settle_attempts(_features(spark, tables_dir), "mbid", "mbid")
    return isrc.unionByName(mbid)


def resolve_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ISRC's recording lookup outcome."""
    return E.resolve_recordings(_recordings(spark, tables_dir))


def classify_feature_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each MBID's feature lookup outcome."""
    return E.classify_feature_lookups(_features(spark, tables_dir))


def mbid_to_isrc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ISRC per resolved recording, deterministically the greatest."""
    return E.mbid_to_isrc(E.resolve_recordings(_recordings(spark, tables_dir)))


def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven stored feature columns of every found feature document."""
    return E.flatten_features(_features(spark, tables_dir))


def pending_isrcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISRCs that still need enrichment."""
    return enrich_plan.pending_in(_store(spark, tables_dir))


def lookup_requests(spark: SparkSession, tables_dir: str, base: str = RECORDING_SEARCH) -> DataFrame:
    """Request URLs for the pending ISRCs."""
    return E.lookup_requests(pending_isrcs(spark, tables_dir), base)


def feature_requests(spark: SparkSession, tables_dir: str, base: str = FEATURE_LOOKUP) -> DataFrame:
    """Feature lookup URLs for resolved recordings of pending ISRCs that still lack an answer."""
    store = _store(spark, tables_dir)
    kept = E.drop_stored_mbids(_kept(spark, tables_dir), store.table("acousticbrainz_data"), store.table("invalid_mbids"))
    return E.feature_requests(kept, _features(spark, tables_dir), base)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    pending = pending_isrcs(spark, tables_dir)
    return E.kept_mappings(E.resolved_pending(pending, _recordings(spark, tables_dir)))


def feature_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved pending ISRCs with their decided feature lookup, invalid ones dropped."""
    return E.feature_candidates(_kept(spark, tables_dir), _features(spark, tables_dir)).drop("highlevel")


def new_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature candidates whose recording is not stored yet."""
    store = _store(spark, tables_dir)
    candidates = feature_candidates(spark, tables_dir)
    kept = E.drop_stored_mbids(candidates, store.table("acousticbrainz_data"), store.table("invalid_mbids"))
    return kept.select("isrc", "mbid", "outcome")


def invalid_mbid_rows(spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """404 MBIDs of pending ISRCs, not yet in the ledger, stamped with the run time."""
    store = _store(spark, tables_dir)
    kept = _kept(spark, tables_dir).join(store.scan("invalid_mbids", ["mbid"]), "mbid", "left_anti")
    return E.invalid_mbid_rows(kept, _features(spark, tables_dir), run_ts)


def failed_isrc_rows(spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Pending ISRCs whose recording lookup failed, stamped with the run time."""
    resolved = E.resolved_pending(pending_isrcs(spark, tables_dir), _recordings(spark, tables_dir))
    return E.failed_isrc_rows(resolved, run_ts)


# Reports and their parts ------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    store = _store(spark, tables_dir)
    return [store.table(n) for n in names]


def hourly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores and scorable plays per UTC hour."""
    plays, songs, feats = _tables(spark, tables_dir, "plays", "song_data", "acousticbrainz_data")
    scores = R.score_counts(R.hourly_track_counts(plays), songs, feats, ["h"])
    return scores.select(
        F.col("h").cast("int").alias("hour"), "danceability_score", "brightness_score", "male_score", "entries"
    )


def _hour_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays, songs, genres = _tables(spark, tables_dir, "plays", "song_data", "genres")
    return R.genre_counts_from(R.hourly_track_counts(plays), songs, R.genre_rows_from_table(genres), ["h"])


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per UTC hour and genre."""
    return _hour_genre_counts(spark, tables_dir).select(F.col("h").cast("int").alias("hour"), "genre", "plays")


def top_genre_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played genre in each UTC hour."""
    top = R.top_genre(_hour_genre_counts(spark, tables_dir), ["h"])
    return top.select(F.col("h").cast("int").alias("hour"), "most_common_genre", F.col("plays").cast("long"))


def join_hour_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored UTC hours with their most common genre, null where none.

    The hour never is null; the null-safe join keeps both sides' plans alike,
    so they share one scan and shuffle of the plays.
    """
    scores = hourly_scores(spark, tables_dir).alias("s")
    top = top_genre_per_hour(spark, tables_dir).drop("plays").alias("t")
    return scores.join(top, F.col("s.hour").eqNullSafe(F.col("t.hour")), "left").select(
        "s.hour", "danceability_score", "brightness_score", "male_score", "entries", "most_common_genre"
    )


def join_play_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to their songs and audio features."""
    plays, songs, feats = _tables(spark, tables_dir, "plays", "song_data", "acousticbrainz_data")
    dim = songs.select("track_id", "isrc").join(
        feats.select("isrc", "mbid", "danceability", "timbre", "gender", "gender_prob"), "isrc"
    )
    return R.distinct_plays(plays).join(dim, "track_id").select(
        "listener_id", "played_at", "played_ts", "track_id", "isrc", "mbid",
        "danceability", "timbre", "gender", "gender_prob",
    )


def join_play_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to their songs' first-listed artists."""
    plays, songs, artists = _tables(spark, tables_dir, "plays", "song_data", "artist_data")
    dim = songs.select("track_id", "artist_id").join(artists, "artist_id")
    return R.distinct_plays(plays).join(dim, "track_id").select(
        "listener_id", "played_at", "played_ts", "artist_id", "artist_name", "artist_genre"
    )


def filter_scorable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose recording has both a danceability and a timbre label."""
    plays, songs, feats = _tables(spark, tables_dir, "plays", "song_data", "acousticbrainz_data")
    dim = songs.select("track_id", "isrc").join(
        feats.select("isrc", "danceability", "timbre", "gender", "gender_prob").where(
            F.col("danceability").isNotNull() & F.col("timbre").isNotNull()
        ),
        "isrc",
    )
    return R.distinct_plays(plays).join(dim, "track_id").select(
        "listener_id", "played_at", "played_ts", "isrc", "danceability", "timbre", "gender", "gender_prob"
    )


def filter_has_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays whose artist has a non-empty genre column."""
    joined = join_play_artists(spark, tables_dir)
    return joined.where(F.col("artist_genre") != "").select("listener_id", "played_at", "played_ts", "artist_genre")


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour and weekday (Sunday 0) of every stored play."""
    (plays,) = _tables(spark, tables_dir, "plays")
    return R.distinct_plays(plays).select(
        "listener_id",
        "played_at",
        C.hour_of(F.col("played_ts")).alias("hour"),
        C.weekday_of(F.col("played_ts")).alias("weekday"),
    )


def shift_hour(spark: SparkSession, tables_dir: str, offset: int = 2) -> DataFrame:
    """Every play's UTC hour relabelled by a fixed offset, modulo 24."""
    (plays,) = _tables(spark, tables_dir, "plays")
    return R.distinct_plays(plays).select(
        "listener_id", "played_at", C.shift_hour(C.hour_of(F.col("played_ts")), offset).alias("hour_of_day")
    )


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored hours in UTC order with their shifted label."""
    plays, songs, feats = _tables(spark, tables_dir, "plays", "song_data", "acousticbrainz_data")
    return R.scored_hours_in_order(plays, songs, feats)


def label_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Danceability and brightness values of every feature row."""
    (feats,) = _tables(spark, tables_dir, "acousticbrainz_data")
    return feats.select(
        "isrc",
        C.label_score(F.col("danceability"), "danceable", "not_danceable").alias("danceability_value"),
        C.label_score(F.col("timbre"), "bright", "dark").alias("brightness_value"),
    )


def signed_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signed male value of every feature row."""
    (feats,) = _tables(spark, tables_dir, "acousticbrainz_data")
    return feats.select("isrc", C.signed_probability(F.col("gender"), F.col("gender_prob")).alias("male_value"))


def round_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender probabilities rounded to two decimals, half away from zero."""
    (feats,) = _tables(spark, tables_dir, "acousticbrainz_data")
    p = F.col("gender_prob")
    signed = F.when(F.col("gender") == F.lit("female"), -p).otherwise(p)
    return feats.where(p.isNotNull()).select(
        "isrc",
        C.round_float_half_away(p).alias("rounded"),
        C.round_float_half_away(signed).alias("signed_rounded"),
    )


def split_genre_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's genre text split into tokens, as the original report does."""
    (artists,) = _tables(spark, tables_dir, "artist_data")
    tokens = artists.where(F.col("artist_genre") != "").select(
        "artist_id", F.posexplode(C.split_genre_string(F.col("artist_genre"))).alias("pos", "genre")
    )
    return tokens.select("artist_id", F.col("pos").cast("int").alias("pos"), "genre")


def export_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays numbered from zero in time order."""
    (plays,) = _tables(spark, tables_dir, "plays")
    indexed = index_within(R.distinct_plays(plays), "listener_id", ["played_ts", "played_at"], "row_index")
    return indexed.select("listener_id", "played_at", "row_index")


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's newest stored play."""
    (plays,) = _tables(spark, tables_dir, "plays")
    return P.high_water_marks(plays)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-of-day listening report (the flagship)."""
    return report_plans.hourly_profile(_store(spark, tables_dir))


def hourly_profile_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-of-day report per listener."""
    return report_plans.hourly_profile(_store(spark, tables_dir), by=("listener_id",))


def hourly_profile_in_zone(spark: SparkSession, tables_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """The hour-of-day report in a named zone's local time."""
    return report_plans.hourly_profile(_store(spark, tables_dir), tz=tz)


def hourly_profile_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-of-day report with genres split from artist_data.artist_genre."""
    return report_plans.hourly_profile(_store(spark, tables_dir), genre_source="column")


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable plays per UTC weekday."""
    return report_plans.weekday_profile(_store(spark, tables_dir))


def wide_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched play with song, artist, genres and features."""
    return report_plans.wide_plays(_store(spark, tables_dir))


def scan_table(
    spark: SparkSession, tables_dir: str, date_from: str | None = None, date_to: str | None = None
) -> DataFrame:
    """listener_id, played_at and track_id of plays, optionally within play dates (inclusive)."""
    plays = _store(spark, tables_dir).table("plays")
    if date_from is not None:
        plays = plays.where(F.col("play_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        plays = plays.where(F.col("play_date") <= F.lit(date_to).cast("date"))
    return plays.select("listener_id", "played_at", "track_id")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the stored tables' key, uniqueness and foreign-key rules."""
    return constraint_violations(_store(spark, tables_dir))


# Loads, exports and their sinks -----------------------------------------------


def _ingest(spark: SparkSession, tables_dir: str, late_data: str) -> DataFrame:
    store = _writable_store(spark, tables_dir, "ingest")
    result = ingest_plan.ingest_plays(
        store,
        _landed(spark, tables_dir, "play_pages"),
        _landed(spark, tables_dir, "artist_pages"),
        late_data=late_data,
    )
    return result.plays


def _pages_around(spark: SparkSession, tables_dir: str, since: datetime) -> list[list[DataFrame]]:
    """The landed play and artist pages fetched before a time, and those fetched from it on."""
    bound = F.lit(since).cast("timestamp")
    return [
        [_landed(spark, tables_dir, name).where(chosen) for name in ("play_pages", "artist_pages")]
        for chosen in (F.col("fetched_at") < bound, F.col("fetched_at") >= bound)
    ]


def ingest_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load of the landed pages; returns the plays appended."""
    return _ingest(spark, tables_dir, "drop")


def ingest_new_pages(spark: SparkSession, tables_dir: str, since: datetime = SINCE) -> DataFrame:
    """Two scheduled loads: the pages fetched before ``since``, then only those after.

    Returns the plays either load (1 or 2) appended. The bound prunes the page
    files, so the second load parses no earlier page.
    """
    store = _writable_store(spark, tables_dir, "ingest")
    loaded = [
        ingest_plan.ingest_plays(store, *pages).plays.select(F.lit(load).alias("load"), "*")
        for load, pages in enumerate(_pages_around(spark, tables_dir, since), 1)
    ]
    return loaded[0].unionByName(loaded[1])


def daily_refresh(spark: SparkSession, tables_dir: str, since: datetime = SINCE) -> DataFrame:
    """Two scheduled refreshes, of the pages fetched before ``since`` and of those after; both hourly reports.

    The second reads neither the earlier pages nor the plays stored before it.
    """
    store = _writable_store(spark, tables_dir, "refresh")
    logs = [_landed(spark, tables_dir, name) for name in ("recording_lookups", "feature_lookups")]
    reports = [
        refresh_plan.daily_refresh(store, *pages, *logs, RUN_TS).hourly.select(F.lit(run).alias("run"), "*")
        for run, pages in enumerate(_pages_around(spark, tables_dir, since), 1)
    ]
    return reports[0].unionByName(reports[1])


def ingest_plays_keep_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill load keeping late plays never stored; returns the plays appended."""
    return _ingest(spark, tables_dir, "keep")


def _enrich(spark: SparkSession, tables_dir: str, retry: bool) -> DataFrame:
    store = _writable_store(spark, tables_dir, "enrich")
    result = enrich_plan.enrich_recordings(
        store,
        _landed(spark, tables_dir, "recording_lookups"),
        _landed(spark, tables_dir, "feature_lookups"),
        RUN_TS,
        retry_server_errors=retry,
    )
    return result.features


def enrich_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment from the two lookup logs; returns the feature rows appended."""
    return _enrich(spark, tables_dir, False)


def enrich_recordings_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment that keeps 5xx keys pending; returns the feature rows appended."""
    return _enrich(spark, tables_dir, True)


def repair_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated plays removed, missing songs and artists recovered from the landed pages; lists the missing ones."""
    store = _writable_store(spark, tables_dir, "repair")
    return repair_plan.repair_tables(store, *[_landed(spark, tables_dir, name) for name in ("play_pages", "artist_pages")])


def recover_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio features stored for recordings that were written off and have an answer since."""
    store = _writable_store(spark, tables_dir, "recover")
    return repair_plan.recover_failures(store, *[_landed(spark, tables_dir, name) for name in ("recording_lookups", "feature_lookups")])


def publish_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables and both reports published to a database; rows published and held back."""
    url = jdbc.embedded_derby_url(new_run_dir(spark, "jdbc"))
    return publish_plan.publish_database(_store(spark, tables_dir), url)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one ingest run followed by one enrichment run."""
    store = _writable_store(spark, tables_dir, "counts")
    summary = refresh_plan.ingest_and_enrich(
        store,
        _landed(spark, tables_dir, "play_pages"),
        _landed(spark, tables_dir, "artist_pages"),
        _landed(spark, tables_dir, "recording_lookups"),
        _landed(spark, tables_dir, "feature_lookups"),
        RUN_TS,
    )
    return refresh_plan.counts_frame(spark, summary)


def refresh_and_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, enrich, export both reports; returns the refreshed hourly report."""
    store = _writable_store(spark, tables_dir, "refresh")
    result = refresh_plan.refresh_and_export(
        store,
        _landed(spark, tables_dir, "play_pages"),
        _landed(spark, tables_dir, "artist_pages"),
        _landed(spark, tables_dir, "recording_lookups"),
        _landed(spark, tables_dir, "feature_lookups"),
        run_ts=RUN_TS,
        out_dir=f"{store.root}/exports",
    )
    return result.hourly


def export_report(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """The hourly report written to a timestamped folder and read back."""
    store = _store(spark, tables_dir)
    out_dir = new_run_dir(spark, "export")
    report = report_plans.hourly_profile(store)
    path = export_sink.export_report(report, "data_by_hour", out_dir, RUN_TS, fmt)
    return export_sink.read_report(spark, path, report.schema, fmt)


def export_weekday_profile(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """The day-of-week report written to a timestamped folder and read back."""
    report = report_plans.weekday_profile(_store(spark, tables_dir))
    path = export_sink.export_report(report, "data_by_day", new_run_dir(spark, "export"), RUN_TS, fmt)
    return export_sink.read_report(spark, path, report.schema, fmt)


def export_worklists(spark: SparkSession, tables_dir: str, base: str = RECORDING_SEARCH) -> DataFrame:
    """Both request worklists written to timestamped folders; returns the recording one read back."""
    out_dir = new_run_dir(spark, "export")
    requests = lookup_requests(spark, tables_dir, base)
    path = export_sink.export_report(requests, "recording_requests", out_dir, RUN_TS)
    export_sink.export_report(feature_requests(spark, tables_dir), "feature_requests", out_dir, RUN_TS)
    return export_sink.read_report(spark, path, requests.schema)


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each listener's plays grouped into sessions separated by breaks."""
    (plays,) = _tables(spark, tables_dir, "plays")
    return H.listening_sessions(plays, gap_minutes)


def monthly_recap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's months: plays, listening time, artists, discoveries and top artist."""
    return H.monthly_recap(*_tables(spark, tables_dir, "plays", "song_data", "artist_data"))


def export_wide_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide play table with its row index written to a timestamped folder and read back."""
    store = _store(spark, tables_dir)
    out_dir = new_run_dir(spark, "export")
    table = report_plans.wide_plays_indexed(store)
    path = export_sink.export_report(table, "large_sheet", out_dir, RUN_TS, "parquet")
    return export_sink.read_report(spark, path, table.schema, "parquet")


def init_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table creation against a catalog holding the tables, then against an empty one."""
    use_utc(spark)
    held = create_tables(TableStore(spark, new_run_dir(spark, "init"), tables_dir))
    empty = create_tables(TableStore(spark, new_run_dir(spark, "init"), None))
    return held.unionByName(empty)


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists known only from genres appended to artist_data by column name."""
    store = _writable_store(spark, tables_dir, "append")
    missing = materialise(
        store.scan("genres", ["artist_id"])
        .distinct()
        .join(store.scan("artist_data", ["artist_id"]), "artist_id", "left_anti")
    )
    store.append("artist_data", missing)
    return store.table("artist_data")


def database_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """song_data appended to a relational table over JDBC and read back in key ranges."""
    use_utc(spark)
    songs = _store(spark, tables_dir).table("song_data")
    url = jdbc.embedded_derby_url(new_run_dir(spark, "jdbc"))
    jdbc.append_table(songs, url, "song_data", schemas.SONG_DATA)
    return jdbc.read_table(spark, url, "song_data", schemas.SONG_DATA, key="track_id", ranges_from=songs)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load run as a stream over the landed pages; returns all plays appended."""
    store = _writable_store(spark, tables_dir, "stream-ingest")
    return stream_load.run_stream_ingest(
        store,
        tables_dir,
        lambda: _landed(spark, tables_dir, "artist_pages"),
        checkpoint=f"{store.root}/_checkpoint",
        name_pattern="play_pages.parquet",
    )


def stream_dedup_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play once from a stream of overlapping pages."""
    use_utc(spark)
    out = new_run_dir(spark, "stream-dedup")
    return stream_dedup.run_dedup(
        spark, tables_dir, out, f"{out}/_checkpoint", name_pattern="play_pages.parquet"
    )
