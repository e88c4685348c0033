"""Column expressions: rounding, label scores, time parts, text splitting."""

from spinlog.functions.columns import (
    duration_seconds,
    featured_artists,
    hour_of,
    label_score,
    parse_played_at,
    primary_artist,
    ratio_half_away,
    round_float_half_away,
    round_half_away,
    shift_hour,
    signed_probability,
    split_genre_string,
    url_encode_path,
    weekday_of,
)

__all__ = [
    "duration_seconds",
    "featured_artists",
    "hour_of",
    "label_score",
    "parse_played_at",
    "primary_artist",
    "ratio_half_away",
    "round_float_half_away",
    "round_half_away",
    "shift_hour",
    "signed_probability",
    "split_genre_string",
    "url_encode_path",
    "weekday_of",
]
