"""Column expressions shared by the loads and the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType


def duration_seconds(ms: Column) -> Column:
    """Milliseconds to whole seconds, exact halves to the even neighbour.

    2500 gives 2, 3500 gives 4; a null, absent or impossibly long duration gives 0. The
    division is done in decimal so that no binary fraction blurs a half.
    """
    exact = F.coalesce(ms, F.lit(0)).cast("decimal(20,0)") / F.lit(1000)
    return F.coalesce(F.bround(exact, 0).try_cast("int"), F.lit(0))


def primary_artist(artists: Column, field: str) -> Column:
    """``field`` of the first listed artist, or '' when the list is empty or null."""
    return F.when(F.size(artists) > 0, F.get(artists, 0)[field]).otherwise(F.lit(""))


def featured_artists(artists: Column) -> Column:
    """Names of the second and later artists joined with ', '; '' when there are none."""
    others = F.filter(artists["name"], lambda _, i: i > 0)
    return F.coalesce(F.array_join(others, ", "), F.lit(""))


INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"


def parse_played_at(text: Column) -> Column:
    """ISO-8601 text to an instant: optional fraction, 'Z' or a +hh:mm offset.

    Text that names no valid instant ('', a date or a time alone, or a 30
    February) gives null instead of failing the query.
    """
    return F.when(text.rlike(INSTANT), F.try_to_timestamp(text))


def is_json_object(text: Column) -> Column:
    """Whether text is a whole JSON object."""
    return text.rlike(r"^\s*\{") & F.try_parse_json(text).isNotNull()


def is_json(text: Column) -> Column:
    """Whether text is one whole JSON value of any kind; null for null."""
    return F.when(text.isNotNull(), F.try_parse_json(text).isNotNull())


def whole_number(text: Column) -> Column:
    """The whole part of a number given as text; null if it is none or too large."""
    return text.try_cast("decimal(38,9)").try_cast("bigint")


def split_genre_string(genres: Column) -> Column:
    """Split delimited genre text at each comma and the Unicode whitespace after it.

    Empty tokens, repeats and trailing spaces are kept: 'a, b,c ,,  d,' gives
    'a', 'b', 'c ', '', 'd', ''.
    """
    return F.split(genres, r"(?U),\s*")


def hour_of(ts: Column, tz: str | None = None) -> Column:
    """Hour 0-23 of an instant in UTC, or in the named zone with daylight saving."""
    if tz is None:
        return F.hour(ts)
    return F.hour(F.from_utc_timestamp(ts, tz))


def weekday_of(ts: Column) -> Column:
    """UTC day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(ts) - 1


def shift_hour(hour: Column, offset: int = 2) -> Column:
    """Relabel an hour by a fixed offset, modulo 24 (always 0-23)."""
    return F.pmod(hour + F.lit(offset), F.lit(24)).cast("int")


def url_encode_path(text: Column) -> Column:
    """Percent-encode text for a URL query value.

    Keeps A-Z, a-z, 0-9, '-', '_', '.', '~' and '/'; every other UTF-8 byte
    becomes '%' and two upper-case hex digits, so a space is %20. Spark's
    form encoding writes a space as '+' (a literal '+' is already %2B),
    encodes '~' and '/', and leaves '*' alone; the replacements fix those four.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def label_score(label: Column, positive: str, negative: str) -> Column:
    """1.0 for the positive label, 0.0 for the negative one, 0.5 for anything else or null."""
    return (
        F.when(label == F.lit(positive), F.lit(1.0))
        .when(label == F.lit(negative), F.lit(0.0))
        .otherwise(F.lit(0.5))
    )


def signed_probability(gender: Column, probability: Column) -> Column:
    """+p for 'male', -p for 'female', 0.0 otherwise.

    A male or female label with a null probability gives null, which a mean
    then skips.
    """
    p = probability.cast("double")
    return (
        F.when(gender == F.lit("male"), p)
        .when(gender == F.lit("female"), -p)
        .otherwise(F.lit(0.0))
    )


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, exact halves away from zero.

    The value is first taken at its shortest decimal text (0.285 stays 0.285,
    not 0.28499999999999998), the way a database converts a double to numeric,
    then rounded in decimal arithmetic.
    """
    return F.round(value.cast("decimal(38,18)"), digits).cast("double")


def round_float_half_away(value: Column, digits: int = 2) -> Column:
    """As :func:`round_half_away` for single-precision input.

    The shortest text that reads back as the same float is used, so the float
    0.285 rounds to 0.29 although its binary value is 0.2849999964.
    """
    text = value.cast(FloatType()).cast("string")
    return F.round(text.cast("decimal(38,18)"), digits).cast("double")


def ratio_half_away(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Exact ``numerator / denominator`` of non-negative integers, rounded half away.

    Integer arithmetic only: floor((num * 10^d * 2 + den) / (2 * den)) / 10^d,
    so no intermediate rounding can move a value across a half.
    """
    scale = 10**digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    top = num * F.lit(2 * scale) + den
    bottom = den * F.lit(2)
    steps = (top - F.pmod(top, bottom)).cast("double") / bottom.cast("double")
    return steps / F.lit(float(scale))
