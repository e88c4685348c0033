"""Landed enrichment lookup logs.

Each log line is one HTTP response for a key (ISRC or MBID) with its attempt
number and status. Retries after a rate-limit refusal (429) appear as later
attempts; a line can land twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog import schemas
from spinlog.sources.pages import with_document


def read_recording_lookups(log: DataFrame) -> DataFrame:
    """The ISRC search log: isrc, attempt, status, recording_ids.

    recording_ids lists the id of every element of body.recordings in order
    (null where an element has none). It is null when the body is null, not
    a JSON object or has no recordings key; an empty array stays empty. A
    line landed twice is read once.
    """
    parsed = with_document(log.select("isrc", "attempt", "status", "body"), schemas.RECORDING_BODY)
    ids = F.transform("doc.recordings", lambda r: r["id"])
    return parsed.select("isrc", "attempt", "status", ids.alias("recording_ids")).dropDuplicates(
        ["isrc", "attempt"]
    )


def read_feature_lookups(log: DataFrame) -> DataFrame:
    """The audio feature log: mbid, attempt, status, highlevel.

    highlevel maps each classifier name to its value and probability; it is
    null when the body is null, not a JSON object or lacks highlevel. Lines
    with a null or empty MBID are skipped, and a line landed twice is read once.
    """
    named = log.where(F.col("mbid").isNotNull() & (F.col("mbid") != ""))
    parsed = with_document(named.select("mbid", "attempt", "status", "body"), schemas.FEATURE_BODY)
    numbered = F.transform_values(
        "doc.highlevel",
        lambda _, v: F.when(
            v.isNotNull(), F.struct(v["value"].alias("value"), v["probability"].try_cast("double").alias("probability"))
        ),
    )
    return parsed.select(
        "mbid", "attempt", "status", numbered.alias("highlevel")
    ).dropDuplicates(["mbid", "attempt"])
