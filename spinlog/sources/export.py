"""Report exports: one folder per report and run, named from the run time.

Reports are written by the executors straight to the output folder (CSV with
a header line, compressed by gzip, or Parquet), never gathered on the driver. A folder that
already exists is an error, so a rerun cannot silently replace an export.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet")
# How CSV exports write a null. Text that is this mark, or this mark after more
# backslashes, gets one more backslash, which reading takes away again.
CSV_NULL = "\\N"
# Every field is quoted and quotes are doubled, so text may hold anything.
CSV_OPTIONS = {
    "header": True,
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _text_columns(schema: T.StructType) -> dict[str, Column]:
    return {f.name: F.col(f"`{f.name}`") for f in schema.fields if isinstance(f.dataType, T.StringType)}


def export_path(out_dir: str, name: str, run_ts: datetime) -> str:
    """``<out_dir>/<name>_<yyyyMMdd_HHmmss>`` of the run time."""
    return f"{out_dir.rstrip('/')}/{name}_{run_ts:%Y%m%d_%H%M%S}"


def export_report(df: DataFrame, name: str, out_dir: str, run_ts: datetime, fmt: str = "csv") -> str:
    """Write a report under ``out_dir`` (created when absent) and return its folder.

    CSV keeps null (written as \\N) and '' apart and every text as it is.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    path = export_path(out_dir, name, run_ts)
    if fmt == "csv":
        marked = {n: F.regexp_replace(c, r"^(\\+N)$", r"\\$1") for n, c in _text_columns(df.schema).items()}
        writer = df.withColumns(marked).write.mode("errorifexists").options(**CSV_OPTIONS, quoteAll=True, emptyValue="")
        writer.csv(path, compression="gzip")
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read an exported report back with its schema."""
    if fmt == "csv":
        found = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, emptyValue="").csv(path)
        return found.withColumns({n: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for n, c in _text_columns(schema).items()})
    return spark.read.schema(schema).parquet(path)
