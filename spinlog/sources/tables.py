"""The table store: the stored tables as Parquet datasets that change by commits.

A store is a root folder. Every write of a table goes to a new folder under
``<root>/<table>``, and a commit then names the new folders of all its tables
in one small file under ``<root>/commits``. Readers take only folders that a
commit names, so they see a run's changes to all tables or none of them, also
when the run dies half-way. Files are never changed or removed: a replaced
table's old folders are merely no longer named.

The store may be layered on a read-only snapshot folder holding
``<name>.parquet`` per table: reads then return the snapshot's rows plus
everything committed under the root. That lets a load run against tables it
may not write, without a copy of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet file or folder with an explicit schema; None if it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed response table ``<folder>/<name>.parquet`` with its envelope schema."""
    df = read_parquet(spark, f"{folder}/{name}.parquet", schemas.LANDED_TABLES[name])
    if df is None:
        raise FileNotFoundError(f"{folder}/{name}.parquet")
    return df


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Arrange ``df`` to ``schema`` by column name; absent columns become null.

    A column the schema does not know is an error rather than silently lost.
    """
    known = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in known]
    if extra:
        raise ValueError(f"columns not in the table: {extra}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_plays(rows: DataFrame, path: str, counted: Observation | None = None) -> None:
    """Append play rows under ``path``, partitioned by play_date; ``counted`` gets their number as n.

    Rows are range-partitioned and sorted by (play_date, listener_id,
    played_ts), so each date folder gets a few files clustered by listener
    and time, and a busy date is split over several tasks instead of one.
    """
    order = ["play_date", "listener_id", "played_ts"]
    clustered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    if counted is not None:
        clustered = clustered.observe(counted, F.count(F.lit(1)).alias("n"))
    clustered.write.mode("append").partitionBy("play_date").parquet(path)


SNAPSHOT = "snapshot"
# Stands for no folder, in a commit that only creates a table.
EMPTY = ""


@dataclass
class TableStore:
    """The stored tables under ``root``, optionally over a read-only ``snapshot``.

    With ``root=None`` the store only reads the snapshot. A store object sees
    the commits made before it first read or wrote, and its own;
    :meth:`refresh` and :meth:`commit` look for those of others.
    """

    spark: SparkSession
    root: str | None
    snapshot: str | None = None
    _folders: dict[str, set[str]] | None = field(default=None, init=False, repr=False)

    def refresh(self) -> None:
        """Take in the commits made by others."""
        self._folders = None

    def _named(self, name: str) -> set[str]:
        """The folders that hold a table; empty for a table without rows or none at all."""
        if self._folders is None:
            log = read_parquet(self.spark, f"{self.root}/commits", schemas.COMMIT) if self.root else None
            rows = log.collect() if log is not None else []  # a few rows for every load
            gone = {(r["name"], r["folder"]) for r in rows if not r["added"]}
            self._folders = {}
            for r in rows:
                held = self._folders.setdefault(r["name"], {SNAPSHOT} - {f for n, f in gone if n == r["name"]})
                if r["added"] and (r["name"], r["folder"]) not in gone:
                    held.add(r["folder"])
        return self._folders.get(name, {SNAPSHOT})

    def _snapshot_df(self, name: str) -> DataFrame | None:
        if self.snapshot is None or SNAPSHOT not in self._named(name):
            return None
        return read_parquet(self.spark, f"{self.snapshot}/{name}.parquet", schemas.ALL_TABLES[name])

    def _own_df(self, name: str, folders: set[str]) -> DataFrame:
        schema, base = schemas.ALL_TABLES[name], f"{self.root}/{name}"
        chosen = sorted(f"{base}/{f}" for f in folders - {SNAPSHOT, EMPTY})
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*chosen).select(*schema.names)

    def exists(self, name: str) -> bool:
        return self._named(name) != {SNAPSHOT} or self._snapshot_df(name) is not None

    def table(self, name: str) -> DataFrame:
        """All rows of a stored table: snapshot rows, then committed rows."""
        stored, folders = self._snapshot_df(name), self._named(name)
        if folders == {SNAPSHOT}:
            if stored is None:
                raise LookupError(f"table {name} does not exist under {self.root}")
            return stored
        own = self._own_df(name, folders)
        return own if stored is None else stored if not folders - {SNAPSHOT, EMPTY} else stored.unionByName(own)

    def appended(self, name: str) -> DataFrame:
        """Only the rows committed under the root (not the snapshot's)."""
        return self._own_df(name, self._named(name))

    def parts(self, name: str) -> int:
        """How many commits' rows a table is made of."""
        return len(self._named(name) - {SNAPSHOT, EMPTY})

    def scan(self, name: str, columns: list[str]) -> DataFrame:
        """Chosen columns of a table; Parquet reads only those columns."""
        return self.table(name).select(*columns)

    def create(self, *names: str) -> list[str]:
        """Create empty tables with their stored schemas where absent; the names created."""
        missing = [name for name in names if not self.exists(name)]
        if missing:
            with self.commit() as change:
                change.entries += [(name, EMPTY, True) for name in missing]
        return missing

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Changes to any tables that readers see together, once the block ends without an error."""
        if self.root is None:
            raise PermissionError("this store is read-only: it has no root folder")
        self.refresh()
        change = Commit(self)
        yield change
        if change.entries:
            # A single file appears at once, so there is no moment with half of its rows.
            log = self.spark.createDataFrame(change.entries, schemas.COMMIT).coalesce(1)
            log.write.mode("append").parquet(f"{self.root}/commits")
            self.refresh()

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows by column name in a commit of their own; columns the rows omit are stored as null."""
        with self.commit() as change:
            change.append(name, rows)


class Commit:
    """Tables written so far; nobody reads them before the commit ends."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.entries: list[tuple[str, str, bool]] = []
        self.counts: dict[str, int] = {}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows by column name; those the write stored, counted in ``counts``.

        Reading the returned rows does not compute ``rows`` again. They may
        come from the table itself.
        """
        folder, counted = f"load=l{uuid.uuid4().hex}", Observation()
        aligned = align(rows, schemas.ALL_TABLES[name])
        if name == "plays":
            write_plays(aligned, f"{self.store.root}/{name}/{folder}", counted)
        else:
            aligned.observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(f"{self.store.root}/{name}/{folder}")
        self.entries.append((name, folder, True))
        self.counts[name] = self.counts.get(name, 0) + counted.get["n"]
        return self.store._own_df(name, {folder})

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """As :meth:`append`, with ``rows`` in place of all rows that the table held when the commit began."""
        self.entries += [(name, folder, False) for folder in self.store._named(name)]
        return self.append(name, rows)


def init_tables(store: TableStore) -> DataFrame:
    """Create the seven stored tables where absent, leaving existing data untouched.

    Returns one row per table: table_name, existing (held data or a schema
    before the call) and rows (its row count after the call).
    """
    created = store.create(*schemas.STORED_TABLES)
    rows = [(name, name not in created, store.table(name).count()) for name in schemas.STORED_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, existing boolean, rows bigint")
