"""A folder of stored tables that changes all at once.

Layout under ``root``::

    data/<table>/version=<id>/       Parquet files of one table version
    _commits/commit=<n>/part-*.json  one row per stored table: table_name, paths, rows

A write puts new table versions in fresh folders that nobody reads yet, and
then appends commit ``n + 1`` naming the current folders of every table.
Readers list the commit folders and read only the latest commit file.  The
commit is a single small file published by Spark's output committer, so a job
stopped at any point leaves readers on either the previous commit or the new
one, never a mix.  Old versions stay on disk for rollback.  A store has one
writer at a time.

The stored fact lies in one folder a calendar month, so a filter on ``month`` skips the
files of other months by the ranges that Parquet keeps of every column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.schemas import FACT_TABLE, SCHEMAS

#: Tables in folders by calendar month, and the date column that places a row.
BY_MONTH = {FACT_TABLE: "month"}
MONTH_FOLDER = "in_month"

_COMMIT_FIELDS = [
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
]
_COMMIT_SCHEMA = T.StructType(_COMMIT_FIELDS)


class TableStore:
    """Versioned tables under one root folder, committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading

    def _latest_commit(self) -> int:
        """The highest published commit number, from a listing of the commit folders.

        Only file names are listed (the partition column of the commit folders);
        no commit file is opened.
        """
        try:
            listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(
                f"{self.root}/_commits"
            )
            latest = listing.select(F.max("commit")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return 0
            raise
        return int(latest) if latest is not None else 0

    def manifest(self) -> tuple[int, dict[str, dict]]:
        """The latest commit number and, per table, its paths and row count."""
        latest = self._latest_commit()
        if latest == 0:
            return 0, {}
        rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/commit={latest}").collect()
        return latest, {r["table_name"]: {"paths": list(r["paths"]), "rows": r["rows"]} for r in rows}

    def tables(self) -> list[str]:
        return sorted(self.manifest()[1])

    def read(self, table: str) -> DataFrame:
        """The committed version of ``table``."""
        _, current = self.manifest()
        if table not in current:
            raise KeyError(f"no stored table {table!r} in {self.root}")
        return self.open(table, current[table])

    def open(self, table: str, entry: dict) -> DataFrame:
        """The rows of a staged or committed version of ``table``."""
        if table not in SCHEMAS:
            return self.spark.read.parquet(*entry["paths"])
        reader = self.spark.read.schema(SCHEMAS[table]).option("basePath", f"{self.root}/data/{table}")
        return reader.parquet(*entry["paths"]).select(*SCHEMAS[table].fieldNames())

    def row_counts(self) -> DataFrame:
        """``(table_name, rows)`` of the committed tables."""
        _, current = self.manifest()
        data = [(t, v["rows"]) for t, v in sorted(current.items())]
        return self.spark.createDataFrame(data, "table_name string, rows bigint")

    # writing

    def stage(self, table: str, df: DataFrame, rows: int | None = None) -> dict:
        """Write a new, not yet committed version of ``table``; returns its entry.

        ``rows``, when the caller already knows it, saves counting the new files.
        """
        path, rows = self._write_version(table, df, rows)
        return {"paths": [path], "rows": rows}

    def commit(self, staged: dict[str, dict]) -> None:
        """Make the staged versions current, all together."""
        number, current = self.manifest()
        self._publish(number + 1, {**current, **staged})

    def _write_version(self, table: str, df: DataFrame, rows: int | None = None) -> tuple[str, int]:
        path = f"{self.root}/data/{table}/version={uuid.uuid4().hex}"
        if table in BY_MONTH:
            placed = df.withColumn(MONTH_FOLDER, F.date_format(BY_MONTH[table], "yyyy-MM"))
            clustered(placed, MONTH_FOLDER).write.mode("errorifexists").partitionBy(MONTH_FOLDER).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        if rows is None:
            # Parquet row counts come from file footers: no data is scanned.
            rows = self.spark.read.parquet(path).count()
        return path, rows

    def _publish(self, number: int, entries: dict[str, dict]) -> None:
        # Commit ``number`` follows the latest published one, so its folder can
        # only hold leftovers of an interrupted, never-published attempt.
        data = [(t, v["paths"], v["rows"]) for t, v in sorted(entries.items())]
        (
            self.spark.createDataFrame(data, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .json(f"{self.root}/_commits/commit={number}")
        )

    def replace(self, frames: dict[str, DataFrame], rows: dict[str, int] | None = None) -> dict[str, int]:
        """Write new versions of the given tables and commit them together.

        Tables not in ``frames`` keep their current version.  ``rows`` may give
        known row counts.  Returns the row count of every table written.
        """
        number, current = self.manifest()
        known = rows or {}
        written = {}
        for table, df in frames.items():
            path, count = self._write_version(table, df, known.get(table))
            written[table] = {"paths": [path], "rows": count}
        self._publish(number + 1, {**current, **written})
        return {t: v["rows"] for t, v in written.items()}

    def stage_more(self, table: str, df: DataFrame) -> dict:
        """Write ``df`` as a further segment of ``table``, not yet committed; returns the table's new entry."""
        _, current = self.manifest()
        if table not in current:
            raise KeyError(f"no stored table {table!r} in {self.root}")
        path, rows = self._write_version(table, df)
        return {"paths": [*current[table]["paths"], path], "rows": current[table]["rows"] + rows}

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df`` as a new segment of ``table`` and commit."""
        self.commit({table: self.stage_more(table, df)})


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Group rows by the partition column before a partitioned write.

    The REBALANCE hint hash-partitions by it and lets adaptive execution split
    oversized partitions and merge small ones, so each folder gets a few well-sized
    files instead of one per task.
    """
    return df.hint("rebalance", partition_by)
