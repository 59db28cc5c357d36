"""Reading the billing inputs from a folder of Parquet files.

Every read is conformed by column name to the declared schema, so a file whose
columns come in another order, or with narrower types, still lands in the
declared types.  Unknown columns are refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.schemas import INPUT_SCHEMAS, INPUT_TABLES, SCHEMAS


def _fitted(df: DataFrame, field: T.StructField) -> Column:
    """The column in its declared type; a value lost on the way raises."""
    raw, given, wanted = F.col(field.name), df.schema[field.name].dataType, field.dataType
    if given == wanted:
        return raw
    parsed = raw.try_cast(wanted)
    fits = parsed.isNotNull()
    if isinstance(given, T.StringType):
        pattern = {
            T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
            T.DecimalType: rf"^[+-]?[0-9]+(\.[0-9]{{1,{max(1, getattr(wanted, 'scale', 1))}}})?$",
            T.IntegerType: r"^[+-]?[0-9]+$",
            T.LongType: r"^[+-]?[0-9]+$",
        }.get(type(wanted))
        fits = fits & raw.rlike(pattern) if pattern else fits
    message = F.concat(F.lit(f"{field.name}: not a {wanted.simpleString()}: "), raw.cast("string"))
    return F.when(raw.isNull() | fits, parsed).otherwise(F.raise_error(message).cast(wanted))


def conform(df: DataFrame, table: str | T.StructType) -> DataFrame:
    """Cast ``df`` by column name to a declared schema.

    A declared column missing from ``df`` becomes NULL; a column of ``df`` that
    the schema does not declare raises ``ValueError``.  A value that does not
    parse or fit its type fails the job, whatever the session's ANSI mode: dates
    in text must be ``yyyy-mm-dd``, and decimals in text may not have more places
    than their type.  Numbers of another type round half away from zero.
    """
    schema = SCHEMAS[table] if isinstance(table, str) else table
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown} for {schema.simpleString()}")
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_fitted(df, field).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table from ``<folder>/<table>.parquet`` in its declared types."""
    if table not in INPUT_SCHEMAS:
        raise ValueError(f"unknown input table {table!r}")
    return conform(spark.read.parquet(table_path(folder, table)), table)


def read_inputs(spark: SparkSession, source) -> dict[str, DataFrame]:
    """All six inputs of a folder or store, keyed by table name."""
    return {t: read_table(spark, t, source) for t in INPUT_TABLES}


def read_table(
    spark: SparkSession,
    table_or_query: str,
    source=None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a stored table, a Parquet path, a SQL query or a database table.

    - ``source`` a :class:`~marginlens.sources.store.TableStore`: its committed table.
    - ``jdbc_options`` given: ``table_or_query`` is a table name or a
      parenthesised query read over JDBC; pass ``partitionColumn``,
      ``lowerBound``, ``upperBound`` and ``numPartitions`` to read in parallel.
    - ``table_or_query`` starting with SELECT or WITH: run with ``spark.sql``.
    - otherwise ``source`` is a folder holding ``<table_or_query>.parquet``, or
      ``table_or_query`` is itself a Parquet path.
    """
    if source is not None and hasattr(source, "read"):
        return source.read(table_or_query)
    if jdbc_options is not None:
        return spark.read.format("jdbc").options(dbtable=table_or_query, **jdbc_options).load()
    if table_or_query.lstrip().upper().startswith(("SELECT", "WITH")):
        return spark.sql(table_or_query)
    if source is not None:
        return read_input(spark, source, table_or_query)
    return spark.read.parquet(table_or_query)
