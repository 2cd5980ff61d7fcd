"""Scans of the raw exports (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it with another type."""


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root``, on any file system Spark
    reads: ``name.parquet``, or ``name/`` if only that exists."""
    candidate, folder = f"{root.rstrip('/')}/{name}.{fmt}", f"{root.rstrip('/')}/{name}"
    paths = spark._jvm.org.apache.hadoop.fs.Path
    files = paths(candidate).getFileSystem(spark._jsc.hadoopConfiguration())
    return folder if files.exists(paths(folder)) and not files.exists(paths(candidate)) else candidate


def load_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table and project it onto its declared schema.

    The file's own schema is checked against the declaration: a missing
    column or one of another type raises ``SchemaMismatch``; extra columns
    are ignored. Only declared columns are selected, so Catalyst prunes the
    rest at the scan.
    """
    declared = RAW_SCHEMAS[name]
    df = spark.read.format(fmt).load(table_path(spark, root, name, fmt))
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        got = actual[field.name]
        if got != field.dataType and not _compatible(got, field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                f"found {got.simpleString()}"
            )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def _compatible(got, want) -> bool:
    # Parquet writers differ on integer width and timestamp zone; both
    # widen losslessly to the declared type.
    from pyspark.sql import types as T

    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, T.LongType) and isinstance(got, ints):
        return True
    if isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType):
        return True
    if isinstance(want, T.DoubleType) and isinstance(got, T.FloatType):
        return True
    return False


class RawTables(dict):
    """The nine raw tables by name, each scanned (and schema-checked) on
    first use only, so a job touching two tables does not open nine."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        super().__init__()
        self.spark, self.root, self.fmt = spark, root, fmt

    def __missing__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        df = load_source(self.spark, self.root, name, self.fmt)
        self[name] = df
        return df

    def __contains__(self, name) -> bool:
        return name in RAW_SCHEMAS

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def keys(self):
        return list(RAW_TABLES)

    def items(self):
        return [(name, self[name]) for name in RAW_TABLES]

    def values(self):
        return [self[name] for name in RAW_TABLES]


def load_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All nine raw tables by name (scanned lazily, on first access)."""
    return RawTables(spark, root, fmt)


def register_raw_views(tables: dict[str, DataFrame]) -> None:
    """Expose the raw tables to SQL under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """What each raw load delivered: rows read and NULL cells.

    One aggregate per table (a single scan each), unioned.
    """
    parts = []
    for name, df in tables.items():
        nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), F.sum(nulls).alias("null_cells"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("long"),
                F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
