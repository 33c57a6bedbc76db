"""Typed scans of the payments tables.

Each scan applies the declared schema instead of an inferred one and refuses a
table in which any file lacks a declared column or stores it with another type.
The check reads the footers of all files in distributed jobs; the data scan
itself keeps Parquet filter pushdown and column pruning.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from ..functions.dates import ensure_utc
from ..schema import SCHEMAS


class SchemaMismatch(ValueError):
    """Stored files do not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored, declared) -> bool:
    if isinstance(declared, TimestampType):
        return isinstance(stored, (TimestampType,))
    if isinstance(stored, TimestampNTZType):
        return False
    return stored == declared


#: Stores that tasks can open without Spark.
_OPEN_STORES = ("file", "gs", "hdfs", "s3", "s3a")

_VERIFIED: dict[tuple, bool] = {}


def _content_signature(spark: SparkSession, path: str) -> tuple | None:
    """File count, byte length and latest modification of ``path``, or None when unavailable."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(hpath)
        return (summary.getFileCount(), summary.getLength(), fs.getFileStatus(hpath).getModificationTime())
    except Exception:
        return None


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raises ``SchemaMismatch`` when any file misses or retypes a declared column.

    A table whose files have not changed since it was last checked in this
    session is not checked again.
    """
    signature = _content_signature(spark, path)
    key = (id(spark), path, declared.json(), signature)
    if signature is not None and key in _VERIFIED:
        return
    _check_footers(spark, path, declared)
    if signature is not None:
        _VERIFIED[key] = True


def _file_columns(batches):
    """Column names of each listed file, read from its footer on an executor."""
    for batch in batches:
        columns = []
        for name in batch.column("file").to_pylist():
            filesystem, inner = fs.FileSystem.from_uri(name.replace("s3a://", "s3://", 1))
            with filesystem.open_input_file(inner) as file:
                folders = [x.partition("=")[0] for x in inner.split("/") if "=" in x]
                columns.append(pq.read_schema(file).names + folders)
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(columns, pa.list_(pa.string()))], names=["file", "columns"])


def _incomplete_files(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Up to five files that lack a declared column, with the columns they lack.

    A merged schema can't show them: one complete file hides the others. Columns
    kept in folder names count as present. In stores only Spark can open, it
    reads the files' schemas one by one.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) < 2:
        return []
    if urlparse(files[0]).scheme in _OPEN_STORES:
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
        found = listed.mapInArrow(_file_columns, "file string, columns array<string>")
    else:
        one_by_one = [(f, spark.read.option("basePath", path).parquet(unquote(f)).columns) for f in files]
        found = spark.createDataFrame(one_by_one, "file string, columns array<string>")
    wanted = F.array(*[F.lit(f.name) for f in declared.fields])
    lacking = found.select("file", F.array_except(wanted, "columns").alias("lacking"))
    return [f"missing column {', '.join(r.lacking)} in {r.file}" for r in lacking.where(F.size("lacking") > 0).limit(5).collect()]


def _check_footers(spark: SparkSession, path: str, declared: StructType) -> None:
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        if "CANNOT_MERGE" in str(exc) or "Failed to merge" in str(exc):
            raise SchemaMismatch(f"{path}: files disagree on column types") from exc
        raise
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if not problems:
        problems = _incomplete_files(spark, path, declared)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType, verify: bool = True) -> DataFrame:
    """Reads Parquet at ``path`` with ``schema``, after checking the stored footers."""
    ensure_utc(spark)
    if verify:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = True) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name], verify)


def scan_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Every merchants row, unchanged, with the declared columns and types."""
    return read_declared(spark, path, SCHEMAS["merchants"])


def scan_txns(spark: SparkSession, path: str) -> DataFrame:
    """Every txns row, repeats included, with the declared columns and types."""
    return read_declared(spark, path, SCHEMAS["txns"])


class Tables:
    """The payments tables of one folder, scanned lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = True):
        self.spark = spark
        self.dir = tables_dir
        self.verify = verify
        ensure_utc(spark)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.dir, name, self.verify)

    @property
    def merchants(self) -> DataFrame:
        return self.read("merchants")

    @property
    def txns(self) -> DataFrame:
        return self.read("txns")

    @property
    def merchant_batches(self) -> DataFrame:
        return self.read("merchant_batches")

    @property
    def txn_batches(self) -> DataFrame:
        return self.read("txn_batches")

    @property
    def merchant_deletions(self) -> DataFrame:
        return self.read("merchant_deletions")


# Reference SQL (DuckDB, tables as views): the scans return the stored rows, times as UTC.

SCAN_MERCHANTS_SQL = """
SELECT id, name, business_type, signup_date, channel, status, country, timezone('UTC', created_at) AS created_at
FROM merchants
"""

SCAN_TXNS_SQL = """
SELECT id, merchant_id, timezone('UTC', transaction_date) AS transaction_date, amount, commission_rate,
       transaction_type, timezone('UTC', created_at) AS created_at
FROM txns
"""
