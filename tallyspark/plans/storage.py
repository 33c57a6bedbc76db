"""Writing tables on the shared file system and publishing them in the catalog.

Timestamps are written as microsecond ``TIMESTAMP_MICROS`` columns, whose
min/max statistics Parquet readers can use for skipping (the legacy INT96
encoding has none).
"""

from __future__ import annotations

import time
import uuid
import zlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Writes one small file; fails if it exists."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` if there is none."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint directory the cluster names."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


#: View in each database that names the version readers see of every published table.
VERSIONS = "published_versions"


def published_versions(spark: SparkSession, database: str) -> dict[str, Row]:
    """The current version of each table published in ``database``: table_name, stored and version."""
    return {r.table_name: r for r in sorted(_versions(spark, database), key=lambda r: r.version)}


def _versions(spark: SparkSession, database: str) -> list[Row]:
    if not spark.catalog.tableExists(f"`{database}`.`{VERSIONS}`"):
        return []
    return spark.table(f"`{database}`.`{VERSIONS}`").collect()


def read_version(spark: SparkSession, database: str, published: Row) -> DataFrame:
    """One version of a published table, current or not."""
    return spark.table(f"`{database}`.`{published.stored}`").where(F.col("version") == published.version).drop("version")


def publish_tables(tables: dict[str, DataFrame], database: str) -> dict[str, int]:
    """Publishes each DataFrame in the catalog as ``database.name`` and returns its row count.

    The rows go to a new partition ``version`` of a stored table, and the
    published name is a view of the version that ``published_versions`` names.
    That one view is replaced after all tables are written. So readers see all
    tables of one publication, never a mixture, and a failure leaves the earlier one
    as it was. A table whose columns change gets a new stored table, and its view
    follows right after. Tables published by others in the same database keep
    their version; only one publication may run in a database at a time. Earlier
    versions stay for readers that have begun on them; their owner drops them.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    before = _versions(spark, database)
    version = f"v{time.time_ns():020d}"
    new, counts = [], {}
    for name, df in tables.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        published = Row(table_name=name, stored=f"{name}__{zlib.crc32(columns.encode()):08x}", version=version)
        df.withColumn("version", F.lit(version)).write.format("parquet").mode("append").partitionBy("version").saveAsTable(f"`{database}`.`{published.stored}`")
        counts[name] = read_version(spark, database, published).count()
        new.append(published)
    replaced = {r.stored for r in new}
    _point_to(spark, database, [r for r in before if r.stored not in replaced] + new)
    shown = {r.table_name: r.stored for r in sorted(before, key=lambda r: r.version)}
    for r in new:
        if shown.get(r.table_name) != r.stored:
            columns = ", ".join(f"`{c}`" for c in tables[r.table_name].columns)
            spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{r.table_name}` AS SELECT {columns} FROM `{database}`.`{r.stored}` "
                f"WHERE version = (SELECT max(version) FROM `{database}`.`{VERSIONS}` WHERE stored = '{r.stored}')"
            )
    return counts


def _point_to(spark: SparkSession, database: str, versions: list[Row]) -> None:
    rows = ", ".join(f"('{r.table_name}', '{r.stored}', '{r.version}')" for r in versions)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{VERSIONS}` AS SELECT * FROM VALUES {rows} AS t(table_name, stored, version)")
