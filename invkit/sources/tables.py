"""Reading the inventory tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from invkit import schemas

#: Explicit schemas for tables whose layout is fixed; an explicit schema also
#: lets an empty, freshly written table be read back.
KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "raw_inventory": schemas.RAW_SCHEMA,
    "trusted_inventory": schemas.TRUSTED_STORED_SCHEMA,
    "trusted_previous": schemas.TRUSTED_STORED_SCHEMA,
    "landing_files": schemas.LANDING_SCHEMA,
    "push_envelopes": schemas.ENVELOPE_SCHEMA,
    "bucket_events": schemas.BUCKET_EVENT_SCHEMA,
    "schema_fields": schemas.SCHEMA_FIELDS_SCHEMA,
}


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of a table in a folder of any file system: ``<name>.parquet`` if present, else ``<name>``."""
    base = base_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if table_exists(spark, candidate) else f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = table_path(spark, base_dir, name)
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists, checked through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder of any file system; none if it does not exist."""
    if not table_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of appended files.

    A table kept as a folder streams every new file in it. A table kept as a
    single ``<name>.parquet`` file streams from its parent folder, filtered to
    that file name.
    """
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.readStream
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = base_dir.rstrip("/")
    if "://" not in base and os.path.isfile(f"{base}/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(table_path(spark, base, name))
