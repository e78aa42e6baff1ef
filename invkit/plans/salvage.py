"""The good records of exports that a load rejected whole.

A load takes an export as a whole or not at all, so one bad record keeps all
others out. Salvaging reads rejected exports record by record into a table of
two parts: ``status=salvaged`` holds records fit for the raw layer, and
``status=quarantined`` the others with the rule they break. Both parts are
written by one job and name the export of each record, so the table itself
tells which exports are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit import schemas
from invkit.operators import files
from invkit.sources.landing import parse_objects
from invkit.sources.tables import table_exists

SALVAGE_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType()), T.StructField("record_no", T.LongType()), T.StructField("reason", T.StringType()),
    *schemas.RAW_SCHEMA.fields])
_STORED_SCHEMA = T.StructType(SALVAGE_SCHEMA.fields + [T.StructField("status", T.StringType())])


def judged_records(landing: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Every data record of the given exports, with ``reason``: the first rule it breaks itself.

    Where there is none, the raw columns hold what a load would append, else NULL.
    """
    reason = F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in files.record_rules(schema_fields).items()])
    records = parse_objects(landing, "csv").filter("record_no > 1").withColumn("reason", reason)
    bound = files.bind_raw(records, schema_fields, "generation", "record_no", "reason")
    return bound.select("generation", "record_no", "reason", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in schemas.RAW_COLUMNS])


def salvage_rejected(spark: SparkSession, landing: DataFrame, schema_fields: DataFrame, root: str) -> None:
    """Append the records of rejected, readable exports to the table under ``root``, each export once.

    Exports that are empty or not UTF-8 hold no records to save.
    """
    rejected = files.load_checks(landing, schema_fields).filter(
        ~F.col("accepted") & ~F.col("reason").isin("empty_object", "not_utf8")).select("generation")
    if table_exists(spark, root):
        rejected = rejected.join(read_salvaged(spark, root).select("generation"), "generation", "left_anti")
    records = judged_records(landing.join(rejected, "generation", "left_semi"), schema_fields)
    status = F.when(F.col("reason").isNull(), "salvaged").otherwise("quarantined")
    records.withColumn("status", status).write.mode("append").partitionBy("status").parquet(root)


def read_salvaged(spark: SparkSession, root: str) -> DataFrame:
    """All records of the table under ``root``, good and bad."""
    return spark.read.schema(_STORED_SCHEMA).parquet(root).select(*SALVAGE_SCHEMA.fieldNames())


def with_salvaged(raw: DataFrame, root: str) -> DataFrame:
    """The raw layer: the rows that loads appended and those salvaged since."""
    good = raw.sparkSession.read.schema(_STORED_SCHEMA).parquet(root).filter("status = 'salvaged'")
    return raw.select(*schemas.RAW_COLUMNS).unionByName(good.select(*schemas.RAW_COLUMNS))
