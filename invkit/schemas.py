"""Layer layouts of the inventory: raw, trusted and business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Raw layer columns, in load order (CSV fields bind to them by position).
RAW_COLUMNS = [
    "subscription_id", "resource_group", "resource_name", "location", "type",
    "kind", "sku", "id", "environment", "deployment_id", "owner", "role_purpose",
    "raptor_module", "raptor_team", "raptor_train", "raptor_domain",
    "client_id", "client_name", "tags",
]

#: Columns the raw schema declares REQUIRED.
RAW_REQUIRED = ["subscription_id", "resource_group", "resource_name", "location", "type", "id"]

#: Keys that must be present (neither NULL nor '') for a raw row to be kept at all.
ID_COLUMNS = ["id", "subscription_id", "resource_group"]

#: Columns that cannot be cleaned when NULL; such rows become dead letters.
CLEANABLE_REQUIRED = ["resource_name", "location", "type"]

#: Optional columns: NULL becomes '' and the value is stripped.
OPTIONAL_COLUMNS = [c for c in RAW_COLUMNS if c not in RAW_REQUIRED]

#: Grouping keys of the business KPI.
KPI_KEYS = ["resource_group", "type"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TRUSTED_STORED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("ingestion_timestamp", T.TimestampType(), True)]
)

#: Columns of a trusted rebuild: the stored 20 plus the two enrichments and the day partition.
TRUSTED_COLUMNS = RAW_COLUMNS + ["ingestion_timestamp", "webapp_linked", "subscription_short", "ingestion_date"]

BUSINESS_COLUMNS = ["resource_group", "type", "resource_count", "report_date"]

LANDING_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("time_created", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BUCKET_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_type", T.StringType()),
])

SCHEMA_FIELDS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("field_type", T.StringType()),
    T.StructField("mode", T.StringType()),
])

LINEAGE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("entry_group", T.StringType()),
    T.StructField("tag_template", T.StringType()),
    T.StructField("tag_field", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
    T.StructField("partition_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
])

def declared_fields(schema_fields: DataFrame, table_name: str) -> list[tuple[int, str, str, str]]:
    """(position, name, type, mode) of one table's declared fields, in position order.

    The declaration is a small metadata table (one row per column), so it is
    read to the driver to build column expressions.
    """
    rows = (schema_fields.filter(schema_fields.table_name == table_name)
            .select("position", "field_name", "field_type", "mode").distinct().collect())
    return sorted((int(r.position), r.field_name, r.field_type, r.mode) for r in rows)
