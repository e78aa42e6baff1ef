"""Trusted to business: the group-key filter, its dead letters and the KPI,
plus the reporting aggregates over the trusted layer.

Every aggregate here is a hash aggregate with a map-side partial step, so a
group holding a large share of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.text import missing, present
from invkit.session import ts_literal, utc_date

TRUSTED_20 = schemas.RAW_COLUMNS + ["ingestion_timestamp"]


def has_group_keys(keys: list[str] = schemas.KPI_KEYS) -> Column:
    return present(keys[0]) & present(keys[1])


def filter_group_keys(trusted: DataFrame) -> DataFrame:
    """Trusted rows whose resource_group and type are both non-empty, unchanged."""
    return trusted.filter(has_group_keys())


def split_key_rejects(trusted: DataFrame) -> DataFrame:
    """Trusted rows whose resource_group or type is NULL or ''; NULL keys are rejects."""
    return trusted.filter(missing("resource_group") | missing("type"))


def count_per_key(trusted: DataFrame) -> DataFrame:
    """The KPI: rows per (resource_group, type); repeated rows count each time."""
    return (filter_group_keys(trusted).groupBy(*schemas.KPI_KEYS)
            .agg(F.count(F.lit(1)).alias("resource_count")))


COUNT_PER_KEY_SQL = """
SELECT resource_group, type, count(*) AS resource_count
FROM trusted_inventory
WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> ''
GROUP BY resource_group, type
"""


def business_rows(trusted: DataFrame, run_ts) -> DataFrame:
    """KPI rows with the report date (UTC date of the run time)."""
    return count_per_key(trusted).withColumn("report_date", utc_date(ts_literal(run_ts)))


def distinct_resources_per_key(trusted: DataFrame) -> DataFrame:
    """Rows and distinct resource ids per (resource_group, type)."""
    return (filter_group_keys(trusted).groupBy(*schemas.KPI_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("resources"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("resources")))


DISTINCT_RESOURCES_PER_KEY_SQL = """
SELECT resource_group, type, count(*) AS rows, count(DISTINCT id) AS resources,
       count(*) - count(DISTINCT id) AS duplicate_rows
FROM trusted_inventory
WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> ''
GROUP BY resource_group, type
"""


def counts_by_location(trusted: DataFrame) -> DataFrame:
    """Rows per (location, type) and their share of all rows of that type."""
    per = trusted.filter(present("type")).groupBy("location", "type").agg(F.count(F.lit(1)).alias("resource_count"))
    # The window runs over aggregated rows: one per location within a type.
    return per.withColumn(
        "share", F.col("resource_count") / F.sum("resource_count").over(Window.partitionBy("type")))


COUNTS_BY_LOCATION_SQL = """
SELECT location, type, count(*) AS resource_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM trusted_inventory
WHERE coalesce(type, '') <> ''
GROUP BY location, type
"""


def counts_by_team_domain(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("raptor_domain", "raptor_team").agg(
        F.count(F.lit(1)).alias("resource_count"),
        F.count_distinct("resource_group").alias("distinct_groups"),
        F.count_distinct("type").alias("distinct_types"),
    )


COUNTS_BY_TEAM_DOMAIN_SQL = """
SELECT raptor_domain, raptor_team, count(*) AS resource_count,
       count(DISTINCT resource_group) AS distinct_groups, count(DISTINCT type) AS distinct_types
FROM trusted_inventory
GROUP BY raptor_domain, raptor_team
"""


def counts_rollup(trusted: DataFrame) -> DataFrame:
    """Counts per subscription prefix, group and type with subtotals and a grand total."""
    rows = filter_group_keys(trusted).withColumn("subscription_short", F.substring("subscription_id", 1, 8))
    rolled = rows.rollup("subscription_short", "resource_group", "type").agg(
        F.count(F.lit(1)).alias("resource_count"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "subscription_short", "resource_group", "type",
                         "resource_count")


COUNTS_ROLLUP_SQL = """
SELECT CAST(CASE grouping_id(subscription_short, resource_group, type)
            WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       subscription_short, resource_group, type, count(*) AS resource_count
FROM (SELECT substr(subscription_id, 1, 8) AS subscription_short, resource_group, type
      FROM trusted_inventory
      WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> '')
GROUP BY ROLLUP (subscription_short, resource_group, type)
"""


def ownership_gaps(trusted: DataFrame) -> DataFrame:
    empty = {c: F.col(c) == F.lit("") for c in ("owner", "environment", "raptor_team")}
    return trusted.filter(present("resource_group")).groupBy("resource_group").agg(
        F.count(F.lit(1)).alias("resource_count"),
        F.count_if(empty["owner"]).alias("no_owner"),
        F.count_if(empty["environment"]).alias("no_environment"),
        F.count_if(empty["raptor_team"]).alias("no_team"),
        F.count_if(~(empty["owner"] | empty["environment"] | empty["raptor_team"])).alias("fully_tagged"),
    )


OWNERSHIP_GAPS_SQL = """
SELECT resource_group, count(*) AS resource_count,
       CAST(sum(CASE WHEN owner = '' THEN 1 ELSE 0 END) AS BIGINT) AS no_owner,
       CAST(sum(CASE WHEN environment = '' THEN 1 ELSE 0 END) AS BIGINT) AS no_environment,
       CAST(sum(CASE WHEN raptor_team = '' THEN 1 ELSE 0 END) AS BIGINT) AS no_team,
       CAST(sum(CASE WHEN owner <> '' AND environment <> '' AND raptor_team <> '' THEN 1 ELSE 0 END) AS BIGINT)
         AS fully_tagged
FROM trusted_inventory
WHERE coalesce(resource_group, '') <> ''
GROUP BY resource_group
"""


def subscription_summary(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("resources"),
        F.count_distinct("resource_group").alias("groups"),
        F.count_distinct("type").alias("types"),
        F.count_distinct("location").alias("locations"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


SUBSCRIPTION_SUMMARY_SQL = """
SELECT subscription_id, count(*) AS rows, count(DISTINCT id) AS resources,
       count(DISTINCT resource_group) AS groups, count(DISTINCT type) AS types,
       count(DISTINCT location) AS locations,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM trusted_inventory
GROUP BY subscription_id
"""


def top_resource_groups(trusted: DataFrame, k: int = 10) -> DataFrame:
    """The k groups with the most rows; ties go to the smaller group name."""
    counted = trusted.filter(present("resource_group"))
    total = counted.select(F.count(F.lit(1))).scalar()
    per = counted.groupBy("resource_group").agg(F.count(F.lit(1)).alias("resource_count"))
    top = per.orderBy(F.col("resource_count").desc(), F.col("resource_group").asc()).limit(k)
    # The ranking window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("resource_count").desc(), F.col("resource_group").asc()))
    return top.select(rank.cast("int").alias("rank"), "resource_group", "resource_count",
                      (F.col("resource_count") / total).alias("share"))


TOP_RESOURCE_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, resource_group ASC) AS INTEGER) AS rank,
       resource_group, count(*) AS resource_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM trusted_inventory WHERE coalesce(resource_group, '') <> '')
         AS share
FROM trusted_inventory
WHERE coalesce(resource_group, '') <> ''
GROUP BY resource_group
ORDER BY resource_count DESC, resource_group ASC
LIMIT 10
"""


def trusted_partition_stats(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy(utc_date(F.col("ingestion_timestamp")).alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_group_keys()).alias("countable_rows"),
        F.min("ingestion_timestamp").alias("first_at"),
        F.max("ingestion_timestamp").alias("last_at"),
    )


TRUSTED_PARTITION_STATS_SQL = """
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, count(*) AS rows,
       CAST(sum(CASE WHEN coalesce(resource_group, '') <> '' AND coalesce(type, '') <> '' THEN 1 ELSE 0 END)
            AS BIGINT) AS countable_rows,
       min(ingestion_timestamp) AS first_at, max(ingestion_timestamp) AS last_at
FROM trusted_inventory
GROUP BY 1
"""

FILTER_GROUP_KEYS_SQL = """
SELECT * FROM trusted_inventory
WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> ''
"""

SPLIT_KEY_REJECTS_SQL = """
SELECT * FROM trusted_inventory
WHERE coalesce(resource_group, '') = '' OR coalesce(type, '') = ''
"""


def _pinned_date_sql() -> str:
    from invkit.session import PINNED_RUN_TS
    return PINNED_RUN_TS[:10]


#: Business rows of a rebuild at the pinned run time used by registered jobs.
BUILD_BUSINESS_SQL = f"""
SELECT resource_group, type, count(*) AS resource_count, DATE '{_pinned_date_sql()}' AS report_date
FROM trusted_inventory
WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> ''
GROUP BY resource_group, type
"""

LINEAGE_BUSINESS_SQL = f"""
SELECT 'trusted_inventory' AS source, 'business_counts' AS target, 'inventory_entry_group' AS entry_group,
       'inventory_tag_template' AS tag_template, 'report_date' AS tag_field,
       TIMESTAMP '{_pinned_date_sql()} 00:00:00' AS tagged_at, DATE '{_pinned_date_sql()}' AS partition_date,
       count(*) AS row_count
FROM (SELECT DISTINCT resource_group, type FROM trusted_inventory
      WHERE coalesce(resource_group, '') <> '' AND coalesce(type, '') <> '')
HAVING count(*) > 0
"""
