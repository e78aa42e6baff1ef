"""What changed between two successive rebuilds of the trusted layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.text import row_digest
from invkit.operators.kpi import filter_group_keys


def _both(previous: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of both rebuilds, told apart by ``is_new``."""
    return previous.select(*columns, F.lit(False).alias("is_new")).unionByName(
        current.select(*columns, F.lit(True).alias("is_new")))


def trusted_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per resource id in both rebuilds and column: the distinct values before and after, where they differ.

    Most resources do not change, so digests of whole rows first tell which
    ids have a row that only one rebuild holds. Only their rows are compared
    column by column.
    """
    columns = [c for c in schemas.RAW_COLUMNS if c != "id"]
    rows = _both(previous, current, schemas.RAW_COLUMNS)
    versions = rows.groupBy("id", row_digest(columns).alias("version")).agg(
        F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old"))
    changed = versions.groupBy("id").agg(
        F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"),
        F.max(F.col("in_new") != F.col("in_old")).alias("differs")).filter("in_new AND in_old AND differs")
    cells = rows.join(changed.select("id"), "id", "left_semi").unpivot(["id", "is_new"], columns, "column_name", "value")
    sets = cells.groupBy("id", "column_name").agg(
        F.sort_array(F.collect_set(F.when(~F.col("is_new"), F.col("value")))).alias("old_values"),
        F.sort_array(F.collect_set(F.when(F.col("is_new"), F.col("value")))).alias("new_values"))
    return sets.filter(F.col("old_values") != F.col("new_values"))


TRUSTED_DRIFT_SQL = """
WITH o AS (UNPIVOT (SELECT {columns}, id FROM trusted_previous) ON {columns} INTO NAME column_name VALUE v),
     n AS (UNPIVOT (SELECT {columns}, id FROM trusted_inventory) ON {columns} INTO NAME column_name VALUE v),
     os AS (SELECT id, column_name, list_sort(list(DISTINCT v)) AS old_values FROM o GROUP BY ALL),
     ns AS (SELECT id, column_name, list_sort(list(DISTINCT v)) AS new_values FROM n GROUP BY ALL)
SELECT id, column_name, old_values, new_values FROM os JOIN ns USING (id, column_name) WHERE old_values <> new_values
""".format(columns=", ".join(c for c in schemas.RAW_COLUMNS if c != "id"))


def kpi_movement(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per resource group and type: the counts of both rebuilds, and the resources added and removed.

    Rows are first counted per resource, so a group of any size is combined
    in many tasks before its totals are formed.
    """
    per_resource = filter_group_keys(_both(previous, current, [*schemas.KPI_KEYS, "id"])).groupBy(
        *schemas.KPI_KEYS, "id").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    known = F.col("id").isNotNull()
    totals = per_resource.groupBy(*schemas.KPI_KEYS).agg(
        F.sum("old").alias("previous_count"), F.sum("new").alias("current_count"),
        F.count_if(known & (F.col("old") == 0)).alias("added"), F.count_if(known & (F.col("new") == 0)).alias("removed"))
    return totals.select(*schemas.KPI_KEYS, "previous_count", "current_count",
                         (F.col("current_count") - F.col("previous_count")).alias("change"), "added", "removed")


KPI_MOVEMENT_SQL = """
WITH o AS (SELECT resource_group, type, count(*) AS n, list(DISTINCT id) AS ids FROM trusted_previous
           WHERE resource_group <> '' AND type <> '' GROUP BY ALL),
     c AS (SELECT resource_group, type, count(*) AS n, list(DISTINCT id) AS ids FROM trusted_inventory
           WHERE resource_group <> '' AND type <> '' GROUP BY ALL)
SELECT resource_group, type, coalesce(o.n, 0) AS previous_count, coalesce(c.n, 0) AS current_count,
       coalesce(c.n, 0) - coalesce(o.n, 0) AS change,
       CAST(coalesce(len(c.ids), 0) - coalesce(len(list_intersect(o.ids, c.ids)), 0) AS BIGINT) AS added,
       CAST(coalesce(len(o.ids), 0) - coalesce(len(list_intersect(o.ids, c.ids)), 0) AS BIGINT) AS removed
FROM o FULL JOIN c USING (resource_group, type)
"""
