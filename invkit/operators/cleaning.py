"""Raw to trusted: the id filter, dead-letter routing, cleaning and enrichment.

All rules are native Column expressions, so the whole stage is one scan with a
filter and a projection: no shuffle, no Python evaluation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.jsontext import (
    ARRAY, NULL, OBJECT, OTHER, STRING, evaluated_once, flags_ready, is_object, json_kind, strict_json, with_tag_flags)
from invkit.functions.text import default_empty, present, strip_ws
from invkit.session import ensure_conf, ts_literal, utc_date


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def has_required_ids(cols: list[str] = schemas.ID_COLUMNS) -> Column:
    """True when every key column is neither NULL nor '' (tested before trimming)."""
    return _all([present(c) for c in cols])


def filter_required_ids(raw: DataFrame) -> DataFrame:
    """Keep raw rows that carry an id, a subscription id and a resource group."""
    return raw.filter(has_required_ids())


def clean_reject_reason() -> Column:
    """Why a flagged row (see :func:`with_tag_flags`) cannot be cleaned, or NULL.

    The first that applies: a NULL resource_name, location or type; stripped
    tags that are strict JSON but not an object; a WebAppLinked member that is
    not a string.
    """
    return (F.when(F.col("resource_name").isNull(), F.lit("no_resource_name"))
            .when(F.col("location").isNull(), F.lit("no_location"))
            .when(F.col("type").isNull(), F.lit("no_type"))
            .when(F.col("_tags_not_object"), F.lit("tags_not_object"))
            .when(F.col("_tags_flag_not_string"), F.lit("flag_not_string")))


def is_clean_reject() -> Column:
    """On a flagged row: a required column is NULL or the tags must be rejected."""
    return _any([F.col(c).isNull() for c in schemas.CLEANABLE_REQUIRED]) | F.col("_tags_rejected")


def flagged_rows(raw: DataFrame) -> DataFrame:
    """Rows passing the id filter, with their tag verdict columns."""
    return with_tag_flags(filter_required_ids(raw))


def split_clean_rejects(raw: DataFrame) -> DataFrame:
    """Rows that pass the id filter but cannot be cleaned, unmodified."""
    return flagged_rows(raw).filter(flags_ready() & is_clean_reject()).select(*schemas.RAW_COLUMNS)


def cleanable_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass the id filter and can be cleaned, with their tag verdict columns."""
    return flagged_rows(raw).filter(flags_ready() & ~is_clean_reject())


def standard_columns() -> list[Column]:
    """The 19 trusted columns: trim, case and default rules per column."""
    out = []
    for c in schemas.RAW_COLUMNS:
        if c in ("subscription_id", "id"):
            e = F.col(c)
        elif c == "resource_group":
            e = F.upper(strip_ws(c))
        elif c in ("location", "type"):
            e = F.lower(strip_ws(c))
        elif c == "resource_name":
            e = strip_ws(c)
        else:
            e = strip_ws(default_empty(c))
        out.append(e.alias(c))
    return out


def standardize(rows: DataFrame) -> DataFrame:
    """Apply the cleaning rules; the input should already have passed the filters."""
    return rows.select(*standard_columns())


def trusted_rows(raw: DataFrame, run_ts) -> DataFrame:
    """The trusted layer built from raw: filtered, cleaned and enriched.

    Adds ``ingestion_timestamp`` (the run time), ``webapp_linked`` (from the raw
    tags), ``subscription_short`` (first 8 characters of the untrimmed
    subscription id) and the day partition ``ingestion_date``.
    """
    ts = ts_literal(run_ts)
    kept = cleanable_rows(raw)
    return kept.select(
        *standard_columns(),
        ts.alias("ingestion_timestamp"),
        F.col("_tags_linked").alias("webapp_linked"),
        F.substring(F.col("subscription_id"), 1, 8).alias("subscription_short"),
        utc_date(ts).alias("ingestion_date"),
    )


def dead_letter_reasons(raw: DataFrame) -> DataFrame:
    """Dead letters of the trusted stage counted per cleaned group and first cause."""
    rejects = flagged_rows(raw).withColumn("reason", clean_reject_reason()).filter(
        flags_ready() & F.col("reason").isNotNull())
    return (rejects.groupBy(F.upper(strip_ws("resource_group")).alias("resource_group"), "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def dead_letter_lines(rejects: DataFrame) -> DataFrame:
    """One JSON object per rejected row, every raw column as a key, NULLs kept."""
    return rejects.select(
        F.to_json(F.struct(*schemas.RAW_COLUMNS), {"ignoreNullFields": "false"}).alias("line"))


def tag_flags(raw: DataFrame) -> DataFrame:
    """Per distinct tags text (NULL included): its web-app flag and whether it is rejected."""
    flags = with_tag_flags(raw.select("tags").distinct())
    return flags.select("tags", F.col("_tags_linked").alias("webapp_linked"), F.col("_tags_rejected").alias("rejected"))


def tag_key_frequency(raw: DataFrame) -> DataFrame:
    """How often each top-level key occurs in tags that are strict JSON objects.

    A key repeated inside one object counts once (the last value wins); string_rows
    counts rows whose value for the key is a JSON string.
    """
    ensure_conf(raw.sparkSession)
    v = evaluated_once(strict_json(strip_ws(default_empty("tags"))))
    members = (raw.select(v.alias("v")).filter(is_object(F.col("v")))
               .select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("tag_key", "value")))
    return members.groupBy("tag_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(json_kind(F.col("value")) == F.lit(STRING)).alias("string_rows"),
    )


#: Names of JSON value types by the variant type they parse to.
_VALUE_TYPES = {OBJECT: "object", ARRAY: "array", STRING: "string", NULL: "null"}

#: What precedes a number in JSON text (strings are passed as a whole), and the number.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def tag_value_distribution(raw: DataFrame) -> DataFrame:
    """Per top-level tag key, value type and value: raw rows and cleaned resource groups that carry it.

    Numbers are kept as written, so ``1.50`` and ``1.5`` differ. Nulls, objects
    and arrays have no value, and form one row per key and type.
    """
    ensure_conf(raw.sparkSession)
    text = strip_ws(default_empty("tags"))
    group = F.nullif(F.upper(strip_ws("resource_group")), F.lit(""))
    # Parsing normalises numbers, unless they are quoted first.
    quoted = F.regexp_replace("t", _UP_TO_NUMBER, '$1"$2"')
    members = (raw.select(group.alias("g"), text.alias("t"), evaluated_once(strict_json(text)).alias("v"))
               .filter(is_object(F.col("v")))
               .select("g", evaluated_once(F.map_entries(F.from_json(quoted, "map<string,string>"))).alias("written"),
                       F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("tag_key", "value")))
    typed = members.select("g", "tag_key", "value", "written", evaluated_once(json_kind(F.col("value"))).alias("kind"))
    is_boolean = F.schema_of_variant("value") == "BOOLEAN"
    kinds = F.create_map(*[F.lit(x) for pair in _VALUE_TYPES.items() for x in pair])
    value_type = F.coalesce(F.try_element_at(kinds, F.col("kind")), F.when(is_boolean, F.lit("boolean")), F.lit("number"))
    # A key repeated inside one object keeps its last value.
    as_written = F.try_element_at(F.filter("written", lambda e: e["key"] == F.col("tag_key")), F.lit(-1))["value"]
    value = (F.when(F.col("kind") == STRING, F.try_variant_get("value", "$", "string"))
             .when(F.col("kind") == OTHER, as_written))
    return typed.groupBy("tag_key", value_type.alias("value_type"), value.alias("tag_value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("g").alias("resource_groups"))


FILTER_REQUIRED_IDS_SQL = """
SELECT * FROM raw_inventory
WHERE coalesce(id, '') <> '' AND coalesce(subscription_id, '') <> '' AND coalesce(resource_group, '') <> ''
"""
