"""Strict JSON reading of free-text columns, and the web-app tag rule.

Spark's JSON readers are lenient (they accept trailing text), while the tags
are judged by a strict parser. Wrapping the text as the first element of a
two-element array with a sentinel second element makes any trailing text or
stray comma visible: the text is strict JSON exactly when the wrapped array
parses and holds the sentinel as its second and last element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.functions.text import col_of, default_empty, strip_ws
from invkit.session import ensure_conf

_SENTINEL = "~invkit-end-of-json-value~"


def evaluated_once(c: Column) -> Column:
    """``c`` as a value that the optimizer leaves where it is.

    Otherwise it would copy a costly expression into every later filter and
    projection that reads it. It never moves what depends on the task.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)


def wrapped_json(c) -> Column:
    """The text parsed as the first element of ``[text, sentinel]`` (NULL if that is not JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f',"{_SENTINEL}"]')))


def unwrap_json(wrapped: Column) -> Column:
    """The value of a wrapped parse when the text was exactly one JSON value, else NULL."""
    exact = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant").isNull()
    return F.when(exact, F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_json(c) -> Column:
    """Variant of a text that is exactly one JSON value, else NULL."""
    return unwrap_json(wrapped_json(c))


#: Codes for each kind of JSON value, as returned by :func:`json_kind`.
OBJECT, ARRAY, STRING, NULL, OTHER = "{", "[", '"', "n", "0"

_KIND_OF_TYPE = {"OBJECT": OBJECT, "ARRAY": ARRAY, "STRING": STRING, "VOID": NULL}


def json_kind(v: Column) -> Column:
    """Kind of a variant value: OBJECT, ARRAY, STRING, NULL, or OTHER (numbers, booleans); NULL when absent.

    Read from the variant's own type name (a double that overflowed is a
    number, even though its JSON text is the string "Infinity"). The map
    lookup keeps ``v`` to two references, so generated code stays small.
    """
    kinds = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    named = F.try_element_at(kinds, F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1))
    return F.coalesce(named, F.when(v.isNotNull(), F.lit(OTHER)))


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v) == F.lit(OBJECT), F.lit(False))


def member(v: Column, key: str) -> Column:
    """A top-level member of a JSON object (NULL when absent)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


TAG_COLUMNS = ["_tags_linked", "_tags_rejected", "_tags_not_object", "_tags_flag_not_string", "_tags_task"]


def flags_ready() -> Column:
    """Always true; referencing it in a filter keeps that filter above the tag parse.

    ``_tags_task`` is the task's partition id, a non-deterministic value, so
    the optimizer cannot push a filter that reads the tag verdicts below the
    projection computing them. Without it, the pushed-down filter would inline
    and repeat the JSON parse.
    """
    return F.col("_tags_task") >= F.lit(0)


def with_tag_flags(df: DataFrame, tags: str = "tags") -> DataFrame:
    """Add the tag verdicts of each row's tags text as four boolean columns.

    The text is NULL-defaulted and stripped first. ``_tags_linked``: a strict
    JSON object whose ``WebAppLinked`` member is a string equal to 'true' in
    any letter case. ``_tags_rejected``: strict JSON that is not an object
    (``_tags_not_object``), or an object whose ``WebAppLinked`` member exists
    but is not a string (``_tags_flag_not_string``). Empty or invalid JSON is
    neither. The parse runs once per row; later steps read its result.
    """
    ensure_conf(df.sparkSession)
    cols = [c for c in df.columns if c not in TAG_COLUMNS]
    step = df.select(*cols, wrapped_json(strip_ws(default_empty(F.col(tags)))).alias("_tags_w"))
    step = step.select(*cols, unwrap_json(F.col("_tags_w")).alias("_tags_v"))
    step = step.select(*cols, json_kind(F.col("_tags_v")).alias("_tags_kind"),
                       member(F.col("_tags_v"), "WebAppLinked").alias("_tags_flag"))
    step = step.select(*cols, "_tags_kind", "_tags_flag", json_kind(F.col("_tags_flag")).alias("_tags_flag_kind"))
    obj = F.coalesce(F.col("_tags_kind") == F.lit(OBJECT), F.lit(False))
    not_object = F.col("_tags_kind").isNotNull() & ~obj
    flag_is_string = F.coalesce(F.col("_tags_flag_kind") == F.lit(STRING), F.lit(False))
    flag_not_string = obj & F.col("_tags_flag").isNotNull() & ~flag_is_string
    linked = obj & flag_is_string & F.coalesce(
        F.lower(F.try_variant_get(F.col("_tags_flag"), "$", "string")) == F.lit("true"), F.lit(False))
    return step.select(*cols, linked.alias("_tags_linked"), (not_object | flag_not_string).alias("_tags_rejected"),
                       not_object.alias("_tags_not_object"), flag_not_string.alias("_tags_flag_not_string"),
                       F.spark_partition_id().alias("_tags_task"))
