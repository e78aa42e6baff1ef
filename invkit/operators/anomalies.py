"""Exports of unusual size, exports with mixed-up columns, and names that differ by a typing error."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invkit import schemas
from invkit.functions.text import strip_ws
from invkit.operators import files
from invkit.session import fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Earlier exports that an export is compared with, and how many it takes to judge.
BASELINE, LEAST = 20, 5
#: Exports of one exporter that a task compares at a time.
BLOCK = 1000
#: An export is unusual if its size is so many times the usual spread away from the usual size.
SPREADS = 5


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    middle = F.floor((n - 1) / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, middle) + F.get(ordered, n - 1 - middle)) / 2)


def unusual_exports(landing: DataFrame, sources: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per accepted export with a known exporter: whether its size is far from what the exporter sent before.

    Sizes are compared as logarithms, so half and double are equally far. An
    exporter's exports are numbered through hourly counts and compared in
    blocks, each with the last exports of the block before at hand.
    """
    sized = files.rows_loaded(landing, schema_fields).join(landing.select("generation", "time_created"), "generation").join(
        sources.select("generation", "exporter").filter(F.col("exporter").isNotNull()), "generation")
    sized = sized.withColumn("size", F.log(F.col("rows") + F.lit(1.0))).withColumn("hour", F.date_trunc("hour", "time_created"))
    hours = sized.groupBy("exporter", "hour").count()
    earlier = Window.partitionBy("exporter").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("exporter", "hour", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_hour = Window.partitionBy("exporter", "hour").orderBy("time_created", "generation")
    numbered = sized.withColumn("no", F.row_number().over(in_hour)).join(hours, ["exporter", "hour"]).withColumn(
        "no", F.col("no") + F.col("before") - 1)
    own = F.floor(F.col("no") / BLOCK)
    blocks = F.when(F.col("no") % BLOCK >= BLOCK - BASELINE, F.array(own, own + 1)).otherwise(F.array(own))
    placed = numbered.select("generation", "exporter", "rows", "size", "no", own.alias("own"), F.explode(blocks).alias("block"))
    recent = Window.partitionBy("exporter", "block").orderBy("no").rowsBetween(-BASELINE, -1)
    judged = placed.withColumn("sizes", F.collect_list("size").over(recent)).filter("own = block")
    judged = judged.withColumn("usual", F.when(F.size("sizes") >= LEAST, _median(F.col("sizes"))))
    judged = judged.withColumn("spread", F.when(F.col("usual").isNotNull(), _median(F.transform("sizes", lambda s: F.abs(s - F.col("usual"))))))
    unusual = F.abs(F.col("size") - F.col("usual")) > SPREADS * F.col("spread")
    return judged.select("generation", "exporter", "rows", "usual", "spread", F.coalesce(unusual, F.lit(False)).alias("unusual"))


# ---- column order -------------------------------------------------------------

def best_order(fits: list[list[int]]) -> list[int]:
    """A column for each position, each used once, so that the sum of ``fits[position][column]`` is greatest.

    Of equally good orders it is one that leaves most columns in their place.
    Positions are added one by one. Each looks for the cheapest chain of moves
    that ends at a free column; prices on columns keep every step's cost from
    being negative.
    """
    n = len(fits)
    loss = [[-(row[c] * (n + 1) + (p == c)) for c in range(n)] for p, row in enumerate(fits)]
    holder, worth, price = [None] * n, [0] * n, [0] * n
    for position in range(n):
        reach, via, done, at, so_far = [None] * n, [None] * n, set(), position, 0
        taken = None
        while at is not None:
            for c in range(n):
                if c not in done:
                    cost = so_far + loss[at][c] - worth[at] - price[c]
                    if reach[c] is None or cost < reach[c]:
                        reach[c], via[c] = cost, taken
            taken = min((c for c in range(n) if c not in done), key=lambda c: reach[c])
            so_far = reach[taken]
            done.add(taken)
            at = holder[taken]
        for c in done:
            if holder[c] is not None:
                worth[holder[c]] += so_far - reach[c]
            price[c] -= so_far - reach[c]
        worth[position] += so_far
        while taken is not None:
            before = via[taken]
            holder[taken] = position if before is None else holder[before]
            taken = before
    return [holder.index(p) for p in range(n)]


def column_order_proposals(landing: DataFrame, schema_fields: DataFrame, raw: DataFrame) -> DataFrame:
    """For accepted exports whose values fit the raw columns better in another order: that order.

    A field fits a column if the raw layer has its value there. Equal fields of
    an export are counted before they are looked up, and a raw value is looked
    up once for all columns that hold it.
    """
    def cleaned(text: Column) -> Column:
        return F.lower(strip_ws(text))

    columns = schemas.RAW_COLUMNS
    fields = files.accepted_records(landing, schema_fields).select("generation", F.posexplode("fields").alias("position", "value"))
    fields = fields.select("generation", "position", cleaned(F.col("value")).alias("value")).filter("value <> ''")
    fields = fields.groupBy("generation", "position", "value").count()
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    known = raw.select(cells.alias("cell")).select("cell.column", cleaned(F.col("cell.value")).alias("value")).filter("value <> ''")
    known = known.distinct().groupBy("value").agg(F.collect_list("column").alias("columns"))
    fits = fields.join(known, "value").select("generation", "position", F.explode("columns").alias("column"), "count").groupBy(
        "generation", "position", "column").agg(F.sum("count").alias("n"))
    tables = fits.groupBy("generation").agg(F.collect_list(F.struct("position", "column", "n")).alias("fits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for generation, cells in zip(*[c.to_pylist() for c in batch.columns]):
                table = [[0] * len(columns) for _ in columns]
                for cell in cells:
                    table[cell["position"]][cell["column"]] = cell["n"]
                order = best_order(table)
                present, best = (sum(table[p][c] for p, c in enumerate(o)) for o in (range(len(columns)), order))
                if best > present:
                    found.append({"generation": generation, "present_score": present, "best_score": best, "proposed": [columns[c] for c in order]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("generation", pa.int64()), ("present_score", pa.int64()), ("best_score", pa.int64()), ("proposed", pa.list_(pa.string()))]))

    return tables.mapInArrow(run, "generation bigint, present_score bigint, best_score bigint, proposed array<string>")


# ---- names ------------------------------------------------------------------------

def name_typos(trusted: DataFrame) -> DataFrame:
    """Pairs of names in one resource group that a single typing error tells apart.

    Two such names become equal when each loses at most one character, so names
    are joined on what is left of them. Names that only number resources differ
    in digits alone; since one of the lost characters must not be a digit, long
    series of numbered names do not meet at all.

    There are as many rests as characters, so they are joined as hashes and
    never broadcast. The few pairs found are then compared as texts.
    """
    names = trusted.filter("resource_group <> '' AND resource_name <> ''").groupBy("resource_group", "resource_name").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("id", F.xxhash64("resource_group", "resource_name"))
    path = fresh_dir(trusted.sparkSession, "resource_names")
    names.write.parquet(path)
    names = trusted.sparkSession.read.schema(names.schema).parquet(path)

    def without(name: Column, i: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))

    def key(i: Column) -> Column:
        name = F.col("resource_name")
        return F.struct(F.xxhash64("resource_group", without(name, i)).alias("rest"), i.alias("at"), F.substring(name, i, F.lit(1)).alias("lost"))

    whole = F.struct(F.xxhash64("resource_group", "resource_name").alias("rest"), F.lit(0).alias("at"), F.lit("").alias("lost"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("resource_name")), key)
    keyed = names.select("id", F.explode(F.concat(F.array(whole), shorter)).alias("k")).select("id", "k.*")
    one = keyed.filter("at > 0 AND NOT lost RLIKE '[0-9]'").alias("one")
    other = keyed.alias("other")
    gap = F.abs(F.col("one.at") - F.col("other.at"))
    single = (F.col("other.at") == 0) | (gap == 0) | ((gap == 1) & (F.col("one.lost") == F.col("other.lost")))
    met = one.join(other.hint("merge"), (F.col("one.rest") == F.col("other.rest")) & (F.col("one.id") != F.col("other.id")) & single).select(
        F.col("one.id").alias("one_id"), F.col("one.at").alias("one_at"), F.col("other.id").alias("other_id"), F.col("other.at").alias("other_at"))

    def named(side: str) -> DataFrame:
        return names.select(F.col("id").alias(f"{side}_id"), F.struct("resource_group", F.col("resource_name").alias("name"), "rows").alias(side))

    def letters(side: str) -> Column:
        return F.regexp_replace(F.col(f"{side}.name"), "[0-9]", "")

    pairs = met.join(named("one").hint("merge"), "one_id").join(named("other").hint("merge"), "other_id").filter(
        (F.col("one.resource_group") == F.col("other.resource_group")) & (letters("one") != letters("other"))
        & (without(F.col("one.name"), F.col("one_at")) == F.when(F.col("other_at") == 0, F.col("other.name")).otherwise(
            without(F.col("other.name"), F.col("other_at")))))
    sides = F.array_sort(F.array(F.struct("one.name", "one.rows"), F.struct("other.name", "other.rows")))
    return pairs.select("one.resource_group", sides.alias("s")).distinct().select(
        "resource_group", F.col("s")[0]["name"].alias("name_a"), F.col("s")[1]["name"].alias("name_b"),
        F.col("s")[0]["rows"].alias("rows_a"), F.col("s")[1]["rows"].alias("rows_b"))
