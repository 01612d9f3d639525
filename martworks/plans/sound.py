"""Loading the shop tables row by row: sound rows are stored, refused ones are set aside with their reasons.

Tables are judged parents first, because a row whose parent is refused is refused too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.operators.checks import has_parent, names_where, too_long
from martworks.operators.derive import generated_total
from martworks.plans.initial import prepare
from martworks.plans.loads import UNIQUE_COLUMNS, _unique_values, resolve_unique_batches
from martworks.schema import CATEGORIES, SHOP_SPECS, USERS, TableSpec
from martworks.sources.materialize import stage, swap_in

REFUSED_SUFFIX = "__refused"


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for flag in flags:
        out = out | F.coalesce(flag, F.lit(False))
    return out


def broken_rules(spec: TableSpec) -> Column:
    """Kinds of rule that a row breaks by itself."""
    return names_where({
        "domain": _any([F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)) for c, allowed in spec.domains.items()]),
        "generated": generated_total("quantity", "price_per_unit")[1] if spec.generated else F.lit(False),
        "length": _any([too_long(c, n) for c, n in spec.lengths.items()]),
        "not_null": _any([F.col(c).isNull() for c in spec.required]),
    })


def repeated_contacts(users: DataFrame) -> DataFrame:
    """Users (``user_id``) whose email or phone is that of a kept user with a lower id.

    ``users`` has ``sound``: whether the user breaks no rule alone.  Whether a user
    is kept depends on those before, so shared values are resolved in id order, as
    for insert batches; only users that share a value take part.
    """
    values = _unique_values(users.select(F.col("user_id").alias("batch_id"), *UNIQUE_COLUMNS), ["batch_id"])
    shared = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    values = values.join(shared.select("column_name", "value"), ["column_name", "value"], "left_semi")
    known = users.select(F.col("user_id").alias("batch_id"), F.col("sound").alias("ok")).join(values.select("batch_id").distinct(), "batch_id", "left_semi")
    return resolve_unique_batches(values, known).filter("clash").select(F.col("batch_id").alias("user_id"))


def unreachable_categories(categories: DataFrame) -> DataFrame:
    """Categories (``category_id``) whose chain of parents meets a missing category or one that is not ``sound``.

    Refusals pass down one level a round; a chain that only runs in a circle is fine.
    """
    nodes = has_parent(categories, "parent_category_id", categories, "category_id", "_orphan")
    nodes = nodes.select("category_id", "parent_category_id", "sound", "_orphan").checkpoint()
    refused = nodes.filter(~F.col("sound") | F.col("_orphan")).select("category_id")
    while True:
        below = nodes.join(refused.select(F.col("category_id").alias("_parent")), F.col("parent_category_id") == F.col("_parent"), "left_semi")
        fresh = below.select("category_id").join(refused, "category_id", "left_anti").checkpoint()
        if fresh.isEmpty():
            return below.select("category_id").union(nodes.filter("_orphan").select("category_id")).distinct()
        refused = refused.union(fresh).checkpoint()


def load_sound_rows(spark: SparkSession, frames: dict[str, DataFrame], store) -> DataFrame:
    """Store the sound rows of all five tables and set the others aside; return the refused rows' reasons.

    A row is refused for a rule it breaks itself, for a reference to a row that is
    not kept, and, among users, for the email or phone of a kept user with a lower
    id.  Copies of an order line count once.  Refused rows are stored as offered,
    with their ``reasons``, in ``<table>__refused``.  All tables are published
    together or not at all.
    """
    judged: dict[str, DataFrame] = {}
    for spec in SHOP_SPECS:
        rows = frames[spec.name].select(*spec.column_names)
        if spec.name == "order_details":
            rows = rows.dropDuplicates([spec.key])
        own = broken_rules(spec)
        sound, extra = (F.size(own) == 0).alias("sound"), {}
        if spec is USERS:
            extra["unique"] = repeated_contacts(rows.select("*", sound))
        if spec is CATEGORIES:
            extra["reference"] = unreachable_categories(rows.select("*", sound))
        else:
            for n, ref in enumerate(spec.references):
                kept = judged[ref.parent_table].filter(F.size("reasons") == 0)
                rows = has_parent(rows, ref.column, kept, ref.parent_key, f"_lost_{n}", few=False)
        lost = _any([F.col(c) for c in rows.columns if c.startswith("_lost_")])
        for reason, keys in extra.items():
            rows = rows.join(keys.select(F.col(spec.key).alias("_of"), F.lit(reason).alias(f"_{reason}")), F.col(spec.key) == F.col("_of"), "left").drop("_of")
        found = F.array(F.when(lost, F.lit("reference")), *[F.col(f"_{reason}") for reason in extra])
        reasons = F.array_sort(F.array_distinct(F.concat(own, F.array_compact(found))))
        # in columns, because what follows reads only the keys or only some of the rows
        judged[spec.name] = stored(rows.select(*spec.column_names, reasons.alias("reasons")), spec.name)
    staged, report = {}, None
    for spec in SHOP_SPECS:
        kept, refused = (judged[spec.name].filter(F.size("reasons") == 0), judged[spec.name].filter(F.size("reasons") > 0))
        staged[spec.name] = stage(prepare(spec, kept.drop("reasons"))[0].select(*spec.column_names), store, spec.name)
        staged[spec.name + REFUSED_SUFFIX] = stage(refused, store, spec.name + REFUSED_SUFFIX)
        rows = refused.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("long").alias("row_key"), "reasons")
        report = rows if report is None else report.unionByName(rows)
    swap_in(spark, store, staged)
    return report
