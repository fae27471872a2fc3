"""Catalog jobs: items ready for the storefront."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import not_blank
from marketlens.sources.tables import tables


def publishable_items(spark: SparkSession, source, published: DataFrame | None = None, backfill: bool = True) -> DataFrame:
    """Non-variant items not yet on the storefront; the backfill also skips disabled items.

    ``published`` is a one-column frame of item codes already listed on the
    storefront (none by default).
    """
    t = tables(spark, source)
    items = t.product.where(~not_blank("variant_of"))
    if backfill:
        items = items.where(~F.coalesce(F.col("disabled"), F.lit(False)))
    if published is not None:
        items = items.join(published.toDF("name"), "name", "left_anti")
    return items.select(F.col("name").alias("item_code"), "item_name", "item_group", "has_variants")


PUBLISHABLE_ITEMS_SQL = """
SELECT name AS item_code, item_name, item_group, has_variants FROM product
WHERE (variant_of IS NULL OR trim(variant_of) = '') AND NOT coalesce(disabled, false)
"""


def inherit_item_attributes_df(items: DataFrame, group_defaults: DataFrame, item_attributes: DataFrame | None = None) -> DataFrame:
    """Attributes for variant templates that have none: their own item group's defaults, in order.

    ``group_defaults`` has item_group, idx and attribute. Ancestor groups are
    not consulted. Returns (item, idx, attribute) rows to add.
    """
    templates = items.where(F.coalesce(F.col("has_variants"), F.lit(False))).select(F.col("name").alias("item"), "item_group")
    if item_attributes is not None:
        templates = templates.join(item_attributes.select("item").distinct(), "item", "left_anti")
    return templates.join(group_defaults, "item_group", "inner").select("item", F.col("idx").cast("int").alias("idx"), "attribute")


def value_code(c) -> F.Column:
    """An attribute value's code: its first 8 letters and digits, upper-cased, else 'NA'."""
    code = F.upper(F.substring(F.regexp_replace(c, "[^A-Za-z0-9]", ""), 1, 8))
    return F.when(F.length(code) > 0, code).otherwise(F.lit("NA"))


def merge_taxonomy_df(taxonomy: DataFrame, groups: DataFrame, attributes: DataFrame, pairs: DataFrame) -> DataFrame:
    """What a catalog taxonomy adds: missing item groups, attributes (with coded values) and group-attribute pairs.

    ``taxonomy`` has parent_group, item_group, attribute and values (array of
    strings). Parent groups are added too where they are missing; one that is
    nowhere a child has no parent itself. An attribute that already exists is
    skipped whole, values included. Returns (kind, name, parent, detail) rows.
    """
    children = taxonomy.select(F.col("item_group").alias("name"), F.col("parent_group").alias("parent"))
    parents = taxonomy.select(F.col("parent_group").alias("name"), F.lit(None).cast("string").alias("parent"))
    named = children.unionByName(parents).where(F.col("name").isNotNull())
    wanted = named.groupBy("name").agg(F.min(F.when(F.col("parent") != F.col("name"), F.col("parent"))).alias("parent"))
    new_groups = wanted.join(groups.select("name"), "name", "left_anti").select(F.lit("item_group").alias("kind"), "name", "parent", F.lit(None).cast("string").alias("detail"))
    attr_values = taxonomy.select(F.col("attribute").alias("name"), F.posexplode("values").alias("pos", "value")).groupBy("name").agg(
        F.sort_array(F.collect_set(F.struct("pos", "value"))).alias("vals")
    )
    new_attrs = attr_values.join(attributes.select("name"), "name", "left_anti").select(
        F.lit("attribute").alias("kind"), "name", F.lit(None).cast("string").alias("parent"),
        F.to_json(F.transform("vals", lambda v: F.struct(v["value"].alias("value"), value_code(v["value"]).alias("abbr")))).alias("detail"),
    )
    new_pairs = taxonomy.select(F.col("item_group").alias("parent"), F.col("attribute").alias("name")).distinct().join(
        pairs.select(F.col("item_group").alias("parent"), F.col("attribute").alias("name")), ["parent", "name"], "left_anti"
    ).select(F.lit("group_attribute").alias("kind"), "name", "parent", F.lit(None).cast("string").alias("detail"))
    return new_groups.unionByName(new_attrs).unionByName(new_pairs)
