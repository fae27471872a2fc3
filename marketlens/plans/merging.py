"""Merging the accounts of businesses that are registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.duplicates import DUPLICATE_PARTIES_SQL, duplicate_parties
from marketlens.sources.store import new_run_dir, write_once
from marketlens.sources.tables import tables

#: The fields that name a party, by table.
PARTY_FIELDS = {
    "sales_order": ["customer", "primary_supplier"],
    "sales_invoice": ["customer"],
    "delivery_note": ["customer"],
    "visit": ["customer"],
    "support_ticket": ["customer"],
    "territory_exception": ["customer", "requested_supplier"],
    "listing": ["supplier"],
    "product": ["default_supplier"],
    "payment": ["party"],
}
PARTY_GRANTS = ["Customer", "Supplier"]


def merge_duplicate_parties(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Keep one party of each group of duplicates and let every document name it; returns each replaced value.

    ``out_dir``, a fresh run folder by default, gets the party master without
    the merged parties, and every table that names parties, rows and other columns
    unchanged. The merged parties are written first, and tables that lie there
    are not written again, so a stopped run is completed by repeating it.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "merge_duplicate_parties")
    groups = duplicate_parties(spark, t).where("party <> group_id")
    merged = write_once(groups.select(F.col("party").alias("merged_party"), F.col("group_id").alias("kept_party")), f"{out_dir}/merged_parties")

    changes = []
    for name, fields in PARTY_FIELDS.items():
        table = renewed = t.read(name)
        for field in fields:
            kept = merged.select(F.col("merged_party").alias(field), F.col("kept_party").alias("_kept"))
            renewed = renewed.join(kept, field, "left").withColumn(field, F.coalesce("_kept", field)).drop("_kept")
        write_once(renewed.select(*table.columns), f"{out_dir}/{name}.parquet")
        named = table.select(F.lit(name).alias("table_name"), F.col("name").alias("record"), F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("merged_party")) for f in fields))))
        changes.append(named.join(merged, "merged_party"))

    users = t.portal_user
    given = users.select(F.col("name").alias("record"), F.explode("grants").alias("grant")).where(F.col("grant.allow").isin(PARTY_GRANTS))
    granted = given.select("record", F.col("grant.for_value").alias("merged_party")).distinct().join(merged, "merged_party")
    kept = granted.groupBy(F.col("record").alias("name")).agg(F.map_from_entries(F.collect_list(F.struct("merged_party", "kept_party"))).alias("_kept"))
    value = lambda g: F.when(g["allow"].isin(PARTY_GRANTS), F.coalesce(F.col("_kept")[g["for_value"]], g["for_value"])).otherwise(g["for_value"])
    grants = F.transform("grants", lambda g: g.withField("for_value", value(g)))
    renewed = users.join(kept, "name", "left").withColumn("grants", F.when(F.col("_kept").isNull(), F.col("grants")).otherwise(grants))
    write_once(renewed.select(*users.columns), f"{out_dir}/portal_user.parquet")
    changes.append(granted.withColumns({"table_name": F.lit("portal_user"), "field": F.lit("grants")}))

    write_once(t.trade_party.join(merged.select(F.col("merged_party").alias("name")), "name", "left_anti").select(*t.trade_party.columns), f"{out_dir}/trade_party.parquet")
    columns = ["table_name", "record", "field", "merged_party", "kept_party"]
    return reduce(DataFrame.union, (c.select(*columns) for c in changes))


def _merge_sql() -> str:
    fields = [f"SELECT '{table}' AS table_name, name AS record, '{field}' AS field, {field} AS party FROM {table}" for table, names in PARTY_FIELDS.items() for field in names]
    grants = "SELECT DISTINCT 'portal_user', u.name, 'grants', g.for_value FROM portal_user u, unnest(u.grants) AS x(g) WHERE g.allow IN ('Customer', 'Supplier')"
    return f"""
    WITH d AS ({DUPLICATE_PARTIES_SQL}), f AS ({' UNION ALL '.join([*fields, grants])})
    SELECT f.table_name, f.record, f.field, d.party AS merged_party, d.group_id AS kept_party FROM f JOIN d ON d.party = f.party WHERE d.party <> d.group_id
    """


MERGE_DUPLICATE_PARTIES_SQL = _merge_sql()
