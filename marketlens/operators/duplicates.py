"""Businesses registered more than once, found by the contact details they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.components import connected_components
from marketlens.sources.store import new_run_dir, stage
from marketlens.sources.tables import tables

NUMBER_DIGITS = 10


def contact_keys(parties: DataFrame) -> DataFrame:
    """``party`` and each ``contact`` of it: the last ten digits of its mobile number, and its email in lower case."""
    digits = F.regexp_replace("mobile_no", "[^0-9]", "")
    number = F.when(F.length(digits) >= NUMBER_DIGITS, F.concat(F.lit("tel:"), F.right(digits, F.lit(NUMBER_DIGITS))))
    email = F.lower(F.trim("email"))
    mail = F.when(email != "", F.concat(F.lit("mail:"), email))
    return parties.select(F.col("name").alias("party"), F.explode(F.array(number, mail)).alias("contact")).where("party IS NOT NULL AND contact IS NOT NULL")


def duplicate_parties(spark: SparkSession, source) -> DataFrame:
    """Every party linked to another by a number or an email, over any chain of links, with its group's least name and size.

    Parties that share a contact are linked to the least of them, not to each
    other, so a number that a million parties share gives a million links.
    """
    work = new_run_dir(spark, "duplicate_parties")
    keys = stage(spark, contact_keys(tables(spark, source).trade_party), work)
    least = keys.groupBy("contact").agg(F.min("party").alias("b"), F.max("party").alias("last")).where("b <> last").drop("last")
    links = keys.join(least, "contact").select(F.col("party").alias("a"), "b")
    groups = stage(spark, connected_components(links, work), work)
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("party"), F.col("root").alias("group_id"), "group_size")


DUPLICATE_PARTIES_SQL = r"""
WITH RECURSIVE k AS (
  SELECT DISTINCT name, key FROM (
    SELECT name, 'tel' || right(regexp_replace(mobile_no, '[^0-9]', '', 'g'), 10) AS key FROM trade_party
    WHERE length(regexp_replace(mobile_no, '[^0-9]', '', 'g')) >= 10
    UNION ALL SELECT name, 'mail' || lower(trim(email)) FROM trade_party WHERE trim(email) <> ''
  ) WHERE name IS NOT NULL
),
links AS (SELECT DISTINCT a.name AS a, b.name AS b FROM k a JOIN k b USING (key)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
g AS (SELECT a AS party, min(b) AS group_id, count(*) AS n FROM reach GROUP BY a)
SELECT party, group_id, n::BIGINT AS group_size FROM g WHERE n > 1
"""
