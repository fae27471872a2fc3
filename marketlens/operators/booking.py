"""Listings and order booking: ingest requests, resolve listings, price lines, check credit.

Booking requests arrive as raw rows with a JSON ``lines`` column. Ingest keeps
one copy per request, parses the JSON with ``from_json`` and splits clean lines
from rejects. Pricing resolves each line against the listings valid on the
order date.

Listing resolution is date dependent, so winners are computed per (item,
territory, day) over the days the orders actually fall on: an item's cheapest
offers of each validity interval form one array, which each such day meets once
and picks from. Lines then look up their winner with plain equi-joins, so a
popular item with many listings never multiplies order lines.

Credit use is sequential per buyer (a held order does not consume credit), so
the fold runs over each buyer's orders in order: rows are hash-partitioned by
buyer, sorted within partitions and streamed through ``mapInPandas`` in Arrow
batches, carrying the remaining credit from row to row. Only buyers with a
credit limit go through the fold.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import params
from marketlens.functions.exprs import MONEY, QTY, blank_as_null, not_blank
from marketlens.sources.tables import Tables, tables

LINE_SCHEMA = "array<struct<item_listing:string,item_code:string,qty:string>>"
CHANNELS = ("Self", "Assisted", "Online")


# --- ingest -------------------------------------------------------------------------


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received copy (copies are identical)."""
    cols = ["received_at", *(c for c in requests.columns if c not in ("request_id", "received_at"))]
    first = requests.groupBy("request_id").agg(F.min(F.struct(*cols)).alias("r"))
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols]).select(*requests.columns)


def normalize_channel(c) -> F.Column:
    ch = F.trim(c)
    low = F.lower(ch)
    out = F.when(ch.isNull() | (ch == ""), F.lit("Self"))
    for name in CHANNELS:
        out = out.when(low == name.lower(), F.lit(name))
    return out.otherwise(ch)


def parse_request_lines(requests: DataFrame) -> DataFrame:
    """One row per JSON line of each request, or one rejected row (line_no 0) for bad or empty lines.

    Carries request_id, requested_at, customer and the normalised channel.
    """
    parsed = F.col("parsed")
    is_array = F.coalesce(
        F.col("array_length").isNotNull() & parsed.isNotNull() & F.forall(parsed, lambda x: x.isNotNull()),
        F.lit(False),
    )
    reqs = requests.select(
        "request_id",
        "requested_at",
        "customer",
        "booking_channel",
        "lines",
        F.from_json("lines", LINE_SCHEMA).alias("parsed"),
        F.json_array_length("lines").alias("array_length"),
    ).select(
        "request_id",
        "requested_at",
        "customer",
        normalize_channel(F.col("booking_channel")).alias("booking_channel"),
        F.when(is_array, parsed).alias("parsed"),
        F.when(~is_array | F.col("lines").isNull(), F.lit("bad_json"))
        .when(F.col("array_length") == 0, F.lit("empty"))
        .alias("request_reason"),
    )
    head = ["request_id", "requested_at", "customer", "booking_channel"]
    bad = reqs.where(F.col("request_reason").isNotNull()).select(
        *head,
        F.lit(0).alias("line_no"),
        F.lit(None).cast("string").alias("item_listing"),
        F.lit(None).cast("string").alias("item_code"),
        F.lit(None).cast("string").alias("qty_text"),
        F.col("request_reason").alias("reason"),
    )
    good = reqs.where(F.col("request_reason").isNull()).select(*head, F.posexplode("parsed").alias("pos", "line"))
    item_listing = blank_as_null(F.trim(F.col("line.item_listing")))
    item_code = F.upper(blank_as_null(F.trim(F.col("line.item_code"))))
    qty_text = F.col("line.qty")
    qty_value = F.trim(qty_text).try_cast("decimal(38,10)")
    reason = (
        F.when(item_listing.isNull() & item_code.isNull(), F.lit("no_item"))
        .when(qty_text.isNotNull() & (qty_value.isNull() | (qty_value <= 0)), F.lit("bad_qty"))
    )
    lines = good.select(
        *head,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        item_listing.alias("item_listing"),
        item_code.alias("item_code"),
        qty_text.alias("qty_text"),
        reason.alias("reason"),
    )
    out = bad.unionByName(lines)
    qty = F.when(F.col("reason").isNull(), F.trim("qty_text").try_cast(QTY))
    return out.select(
        "request_id",
        F.col("line_no").cast("int").alias("line_no"),
        "requested_at",
        "customer",
        "booking_channel",
        "item_listing",
        "item_code",
        qty.alias("qty"),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )


INGEST_COLUMNS = ["request_id", "line_no", "customer", "booking_channel", "item_listing", "item_code", "qty", "status", "reason"]


def ingested_lines(t: Tables) -> DataFrame:
    return parse_request_lines(distinct_requests(t.order_request))


def ingest_order_requests(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Ingest raw booking requests: one copy per request, parsed lines, clean lines and quarantined rejects.

    Clean lines go to ``<out_dir>/lines`` and rejects to ``<out_dir>/quarantine``,
    both appended by (request_id, line_no), so rerunning on the same input adds
    no rows. Returns every ingested row (clean and rejected).
    """
    from marketlens.sources.store import append_if_absent, new_run_dir, stage

    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "ingest_order_requests")
    rows = stage(spark, ingested_lines(t).select(*INGEST_COLUMNS), f"{out_dir}/_staging")
    keys = ["request_id", "line_no"]
    append_if_absent(spark, rows.where(F.col("status") == "ok"), f"{out_dir}/lines", keys)
    append_if_absent(spark, rows.where(F.col("status") != "ok"), f"{out_dir}/quarantine", keys)
    return spark.read.parquet(f"{out_dir}/lines").unionByName(spark.read.parquet(f"{out_dir}/quarantine"))


INGEST_CTE_SQL = """
req AS (
  SELECT request_id, arg_min(customer, received_at) AS customer, arg_min_null(booking_channel, received_at) AS booking_channel,
         arg_min_null(lines, received_at) AS lines, min(requested_at) AS requested_at
  FROM order_request GROUP BY request_id
),
req2 AS (
  SELECT *,
         CASE WHEN trim(booking_channel) IS NULL OR trim(booking_channel) = '' THEN 'Self'
              WHEN lower(trim(booking_channel)) = 'self' THEN 'Self'
              WHEN lower(trim(booking_channel)) = 'assisted' THEN 'Assisted'
              WHEN lower(trim(booking_channel)) = 'online' THEN 'Online'
              ELSE trim(booking_channel) END AS channel,
         CASE WHEN lines IS NULL THEN 'bad_json'
              WHEN NOT json_valid(lines) THEN 'bad_json'
              WHEN json_type(lines) <> 'ARRAY' THEN 'bad_json'
              WHEN json_array_length(lines) = 0 THEN 'empty'
              WHEN NOT list_bool_and(list_transform(json_extract(lines, '$[*]'), lambda e: json_type(e) = 'OBJECT')) THEN 'bad_json'
              END AS req_reason
  FROM req
),
el AS (
  SELECT request_id, requested_at, customer, channel,
         unnest(range(1, CAST(json_array_length(lines) AS BIGINT) + 1)) AS line_no, unnest(json_extract(lines, '$[*]')) AS e
  FROM req2
  WHERE req_reason IS NULL
),
el2 AS (
  SELECT request_id, requested_at, customer, channel, line_no,
         CASE WHEN trim(e ->> 'item_listing') <> '' THEN trim(e ->> 'item_listing') END AS item_listing,
         upper(CASE WHEN trim(e ->> 'item_code') <> '' THEN trim(e ->> 'item_code') END) AS item_code,
         CASE WHEN json_type(e -> 'qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'HUGEINT')
              THEN TRY_CAST(trim(e ->> 'qty') AS DECIMAL(38,10)) END AS qv,
         (e -> 'qty') IS NOT NULL AND json_type(e -> 'qty') <> 'NULL' AS has_qty
  FROM el
),
ing AS (
  SELECT request_id, 0 AS line_no, requested_at, customer, channel AS booking_channel, CAST(NULL AS VARCHAR) AS item_listing,
         CAST(NULL AS VARCHAR) AS item_code, CAST(NULL AS DECIMAL(18,3)) AS qty, 'rejected' AS status, req_reason AS reason
  FROM req2 WHERE req_reason IS NOT NULL
  UNION ALL
  SELECT request_id, line_no, requested_at, customer, channel, item_listing, item_code,
         CASE WHEN r IS NULL THEN CAST(qv AS DECIMAL(18,3)) END, CASE WHEN r IS NULL THEN 'ok' ELSE 'rejected' END, r
  FROM (SELECT *, CASE WHEN item_listing IS NULL AND item_code IS NULL THEN 'no_item'
                       WHEN has_qty AND (qv IS NULL OR qv <= 0) THEN 'bad_qty' END AS r FROM el2)
)
"""

INGEST_ORDER_REQUESTS_SQL = f"""
WITH {INGEST_CTE_SQL}
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, customer, booking_channel, item_listing, item_code, qty, status, reason FROM ing
"""


# --- listings ------------------------------------------------------------------------


def is_valid_on(day) -> F.Column:
    """Active and inside [valid_from, valid_upto]; a missing bound is open."""
    return (
        F.col("is_active")
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
        & (F.col("valid_upto").isNull() | (F.col("valid_upto") >= day))
    )


def valid_listings_df(listings: DataFrame, as_of=params.AS_OF) -> DataFrame:
    return listings.where(is_valid_on(F.lit(as_of))).select(
        "name", "item", "supplier", blank_as_null("territory").alias("territory"), F.col("rate").cast(MONEY).alias("rate")
    )


def valid_listings(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Listings active and inside their validity dates on ``as_of`` (inclusive bounds)."""
    return valid_listings_df(tables(spark, source).listing, as_of)


VALID_LISTINGS_SQL = """
SELECT name, item, supplier, CASE WHEN trim(territory) <> '' THEN territory END AS territory, rate::DECIMAL(18,2) AS rate
FROM listing
WHERE is_active AND (valid_from IS NULL OR valid_from <= DATE '2025-12-31') AND (valid_upto IS NULL OR valid_upto >= DATE '2025-12-31')
"""


def normalize_listings(spark: SparkSession, source, default_currency=params.DEFAULT_CURRENCY) -> DataFrame:
    """Validate listings as new ones: reject inverted dates, default the currency, clear or inherit the territory.

    A listing serving all territories has none; otherwise it keeps its own, or
    takes its supplier's Supplier coverage territory (primary rows first, then
    lowest idx).
    """
    t = tables(spark, source)
    cov = t.coverage().where(F.col("party_type") == "Supplier")
    first_cov = cov.groupBy(F.col("party").alias("supplier")).agg(
        F.min_by("territory", F.struct(F.when(F.col("is_primary"), 0).otherwise(1), F.col("idx"))).alias("cov_territory")
    )
    l = t.listing.join(first_cov, "supplier", "left")
    territory = (
        F.when(F.col("serves_all_territories"), F.lit(None).cast("string"))
        .when(not_blank("territory"), F.col("territory"))
        .otherwise(blank_as_null("cov_territory"))
    )
    return l.select(
        "name",
        F.when(F.col("valid_from").isNotNull() & F.col("valid_upto").isNotNull() & (F.col("valid_from") > F.col("valid_upto")), "rejected")
        .otherwise("ok")
        .alias("status"),
        F.when(not_blank("currency"), F.col("currency")).otherwise(F.lit(default_currency)).alias("currency"),
        territory.alias("territory"),
    )


NORMALIZE_LISTINGS_SQL = """
WITH c AS (SELECT p.name AS supplier, x.* FROM trade_party p, unnest(p.coverage) AS u(x) WHERE x.party_type = 'Supplier'),
f AS (SELECT supplier, arg_min_null(territory, (CASE WHEN is_primary THEN 0 ELSE 1 END, idx)) AS ct FROM c GROUP BY 1)
SELECT l.name,
       CASE WHEN l.valid_from IS NOT NULL AND l.valid_upto IS NOT NULL AND l.valid_from > l.valid_upto THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN trim(l.currency) <> '' THEN l.currency ELSE 'PKR' END AS currency,
       CASE WHEN l.serves_all_territories THEN NULL
            WHEN trim(l.territory) <> '' THEN l.territory
            WHEN trim(f.ct) <> '' THEN f.ct END AS territory
FROM listing l LEFT JOIN f USING (supplier)
"""


# Validity intervals live on a day axis of 2**22 days from 0001-01-01, which
# holds every date that Spark supports; an interval is covered by at most two aligned blocks per level, and a day
# belongs to exactly one block per level.
DAY_LEVELS = 22
DAY_MAX = (1 << DAY_LEVELS) - 1


def day_number(c) -> F.Column:
    return F.datediff(c, F.lit("0001-01-01").cast("date"))


def interval_blocks(lo: F.Column, hi: F.Column) -> F.Column:
    """Canonical dyadic cover of [lo, hi] as an array of (level, block) structs."""

    def level_blocks(k):
        size = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        first = F.floor((lo + size - 1) / size).cast("long")
        last = (F.floor((hi + 1) / size) - 1).cast("long")
        psize = F.call_function("shiftleft", F.lit(1).cast("long"), k + 1)
        pfirst = F.floor((lo + psize - 1) / psize).cast("long")
        plast = (F.floor((hi + 1) / psize) - 1).cast("long")
        cands = F.array_distinct(F.array(first, first + 1, last - 1, last))
        keep = F.filter(
            cands,
            lambda i: (i >= first)
            & (i <= last)
            & ((k == DAY_LEVELS) | (F.floor(i / 2) < pfirst) | (F.floor(i / 2) > plast)),
        )
        return F.transform(keep, lambda i: F.struct(k.alias("level"), i.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(DAY_LEVELS)), level_blocks))


def day_blocks(day: F.Column) -> F.Column:
    """The block holding ``day`` at every level."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(DAY_LEVELS)),
        lambda k: F.struct(k.alias("level"), F.call_function("shiftright", day.cast("long"), k).alias("block")),
    )


def offers_by_validity(listings: DataFrame) -> DataFrame:
    """One row per (item, territory key) with its ``offers``: the cheapest active one of each validity interval; territory key '' is blanket.

    Offers that hold on the same days compete once, so an item's array grows
    with its different intervals, not with its listings.
    """
    keys = ["item", "tkey"]
    offers = listings.where(F.col("is_active")).select(
        "item",
        F.coalesce(blank_as_null("territory"), F.lit("")).alias("tkey"),
        F.coalesce(day_number(F.col("valid_from")), F.lit(0)).alias("lo"),
        F.coalesce(day_number(F.col("valid_upto")), F.lit(DAY_MAX)).alias("hi"),
        F.struct(
            F.col("rate").cast(MONEY).alias("rate"), "name", "supplier", "uom", F.col("min_order_qty").cast(QTY).alias("min_order_qty")
        ).alias("offer"),
    ).where(F.col("lo") <= F.col("hi"))
    cheapest = offers.repartition(*keys).groupBy(*keys, "lo", "hi").agg(F.min("offer").alias("offer"))
    return cheapest.groupBy(*keys).agg(F.collect_list(F.struct("lo", "hi", "offer")).alias("offers"))


def resolve_offers(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Adds to each (item, tkey, day) row the cheapest ``offer`` valid on its day, NULL when there is none.

    Each row meets its item's offers as one array and picks from it in place,
    so nothing is multiplied, sorted or shuffled per offer or per day.
    """
    day = day_number(F.col("day"))
    valid = F.filter("offers", lambda o: (o["lo"] <= day) & (o["hi"] >= day))
    offer = F.array_min(F.transform(valid, lambda o: o["offer"]))
    return requests.join(offers_by_validity(listings), ["item", "tkey"], "left").select(*requests.columns, offer.alias("offer"))


def listing_winners_on(listings: DataFrame, as_of) -> DataFrame:
    """Cheapest listing valid on ``as_of`` per (item, territory key); territory key '' is blanket."""
    valid = listings.where(is_valid_on(F.lit(as_of))).select(
        "item",
        F.coalesce(blank_as_null("territory"), F.lit("")).alias("tkey"),
        F.struct(
            F.col("rate").cast(MONEY).alias("rate"), "name", "supplier", "uom", F.col("min_order_qty").cast(QTY).alias("min_order_qty")
        ).alias("offer"),
    )
    return valid.groupBy("item", "tkey").agg(F.min("offer").alias("offer"))


def best_listing_df(t: Tables, as_of=params.AS_OF) -> DataFrame:
    winners = listing_winners_on(t.listing, as_of).select(
        "item",
        "tkey",
        F.col("offer.name").alias("listing"),
        F.col("offer.supplier").alias("supplier"),
        F.col("offer.rate").alias("rate"),
    )
    offer = ["listing", "supplier", "rate"]
    towns = t.territory.where(~F.col("is_group")).select(F.col("name").alias("territory"))
    exact = winners.where(F.col("tkey") != "").join(towns, winners["tkey"] == towns["territory"], "inner").select(
        "item", "territory", *offer, F.lit(True).alias("exact_match")
    )
    blanket = winners.where(F.col("tkey") == "").select("item", *offer)
    town_list = towns.agg(F.collect_list("territory").alias("towns"))
    spread = (
        blanket.crossJoin(F.broadcast(town_list))
        .select("item", *offer, F.explode("towns").alias("territory"))
        .join(exact.select("item", "territory"), ["item", "territory"], "left_anti")
    )
    no_territory = blanket.select("item", F.lit(None).cast("string").alias("territory"), *offer)
    blanket_rows = spread.select("item", "territory", *offer).unionByName(no_territory).withColumn(
        "exact_match", F.lit(False)
    )
    return exact.unionByName(blanket_rows).select("item", "territory", *offer, "exact_match")


def best_listing(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Per (item, buyer territory), the listing a bare item line resolves to on ``as_of``.

    A listing in exactly that territory beats a blanket one even if dearer; then
    the lowest rate, ties to the smaller listing name. Buyers without a
    territory (NULL) see blanket listings only.
    """
    return best_listing_df(tables(spark, source), as_of)


BEST_LISTING_SQL = """
WITH v AS (
  SELECT name, item, supplier, CASE WHEN trim(territory) <> '' THEN territory END AS territory, rate FROM listing
  WHERE is_active AND (valid_from IS NULL OR valid_from <= DATE '2025-12-31') AND (valid_upto IS NULL OR valid_upto >= DATE '2025-12-31')
),
towns AS (SELECT name AS territory FROM territory WHERE NOT is_group UNION ALL SELECT NULL),
cand AS (
  SELECT v.item, t.territory, v.name, v.supplier, v.rate, v.territory IS NOT NULL AS exact_match
  FROM towns t JOIN v ON (v.territory = t.territory) OR (v.territory IS NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item, territory ORDER BY exact_match DESC, rate, name) AS rn FROM cand
)
SELECT item, territory, name AS listing, supplier, rate::DECIMAL(18,2) AS rate, exact_match FROM ranked WHERE rn = 1
"""


def visible_listings(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """For each (buyer, item) asked for in clean booking lines, the valid listings it may see, cheapest first.

    A listing is hidden only when both its territory and the buyer's are set and differ.
    """
    t = tables(spark, source)
    lines = ingested_lines(t).where((F.col("status") == "ok") & F.col("item_code").isNotNull())
    pairs = lines.select("customer", F.col("item_code").alias("item")).distinct()
    buyers = t.trade_party.select(
        F.col("name").alias("customer"), blank_as_null("territory").alias("buyer_territory"), F.col("party_name")
    )
    with_territory = pairs.join(buyers.select("customer", "buyer_territory"), "customer", "left")
    # Visibility and rank depend only on (item, buyer territory), so listings are ranked once per such pair
    # and buyers join the ranking, however many buyers share a territory.
    classes = with_territory.select("item", "buyer_territory").distinct()
    valid = valid_listings_df(t.listing, as_of).withColumnRenamed("name", "listing")
    visible = classes.join(valid, "item", "inner").where(
        F.col("territory").isNull() | F.col("buyer_territory").isNull() | (F.col("territory") == F.col("buyer_territory"))
    )
    w = Window.partitionBy("item", "buyer_territory").orderBy("rate", "listing")
    ranked = visible.withColumn("rank", F.row_number().over(w).cast("int"))
    suppliers = buyers.select(F.col("customer").alias("supplier"), F.col("party_name").alias("supplier_name"))
    joined = with_territory.alias("p").join(
        ranked.alias("r"),
        (F.col("p.item") == F.col("r.item")) & F.col("p.buyer_territory").eqNullSafe(F.col("r.buyer_territory")),
        "inner",
    )
    return joined.join(suppliers, F.col("r.supplier") == suppliers["supplier"], "left").select(
        F.col("p.customer").alias("customer"), F.col("p.item").alias("item"), F.col("r.listing").alias("listing"),
        F.col("r.supplier").alias("supplier"), "supplier_name", F.col("r.rate").alias("rate"), F.col("r.rank").alias("rank"),
    )


VISIBLE_LISTINGS_SQL = f"""
WITH {INGEST_CTE_SQL},
pairs AS (SELECT DISTINCT customer, item_code AS item FROM ing WHERE status = 'ok' AND item_code IS NOT NULL),
v AS ({VALID_LISTINGS_SQL})
SELECT p.customer, p.item, v.name AS listing, v.supplier, s.party_name AS supplier_name, v.rate,
       CAST(row_number() OVER (PARTITION BY p.customer, p.item ORDER BY v.rate, v.name) AS INTEGER) AS rank
FROM pairs p
LEFT JOIN trade_party b ON b.name = p.customer
JOIN v ON v.item = p.item
LEFT JOIN trade_party s ON s.name = v.supplier
WHERE v.territory IS NULL OR b.territory IS NULL OR trim(b.territory) = '' OR v.territory = b.territory
"""


# --- pricing --------------------------------------------------------------------------


def price_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """Prices clean lines (request_id, line_no, customer, order_date, item_listing, item_code, qty).

    A named listing must be valid on the order date, else 'invalid_listing'. A
    bare item takes the best listing for the buyer's territory on that date.
    Matched lines take the listing's rate and uom, qty defaulting to a positive
    min_order_qty, else 1; unmatched lines take the product's standard rate
    (else 0) and stock uom, qty defaulting to 1.
    """
    listing = t.listing
    named = lines.where(F.col("item_listing").isNotNull())
    bare = lines.where(F.col("item_listing").isNull())

    lst = listing.select(
        F.col("name").alias("item_listing"),
        F.col("item").alias("l_item"),
        "supplier",
        F.col("rate").cast(MONEY).alias("l_rate"),
        F.col("uom").alias("l_uom"),
        F.col("min_order_qty").cast(QTY).alias("l_moq"),
        "is_active",
        "valid_from",
        "valid_upto",
    )
    named_priced = named.join(lst, "item_listing", "left").select(
        *lines.columns,
        F.col("l_item").alias("m_item"),
        F.col("item_listing").alias("m_listing"),
        "supplier",
        "l_rate",
        "l_uom",
        "l_moq",
        F.when(F.col("l_item").isNotNull() & is_valid_on(F.col("order_date")), F.lit("matched"))
        .otherwise(F.lit("invalid_listing"))
        .alias("status"),
    )

    buyers = t.trade_party.select(F.col("name").alias("customer"), blank_as_null("territory").alias("buyer_territory"))
    towns = t.territory.where(~F.col("is_group")).select(F.col("name").alias("buyer_territory"), F.lit(True).alias("is_town"))
    bare_t = bare.join(buyers, "customer", "left").join(towns, "buyer_territory", "left")
    eligible = F.col("buyer_territory").isNull() | F.col("is_town").isNotNull()
    # Offers are resolved once per distinct (item, territory key, day), not per line: the probe work is
    # bounded by items x territories x days however many lines share them.
    combos = bare_t.where(eligible).select(
        F.col("item_code").alias("item"), F.col("order_date").alias("day"),
        F.explode(
            F.when(F.col("buyer_territory").isNull(), F.array(F.lit(""))).otherwise(F.array(F.col("buyer_territory"), F.lit("")))
        ).alias("tkey"),
    ).distinct()
    found = resolve_offers(combos, listing)
    exact = found.where(F.col("tkey") != "").select(
        F.col("item").alias("item_code"), F.col("tkey").alias("buyer_territory"), F.col("day").alias("order_date"),
        F.col("offer").alias("exact_offer"),
    )
    blanket = found.where(F.col("tkey") == "").select(
        F.col("item").alias("item_code"), F.col("day").alias("order_date"), F.col("offer").alias("blanket_offer")
    )
    resolved = (
        bare_t.join(exact, ["item_code", "buyer_territory", "order_date"], "left")
        .join(blanket, ["item_code", "order_date"], "left")
        .withColumn("offer", F.when(eligible, F.coalesce("exact_offer", "blanket_offer")))
    )
    bare_priced = resolved.select(
        *lines.columns,
        F.col("item_code").alias("m_item"),
        F.col("offer.name").alias("m_listing"),
        F.col("offer.supplier").alias("supplier"),
        F.col("offer.rate").alias("l_rate"),
        F.col("offer.uom").alias("l_uom"),
        F.col("offer.min_order_qty").alias("l_moq"),
        F.when(F.col("offer").isNotNull(), F.lit("matched")).otherwise(F.lit("unmatched")).alias("status"),
    )
    priced = named_priced.unionByName(bare_priced)
    products = t.product.select(
        F.col("name").alias("m_item"), F.col("standard_rate").cast(MONEY).alias("p_rate"), F.col("stock_uom").alias("p_uom"),
        F.col("mrp_ceiling").cast(MONEY).alias("mrp_ceiling"),
    )
    priced = priced.join(products, "m_item", "left")
    matched = F.col("status") == "matched"
    unmatched = F.col("status") == "unmatched"
    qty = (
        F.when(matched, F.coalesce(F.col("qty"), F.when(F.col("l_moq") > 0, F.col("l_moq")), F.lit(1)))
        .when(unmatched, F.coalesce(F.col("qty"), F.lit(1)))
        .cast(QTY)
    )
    rate = F.when(matched, F.col("l_rate")).when(unmatched, F.coalesce(F.col("p_rate"), F.lit(0))).cast(MONEY)
    uom = F.when(matched, F.col("l_uom")).when(unmatched, F.col("p_uom"))
    return priced.select(
        *lines.columns,
        F.col("m_item").alias("priced_item"),
        F.when(matched, F.col("m_listing")).alias("listing"),
        F.when(matched, F.col("supplier")).alias("supplier"),
        qty.alias("priced_qty"),
        uom.alias("uom"),
        rate.alias("rate"),
        F.bround(qty * rate, 2).cast(MONEY).alias("amount"),
        "status",
        "mrp_ceiling",
    )


def clean_lines(t: Tables) -> DataFrame:
    return (
        ingested_lines(t)
        .where(F.col("status") == "ok")
        .select("request_id", "line_no", "customer", "requested_at", F.to_date("requested_at").alias("order_date"),
                "item_listing", "item_code", "qty")
    )


def price_order_lines(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Price each clean booking line: a valid named listing, else the best listing for the buyer, else the standard rate.

    The parsed clean lines feed several branches of the pricing plan, so they
    are written once under ``out_dir`` (a fresh folder when omitted) and read
    back, instead of parsing the request JSON once per branch.
    """
    from marketlens.sources.store import new_run_dir, stage

    t = tables(spark, source)
    lines = stage(spark, clean_lines(t), out_dir or new_run_dir(spark, "price_order_lines"))
    priced = price_lines(t, lines)
    return priced.select(
        "request_id", "line_no", F.col("priced_item").alias("item_code"), "listing", "supplier",
        F.col("priced_qty").alias("qty"), "uom", "rate", "amount", "status",
    )


PRICE_LINES_CTE_SQL = f"""
{INGEST_CTE_SQL},
cl AS (SELECT request_id, line_no, customer, CAST(requested_at AS DATE) AS order_date, item_listing, item_code, qty
       FROM ing WHERE status = 'ok'),
named AS (
  SELECT cl.*, l.item AS m_item, cl.item_listing AS m_listing, l.supplier, l.rate AS l_rate, l.uom AS l_uom, l.min_order_qty AS l_moq,
         CASE WHEN l.name IS NOT NULL AND l.is_active AND (l.valid_from IS NULL OR l.valid_from <= cl.order_date)
                   AND (l.valid_upto IS NULL OR l.valid_upto >= cl.order_date) THEN 'matched' ELSE 'invalid_listing' END AS status
  FROM cl LEFT JOIN listing l ON l.name = cl.item_listing WHERE cl.item_listing IS NOT NULL
),
bare AS (
  SELECT cl.*, CASE WHEN trim(b.territory) <> '' THEN b.territory END AS bt
  FROM cl LEFT JOIN trade_party b ON b.name = cl.customer WHERE cl.item_listing IS NULL
),
bare_cand AS (
  SELECT bare.request_id, bare.line_no, l.name, l.supplier, l.rate, l.uom, l.min_order_qty,
         row_number() OVER (PARTITION BY bare.request_id, bare.line_no
                            ORDER BY CASE WHEN trim(l.territory) <> '' THEN 0 ELSE 1 END, l.rate, l.name) AS rn
  FROM bare JOIN listing l ON l.item = bare.item_code
  WHERE l.is_active AND (l.valid_from IS NULL OR l.valid_from <= bare.order_date) AND (l.valid_upto IS NULL OR l.valid_upto >= bare.order_date)
    AND (l.valid_from IS NULL OR l.valid_upto IS NULL OR l.valid_from <= l.valid_upto)
    AND (bare.bt IS NULL OR bare.bt IN (SELECT name FROM territory WHERE NOT is_group))
    AND ((trim(l.territory) <> '' AND l.territory = bare.bt) OR l.territory IS NULL OR trim(l.territory) = '')
),
bare_priced AS (
  SELECT bare.*, bare.item_code AS m_item, c.name AS m_listing, c.supplier, c.rate AS l_rate, c.uom AS l_uom, c.min_order_qty AS l_moq,
         CASE WHEN c.name IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS status
  FROM bare LEFT JOIN bare_cand c ON c.request_id = bare.request_id AND c.line_no = bare.line_no AND c.rn = 1
),
allp AS (
  SELECT request_id, line_no, customer, order_date, item_listing, item_code, qty, m_item, m_listing, supplier, l_rate, l_uom, l_moq, status FROM named
  UNION ALL
  SELECT request_id, line_no, customer, order_date, item_listing, item_code, qty, m_item, m_listing, supplier, l_rate, l_uom, l_moq, status FROM bare_priced
),
pl AS (
  SELECT a.request_id, a.line_no, a.customer, a.order_date, a.m_item AS item_code,
         CASE WHEN a.status = 'matched' THEN a.m_listing END AS listing,
         CASE WHEN a.status = 'matched' THEN a.supplier END AS supplier,
         CAST(CASE WHEN a.status = 'matched' THEN coalesce(a.qty, CASE WHEN a.l_moq > 0 THEN a.l_moq END, 1)
                   WHEN a.status = 'unmatched' THEN coalesce(a.qty, 1) END AS DECIMAL(18,3)) AS qty,
         CASE WHEN a.status = 'matched' THEN a.l_uom WHEN a.status = 'unmatched' THEN p.stock_uom END AS uom,
         CAST(CASE WHEN a.status = 'matched' THEN a.l_rate WHEN a.status = 'unmatched' THEN coalesce(p.standard_rate, 0) END AS DECIMAL(18,2)) AS rate,
         a.status, p.mrp_ceiling
  FROM allp a LEFT JOIN product p ON p.name = a.m_item
)
"""

PRICE_ORDER_LINES_SQL = f"""
WITH {PRICE_LINES_CTE_SQL}
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, item_code, listing, supplier, qty, uom, rate,
       CAST(round_even(qty * rate, 2) AS DECIMAL(18,2)) AS amount, status
FROM pl
"""


# --- credit -----------------------------------------------------------------------------

FOLD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("available", T.DecimalType(20, 2)),
        T.StructField("consumes", T.BooleanType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def sequential_credit(orders: DataFrame, order_by: list[str]) -> DataFrame:
    """Adds ``passed`` to (key, customer, amount, available, consumes, <order_by>...) rows.

    ``available`` is the limit minus outstanding, NULL for no limit. Rows of one
    customer are folded in ``order_by`` order: an order passes when it fits the
    remaining credit, and a passed order that ``consumes`` reduces it. Buyers
    without a limit, and rows decided by totals alone, skip the fold.
    """
    unlimited = orders.where(F.col("available").isNull()).select(
        "key", "customer", "amount", "available", "consumes", F.lit(True).alias("passed")
    )
    # With no negative amounts, remaining credit only shrinks: a buyer whose drafts all fit together passes
    # them all, and an order above the starting credit never passes. Neither needs the sequential scan.
    capped = orders.where(F.col("available").isNotNull())
    stats = capped.groupBy("customer").agg(F.sum("amount").alias("_total"), F.min("amount").alias("_min"))
    capped = capped.join(stats, "customer")
    monotone = F.col("_min") >= 0
    decided = F.coalesce(
        (monotone & (F.col("_total") <= F.col("available"))) | (monotone & (F.col("amount") > F.col("available"))),
        F.lit(False),
    )
    shortcut = capped.where(decided).select(
        "key", "customer", "amount", "available", "consumes", (F.col("amount") <= F.col("available")).alias("passed")
    )
    limited = (
        capped.where(~decided)
        .repartition("customer")
        .sortWithinPartitions("customer", *order_by)
        .select("key", "customer", F.col("amount").cast("decimal(18,2)").alias("amount"),
                F.col("available").cast("decimal(20,2)").alias("available"), "consumes")
    )
    def credit_fold(batches):
        # Defined here so it ships to executors by value, with no need to import this package there.
        current = None
        remaining = None
        for pdf in batches:
            passed = []
            for customer, amount, available, consumes in zip(pdf["customer"], pdf["amount"], pdf["available"], pdf["consumes"]):
                if customer != current:
                    current = customer
                    remaining = available
                amount = amount if amount is not None else Decimal(0)
                ok = amount <= remaining
                if ok and consumes:
                    remaining = remaining - amount
                passed.append(bool(ok))
            pdf = pdf.copy()
            pdf["passed"] = passed
            yield pdf

    folded = limited.mapInPandas(credit_fold, FOLD_SCHEMA)
    return unlimited.unionByName(shortcut.select(*[f.name for f in FOLD_SCHEMA.fields])).unionByName(folded)


def customer_credit(t: Tables) -> DataFrame:
    """Per known party: credit available (limit minus submitted outstanding), NULL when there is no limit."""
    outstanding = t.sales_invoice.where(F.col("docstatus") == 1).groupBy("customer").agg(
        F.sum(F.coalesce("outstanding_amount", F.lit(0))).alias("outstanding")
    )
    parties = t.trade_party.select(F.col("name").alias("customer"), "credit_limit")
    return parties.join(outstanding, "customer", "left").select(
        "customer",
        F.when(F.coalesce("credit_limit", F.lit(0)) != 0, F.col("credit_limit") - F.coalesce("outstanding", F.lit(0)))
        .cast("decimal(20,2)")
        .alias("available"),
    )


def credit_check(spark: SparkSession, source) -> DataFrame:
    """For each draft order, whether submitting it keeps the buyer within its credit limit.

    Drafts are taken per buyer in transaction date then name order; earlier
    drafts that passed in the same run count against the limit, held ones do
    not. Buyers with no limit (NULL or 0) or unknown buyers always pass.
    """
    t = tables(spark, source)
    drafts = t.sales_order.where(F.col("docstatus") == 0).select(
        F.col("name").alias("key"), "customer", F.col("grand_total").alias("amount"), "transaction_date"
    )
    rows = drafts.join(customer_credit(t), "customer", "left").withColumn("consumes", F.lit(True))
    folded = sequential_credit(rows, ["transaction_date", "key"])
    return folded.select(
        F.col("key").alias("name"), "customer", F.col("amount").cast(MONEY).alias("grand_total"), "passed"
    )


CREDIT_CHECK_SQL = """
WITH RECURSIVE
os AS (SELECT customer, sum(coalesce(outstanding_amount, 0)) AS o FROM sales_invoice WHERE docstatus = 1 GROUP BY 1),
lim AS (SELECT p.name AS customer, CASE WHEN coalesce(p.credit_limit, 0) <> 0 THEN p.credit_limit - coalesce(os.o, 0) END AS avail
        FROM trade_party p LEFT JOIN os ON os.customer = p.name),
d AS (
  SELECT s.name, s.customer, s.grand_total, l.avail,
         row_number() OVER (PARTITION BY s.customer ORDER BY s.transaction_date, s.name) AS rn
  FROM sales_order s LEFT JOIN lim l ON l.customer = s.customer WHERE s.docstatus = 0
),
f(customer, rn, name, passed, remaining) AS (
  SELECT customer, rn, name, avail IS NULL OR grand_total <= avail,
         CASE WHEN avail IS NULL THEN NULL WHEN grand_total <= avail THEN avail - grand_total ELSE avail END
  FROM d WHERE rn = 1
  UNION ALL
  SELECT d.customer, d.rn, d.name, d.avail IS NULL OR d.grand_total <= f.remaining,
         CASE WHEN d.avail IS NULL THEN NULL WHEN d.grand_total <= f.remaining THEN f.remaining - d.grand_total ELSE f.remaining END
  FROM f JOIN d ON d.customer = f.customer AND d.rn = f.rn + 1
)
SELECT d.name, d.customer, d.grand_total::DECIMAL(18,2) AS grand_total, f.passed
FROM d JOIN f ON f.customer = d.customer AND f.rn = d.rn
"""


# --- documents, schedules, tasks ---------------------------------------------------------


def sequence_within(df: DataFrame, group: str, order: list[str], time_col: str, bucket: str = "hour") -> DataFrame:
    """Adds ``seq``, 1, 2, ... per ``group`` in ``order`` (whose first key is ``time_col``), without one task per group.

    Rows are numbered inside (group, time bucket) partitions, and each bucket is
    offset by the row counts of the group's earlier buckets, taken from a small
    per-bucket count table. Buckets follow the ordering, so the result equals a
    row_number over the whole group while no task holds more than one bucket.
    """
    b = F.date_trunc(bucket, F.col(time_col))
    keyed = df.withColumn("_bucket", b)
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        keyed.withColumn("_rn", F.row_number().over(inner))
        .join(offsets, [group, "_bucket"], "inner")
        .withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def document_numbers(spark: SparkSession, source) -> DataFrame:
    """Names '<territory>-SO-<counter>' for new orders (distinct requests), continuing each prefix's counter.

    The counter continues after the largest number already used under exactly
    that prefix, in requested_at then request_id order; it is zero-padded to at
    least five digits and never truncated. Numbering runs per (prefix, hour),
    so a busy territory is spread over many tasks.
    """
    t = tables(spark, source)
    reqs = distinct_requests(t.order_request).select("request_id", "requested_at", "customer")
    parties = t.trade_party.select(F.col("name").alias("customer"), F.coalesce(blank_as_null("territory"), F.lit("")).alias("territory"))
    new = reqs.join(parties, "customer", "left").select(
        "request_id", "requested_at", F.concat(F.coalesce("territory", F.lit("")), F.lit("-SO-")).alias("prefix")
    )
    # Digits hold no '-SO-', so a name splits into prefix and counter in one way only.
    part = lambda k: F.regexp_extract("name", r"(?s)^(.*-SO-)([0-9]+)\z", k)
    numbers = t.sales_order.select(part(1).alias("prefix"), part(2).alias("number")).where(F.col("number") != "")
    used = numbers.groupBy("prefix").agg(F.max(F.col("number").cast("decimal(38,0)")).alias("used"))
    numbered = sequence_within(new, "prefix", ["requested_at", "request_id"], "requested_at").join(used, "prefix", "left").withColumn(
        "counter", F.coalesce("used", F.lit(0)).cast("decimal(38,0)") + F.col("seq")
    )
    return numbered.select(
        "request_id",
        F.concat(F.col("prefix"), F.lpad(F.col("counter").cast("string"), 5, "0")).alias("name_short"),
        F.concat(F.col("prefix"), F.col("counter").cast("string")).alias("name_long"),
        F.length(F.col("counter").cast("string")).alias("digits"),
    ).select(
        "request_id", F.when(F.col("digits") >= 5, F.col("name_long")).otherwise(F.col("name_short")).alias("name")
    )


DOCUMENT_NUMBERS_SQL = """
WITH req AS (SELECT request_id, min(requested_at) AS requested_at, arg_min(customer, received_at) AS customer FROM order_request GROUP BY 1),
n AS (
  SELECT r.request_id, r.requested_at, coalesce(CASE WHEN trim(p.territory) <> '' THEN p.territory END, '') || '-SO-' AS prefix
  FROM req r LEFT JOIN trade_party p ON p.name = r.customer
),
used AS (
  SELECT x.prefix, max(CAST(substr(s.name, length(x.prefix) + 1) AS HUGEINT)) AS used
  FROM (SELECT DISTINCT prefix FROM n) x JOIN sales_order s ON starts_with(s.name, x.prefix)
  WHERE regexp_full_match(substr(s.name, length(x.prefix) + 1), '[0-9]+')
  GROUP BY 1
),
c AS (
  SELECT n.request_id, n.prefix,
         coalesce(u.used, 0) + row_number() OVER (PARTITION BY n.prefix ORDER BY n.requested_at, n.request_id) AS counter
  FROM n LEFT JOIN used u USING (prefix)
)
SELECT request_id, prefix || CASE WHEN length(counter::VARCHAR) >= 5 THEN counter::VARCHAR ELSE lpad(counter::VARCHAR, 5, '0') END AS name
FROM c
"""

# What the names of each kind of document consist of before the counter; a NULL part counts as empty.
NAME_PREFIXES = {"Delivery Note": ("delivery_note", "territory", "-DN-"), "Item Listing": ("listing", "LST-", "item", "-"), "Support Ticket": ("support_ticket", "TKT-")}


def document_numbers_other_kinds(spark: SparkSession, source) -> DataFrame:
    """Names for delivery notes, listings and tickets entered in the field, continuing each prefix's largest counter.

    A repeated request counts once. Numbering runs per prefix and hour, so the
    one prefix of all tickets is spread over many tasks.
    """
    t = tables(spark, source)
    prefix, used = F.lit(None).cast("string"), None
    for kind, (table, *parts) in NAME_PREFIXES.items():
        named = F.concat(*(F.coalesce(p, F.lit("")) if p in ("territory", "item") else F.lit(p) for p in parts))
        prefix = F.when(F.col("kind") == kind, named).otherwise(prefix)
        part = lambda k: F.regexp_extract("name", r"(?s)^(.*-)([0-9]+)\z", k)
        numbers = t.read(table).select(F.lit(kind).alias("kind"), part(1).alias("prefix"), part(2).alias("number")).where(F.col("number") != "")
        largest = numbers.groupBy("kind", "prefix").agg(F.max(F.col("number").cast("decimal(38,0)")).alias("used"))
        used = largest if used is None else used.union(largest)
    first = t.document_request.groupBy("request_id").agg(F.min(F.struct("requested_at", "kind", "territory", "item")).alias("r")).select("request_id", "r.*")
    new = first.where(F.col("kind").isin(*NAME_PREFIXES)).select("request_id", "kind", "requested_at", prefix.alias("prefix"))
    numbered = sequence_within(new, "prefix", ["requested_at", "request_id"], "requested_at").join(used, ["kind", "prefix"], "left")
    counter = (F.coalesce("used", F.lit(0)).cast("decimal(38,0)") + F.col("seq")).cast("string")
    padded = F.when(F.length(counter) < 5, F.lpad(counter, 5, "0")).otherwise(counter)
    return numbered.select("request_id", "kind", F.concat("prefix", padded).alias("name"))


DOCUMENT_NUMBERS_OTHER_KINDS_SQL = """
WITH n AS (
  SELECT DISTINCT request_id, kind, requested_at,
         CASE kind WHEN 'Delivery Note' THEN coalesce(territory, '') || '-DN-' WHEN 'Item Listing' THEN 'LST-' || coalesce(item, '') || '-' ELSE 'TKT-' END AS prefix
  FROM document_request WHERE kind IN ('Delivery Note', 'Item Listing', 'Support Ticket')
),
taken AS (
  SELECT 'Delivery Note' AS kind, name FROM delivery_note UNION ALL SELECT 'Item Listing', name FROM listing UNION ALL SELECT 'Support Ticket', name FROM support_ticket
),
used AS (
  SELECT x.kind, x.prefix, max(CAST(substr(t.name, length(x.prefix) + 1) AS HUGEINT)) AS used
  FROM (SELECT DISTINCT kind, prefix FROM n) x JOIN taken t ON t.kind = x.kind AND starts_with(t.name, x.prefix)
  WHERE regexp_full_match(substr(t.name, length(x.prefix) + 1), '[0-9]+') GROUP BY 1, 2
),
c AS (
  SELECT n.*, (coalesce(u.used, 0) + row_number() OVER (PARTITION BY n.prefix ORDER BY n.requested_at, n.request_id))::VARCHAR AS counter
  FROM n LEFT JOIN used u USING (kind, prefix)
)
SELECT request_id, kind, prefix || CASE WHEN length(counter) < 5 THEN lpad(counter, 5, '0') ELSE counter END AS name FROM c
"""

FREQUENCY_STEPS = {
    "Daily": ("day", 1),
    "Weekly": ("day", 7),
    "Monthly": ("month", 1),
    "Quarterly": ("month", 3),
    "Half-yearly": ("month", 6),
    "Yearly": ("month", 12),
}


def repeat_order_schedule(
    spark: SparkSession, source, orders=None, frequency="Weekly", start=params.AS_OF, horizon=None
) -> DataFrame:
    """Due dates of repeat schedules for submitted orders, from ``start`` up to ``horizon`` inclusive.

    ``orders`` is a list of order names (all submitted orders when omitted);
    ``horizon`` defaults to 90 days after ``start``. Month steps are counted
    from ``start`` each time, clamped to the month's end.
    """
    t = tables(spark, source)
    horizon = horizon or (start + timedelta(days=90))
    unit, step = FREQUENCY_STEPS.get(frequency, FREQUENCY_STEPS["Weekly"])
    chosen = t.sales_order.where(F.col("docstatus") == 1).select(F.col("name").alias("sales_order"))
    if orders is not None:
        wanted = spark.createDataFrame([(o,) for o in orders], "sales_order string")
        chosen = chosen.join(wanted, "sales_order", "left_semi")
    if unit == "day":
        count = (horizon - start).days // step
        due = F.date_add(F.lit(start), F.col("k") * step)
    else:
        count = ((horizon.year - start.year) * 12 + horizon.month - start.month) // step
        due = F.add_months(F.lit(start), F.col("k") * step)
    if count < 0:
        return chosen.select("sales_order", F.lit(None).cast("date").alias("due_date")).limit(0)
    ks = F.sequence(F.lit(0), F.lit(count))
    return chosen.select("sales_order", F.explode(ks).alias("k")).select("sales_order", due.alias("due_date")).where(
        F.col("due_date") <= F.lit(horizon)
    )


REPEAT_ORDER_SCHEDULE_SQL = """
SELECT s.name AS sales_order, CAST(d AS DATE) AS due_date
FROM sales_order s, range(DATE '2025-12-31', DATE '2026-03-31' + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)
WHERE s.docstatus = 1
"""


def unresolved_order_tasks(spark: SparkSession, source, assignee=None) -> DataFrame:
    """One High-priority task per draft order with unmatched lines, listing their items in first-line order.

    ``assignee`` is the customer service user; without one each task carries a warning.
    """
    t = tables(spark, source)
    unmatched = F.filter("items", lambda x: x["item_listing"].isNull())
    ordered = F.sort_array(F.transform(unmatched, lambda x: F.struct(x["idx"].alias("idx"), x["item_code"].alias("item_code"))))
    items = F.array_join(F.array_distinct(F.transform(ordered, lambda x: x["item_code"])), ", ")
    return t.sales_order.where((F.col("docstatus") == 0) & (F.size(unmatched) > 0)).select(
        F.col("name").alias("sales_order"),
        "customer",
        F.lit(assignee).cast("string").alias("assignee"),
        F.lit("High").alias("priority"),
        items.alias("unmatched_items"),
        (F.lit("no customer service user") if assignee is None else F.lit(None).cast("string")).alias("warning"),
    )


UNRESOLVED_ORDER_TASKS_SQL = """
WITH l AS (SELECT s.name, s.customer, x.idx, x.item_code FROM sales_order s, unnest(s.items) AS u(x)
           WHERE s.docstatus = 0 AND x.item_listing IS NULL),
f AS (SELECT name, customer, item_code, min(idx) AS first_idx FROM l GROUP BY 1, 2, 3)
SELECT name AS sales_order, customer, CAST(NULL AS VARCHAR) AS assignee, 'High' AS priority,
       string_agg(item_code, ', ' ORDER BY first_idx) AS unmatched_items, 'no customer service user' AS warning
FROM f GROUP BY name, customer
"""


def append_request_log(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Append booking requests to a request log keyed by request_id, adding only absent keys.

    The earliest received copy of each request is appended; appending the same
    rows again, or the table in several parts, leaves the log unchanged.
    Returns the whole log after the append.
    """
    from marketlens.sources.store import append_if_absent, new_run_dir

    t = tables(spark, source)
    target = target or new_run_dir(spark, "request_log")
    append_if_absent(spark, distinct_requests(t.order_request), target, ["request_id"])
    return spark.read.parquet(target)


REQUEST_LOG_SQL = """
SELECT request_id, arg_min(requested_at, received_at) AS requested_at, min(received_at) AS received_at,
       arg_min_null(customer, received_at) AS customer, arg_min_null(booked_by, received_at) AS booked_by,
       arg_min_null(booking_channel, received_at) AS booking_channel, arg_min_null(delivery_date, received_at) AS delivery_date,
       arg_min_null(service_package, received_at) AS service_package, arg_min_null(referral_code, received_at) AS referral_code,
       arg_min_null(lines, received_at) AS lines
FROM order_request GROUP BY request_id
"""
