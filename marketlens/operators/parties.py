"""Party registration: classification, onboarding fan-out, portal grants and user context.

Each trade party row is treated as one registration. Classification maps the
declared business type to a customer group and the city to a territory;
onboarding fans a registration out into the documents it creates; grants and
user context derive the portal user's roles and permissions. All of it is
projection, ``explode`` and joins against the fixed-size territory table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import blank_as_null, not_blank
from marketlens.operators.documents import EMAIL_PATTERN
from marketlens.sources.tables import Tables, tables

# Declared business type (lower-cased) -> customer group; anything else is a Retailer.
BUSINESS_TYPE_TO_CUSTOMER_GROUP = {
    "retailer": "Retailer",
    "wholesaler": "Wholesaler",
    "distributor": "Distributor",
    "manufacturer": "Manufacturer / Importer",
    "ecommerce": "E-commerce",
}
DEFAULT_CUSTOMER_GROUP = "Retailer"
DEFAULT_TERRITORY = "All Territories"


def business_type(c) -> F.Column:
    """The declared type's key. Without regard to case, the value is the type itself or the name of its customer group."""
    value = F.lower(F.trim(c))
    out = None
    for key, group in BUSINESS_TYPE_TO_CUSTOMER_GROUP.items():
        cond = value.isin(key, group.lower())
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out


def customer_group_for(c) -> F.Column:
    key = business_type(c)
    group = None
    for k, v in BUSINESS_TYPE_TO_CUSTOMER_GROUP.items():
        group = F.when(key == k, F.lit(v)) if group is None else group.when(key == k, F.lit(v))
    return F.coalesce(group, F.lit(DEFAULT_CUSTOMER_GROUP))


def located_registrations(t: Tables) -> DataFrame:
    """Party rows with ``city`` (NULL if blank), the ``resolved_territory`` and whether that is a ``new_territory``.

    Cities match territory names without case. An unknown city becomes one new
    territory, however many ways it is spelled; a blank one takes the default.
    """
    parties = t.trade_party.withColumn("city", blank_as_null(F.trim("territory"))).withColumn("city_key", F.lower("city"))
    known = t.territory.groupBy(F.lower("name").alias("city_key")).agg(F.min("name").alias("known_territory"))
    leaves = parties.where(F.col("city_key").isNotNull()).groupBy("city_key").agg(F.min("city").alias("leaf"))
    names = leaves.join(known, "city_key", "left")
    return parties.join(names, "city_key", "left").withColumns({
        "resolved_territory": F.coalesce("known_territory", "leaf", F.lit(DEFAULT_TERRITORY)),
        "new_territory": F.col("city").isNotNull() & F.col("known_territory").isNull(),
    })


def classify_registrations(spark: SparkSession, source) -> DataFrame:
    """Customer group from the business type, territory from the city (a new town leaf for an unknown city).

    New leaves hang under the territory tree's root.
    """
    t = tables(spark, source)
    root = t.territory.where(F.col("parent_territory").isNull() | ~not_blank("parent_territory")).agg(
        F.min("name").alias("root")
    )
    return located_registrations(t).crossJoin(F.broadcast(root)).select(
        "name",
        business_type(F.col("customer_group")).alias("business_type"),
        customer_group_for(F.col("customer_group")).alias("customer_group"),
        F.col("resolved_territory").alias("territory"),
        "new_territory",
        F.when(F.col("new_territory"), F.coalesce("root", F.lit(DEFAULT_TERRITORY))).alias("new_territory_parent"),
    )


def _user_id(email, mobile) -> F.Column:
    """A valid email, else the mobile number; NULL without either, since such a party cannot sign in."""
    clean = F.lower(F.trim(email))
    return F.when(clean.rlike(EMAIL_PATTERN), clean).otherwise(F.concat(F.lit("mobile:"), blank_as_null(F.trim(mobile))))


def onboard_parties(spark: SparkSession, source) -> DataFrame:
    """Fan each registration out into the documents it creates, both parties starting Registered.

    One row per document: customer, supplier, the link between them, the
    contact, the address when a city is given, and one primary coverage row per
    role, in the territory that the city resolves to. ``document`` keys are deterministic, so a rerun produces the same keys.
    """
    t = tables(spark, source)
    p = located_registrations(t).select(
        "name", F.trim("party_name").alias("party_name"), F.trim("mobile_no").alias("mobile_no"),
        F.lower(F.trim("email")).alias("email"), "city", "resolved_territory", "is_brand_owner",
        customer_group_for(F.col("customer_group")).alias("customer_group"),
    )
    docs = F.array(
        F.struct(F.lit("Customer").alias("doctype"), F.concat(F.lit("CUST-"), F.col("name")).alias("document"),
                 F.to_json(F.struct("party_name", "customer_group", F.col("resolved_territory").alias("territory"),
                                    F.lit("Registered").alias("lifecycle_status"))).alias("detail")),
        F.struct(F.lit("Supplier").alias("doctype"), F.concat(F.lit("SUPP-"), F.col("name")).alias("document"),
                 F.to_json(F.struct("party_name", F.col("is_brand_owner").alias("manufacturer"),
                                    F.lit("Registered").alias("lifecycle_status"))).alias("detail")),
        F.struct(F.lit("Party Link").alias("doctype"), F.concat(F.lit("LINK-"), F.col("name")).alias("document"),
                 F.to_json(F.struct(F.concat(F.lit("CUST-"), F.col("name")).alias("primary"),
                                    F.concat(F.lit("SUPP-"), F.col("name")).alias("secondary"))).alias("detail")),
        F.struct(F.lit("Contact").alias("doctype"), F.concat(F.lit("CONT-"), F.col("name")).alias("document"),
                 F.to_json(F.struct("party_name", "mobile_no", "email")).alias("detail")),
        F.struct(F.lit("Address").alias("doctype"),
                 F.when(F.col("city").isNotNull(), F.concat(F.lit("ADDR-"), F.col("name"))).alias("document"),
                 F.to_json(F.struct("city")).alias("detail")),
        F.struct(F.lit("Territory Coverage").alias("doctype"), F.concat(F.lit("COV-C-"), F.col("name")).alias("document"),
                 F.to_json(F.struct(F.lit("Customer").alias("party_type"), F.col("resolved_territory").alias("territory"),
                                    F.lit(True).alias("is_primary"))).alias("detail")),
        F.struct(F.lit("Territory Coverage").alias("doctype"), F.concat(F.lit("COV-S-"), F.col("name")).alias("document"),
                 F.to_json(F.struct(F.lit("Supplier").alias("party_type"), F.col("resolved_territory").alias("territory"),
                                    F.lit(True).alias("is_primary"))).alias("detail")),
    )
    return p.select(F.col("name").alias("registration"), F.inline(docs)).where(F.col("document").isNotNull())


def party_grants(spark: SparkSession, source) -> DataFrame:
    """Portal roles and per-document permissions for each registered user.

    Roles Customer and Supplier, plus Distributor Admin for distributors; one
    permission per own customer, supplier, contact and address. Parties with
    neither a valid email nor a mobile number have no user and get no grants.
    """
    t = tables(spark, source)
    p = t.trade_party.select(
        "name", _user_id(F.col("email"), F.col("mobile_no")).alias("user"),
        customer_group_for(F.col("customer_group")).alias("customer_group"), blank_as_null(F.trim("territory")).alias("city"),
    ).where(F.col("user").isNotNull())
    roles = F.array(F.lit("Customer"), F.lit("Supplier"))
    roles = F.when(F.col("customer_group") == "Distributor", F.array_append(roles, F.lit("Distributor Admin"))).otherwise(roles)
    role_rows = p.select("user", F.lit("role").alias("kind"), F.lit("Role").alias("doctype"), F.explode(roles).alias("value"))
    perms = F.array(
        F.struct(F.lit("Customer").alias("doctype"), F.concat(F.lit("CUST-"), F.col("name")).alias("value")),
        F.struct(F.lit("Supplier").alias("doctype"), F.concat(F.lit("SUPP-"), F.col("name")).alias("value")),
        F.struct(F.lit("Contact").alias("doctype"), F.concat(F.lit("CONT-"), F.col("name")).alias("value")),
        F.struct(F.lit("Address").alias("doctype"),
                 F.when(F.col("city").isNotNull(), F.concat(F.lit("ADDR-"), F.col("name"))).alias("value")),
    )
    perm_rows = p.select("user", F.lit("permission").alias("kind"), F.inline(perms)).where(F.col("value").isNotNull())
    return role_rows.unionByName(perm_rows).dropDuplicates(["user", "kind", "doctype", "value"])


def user_context(spark: SparkSession, source) -> DataFrame:
    """Per enabled portal user: name, roles, the customer and supplier linked to it, and the mobile number that signs in as it.

    The number is that of the linked business, by its last ten digits. Where
    several users are linked to businesses with one number, it signs in as the
    first of them by name, and the others have none.
    """
    t = tables(spark, source)

    def linked(kind: str) -> F.Column:
        values = F.transform(F.filter("grants", lambda g: (g["allow"] == kind) & not_blank(g["for_value"])), lambda g: g["for_value"])
        return F.array_min(values)

    users = t.portal_user.where("enabled").select(
        F.col("name").alias("user"), F.trim("full_name").alias("full_name"), F.array_sort(F.array_distinct("roles")).alias("roles"),
        linked("Customer").alias("customer"), linked("Supplier").alias("supplier"),
    )
    digits = F.regexp_replace("mobile_no", "[^0-9]", "")
    numbers = t.trade_party.where(F.length(digits) >= 10).select(F.col("name").alias("party"), F.right(digits, F.lit(10)).alias("mobile_no"))
    owned = users.select("user", F.coalesce("customer", "supplier").alias("party")).join(numbers, "party")
    sign_in = owned.groupBy("mobile_no").agg(F.min("user").alias("user"))
    return users.join(sign_in, "user", "left")


def _business_type_sql(c: str) -> str:
    whens = " ".join(f"WHEN lower(trim({c})) IN ('{k}', '{v.lower()}') THEN '{k}'" for k, v in BUSINESS_TYPE_TO_CUSTOMER_GROUP.items())
    return f"(CASE {whens} END)"


def _customer_group_sql(c: str) -> str:
    key = _business_type_sql(c)
    whens = " ".join(f"WHEN {key} = '{k}' THEN '{v}'" for k, v in BUSINESS_TYPE_TO_CUSTOMER_GROUP.items())
    return f"coalesce(CASE {whens} END, '{DEFAULT_CUSTOMER_GROUP}')"


CLASSIFY_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT name, customer_group, trim(territory) AS city FROM trade_party),
k AS (SELECT lower(name) AS ck, min(name) AS kt FROM territory GROUP BY 1),
leaf AS (SELECT lower(city) AS lk, min(city) AS leaf FROM r GROUP BY 1),
root AS (SELECT min(name) AS root FROM territory WHERE parent_territory IS NULL OR trim(parent_territory) = '')
SELECT r.name, {_business_type_sql('r.customer_group')} AS business_type, {_customer_group_sql('r.customer_group')} AS customer_group,
       CASE WHEN r.city IS NULL OR r.city = '' THEN '{DEFAULT_TERRITORY}' WHEN k.kt IS NOT NULL THEN k.kt ELSE leaf.leaf END AS territory,
       coalesce(r.city <> '' AND k.kt IS NULL, false) AS new_territory,
       CASE WHEN r.city <> '' AND k.kt IS NULL THEN coalesce(root.root, '{DEFAULT_TERRITORY}') END AS new_territory_parent
FROM r LEFT JOIN k ON k.ck = lower(r.city) LEFT JOIN leaf ON leaf.lk = lower(r.city) CROSS JOIN root
"""

_USER_SQL = ("CASE WHEN regexp_full_match(lower(trim(email)), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN lower(trim(email)) "
             "ELSE 'mobile:' || nullif(trim(mobile_no), '') END")

PARTY_GRANTS_SQL = f"""
WITH p AS (
  SELECT name, {_USER_SQL} AS usr, {_customer_group_sql('customer_group')} AS grp,
         CASE WHEN trim(territory) <> '' THEN trim(territory) END AS city
  FROM trade_party
)
SELECT DISTINCT * FROM (
  SELECT usr AS "user", 'role' AS kind, 'Role' AS doctype, 'Customer' AS value FROM p
  UNION ALL SELECT usr, 'role', 'Role', 'Supplier' FROM p
  UNION ALL SELECT usr, 'role', 'Role', 'Distributor Admin' FROM p WHERE grp = 'Distributor'
  UNION ALL SELECT usr, 'permission', 'Customer', 'CUST-' || name FROM p
  UNION ALL SELECT usr, 'permission', 'Supplier', 'SUPP-' || name FROM p
  UNION ALL SELECT usr, 'permission', 'Contact', 'CONT-' || name FROM p
  UNION ALL SELECT usr, 'permission', 'Address', 'ADDR-' || name FROM p WHERE city IS NOT NULL
) WHERE "user" IS NOT NULL
"""
