"""Replacement of personal data by keyed surrogates, with DataFrame functions only.

E-mail addresses, phone and card numbers, IP addresses, long hexadecimal secrets
and names after a title are found by one pattern. Each distinct entity gets a
surrogate of the same kind and form, drawn from a secret key: digits become
digits and letters letters, card numbers keep or fail their check digit as
before, and names keep their title, script and the ending usual for the gender.
The same entity gets the same surrogate in every text and spelling. Surrogates
that meet another one or a real entity are drawn again until all are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rowkeys import KEY, row_key
from marketlens.sources.store import new_run_dir, stage

MALE = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Don", "Господин", "Κύριος"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Doña", "Госпожа", "Κυρία"]
#: Consonants, vowels, and the last letter of male and female names, by script.
SCRIPTS = {"Cyrillic": ("бвгдклмнпрст", "аеиоу", "н", "а"), "Greek": ("βγδκλμνπρστφ", "αειου", "ς", "α"), "Latin": ("bdfgklmnprst", "aeiou", "o", "a")}
# Each alternative starts where no character before it could belong to it, so a long word is scanned once.
PATTERN = "|".join(
    [
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
        r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
        r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
        r"(?<!\w)[0-9a-f]{32,}+(?!\w)",
        rf"(?<!\w)(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{L}}++",
    ]
)


def kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(value.contains("@"), "email")
        .when(value.startswith("+"), "phone")
        .when(value.rlike(r"^\d+(\.\d+){3}$"), "ip")
        .when(value.rlike(r"^[\d -]+$") & (digits < 32), "card")
        .when(value.rlike("^[0-9a-f]+$"), "secret")
        .otherwise("name")
    )


def identity(value: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common: its digits, or its letters in lower case, names with their gender."""
    gender = F.when(F.regexp_extract(value, r"^(\p{L}+)", 1).isin(FEMALE), "f:").otherwise("m:")
    name = F.concat(gender, F.lower(F.regexp_extract(value, r" (\p{L}+)$", 1)))
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, "[^0-9]", "")).when(kind == "name", name).otherwise(F.lower(value))


def luhn_digit(digits: Column) -> Column:
    """The check digit that an array of digits (as strings) needs after it."""
    size = F.size(digits)

    def share(digit: Column, place: Column) -> Column:
        doubled = 2 * digit.cast("int")
        return F.when((size - place) % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit.cast("int"))

    return F.pmod(-F.aggregate(F.transform(digits, share), F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def surrogate(identity: Column, kind: Column, draw: Column, attempt: int = 0) -> Column:
    """A surrogate identity: the same length and kinds of characters, chosen by the drawn hexadecimal digits.

    Short names and addresses have few forms, so those of later attempts are longer, and free ones never run out.
    """
    # No entity's surrogate depends on one place alone, so digits may be used again after 64 characters.
    number = lambda i: F.conv(F.substring(draw, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))
    chars = F.split(identity, "")

    def replaced(c: Column, i: Column) -> Column:
        hexadecimal = F.when(kind == "secret", pick("0123456789abcdef", i))
        return F.coalesce(hexadecimal, F.when(c.rlike("[0-9]"), pick("0123456789", i)).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))

    every = F.transform(chars, replaced)
    domain = F.regexp_extract(identity, r"(\.[^.]+)$", 1)
    extra = [pick("abcdefghijklmnopqrstuvwxyz", F.lit(40 + k)) for k in range(attempt)]
    email = F.concat(*extra, F.array_join(F.slice(every, 1, F.length(identity) - F.length(domain)), ""), domain)
    first = F.substring(identity, 1, 1)
    phone = F.concat(first, F.array_join(F.slice(every, 2, F.length(identity)), ""))
    body = F.concat(F.array(first), F.slice(every, 2, F.length(identity) - 2))
    valid = F.substring(identity, -1, 1) == luhn_digit(F.slice(chars, 1, F.length(identity) - 1))
    wrong = F.pmod(luhn_digit(body).cast("int") + 1 + number(F.lit(63)) % 9, F.lit(10)).cast("string")
    card = F.concat(F.array_join(body, ""), F.when(valid, luhn_digit(body)).otherwise(wrong))
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (number(i) % 254 + 1).cast("string")), ".")

    def name(script: str) -> Column:
        consonants, vowels, male, female = SCRIPTS[script]
        size = F.greatest(F.length(identity) - 2, F.lit(4)) + 2 * attempt
        body = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.when(i % 2 == 1, pick(consonants, i)).otherwise(pick(vowels, i)))
        # Longer names are drawn from more letters; a name of any length ends as its gender does.
        return F.concat(F.substring(identity, 1, 2), F.initcap(F.array_join(body, "")), F.when(identity.startswith("f:"), female).otherwise(male))

    names = reduce(lambda rest, s: F.when(identity.rlike(rf"^.:\p{{Is{s}}}"), name(s)).otherwise(rest), ["Greek", "Cyrillic"], name("Latin"))
    return F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "card", card).when(kind == "ip", ip).when(kind == "name", names).otherwise(F.array_join(every, ""))


def distinct_surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """``kind``, ``identity`` and ``surrogate`` of every distinct entity, no two alike and none that is itself an entity."""
    spark = entities.sparkSession
    waiting, done, attempt = entities.select("kind", "identity").distinct(), None, 0
    known = waiting.select("kind", F.lower("identity").alias("taken"))
    while True:
        draw = F.concat(*(F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt + part / 2)), "kind", "identity"), 256) for part in range(2)))
        drawn = stage(spark, waiting.withColumn("surrogate", surrogate(F.col("identity"), F.col("kind"), draw, attempt)).withColumn("taken", F.lower("surrogate")), folder)
        firsts = drawn.groupBy("kind", "taken").agg(F.min("identity").alias("identity"))
        free = drawn.join(firsts, ["kind", "taken", "identity"], "left_semi").join(known, ["kind", "taken"], "left_anti")
        free = stage(spark, free.select("kind", "identity", "surrogate"), folder)
        done = free if done is None else done.union(free)
        waiting = stage(spark, drawn.join(free, ["kind", "identity"], "left_anti").select("kind", "identity"), folder)
        if waiting.isEmpty():
            return done
        known, attempt = known.union(free.select("kind", F.lower("surrogate"))), attempt + 1


def rendered(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of ``value``: with its punctuation, or with its title."""
    digits = F.zip_with(F.split(value, "[0-9]", -1), F.split(surrogate, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit(""))))
    title = F.regexp_extract(value, r"^(\p{L}+\.? )", 1)
    return F.when(kind.isin("phone", "card"), F.array_join(digits, "")).when(kind == "name", F.concat(title, F.substring(surrogate, F.lit(3), F.length(surrogate)))).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, folder: str | None = None) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``replaced`` added (long; a column of that name is replaced).

    ``key`` is the secret from which surrogates are drawn: the same key gives
    the same surrogates for the same collection. Null, empty and clean texts stay
    as they are. Entity tables are written under ``folder``, or else under the
    session's shared checkpoint folder; they hold personal data.
    """
    spark, folder = docs.sparkSession, folder or new_run_dir(docs.sparkSession, "surrogates")
    docs = docs.drop("replaced")
    found = docs.select(*row_key(), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))).alias("value"))
    found = stage(spark, found, folder)
    values = found.select("value").distinct().withColumn("kind", kind(F.col("value")))
    values = stage(spark, values.withColumn("identity", identity(F.col("value"), F.col("kind"))), folder)
    surrogates = stage(spark, distinct_surrogates(values, key, folder), folder)
    pairs = values.join(surrogates, ["kind", "identity"]).select("value", rendered(F.col("value"), F.col("kind"), F.col("surrogate")).alias("surrogate"))
    by_text = found.join(stage(spark, pairs, folder), "value").groupBy(*KEY).agg(F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("surrogates"))
    # Texts without personal data take no part in the join.
    dirty = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    joined = docs.where(dirty).select(F.struct(*docs.columns).alias("row"), *row_key()).join(by_text, KEY)
    entities = F.regexp_extract_all("row.text", F.lit(PATTERN), F.lit(0))
    filled = F.zip_with(F.split("row.text", PATTERN, -1), F.concat(entities, F.array(F.lit(""))), lambda gap, e: F.concat(gap, F.coalesce(F.col("surrogates")[e], F.lit(""))))
    columns = [F.array_join(filled, "").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    cleaned = joined.select(*columns, F.size(entities).cast("long").alias("replaced"))
    return docs.where(~dirty).withColumn("replaced", F.lit(0).cast("long")).union(cleaned)


def private_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the personal data in every text of ``documents``. A real job passes its own secret key."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key="surrogates of documents")
