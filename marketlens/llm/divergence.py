"""How far the sources of each language depart from one another in the words they use.

Each language has its own vocabulary of terms that several of its documents
hold. Tasks count the terms of their own documents by source, and these counts
are summed term by term, so no process ever holds a whole vocabulary. Two
sources are compared by what each term adds to the squared distance of their
smoothed term shares. Most terms are missing from most sources, so only terms
that both hold are looked at pair by pair; the rest follows from how often each
count occurs in a source. All arithmetic is in integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.wordhash import slices
from marketlens.sources.store import new_run_dir, stage

# Terms are runs of letters and of characters beyond ASCII; A-Z become lower case, all other bytes separate terms.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARD_TERMS = 1 << 19  # counts that a task holds before it sends them on
PAIRS_AT_ONCE = 1 << 18


def term_counts(docs: DataFrame, at_once: int) -> DataFrame:
    """How often each ``term`` occurs in the documents of a ``lang`` and ``source``, and in how many ``documents``.

    A task sends its counts on whenever it holds ``at_once`` of them, so a term
    may have several rows. Every group also has rows with an empty term, so those
    without any terms are not lost.
    """

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        sizes = [len(counts) for counts, _ in groups.values()]
        names = [pa.array([key[k] for key in groups], pa.string()).take(pa.array(np.repeat(np.arange(len(groups)), sizes))) for k in range(2)]
        terms = pa.array([t for counts, _ in groups.values() for t in counts], pa.string())
        count = pa.array([n for counts, _ in groups.values() for n in counts.values()], pa.int64())
        documents = pa.array([n for counts, held in groups.values() for n in map(held.__getitem__, counts)], pa.int64())
        return pa.RecordBatch.from_arrays([*names, terms, count, documents], ["lang", "source", "term", "count", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = text.translate(TERM_BYTES).split()
                counts, held = groups[lang, source]
                counts.update(terms)
                held.update(set(terms))
            if sum(len(counts) for counts, _ in groups.values()) >= at_once:
                yield rows(groups)
                groups.clear()
        if groups:
            yield rows(groups)

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(run, "lang string, source string, term string, count long, documents long")


def source_counts(docs: DataFrame, min_documents: int, at_once: int) -> DataFrame:
    """``count`` of every kept term that a ``source`` of a ``lang`` holds, with ``lang_count``, that of the whole language.

    ``leads`` is true for one source of each term. Every group also has a row with an empty term.
    """
    term = Window.partitionBy("term", "lang")
    sums = {"held": F.sum("documents").over(term), "lang_count": F.sum("count").over(term), "first": F.min("source").over(term)}
    kept = term_counts(docs, at_once).withColumns(sums).where((F.col("held") >= min_documents) | (F.col("term") == ""))
    return kept.groupBy("lang", "term", "source", "lang_count", (F.col("source") == F.col("first")).alias("leads")).agg(F.sum("count").alias("count"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in ``SCALE`` parts, one at least; decimals keep the product from overflowing."""
    parts = (count.cast("decimal(19,0)") + 1) * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, (total + terms).cast("decimal(19,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_terms(held: DataFrame) -> DataFrame:
    """For sources ``a`` and ``b``: what the terms they both hold add to the distance, beyond what each of them adds alone.

    ``held`` has the shares ``p`` of the terms that each group holds, and ``p0``, its share of a missing term.
    """

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("held")
            groups, p, p0 = (np.asarray(lists.flatten().field(k)) for k in range(3))
            names, groups = np.unique(groups, return_inverse=True)
            sizes = np.asarray(lists.value_lengths()).astype(np.int64)
            first, mates = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
            ends, start = np.cumsum(mates), 0
            while start < len(groups):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                n = mates[start:stop]
                left = np.repeat(np.arange(start, stop), n)
                right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + first[left]
                value = apart(p[left], p[right]) - apart(p[left], p0[right]) - apart(p0[left], p[right]) + apart(p0[left], p0[right])
                pairs, place = np.unique(groups[left] * len(names) + groups[right], return_inverse=True)
                sums = np.zeros(len(pairs), np.int64)
                np.add.at(sums, place, value)
                yield pa.RecordBatch.from_arrays([pa.array(names[pairs // len(names)]), pa.array(names[pairs % len(names)]), pa.array(sums)], ["a", "b", "value"])
                start = stop

    lists = held.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "p0")).alias("held"))
    return lists.select("held").mapInArrow(run, "a long, b long, value long").groupBy("a", "b").agg(F.sum("value").alias("value"))


def source_pairs(held: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every other source ``b`` of the same language, for every group ``a``."""
    sides = [groups.select("lang", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "p0", "held_terms", "terms"))) for side in "ab"]
    counts = held.groupBy("id", "p").agg(F.count("*").alias("n"))
    pairs = sides[0].join(sides[1], "lang").where("a_id <> b_id")
    missing = pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), ((F.col("a_terms") - F.col("a_held_terms") - F.col("b_held_terms")) * distance(F.col("a_p0"), F.col("b_p0"))).alias("value"))
    ones = [
        pairs.join(counts, F.col(f"{side}_id") == F.col("id")).groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b")).agg(F.sum(F.col("n") * apart).alias("value"))
        for side, apart in (("a", distance(F.col("p"), F.col("b_p0"))), ("b", distance(F.col("a_p0"), F.col("p"))))
    ]
    both = shared_terms(held).where("a <> b")
    return missing.union(ones[0]).union(ones[1]).union(both).groupBy("a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """For each ``lang`` and ``source``: its distance from each other source, and the terms that set it apart from its language.

    ``part`` is ``pair`` or ``term``, ``item`` the other source or the term, and
    ``rank`` counts from the greatest ``value``, ties in the order of their
    bytes. Of the terms that a source uses more than its language does, the
    first ``top`` are returned, of the sources all. A language keeps the terms
    that at least ``min_documents`` of its documents hold; one that keeps none has
    distances of zero. Null texts, languages and sources count as empty ones,
    repeated rows as documents of their own, and other columns are not used.
    Without rows the result is empty. A task sends its counts on when it holds
    ``shard_terms`` of them, which bounds its memory.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "divergence")
    rows = stage(spark, source_counts(docs, min_documents, shard_terms), folder)
    counts = rows.where("term <> ''")
    langs = counts.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("count").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if(F.col("term") != "").alias("held_terms"))
    groups = totals.join(langs, "lang", "left").na.fill(0)
    missing = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    groups = stage(spark, groups.withColumns({"id": F.monotonically_increasing_id(), "p0": missing}), folder)
    held = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    held = stage(spark, held.select("lang", "source", "term", "id", "p", "p0", "terms", "lang_count", "lang_total"), folder)

    sources = groups.select("id", "lang", "source")
    pairs = source_pairs(held, groups).join(sources.withColumnRenamed("id", "a"), "a").join(sources.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    above = held.withColumn("q", share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))).where("p > q")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Compare the sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{source}/documents.parquet").select("lang", "source", "text"))
