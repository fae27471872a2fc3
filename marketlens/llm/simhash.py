"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two 64-bit fingerprints that differ in few bits must agree on whole blocks of
bits, so fingerprints are dealt into groups that share two blocks. Within a
group they are ordered by the number of bits set and compared tile against tile
with exclusive-or and bit counts; pairs of tiles whose bit counts lie further
apart than the radius are skipped, since the fingerprints in them must differ
more. Large groups are split into pairs of parts that are compared in separate
tasks. Each comparison returns a spanning forest, not all pairs, which gives the
same connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.operators.components import connected_components
from marketlens.llm.rowkeys import KEY, row_key
from marketlens.sources.store import new_run_dir, stage

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
TILE = 512
PART = 8192
ROWS_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; zero without words."""
    words = (text or b"").lower().split()  # on bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(size, len(words)) - 1 :]
    spans = zip(starts[: len(last)].tolist(), last.tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], SEED) for s, e in spans), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), ROWS_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The row key and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.fromiter((fingerprint(t.as_py(), size) for t in texts), np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), pa.array(prints)], [*KEY, "fingerprint"])

    return docs.select(*row_key(), "text").mapInArrow(run, "no_id boolean, id long, text_hash long, fingerprint long")


def forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and, for each, another one that stands for its connected group; single ones are left out."""
    if len(prints) == 2:  # most groups
        near = (int(prints[0]) ^ int(prints[1])).bit_count() <= radius
        return prints[: int(near)], prints[1 : 1 + int(near)]
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int16)
    group = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        a = prints[i : i + TILE]
        for j in range(i, len(prints), TILE):
            if counts[j] - counts[min(i + TILE, len(prints)) - 1] > radius:
                break
            rows, columns = np.nonzero(np.bitwise_count(a[:, None] ^ prints[None, j : j + TILE]) <= radius)
            while len(rows):
                left, right = group[rows + i], group[columns + j]
                apart = left != right
                rows, columns, left, right = rows[apart], columns[apart], left[apart], right[apart]
                if len(rows):
                    # Hang each group under the least group it meets; repeat until the tile's links lie within groups.
                    parent = np.arange(len(prints))
                    np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                    while not np.array_equal(parent, parent[parent]):
                        parent = parent[parent]
                    group = parent[group]
    other = group != np.arange(len(prints))
    return prints[other], prints[group[other]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits of each other.

    A pair within the radius may be linked over others, never not at all.
    """
    blocks = radius + 2
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(bounds, bounds[1:])]
    pairs = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    shared = [F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for k, m in enumerate(pairs)]
    keyed = prints.select("fingerprint", F.inline(F.array(*shared)))
    sizes = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
    folder = new_run_dir(prints.sparkSession, "simhash_groups")
    members = keyed.join(stage(prints.sparkSession, sizes, folder), ["blocks", "bits"])
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    groups = met.groupBy("blocks", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("fingerprint").alias("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            values, offsets = np.asarray(lists.values).view(np.uint64), np.asarray(lists.offsets)
            found = [forest(values[s:e], radius) for s, e in zip(offsets, offsets[1:]) if e - s > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["a", "b"])

    return groups.select("prints").mapInArrow(compare, "a long, b long")


def fingerprint_classes(prints: DataFrame, radius: int, folder: str) -> DataFrame:
    """Every distinct ``fingerprint`` with ``first``, the least document key of its connected group."""
    spark = prints.sparkSession
    nodes = stage(spark, prints.groupBy("fingerprint").agg(F.min(F.struct(*KEY)).alias("first")), folder)
    roots = stage(spark, connected_components(near_links(nodes, radius), folder), folder)
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stage(spark, rooted, folder)
    least = stage(spark, rooted.groupBy("root").agg(F.min("first").alias("first")), folder)
    return stage(spark, rooted.drop("first").join(least, "root").drop("root"), folder)


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the least id that links lead to. Texts without words,
    null ones too, have fingerprint zero and are linked like any other. Rows
    without an id take part and have a null ``component_id`` only where no row
    of their group has an id.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = stage(docs.sparkSession, fingerprints(docs, size), folder)
    classes = fingerprint_classes(prints, radius, folder)
    return prints.join(classes, "fingerprint").select(
        F.when(~F.col("no_id"), F.col("id")).alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(~F.col("first.no_id"), F.col("first.id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates: that with the least id, or of rows repeating it, the one with the least hash of its text."""
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = stage(docs.sparkSession, fingerprints(docs, size), folder)
    chosen = fingerprint_classes(prints, radius, folder).select("first.*").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *row_key())
    best = F.row_number().over(Window.partitionBy(*KEY).orderBy("row.text"))
    return keyed.join(stage(docs.sparkSession, chosen, folder), KEY).withColumn("rank", best).where("rank = 1").select("row.*")


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the near-duplicates of the ``documents`` table."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs)
