"""Language-model scores with a Katz backoff model of word pairs.

Every word and every pair of neighbouring words of the training texts is
counted, however rare, and the counts stay in tables. Small counts are
discounted by Good and Turing's rule. The mass that a context's known followers
leave goes to all other words, in proportion to their own probability, with a
weight that makes each context's probabilities sum to exactly one.

Texts are handled in blocks. A block asks for each of its distinct words and
pairs once. These are dealt by their hashes into buckets of bounded size, where
the counts of all blocks are added, and each block gets its sums back in the
order in which it asked. So a common pair costs one entry a block, no machine
holds the model as a whole, and no task more than a few blocks or buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.toxicity import held_out
from marketlens.llm.wordhash import BASE, Texts, hash_spans, mix, slices
from marketlens.sources.store import new_run_dir, stage

DISCOUNTED = 5
LEFT_OVER = 0.5  # of a count, for what a context has never been followed by
BLOCK_TOKENS = 2_000_000
BUCKET_TOKENS = 1_000_000
KEY_BYTES = 6  # of a hash; its other two bytes tell the bucket
SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}  # a block is one large row, and readers hold a group of rows
END = np.int64(0)  # stands for the end of a text among word hashes, and as a context for the begin of the next
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and ends in order, and each one's text."""
    texts = Texts(column)
    texts.data = LOWER[texts.data]
    starts, ends, text = texts.words()
    hashes = hash_spans(texts.data, starts, ends).view(np.int64)
    at = np.searchsorted(text, np.arange(len(texts)), "right")
    return np.insert(hashes, at, END), np.insert(text, at, np.arange(len(texts)))


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers, most of them small, in few bytes: all lowest bytes first, then all second ones and so on."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def in_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per block of texts: their ids, whether each is learnt from, its number of tokens, and all tokens as places in ``words``.

    The commonest words come first. ``block`` counts rows, so that adding a text's place in the block gives each text its own number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            ids, learnt, sizes, hashes = zip(*parts)
            words, places, often = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            lists = [pa.concat_arrays(ids), pa.concat_arrays(learnt), pa.array(np.concatenate(sizes)), pa.array(words[order])]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists]
            return pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([packed(rank[places])])], ["block", "ids", "learnt", "sizes", "words", "tokens"])

        number, parts, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for part in slices(batch):
                hashes, text = tokens(part.column("text"))
                parts.append((part.column("doc_id"), part.column("learn"), np.bincount(text, minlength=part.num_rows), hashes))
                held += len(hashes)
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, parts, held = number + sum(len(p[0]) for p in parts), [], 0
        if parts:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, f"block long, ids array<{kind}>, learnt array<boolean>, sizes array<long>, words array<long>, tokens binary")


class Grams:
    """The distinct words and pairs of a block.

    Pairs are told by ``context`` and ``word``, places in ``words``; ``pair`` is
    each token's pair. ``keys`` are hashes of all words and then all pairs, odd
    for pairs, and ``order`` sorts them by ``bucket``.
    """

    def __init__(self, words: np.ndarray, places: np.ndarray, buckets: int):
        before = np.append(np.flatnonzero(words == END), places[:-1])
        pairs, self.pair = np.unique(before * len(words) + places, return_inverse=True)
        self.context, self.word = pairs // len(words), pairs % len(words)
        hashes = words.view(np.uint64)
        both = mix(hashes[self.context] * np.uint64(BASE) + hashes[self.word] + np.uint64(1))
        self.keys = np.concatenate([mix(hashes) & ~np.uint64(1), both | np.uint64(1)])
        self.bucket = ((self.keys >> np.uint64(8 * KEY_BYTES)) % np.uint64(buckets)).astype(np.uint16)
        self.order = np.argsort(self.bucket, kind="stable")


def block_columns(blocks: pa.RecordBatch | pa.Table, k: int = 0) -> tuple[np.ndarray, ...]:
    """The ``sizes``, ``words`` and ``tokens`` of a block as arrays."""
    sizes, words = (blocks.column(c)[k].values.to_numpy() for c in ("sizes", "words"))
    return sizes, words, unpacked(blocks.column("tokens")[k].as_py(), int(sizes.sum()))


def counted(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each ``block`` and ``bucket``: the ``counts`` in all training texts of the block's words and pairs there.

    They are doubled, and odd in one block for each word or pair. One row of each
    bucket also has ``found``: the number of training tokens, of distinct words,
    and of words and then of pairs with each count up to ``DISCOUNTED`` and one more.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sizes, words, places = block_columns(batch, k)
                grams = Grams(words, places, buckets)
                weights = np.repeat(batch.column("learnt")[k].values.to_numpy(zero_copy_only=False), sizes)
                own = np.concatenate([np.bincount(places, weights, len(words)), np.bincount(grams.pair, weights, len(grams.word))])[grams.order]
                keys = grams.keys[grams.order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                ends = np.cumsum(np.bincount(grams.bucket, minlength=buckets)).tolist()
                for at, (a, b) in enumerate(zip([0, *ends], ends)):
                    if a < b:
                        columns = [[at], [batch.column("block")[k].as_py()], [b - a], [keys[a:b].tobytes()], [packed(own[a:b])]]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["bucket", "block", "size", "keys", "own"])

    def add(asked: pa.Table) -> pa.Table:
        sizes = asked.column("size").to_pylist()
        keys = np.zeros((sum(sizes), 8), np.uint8)
        keys[:, :KEY_BYTES] = np.frombuffer(b"".join(asked.column("keys").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        own = np.concatenate([*map(unpacked, asked.column("own").to_pylist(), sizes)])
        distinct, at, place = np.unique(keys.view("<u8").ravel(), return_index=True, return_inverse=True)
        n = np.bincount(place, own, len(distinct)).astype(np.int64)
        doubled = 2 * n[place]
        doubled[at] += 1
        single = distinct % 2 == 0
        few = [np.bincount(np.minimum(n[kind], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1] for kind in (single, ~single)]
        found = [int(n[single].sum()), int((n[single] > 0).sum()), *np.concatenate(few).tolist()]
        ends = np.cumsum(sizes).tolist()
        counts = [packed(doubled[a:b]) for a, b in zip([0, *ends], ends)]
        founds = pa.array([found, *[None] * (len(sizes) - 1)], pa.list_(pa.int64()))
        return pa.table([*map(asked.column, ["block", "bucket", "size"]), pa.array(counts), founds], ["block", "bucket", "size", "counts", "found"])

    asked = blocks.select("block", "learnt", "sizes", "words", "tokens").mapInArrow(ask, "bucket long, block long, size long, keys binary, own binary")
    return asked.groupBy("bucket").applyInArrow(add, "block long, bucket long, size long, counts binary, found array<long>")


def discounts(found: dict[int, int]) -> np.ndarray:
    """Good and Turing's factors for counts of 1 to ``DISCOUNTED``, at index 0 and for all larger ones 1; from how many have each count."""
    n = np.array([0] + [found.get(r, 0) for r in range(1, DISCOUNTED + 2)], float)
    out = np.ones(DISCOUNTED + 2)
    if n[1] and n[DISCOUNTED + 1]:
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 1.0
            out[r] = factor if 0 < factor < 1 else 1.0  # too few data for the rule
    return out


def katz_scores(docs: DataFrame, learn: Column, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the scores of every row of ``docs``; the model learns from the rows where ``learn`` holds.

    Words stand between white space, with A-Z in lower case, and each text has
    an end that counts as a token; a null text is an empty one. ``n_tokens`` and
    ``n_known`` count a text's tokens and those seen in training, where there
    were ``train_tokens``. ``base_score`` is the log10 probability with one added
    to each word's count, ``score`` that of the Katz model. Tables are written
    under ``folder``, or else under the session's shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, folder or new_run_dir(docs.sparkSession, "katz")
    blocks = stage(spark, in_blocks(docs, learn), folder, SMALL_GROUPS)
    held = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = 1 + held // BUCKET_TOKENS
    counts = stage(spark, counted(blocks, buckets), folder)
    found = counts.agg(*(F.coalesce(F.sum(F.get("found", F.lit(k))), F.lit(0)) for k in range(2 * DISCOUNTED + 4))).first()
    total, distinct = found[:2]
    few_words, few_pairs = (dict(enumerate(part, 1)) for part in (found[2 : DISCOUNTED + 3], found[DISCOUNTED + 3 :]))
    word_factors, pair_factors = discounts(few_words), discounts(few_pairs)
    # What discounting leaves is the probability of one more word, that stands for all unseen ones.
    unseen = LEFT_OVER + float(sum(number * n * (1 - word_factors[n]) for n, number in few_words.items()))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        sizes, words, places = block_columns(block)
        grams, found = Grams(words, places, buckets), found.sort_by("bucket")
        doubled = np.empty(len(grams.keys), np.int64)
        doubled[grams.order] = np.concatenate([*map(unpacked, found.column("counts").to_pylist(), found.column("size").to_pylist())])
        own, both, mine = doubled[: len(words)] // 2, doubled[len(words) :] // 2, doubled[len(words) :] % 2 == 1
        kept = lambda n, factors: n * factors[np.minimum(n, DISCOUNTED + 1)]
        alone = np.where(own > 0, kept(own, word_factors), unseen) / (total + LEFT_OVER)
        after = np.where(both > 0, kept(both, pair_factors), 1.0)
        likely = np.where(both > 0, np.log10(after / (own[grams.context] + LEFT_OVER)), np.log10(alone)[grams.word])
        text = np.repeat(np.arange(len(sizes)), sizes)
        add = lambda x: np.bincount(text, x, len(sizes))
        number = block.column("block")[0].as_py()
        scores = {
            "text": number + np.arange(len(sizes)), "doc_id": block.column("ids").combine_chunks()[0].values, "n_tokens": sizes, "n_known": add((own > 0)[places]).astype(np.int64),
            "base_score": add(np.log10(own + 1)[places]) - sizes * np.log10(total + distinct + 1), "score": add(likely[grams.pair]),
        }
        # Known contexts of pairs that were never seen: their weights need the followers from all blocks.
        context = grams.context[grams.pair]
        apart = np.flatnonzero((both[grams.pair] == 0) & (own[context] > 0))
        pairs, times = np.unique(text[apart] * len(words) + context[apart], return_counts=True)
        missing = {"text": number + pairs // len(words), "context": words[pairs % len(words)], "times": times}
        mine &= both > 0
        contexts, place = np.unique(grams.context[mine], return_inverse=True)
        sums = (np.bincount(place, x[mine], len(contexts)).astype(float) for x in (after, alone[grams.word]))
        followers = {"context": words[contexts], "n": own[contexts], **dict(zip(("kept", "likely"), sums))}
        return pa.concat_tables([*map(pa.table, (scores, missing, followers))], promote_options="default")

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"text long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, context long, times long, n long, kept double, likely double"
    texts = blocks.select("block", "ids", "sizes", "words", "tokens").groupBy("block")
    parts = stage(spark, texts.cogroup(counts.drop("found").groupBy("block")).applyInArrow(score, schema), folder)
    followers = parts.where("text IS NULL").groupBy("context").agg(F.first("n").alias("n"), F.sum("kept").alias("kept"), F.sum("likely").alias("likely"))
    # The word that stands for all unseen ones never follows, so some mass is always open.
    weight = F.log10((1 - F.col("kept") / (F.col("n") + LEFT_OVER)) / F.greatest(1 - F.col("likely"), F.lit(unseen / (total + LEFT_OVER))))
    missing = parts.where("times IS NOT NULL").select("text", "context", "times").join(followers.select("context", weight.alias("weight")), "context")
    backoff = missing.groupBy("text").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    scores = parts.where("n_tokens IS NOT NULL").select("text", "doc_id", "n_tokens", "n_known", "base_score", "score").join(backoff, "text", "left")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every text of ``documents`` with a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    scores = katz_scores(docs, ~held_out("doc_id", 7, 2))
    return scores.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
