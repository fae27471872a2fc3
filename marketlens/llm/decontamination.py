"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are compared as word sequences. Shared runs of a
few words are the seeds, found with Karp-Rabin hashes of every document against
a broadcast block of items. For each document and item that share enough of
them, the longest match is marked again and again, never overlapping what is
marked already, until no match of the least length is left. The share of the
item that is tiled this way shows contamination also where its passages were
put in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rowkeys import unused_name
from marketlens.llm.wordhash import IS_SPACE, Texts, hash_spans, mix, slices

MIN_MATCH = 4
MIN_COVERAGE = 0.5
MIN_ITEM_WORDS = 8
LONG_WORD_BYTES = 24
BLOCK_CHARS = 16_000_000
SEPARATORS = IS_SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
MATCHES = "array<struct<item_id: long, covered_words: int, item_words: int, tiles: int, coverage: double>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of a text column, and the text that each stands in."""
    lower = Texts(pc.utf8_lower(texts))
    starts, ends, text = lower.spans(SEPARATORS)
    return hash_spans(lower.data, starts, ends), text


def runs(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` words within one text starts, and its rolling hash."""
    at = np.arange(max(0, len(words) - size + 1))
    at = at[text[at] == text[at + size - 1]]
    keys = words[at]
    for k in range(1, size):
        keys = mix(keys) + words[at + k]
    return at, keys


def words_before(words: np.ndarray, text: np.ndarray, at: np.ndarray, none: int) -> np.ndarray:
    """The word before each place, or ``none`` at the begin of a text."""
    before = words[np.maximum(at, 1) - 1] if len(words) else words[at]
    return np.where((at > 0) & (text[np.maximum(at, 1) - 1] == text[at]), before, np.uint64(none)) if len(at) else before


class Items:
    """A block of benchmark items with an index of their word runs, sorted by run and by the word before it."""

    def __init__(self, ids: list, texts: list[str | None], size: int, least: int):
        self.size = size
        self.words, text = word_hashes(pa.array(texts, pa.large_string()))
        self.lengths = np.bincount(text, minlength=len(ids))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.ids = ids
        at, keys = runs(self.words, text, size)
        searched = self.lengths[text[at]] >= least
        at, keys = at[searched], keys[searched]
        before = words_before(self.words, text, at, 1)
        order = np.lexsort((before, keys))
        self.at, self.keys, self.item = at[order], keys[order], text[at[order]]
        # Where the places of each run with the same word before it begin and end.
        both = (mix(keys) + before)[order]
        first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, int)
        end = np.append(first[1:], len(both))
        by_hash = np.argsort(both[first], kind="stable")
        self.both, self.first, self.end = both[first][by_hash], first[by_hash], end[by_hash]
        # Items of few but very long words, as in scripts without blanks, are looked up as a whole.
        self.whole: dict[int, dict[int, list[int]]] = {}
        for i, n in enumerate(self.lengths.tolist()):
            if 0 < n < least and len(texts[i].encode()) >= LONG_WORD_BYTES * n:
                key = runs(self.words[self.starts[i] : self.starts[i] + n], np.zeros(n, int), n)[1]
                self.whole.setdefault(n, {}).setdefault(int(key[0]), []).append(i)

    def seeds(self, keys: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``keys`` and a place in the index where a match begins: the same run after different words.

        A run after the same word continues an earlier match. Leaving those out
        keeps the pairs few where one word or phrase is repeated many times.
        """
        if not len(self.keys):
            return np.zeros(0, int), np.zeros(0, int)
        first = np.searchsorted(self.keys, keys, "left")
        hit = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == keys)
        first, last = first[hit], np.searchsorted(self.keys, keys[hit], "right")
        both = mix(keys[hit]) + before[hit]
        group = np.minimum(np.searchsorted(self.both, both), len(self.both) - 1)
        same = self.both[group] == both
        low, high = np.where(same, self.first[group], first), np.where(same, self.end[group], first)
        count = np.concatenate([low - first, last - high])
        begin, hit = np.concatenate([first, high]), np.concatenate([hit, hit])
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), np.repeat(begin, count) + offset


def match_lengths(document: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """How many words agree from each pair of places on."""
    length, going = np.zeros(len(at), int), np.arange(len(at))
    while len(going):
        a, b = at[going] + length[going], to[going] + length[going]
        inside = (a < len(document)) & (b < len(item))
        going = going[inside]
        going = going[document[a[inside]] == item[b[inside]]]
        length[going] += 1
    return length


def tiles(document: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (length, start in the document, start in the item), longest first, ties in document order.

    ``at`` and ``to`` pair the places where matches begin.
    """
    length = match_lengths(document, item, at, to)
    heap = [(-n, a, b) for n, a, b in zip(length.tolist(), at.tolist(), to.tolist()) if n >= size]
    heapq.heapify(heap)
    used_at, used_to, found = np.zeros(len(document), bool), np.zeros(len(item), bool), []
    while heap and not used_to.all():
        length, a, b = heapq.heappop(heap)
        used = used_at[a : a - length] | used_to[b : b - length]
        if not used.any():
            used_at[a : a - length] = used_to[b : b - length] = True
            found.append((-length, a, b))
            continue
        # What marked words have left of the match competes again by its own length.
        edges = np.flatnonzero(np.diff(np.concatenate([[True], used, [True]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= size:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return found


def matches(texts: pa.Array, items: Items, coverage: float) -> list[list[dict]]:
    """For each text the items of which it holds at least ``coverage``."""
    words, text = word_hashes(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for n, known in items.whole.items():
        at, keys = runs(words, text, n)
        hit = np.flatnonzero(np.isin(keys, np.fromiter(known, np.uint64, len(known))))
        for d, i in sorted({(d, i) for d, key in zip(text[at[hit]].tolist(), keys[hit].tolist()) for i in known[key]}):
            out[d].append({"item_id": items.ids[i], "covered_words": n, "item_words": n, "tiles": 1, "coverage": 1.0})
    at, keys = runs(words, text, items.size)
    hit, place = items.seeds(keys, words_before(words, text, at, 2))
    if not len(hit):
        return out
    at, item = at[hit], items.item[place]
    pair = text[at] * len(items.ids) + item
    order = np.argsort(pair, kind="stable")
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(pair[order])) + 1, [len(order)]])
    begins = np.searchsorted(text, np.arange(len(texts) + 1))
    for s, e in zip(firsts, firsts[1:]):
        own = order[s:e]
        i, d = int(item[own[0]]), int(text[at[own[0]]])
        length = int(items.lengths[i])
        found = tiles(words[begins[d] : begins[d + 1]], items.words[items.starts[i] : items.starts[i + 1]], at[own] - begins[d], items.at[place[own]] - items.starts[i], items.size)
        covered = sum(t[0] for t in found)
        if covered >= coverage * length:
            out[d].append({"item_id": items.ids[i], "covered_words": covered, "item_words": length, "tiles": len(found), "coverage": covered / length})
    return out


def benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """The ids and texts of all items, in blocks of about ``limit`` characters, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE, size: int = MIN_MATCH) -> DataFrame:
    """``docs`` with ``benchmark_matches``: the items of which a text holds at least ``coverage``.

    Words are compared in lower case and without ASCII punctuation. Matches
    shorter than ``size`` words don't count, and items of fewer than
    ``MIN_ITEM_WORDS`` words, null ones too, are not searched, since common
    phrases would fill them; but where such words are very long, as in scripts
    without blanks, the item is found as a whole. A null or empty text has no matches. An item that
    is given twice is reported twice. The benchmark is broadcast in blocks of
    bounded size; each further block is another pass over the documents.
    """
    name = "benchmark_matches"
    docs = docs.drop(name).withColumn(name, F.array().cast(MATCHES))
    fresh = unused_name(docs, "found")
    for ids, texts in benchmark_blocks(benchmark, BLOCK_CHARS):
        items = docs.sparkSession.sparkContext.broadcast(Items(ids, texts, size, MIN_ITEM_WORDS))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kind = batch.schema.field(fresh).type
                for part in slices(batch):
                    found = pa.array(matches(part.column("text"), items.value, coverage), kind)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], part.schema.names)

        schema = docs.withColumn(fresh, F.col(name)).schema
        docs = docs.withColumn(fresh, F.array().cast(MATCHES)).mapInArrow(run, schema).withColumn(name, F.concat(name, fresh)).drop(fresh)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that hold no benchmark item."""
    return benchmark_matches(docs, benchmark).where(F.size("benchmark_matches") == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Each document of ``documents`` with each item of ``benchmark`` that it holds."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.select("doc_id", F.inline("benchmark_matches"))
