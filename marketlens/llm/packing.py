"""Pack tokenized documents into training sequences that all hold the same mixture of sources.

Each source is a queue of tokens, served by deficit round-robin: every round
adds a source's share of a sequence to its deficit, and the source then sends as
many whole packets as the deficit covers. What is left of the deficit is carried
to later rounds. How much a queue has sent after any number of rounds follows
from its share alone, so every task places its own documents in the common
stream of tokens, without walking through the rounds before. The stream is cut
into sequences of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from marketlens.llm.wordhash import Texts, hash_spans, slices
from marketlens.sources.store import new_run_dir, stage

MODEL = "word_bpe_49k.json"
SEQUENCE = 4096
END = 2
PACKET = 64
UNIT = 1 << 16  # deficits are counted in so many parts of a token
QUEUES = 256
KNOWN_WORDS = 1 << 20
LONG_WORD = 256
IDS = ArrayType(IntegerType())

# How the default model prepares texts. For words of common European letters and signs, PIECES splits them in the same
# way at a small part of the time; other words, and those that may hold a special token, are left to the tokenizer.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
SPLITTERS = [{"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True}, BYTES]
PLAIN = re.compile("[!-;=-~\u00a1-\u017f\u2010-\u2027]+")
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u017f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES = re.compile(SPLIT.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS))
SUFFIX = "</w>"  # ends the last token of each piece
MARK, MARK_NUMBER = "\x01", (1 << 32) - 1  # stand after each word; no plain word has that character, and no token that id
MARK_ID = MARK_NUMBER.to_bytes(4, "little")


def piece_tokenizer(model: str) -> Tokenizer | None:
    """The tokenizer for texts already split by ``PIECES``, or None where ``model`` prepares texts in another way."""
    spec = json.loads(model)
    steps = [(spec[k] or {}).get(part) for k, part in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    if steps != [NORMALIZERS, SPLITTERS] or spec["model"].get("end_of_word_suffix") != SUFFIX or not all("<" in t["content"] for t in spec["added_tokens"]):
        return None
    blanks = {"type": "CharDelimiterSplit", "delimiter": " "}
    return Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [blanks, BYTES]}}))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in all spans, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class WordIds:
    """The ids of words, found by the words' hashes; the commonest work is a lookup of many words at once.

    When there are ``KNOWN_WORDS``, only those are kept that were met again.
    """

    def __init__(self, model: str):
        self.tokenizer, self.piece_tokenizer = Tokenizer.from_str(model), piece_tokenizer(model)
        self.keys, self.starts, self.sizes, self.again = (np.empty(0, t) for t in (np.uint64, np.int64, np.int64, bool))
        self.ids = np.empty(0, "<u4")
        if self.piece_tokenizer:
            self.last = np.zeros(self.piece_tokenizer.get_vocab_size(), bool)
            self.last[[i for token, i in self.piece_tokenizer.get_vocab().items() if token.endswith(SUFFIX)]] = True

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, each followed by ``end``, and how many each text has."""
        texts = Texts(column)
        starts, ends, text = texts.words()
        hashes = hash_spans(texts.data, starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_WORD):  # long words can be made to share the simpler hash
            hashes[i] = int.from_bytes(blake2b(texts.data[starts[i] : ends[i]], digest_size=8).digest())
        keys, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[place] == keys
        known &= place < len(self.keys)
        self.again[place[known]] = True
        if not known.all():
            data = texts.data.tobytes()
            self.add(keys[~known], place[~known], [data[a:b] for a, b in zip(starts[first[~known]].tolist(), ends[first[~known]].tolist())])
            place = np.searchsorted(self.keys, keys)
        word = place[word]
        sizes = self.sizes[word]
        ids = self.ids[spans(self.starts[word], sizes)]
        bounds = np.append(0, np.cumsum(sizes))[np.searchsorted(text, np.arange(len(texts) + 1))]
        if len(self.keys) > KNOWN_WORDS:
            self.ids = self.ids[spans(self.starts[self.again], self.sizes[self.again])]
            self.keys, self.sizes = self.keys[self.again], self.sizes[self.again]
            self.starts, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(self.keys), bool)
        return np.insert(ids, bounds[1:], end), np.diff(bounds) + 1

    def add(self, keys: np.ndarray, place: np.ndarray, words: list[bytes]) -> None:
        found = self.encode_words([w.decode(errors="replace") for w in words])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))
        self.keys, self.sizes, self.again = (np.insert(old, place, new) for old, new in ((self.keys, keys), (self.sizes, sizes), (self.again, False)))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes. Many are encoded in one call, which costs far less than one for each."""
        plain = [w for w in words if PLAIN.fullmatch(w)] if self.piece_tokenizer else []
        if len(plain) == len(words):
            return self.encode_plain(plain)
        others = [*set(words).difference(plain)]
        encoded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        data, ends = np.array(encoded.ids, "<u4").tobytes(), (4 * np.cumsum(np.bincount(encoded.word_ids, minlength=len(others)))).tolist()
        found = {w: data[a:b] for w, a, b in zip(others, [0, *ends], ends)}
        found.update(zip(plain, self.encode_plain(plain)))
        return [found[w] for w in words]

    def encode_plain(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        split = PIECES.findall(f" {MARK} ".join([*words, ""]).lower())
        pieces = sorted({*split} - {MARK})
        ids = np.array(self.piece_tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        found = {p: data[a:b] for p, a, b in zip(pieces, [0, *ends[:-1]], ends, strict=True)}
        joined = b"".join(map((found | {MARK: MARK_ID}).__getitem__, split))
        marks = 4 * np.flatnonzero(np.frombuffer(joined, "<u4") == MARK_NUMBER)
        return [joined[a:b] for a, b in zip([0, *(marks + 4).tolist()], marks.tolist())]


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    """The words known to this Python process, kept for its later tasks."""
    return WordIds(model)


def tokenized(docs: DataFrame, model: str, end: int) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` and their number for every document, with its place in the task that read it.

    ``before`` counts the tokens of the same source that precede the document in its ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = word_ids(model), {}
        for batch in (part for whole in batches for part in slices(whole)):
            ids, sizes = words.encode(batch.column("text"), end)
            places = []
            for source, n in zip(batch.column("source").to_pylist(), sizes.tolist()):
                places.append(before.get(source, 0))
                before[source] = places[-1] + n
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), ids.view("<i4"))
            columns = [*map(batch.column, ["doc_id", "source", "part"]), pa.array(places, pa.int64()), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "before", "doc_tokens", "ids"])

    rows = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(run, rows.drop("text").schema.add("before", "long").add("doc_tokens", "long").add("ids", IDS))


class Rounds:
    """Where the tokens of each queue stand in the common stream."""

    def __init__(self, totals: list[int], shares: list[float] | None, length: int, packet: int = PACKET):
        whole = sum(totals)
        parts = [n / max(whole, 1) for n in totals] if shares is None else shares
        self.packet, self.length, self.totals = packet, length, np.array(totals, np.int64)
        self.quanta = np.array([max(1, round(p * length * UNIT)) for p in parts], np.int64)
        self.last = self.round_of(-(-self.totals // packet), self.quanta)
        rest = whole % length
        tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        self.full = whole // length
        self.edges = self.full * length + np.cumsum([0, *tail])

    def round_of(self, packets: np.ndarray, quanta: np.ndarray) -> np.ndarray:
        """The number of rounds after which so many packets of a queue are sent."""
        return -(-packets * (self.packet * UNIT) // quanta)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """The tokens that each queue (columns) has sent after each of the given numbers of rounds (rows)."""
        held = np.minimum(rounds[:, None], self.last)
        return np.minimum(held * self.quanta // (self.packet * UNIT) * self.packet, self.totals)

    def runs(self, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split spans of queues where the stream passes to another queue: the span's number, first token, length, and place in the stream."""
        first, last = start // self.packet, (start + size - 1) // self.packet
        span = np.repeat(np.arange(len(queue)), last - first + 1)
        packet = np.arange(len(span)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[span]
        rounds = self.round_of(packet + 1, self.quanta[queue[span]])
        fresh = np.append(True, (span[1:] != span[:-1]) | (rounds[1:] != rounds[:-1]))
        span, packet, rounds = span[fresh], packet[fresh], rounds[fresh]
        # Queues are served in order: earlier ones have already sent in this round, later ones have not.
        earlier = np.arange(len(self.totals)) < queue[span][:, None]
        later = np.arange(len(self.totals)) > queue[span][:, None]
        shift = (self.sent(rounds) * earlier + self.sent(rounds - 1) * later).sum(axis=1)
        joined = np.append(True, (span[1:] != span[:-1]) | (shift[1:] != shift[:-1]))
        span, packet, shift = span[joined], packet[joined], shift[joined]
        begin = np.maximum(packet * self.packet, start[span])
        stop = np.append(begin[1:], 0)
        ends = np.append(span[1:] != span[:-1], True)
        stop[ends] = (start + size)[span[ends]]
        return span, begin, stop - begin, begin + shift

    def pieces(self, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split spans where sequences end, too: the span's number, first token within it, length, sequence and offset there."""
        span, begin, length, place = self.runs(queue, start, size)
        first, last = self.sequence(place), self.sequence(place + length - 1)
        run = np.repeat(np.arange(len(span)), last - first + 1)
        sequence = np.arange(len(run)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[run]
        low = np.maximum(place[run], self.edge(sequence))
        high = np.minimum((place + length)[run], self.edge(sequence + 1))
        return span[run], begin[run] - start[span[run]] + low - place[run], high - low, sequence, low - self.edge(sequence)

    def sequence(self, place: np.ndarray) -> np.ndarray:
        return np.where(place < self.edges[0], place // self.length, self.full + np.searchsorted(self.edges, place, "right") - 1)

    def edge(self, sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence < self.full, sequence * self.length, self.edges[np.clip(sequence - self.full, 0, len(self.edges) - 1)])


def tokens_before(order: WindowSpec) -> Column:
    return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def queue_places(rows: DataFrame, shares: dict[str, float] | None, folder: str) -> tuple[DataFrame, list[int], list[float] | None]:
    """``queue`` and ``ahead`` (the queue's tokens before it) for each part and source, with the queues' totals and shares.

    Without given shares, a source has its own queue if it holds at least one of
    ``QUEUES`` parts of all tokens, so their number is bounded. All others share one.
    """
    spark = rows.sparkSession
    groups = stage(spark, rows.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n")), folder)
    whole = groups.agg(F.sum("n")).first()[0] or 0
    sources = groups.groupBy("source").agg(F.sum("n").alias("n"))
    own = sources.where(F.col("n") * QUEUES >= whole) if shares is None else sources.where(F.col("source").isin(list(shares)))
    found = {r.source: r.n for r in own.orderBy("source").collect()}
    totals = [*found.values(), whole - sum(found.values())]
    parts = None if shares is None else [*(shares[s] for s in found), max(0.0, 1 - sum(shares.values()))]
    numbers = spark.createDataFrame(list(zip(found, range(len(found)))), "source string, queue int")
    queued = groups.join(F.broadcast(numbers), "source", "left").fillna({"queue": len(found)})
    inside = tokens_before(Window.partitionBy("part", "queue").orderBy("source"))
    by_part = queued.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    earlier = tokens_before(Window.partitionBy("queue").orderBy("part"))
    placed = queued.withColumn("inside", inside).drop("n").join(by_part.select("queue", "part", earlier.alias("earlier")), ["queue", "part"])
    return stage(spark, placed.select("part", "source", "queue", (F.col("inside") + F.col("earlier")).alias("ahead")), folder), totals, parts


def packed(docs: DataFrame, model: str | None = None, length: int = SEQUENCE, end: int = END, shares: dict[str, float] | None = None) -> DataFrame:
    """The pieces of ``docs`` in sequences of ``length`` tokens, one row each, with their ``ids``.

    A document's tokens are those of its whole text and then ``end``; a null or
    empty text has only that one. ``start`` counts the document's tokens before
    the piece, and ``offset`` those of the sequence. Every sequence holds each
    source in its share of the tokens, within a packet for each source. The
    shares are those of the whole collection, or ``shares`` by source. Sources
    not named there have the rest together, and what a source that runs out
    leaves free goes to the others. A null source counts as an empty one. Only
    the last tokens do not fill a sequence; they are cut into sequences whose
    lengths are powers of two, so nothing is padded.

    Rows that repeat a ``doc_id`` are packed each for itself, and other columns
    are not used. Without rows the result is empty. ``model`` is the path of a
    tokenizer file, read on the driver, that drops white space; by default one
    from the folder ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    if tokenizer.encode("a b", add_special_tokens=False).ids != [i for w in "ab" for i in tokenizer.encode(w, add_special_tokens=False).ids]:
        raise ValueError("the tokenizer must drop white space")
    folder = new_run_dir(spark, "packing")
    rows = stage(spark, tokenized(docs, tokenizer.to_str(), end), folder)
    places, totals, parts = queue_places(rows, shares, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = Rounds(totals, parts, length)
        for batch in batches:
            if not batch.num_rows:
                continue
            start, size, queue = (np.asarray(batch.column(c)).astype(np.int64) for c in ("start", "doc_tokens", "queue"))
            document, first, count, sequence, offset = rounds.pieces(queue, start, size)
            lists = batch.column("ids")
            data = np.asarray(lists.flatten()).astype("<u4")
            begin = (np.cumsum(size) - size)[document] + first
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + count).tolist())]
            # Pieces of a document stand in order and cover it, so the ids need only new bounds.
            ids = pa.ListArray.from_arrays(pa.array(np.append(begin, len(data)), pa.int32()), lists.flatten())
            columns = [batch.column("doc_id").take(pa.array(document)), *map(pa.array, (first, count, sums, size[document], sequence, offset)), ids]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    placed = rows.join(places, ["part", "source"]).select("doc_id", (F.col("before") + F.col("ahead")).alias("start"), "doc_tokens", "queue", "ids")
    schema = docs.select("doc_id").schema
    for name in names[1:-1]:
        schema = schema.add(name, "long")
    return placed.mapInArrow(run, schema.add("ids", IDS))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack the ``documents`` table; the pieces' ids are told by their checksums."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "source")
    return packed(docs).drop("ids")
