"""N-best segmentation of texts into SentencePiece pieces, and decoding.

A forward Viterbi pass over the lattice of pieces gives the best score up to
every character. A backward A-star search takes these as its heuristic; since
they are exact, complete segmentations come out in order of score and no path
is followed in vain. No piece reaches over the end of a word into the blanks
before the next one, nor over a newline that only bytes can give, so the
lattice falls apart into words: each distinct word is searched once, and the best segmentations of the whole text combine those of
its words.

Scores are those of the model file. A byte-pair model scores a piece by its
merge rank, so its best path may differ from what its merge rules give.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from marketlens.llm.wordhash import Texts, hash_spans, slices

MODEL = "piece_bpe_32k.model"
BEST = 4
UNKNOWN_PENALTY = 10
KNOWN_WORDS = 400_000
FEW_WORDS = 16
CHANGE = pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("ids", pa.list_(pa.int32()))])
ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(CHANGE))]))


class Pieces:
    """The pieces of a model with their scores, and the search for segmentations. Blanks stand as blanks."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.bytes_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes_ids) < 256:
            raise ValueError(f"{path} has no pieces for single bytes, so not every text could be decoded")
        self.scores = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i)) for i in plain}
        if any(re.search("[^ ] ", p) for p in self.scores):
            raise ValueError(f"{path} has pieces that reach over the end of a word")
        self.newlines = any("\n" in p for p in self.scores)
        self.unknown = min(s for _, s in self.scores.values()) - UNKNOWN_PENALTY
        self.bytes = [b""] * size
        for piece, (i, _) in self.scores.items():
            self.bytes[i] = piece.encode()
        for value, i in self.bytes_ids.items():
            self.bytes[i] = bytes([value])

        # The same pieces as a trie: a node for each beginning of a piece, found by its parent's number and one character.
        self.nodes = {"": 0}
        for piece in self.scores:
            for n in range(1, len(piece) + 1):
                self.nodes.setdefault(piece[:n], len(self.nodes))
        steps = sorted((self.nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in self.nodes.items() if p)
        self.step_keys, self.step_nodes = (np.array(x, np.int64) for x in zip(*steps))
        self.node_ids = np.array([self.scores.get(p, (-1, 0.0))[0] for p in self.nodes], np.int64)
        self.node_scores = np.array([self.scores.get(p, (-1, -np.inf))[1] for p in self.nodes])
        self.single = {p for p in self.scores if len(p) == 1}

    def lattice(self, word: str) -> list[tuple[int, int, float, int]]:
        """All pieces of a word as (start, end, score, id), by start; id -1 for a character that only its bytes can give."""
        edges = []
        for i, c in enumerate(word):
            if c not in self.single:
                edges.append((i, i + 1, self.unknown, -1))
            for j in range(i + 1, len(word) + 1):
                if word[i:j] not in self.nodes:
                    break
                if word[i:j] in self.scores:
                    number, score = self.scores[word[i:j]]
                    edges.append((i, j, score, number))
        return edges

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a word as (score, ids), best first, by A-star search from its end.

        Of equal ones the way that the forward pass has taken comes first.
        """
        into: dict[int, list] = {}
        forward, last = [0.0] + [-np.inf] * len(word), [None] * (len(word) + 1)
        for edge in self.lattice(word):
            i, j, score, _ = edge
            into.setdefault(j, []).append(edge)
            if forward[i] + score > forward[j]:
                forward[j], last[j] = forward[i] + score, edge
        agenda, found, serial = [(-forward[-1], 0, 0, len(word), 0.0, None)], [], 0
        while agenda and len(found) < n:
            _, off, _, at, behind, path = heapq.heappop(agenda)
            if at == 0:
                ids = []
                while path:
                    (i, j, _, number), path = path
                    ids += [number] if number >= 0 else [self.bytes_ids[b] for b in word[i:j].encode()]
                found.append((behind, ids))
            for edge in into[at] if at else ():
                serial += 1
                score = behind + edge[2]
                heapq.heappush(agenda, (-(forward[edge[0]] + score), off + (edge is not last[at]), serial, edge[0], score, (edge, path)))
        return found

    def best_of_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words of one length and of known characters: all ids in a row, how many belong to each word,
        its score, and how far its second best segmentation falls behind."""
        size, count = len(words[0]), len(words)
        chars = np.array(words, f"<U{size}").view(np.uint32).reshape(count, size).astype(np.int64)
        forward = np.full((size + 1, count), -np.inf)
        forward[0] = 0
        taken = np.zeros((size + 1, count), np.int64)
        edges = []
        for i in range(size):
            rows, node = np.arange(count), np.zeros(count, np.int64)
            for j in range(i + 1, size + 1):
                keys = node << 21 | chars[rows, j - 1]
                at = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
                ok = self.step_keys[at] == keys
                rows, node = rows[ok], self.step_nodes[at[ok]]
                if not len(rows):
                    break
                score = self.node_scores[node]
                total = forward[i, rows] + score
                better = total > forward[j, rows]
                forward[j, rows[better]] = total[better]
                taken[j, rows[better]] = i << 32 | self.node_ids[node[better]]
                edges.append((i, j, rows, score))
        ids, starts = np.full((count, size), -1, np.int32), np.full((size + 1, count), -1)
        rows, at = np.arange(count), np.full(count, size)
        while len(rows):
            step = taken[at, rows]
            start = step >> 32
            ids[rows, start], starts[at, rows] = step & 0xFFFFFFFF, start
            rows, at = rows[start > 0], start[start > 0]
        backward, top = np.full((size + 1, count), -np.inf), forward[size]
        backward[size], behind = 0, np.full(count, np.inf)
        for i, j, rows, score in reversed(edges):
            total = score + backward[j, rows]
            backward[i, rows] = np.maximum(backward[i, rows], total)
            # The second best way has a piece that the best way hasn't.
            gap = np.where(starts[j, rows] == i, np.inf, top[rows] - total - forward[i, rows])
            behind[rows] = np.minimum(behind[rows], gap)
        used = ids >= 0
        return ids[used], used.sum(axis=1), top, behind

    def decode(self, ids: Iterable[int]) -> bytes:
        """The UTF-8 bytes of the text that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:]


class Segmenter:
    """Segments whole columns of texts; each distinct word is searched once and remembered for the next texts."""

    def __init__(self, pieces: Pieces, best: int):
        self.pieces, self.best = pieces, best
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.lengths, self.scores, self.behind = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
        self.others: dict[str, list] = {}

    def learn(self, hashes: list[int], words: list[str]) -> None:
        """Search words that are new and add them to what is known."""
        groups: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            groups.setdefault(len(word) if self.pieces.single.issuperset(word) else 0, []).append(k)
        order, parts = [], []
        for size, own in groups.items():
            order += own
            if size and len(own) >= FEW_WORDS:
                parts.append(self.pieces.best_of_each([words[k] for k in own]))
            else:
                ways = [self.pieces.n_best(words[k], 2) for k in own]
                behind = [w[0][0] - w[1][0] if len(w) > 1 else np.inf for w in ways]
                parts.append(([i for w in ways for i in w[0][1]], [len(w[0][1]) for w in ways], [w[0][0] for w in ways], behind))
        self.known.update(zip((hashes[k] for k in order), range(len(self.lengths), len(self.lengths) + len(order))))
        own = self.ids, self.lengths, self.scores, self.behind
        self.ids, self.lengths, self.scores, self.behind = (np.concatenate([a, *b]).astype(a.dtype) for a, b in zip(own, zip(*parts) if parts else [()] * 4))

    def segment(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """All ids in a row, how many belong to each text, the texts' scores and their next best segmentations."""
        column = column.fill_null("")
        column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        texts = Texts(column)
        blank = texts.data == 0x20
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        if not self.pieces.newlines:
            newline = texts.data == 0x0A
            begins |= newline
            begins[1:] |= newline[:-1]
        begins[texts.bounds[texts.bounds < len(begins)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(begins)) if len(starts) else starts
        text = np.searchsorted(texts.bounds, starts, "right") - 1
        distinct, first, inverse = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        keys = distinct.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        spell = lambda k: texts.data[starts[k] : ends[k]].tobytes().decode()
        self.learn([keys[k] for k in new], [spell(first[k]) for k in new])
        word = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]

        lengths = self.lengths[word]
        offsets = (np.cumsum(self.lengths) - self.lengths)[word]
        places = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(offsets - places, lengths) + np.arange(lengths.sum())]
        sizes = np.bincount(text, lengths, len(texts)).astype(np.int64)
        scores = np.bincount(text, self.scores[word], len(texts))
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        behind = self.behind[word]
        before = np.cumsum(sizes) - sizes
        others = [self.next_best(behind[a:b], scores[t], lambda k, a=a: spell(a + k), places[a:b] - before[t], lengths[a:b]) for t, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        return ids, sizes, scores, others

    def next_best(self, behind: np.ndarray, top: float, spell: Callable[[int], str], places: np.ndarray, lengths: np.ndarray) -> list[dict]:
        """The second to n-th best segmentations of one text, as changes of the best."""
        n = self.best - 1
        if n < 1 or not len(behind):
            return []
        # A change of any further word would come after the changes of each of these words alone.
        near = np.flatnonzero(behind <= np.partition(behind, n - 1)[n - 1]) if len(behind) > n else np.arange(len(behind))
        near = near[np.argsort(behind[near], kind="stable")][:n]
        ways = [(0.0, ())]
        for k in near[np.isfinite(behind[near])].tolist():
            word = spell(k)
            if word not in self.others:
                self.others[word] = self.pieces.n_best(word, self.best)
            (best, _), *rest = self.others[word]
            steps = [(0.0, ()), *((best - score, ((k, i),)) for score, i in rest)]
            ways = heapq.nsmallest(self.best, ((a + b, x + y) for a, x in ways for b, y in steps))
        return [{"score": top - cost, "changes": [{"at": int(places[k]), "dropped": int(lengths[k]), "ids": i} for k, i in sorted(way)]} for cost, way in ways[1:]]


def load_pieces(model: str | None) -> Pieces:
    return Pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def segmented(docs: DataFrame, model: str | None = None, best: int = BEST) -> DataFrame:
    """``docs`` with ``ids``, ``score``, ``alternatives`` and ``decodes``, which replace columns of the same names.

    ``ids`` is the best segmentation of the whole text and ``score`` the sum of
    its pieces' scores. ``alternatives`` holds the next best ones, in order, each
    as ``changes`` to ``ids``: ``dropped`` ids from place ``at`` on give way to
    others. There are fewer where the text allows no more. ``decodes`` tells that
    ``ids`` decode to exactly the same text. An empty text has no ids; for a null
    text all four are null. ``model`` is the path of a SentencePiece model with
    byte pieces, by default one from the folder ``TOKENIZER_DIR``; the pieces are
    read on the driver and broadcast, and their number is fixed.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model))
    names = ["ids", "score", "alternatives", "decodes"]
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Segmenter(pieces.value, best)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                ids, sizes, scores, others = own.segment(texts)
                missing = np.asarray(texts.is_null())
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=np.append(missing, False)), ids)
                decoded = [pieces.value.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                same = pc.equal(pa.array(decoded, pa.binary()), texts.cast(pa.binary()))
                found = [lists, pa.array(scores, mask=missing), pa.array([None if m else o for m, o in zip(missing, others)], ALTERNATIVES), same]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *names])

    added = from_arrow_schema(pa.schema(list(zip(names, [pa.list_(pa.int32()), pa.float64(), ALTERNATIVES, pa.bool_()]))))
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decoded(rows: DataFrame, model: str | None = None, ids: str = "ids") -> DataFrame:
    """``rows`` with ``text``, decoded from ``ids``; bytes that are not UTF-8 become replacement characters, null stays null."""
    pieces = rows.sparkSession.sparkContext.broadcast(load_pieces(model))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield column.map(lambda i: None if i is None else pieces.value.decode(i).decode(errors="replace"))

    return rows.withColumn("text", decode(ids))


def segmented_documents(spark: SparkSession, source: str) -> DataFrame:
    """Segment every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return segmented(docs).drop("text")
