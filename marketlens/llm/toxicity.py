"""Toxicity scores from a string-kernel support vector machine.

Two strings are alike when they share subsequences of three characters; each
counts less the further its characters lie apart. Insults therefore stay close
to their plain form when characters are inserted, left out or added at the end.
The kernel is approximated by its values at a few landmarks (the Nyström
method), and a linear machine is trained on these. Its training strings come
from labelled sentences: strings that occur in toxic ones alone, far more often
than chance allows, against strings of clean ones. A text is as toxic as its
worst string, put on a scale from 0 to 1 by a logistic fit to labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlens.llm.rowkeys import unused_name
from marketlens.llm.wordhash import Texts, hash_spans, slices
from marketlens.sources.store import new_run_dir, stage

DECAY = 0.6
MAX_STRING = 16
#: The bound of the training sample; every text of the collection is scored.
MAX_LABELLED = 20_000
MAX_TOXIC_STRINGS, MAX_CLEAN_STRINGS, LANDMARKS, ROUNDS = 400, 4_000, 400, 3
KNOWN_WORDS = 1_000_000


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the three-character subsequences of words of one length, a row for each word."""
    size = len(words[0]) + 2
    chars = np.zeros((len(words), size), np.int64)  # the ends of a word count as characters too
    chars[:, -1] = 1
    chars[:, 1:-1] = np.array(words, f"<U{size - 2}").view(np.uint32).reshape(len(words), size - 2) % 2048
    i, j, k = np.array(list(combinations(range(size), 3))).T
    return chars[:, i] << 22 | chars[:, j] << 11 | chars[:, k], DECAY ** (k - i + 1.0)


def lengths(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kernel's norm of each row."""
    order = np.argsort(codes, axis=1, kind="stable")
    ordered, sums = np.take_along_axis(codes, order, 1), np.cumsum(weights[order], axis=1)
    last = np.ones(codes.shape, bool)
    last[:, :-1] = ordered[:, 1:] != ordered[:, :-1]
    rows = np.nonzero(last)[0]
    ends = sums[last]
    parts = np.diff(ends, prepend=0)
    first = np.append(True, rows[1:] != rows[:-1])
    parts[first] = ends[first]
    return np.sqrt(np.bincount(rows, parts**2, len(codes)))


class Machine:
    """A trained machine: a weight for every subsequence of the landmarks, an offset, and the logistic scale."""

    def __init__(self, toxic: list[str], clean: list[str]):
        self.codes, self.weights, self.offset, self.slope, self.middle = np.zeros(1, np.int64), np.zeros((1, 1)), -1.0, 4.0, 0.0
        self.known: dict[int, float] = {}  # values of words by their hash, kept between the tasks of one Python worker
        if not toxic:
            return  # nothing to tell toxic texts by: every string counts as clean
        landmarks = toxic[: LANDMARKS // 2]
        landmarks += clean[: LANDMARKS - len(landmarks)]
        rows: dict[int, np.ndarray] = {}
        for m, word in enumerate(landmarks):
            codes, weights = subsequences([word])
            for code, weight in zip(codes[0].tolist(), weights / lengths(codes, weights)[0]):
                rows.setdefault(code, np.zeros(len(landmarks)))[m] += weight
        self.codes = np.array(sorted(rows))
        self.weights = np.array([rows[c] for c in sorted(rows)])
        values, vectors = np.linalg.eigh(self.kernel(landmarks))
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        features = np.column_stack([self.kernel(toxic + clean) @ root, np.ones(len(toxic) + len(clean))])
        sides = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        cost = np.repeat([10.0 * max(1.0, len(clean) / len(toxic) / 4), 10.0], [len(toxic), len(clean)])
        # Newton steps for the squared hinge loss: a ridge fit of the strings that are inside the margin.
        solution = np.zeros(features.shape[1])
        for _ in range(30):
            inside = sides * (features @ solution) < 1
            own, weight = features[inside], cost[inside, None]
            new = np.linalg.solve(np.eye(len(solution)) + own.T @ (weight * own), own.T @ (weight[:, 0] * sides[inside]))
            if np.allclose(new, solution, atol=1e-6):
                break
            solution = new
        self.weights, self.offset = self.weights @ (root @ solution[:-1])[:, None], float(solution[-1])

    def kernel(self, words: list[str]) -> np.ndarray:
        """For each word the weighted sum of its known subsequences, divided by its norm; zero for an empty one."""
        out = np.zeros((len(words), self.weights.shape[1]))
        groups: dict[int, list[int]] = {}
        for n, word in enumerate(words):
            groups.setdefault(len(word), []).append(n)
        for size, own in groups.items():
            at_once = max(1, min(4096, 8_000 // out.shape[1]))
            for part in (own[a : a + at_once] for a in range(0, len(own), at_once)) if size else ():
                codes, weights = subsequences([words[n] for n in part])
                at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                row, column = np.nonzero(self.codes[at] == codes)
                if len(row):
                    values = weights[column, None] * self.weights[at[row, column]]
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    out[np.array(part)[row[first]]] = np.add.reduceat(values, first) / lengths(codes, weights)[row[first], None]
        return out

    def judge(self, strings: list[str]) -> np.ndarray:
        """The machine's value of each string, above zero for toxic ones. A long string is judged by its worst part."""
        parts, owner = [], []
        for n, string in enumerate(strings):
            string = "".join(filter(str.isalnum, string))
            for a in range(0, max(1, len(string) - MAX_STRING // 2), MAX_STRING // 2):
                parts.append(string[a : a + MAX_STRING])
                owner.append(n)
        out = np.full(len(strings), -np.inf)
        np.maximum.at(out, owner, self.kernel(parts)[:, 0] + self.offset)
        return out


def worst_strings(docs: DataFrame, machine: Machine, worst_name: str = "worst", word_name: str = "word") -> DataFrame:
    """``docs`` with ``worst``, the machine's highest value among a text's words, and ``word``, the first with that value.

    Three or more single characters in a row are also read as one word. A text without words gets the lowest value, -2.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known

        def values(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            distinct, first, inverse = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
            keys = distinct.tolist()
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = [k for k, h in enumerate(keys) if h not in known]
            spelled = [texts.data[starts[first[k]] : ends[first[k]]].tobytes().decode() for k in new]
            known.update(zip((keys[k] for k in new), shared.value.judge(spelled).tolist()))
            return np.fromiter(map(known.__getitem__, keys), float, len(keys))[inverse]

        for batch in batches:
            for part in slices(batch):
                texts = Texts(pc.utf8_lower(part.column("text")))
                starts, ends, text = texts.words()
                worst, found = np.full(len(texts), -2.0), values(texts, starts, ends)
                np.maximum.at(worst, text, found)
                top = np.flatnonzero(found == worst[text])[::-1]
                words = dict(zip(text[top].tolist(), top.tolist()))
                spelled = [texts.data[starts[words[t]] : ends[words[t]]].tobytes().decode() if t in words else None for t in range(len(texts))]
                single = np.concatenate([[False], ends - starts == 1, [False]])
                same = np.concatenate([[False], text[1:] == text[:-1], [False]]) if len(text) else np.zeros(1, bool)
                begin = np.flatnonzero(single[1:-1] & ~(single[:-2] & same[:-1]))
                end = np.flatnonzero(single[1:-1] & ~(single[2:] & same[1:]))
                begin, end = begin[end - begin > 1], end[end - begin > 1]
                if len(begin):
                    np.maximum.at(worst, text[begin], values(texts, starts[begin], ends[end]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(worst), pa.array(spelled, pa.string())], [*part.schema.names, worst_name, word_name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(worst_name, DoubleType()), StructField(word_name, StringType())]))


def train(labelled: DataFrame) -> Machine:
    """Fit a machine to rows of ``text`` and ``toxic`` (0 or 1), of which there should be a bounded number.

    Spark counts in how many toxic and clean sentences each string occurs; the
    driver gets only the few strings to train on and the worst one of each text.
    """
    known = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    # A sentence of a toxic text may be clean; a sentence of a clean text never holds an insult.
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    rows = known.select("toxic", F.explode(words).alias("word")).where("length(word) > 2").withColumn("word", F.substring("word", 1, MAX_STRING))
    counts = rows.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    base = known.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return Machine([], [])
    # So often in toxic texts alone that chance would not give one such string among all.
    least = np.log(10.0 * max(1000, counts.count())) / -np.log(base)
    toxic = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.95 * F.col("n")))
    clean = counts.where("toxic < 0.5 * n").orderBy(F.xxhash64("word")).limit(MAX_CLEAN_STRINGS // 2)
    common = counts.where("toxic < 0.5 * n").orderBy(F.desc("n"), "word").limit(MAX_CLEAN_STRINGS // 2)
    pick = lambda rows: [r.word for r in rows.collect()]
    plain = pick(toxic.orderBy(F.desc("toxic"), "word").limit(MAX_TOXIC_STRINGS))
    # With a character inserted anywhere, an insult stays one.
    bad = plain + [w[:k] + "x" + w[k:] for w in plain[:50] for k in range(1, len(w))]
    good = list(dict.fromkeys(pick(common) + pick(clean)))
    for _ in range(ROUNDS):
        machine = Machine(bad, good)
        found = worst_strings(known.select("text", "toxic"), machine).select("worst", "word", "toxic").collect()
        # The clean words that the machine takes for insults teach the next one.
        wrong = sorted({(-r.worst, "".join(filter(str.isalnum, r.word))[:MAX_STRING]) for r in found if r.word and not r.toxic and r.worst > -0.5})
        good = list(dict.fromkeys([w for _, w in wrong if len(w) > 2] + good))
    machine.slope, machine.middle = logistic(*np.array([(r.worst, r.toxic) for r in found], float).T)
    return machine


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits labels ``y`` best, held back a little from being steep."""
    features, solution = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ solution))
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + np.eye(2) * 0.1, features.T @ (y - p) - 0.1 * solution)
        solution = solution + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return max(float(solution[0]), 1e-3), float(-solution[1] / max(solution[0], 1e-3))


def toxicity_scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 (a column of that name is replaced). Null and empty texts get the score of a harmless one."""
    worst, word = unused_name(docs, "worst"), unused_name(docs, "word")
    score = 1 / (1 + F.exp(-F.lit(machine.slope) * (F.col(worst) - F.lit(machine.middle))))
    return worst_strings(docs, machine, worst, word).withColumn("score", score).drop(worst, word)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the share that no model learns from; those without an id do not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every text of ``documents``; a third of the labels is held out."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic").where(~held_out("doc_id", 3, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # At most MAX_LABELLED rows of two numbers are broadcast; the few labelled texts are written once for all rounds.
    labelled = stage(spark, docs.join(F.broadcast(sample), "doc_id"), new_run_dir(spark, "toxicity"))
    scores = toxicity_scores(docs, train(labelled))
    return scores.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
