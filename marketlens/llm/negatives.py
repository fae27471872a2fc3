"""Hard negatives for contrastive training: rows of another label that score high against an anchor, but not too high.

Vectors get one more component that gives all of them the same length. The
greater a vector's inner product with an anchor, the nearer it then is, so a
cover tree finds it: each node covers its rows within a radius, which bounds
their inner products. A search descends to the node with the best bound first,
leaves out nodes wholly outside the wanted scores or behind those found, and
computes the scores in a leaf exactly.

Every task builds trees over its own rows, one per Arrow batch. Anchors are sent
to all tasks in rounds of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.store import new_run_dir, stage

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # negatives score between these percentages of the positive
LEAF_ROWS = 256
FIRST_PART = 8  # one of so many leaves is searched before the others
CHILDREN = 16
ANCHORS_AT_ONCE = 20_000
SCORES_AT_ONCE = 1 << 21
SLACK = 1e-6  # relative; bounds are computed in floating point, scores in whole numbers


class CoverTree:
    """Nodes over rows of equal length, by levels; ``members`` holds the rows of each node in one run."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.square = squares.max()
        points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.members = np.arange(len(points))
        nodes = [(0, -1, 0, len(points), self.radius(points, 0, 0, len(points)))]
        self.levels, done = [0], 0
        while done < len(nodes):
            self.levels.append(len(nodes))
            for parent in range(done, len(nodes)):
                center, _, start, stop, radius = nodes[parent]
                if stop - start > LEAF_ROWS and radius > 0:
                    for child, low, high in self.cover(points, center, start, stop, radius / 2):
                        nodes.append((child, parent, low, high, self.radius(points, child, low, high)))
            done = self.levels[-1]
        self.centers, self.parents, self.starts, self.stops, self.radii = map(np.array, zip(*nodes))
        self.leaves = np.setdiff1d(np.arange(len(nodes)), self.parents)

    def radius(self, points: np.ndarray, center: int, start: int, stop: int) -> float:
        return np.sqrt(((points[self.members[start:stop]] - points[center]) ** 2).sum(axis=1).max())

    def cover(self, points: np.ndarray, center: int, start: int, stop: int, radius: float) -> Iterator[tuple[int, int, int]]:
        """Deal a node's rows to centers that lie far apart, until all are within the radius or there are ``CHILDREN``."""
        rows = self.members[start:stop]
        centers, nearest, owner = [center], np.full(len(rows), np.inf), np.zeros(len(rows), int)
        while True:
            apart = np.sqrt(((points[rows] - points[centers[-1]]) ** 2).sum(axis=1))
            closer = apart < nearest
            nearest[closer], owner[closer] = apart[closer], len(centers) - 1
            if len(centers) == CHILDREN or nearest.max() <= radius:
                break
            centers.append(rows[np.argmax(nearest)])
        order = np.argsort(owner, kind="stable")
        self.members[start:stop] = rows[order]
        bounds = start + np.searchsorted(owner[order], np.arange(len(centers) + 1))
        return ((c, a, b) for c, a, b in zip(centers, bounds.tolist(), bounds[1:].tolist()) if a < b)

    def reached(self, queries: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query (rows) and leaf (columns): whether a descent with scores from low to high gets there, and the greatest score in the leaf."""
        both = (queries**2).sum(axis=1)[:, None] + self.square
        apart = np.sqrt(np.maximum(both - 2 * queries @ vectors[self.centers].T, 0))
        slack = SLACK * both + 1
        greatest = (both - np.maximum(apart - self.radii, 0) ** 2) / 2 + slack
        open_ = (greatest >= low[:, None]) & ((both - (apart + self.radii) ** 2) / 2 - slack <= high[:, None])
        for a, b in zip(self.levels[1:], self.levels[2:]):
            open_[:, a:b] &= open_[:, self.parents[a:b]]
        return open_[:, self.leaves], greatest[:, self.leaves]


@dataclass
class Searches:
    """What to look for: rows of the same or of another label with scores in a window, best first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # of each window: its anchor's place above; in order
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


def search_batch(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, searches: Searches, best: list[list[tuple[int, int]]]) -> None:
    """Bring ``best``, the (-score, id) of the best rows of each window, up to date with one batch of rows."""
    tree = CoverTree(vectors)
    ids, labels, members = ids[tree.members], labels[tree.members], vectors[tree.members]
    first_window = np.searchsorted(searches.anchor, np.arange(len(searches.ids) + 1))
    wanted = np.flatnonzero(np.diff(first_window))
    step = max(1, SCORES_AT_ONCE // len(ids))
    for block in (wanted[i : i + step] for i in range(0, len(wanted), step)):
        windows = [range(a, b) for a, b in zip(first_window[block].tolist(), first_window[block + 1].tolist())]
        high = np.array([max(searches.high[w] for w in own) for own in windows])
        queries, todo = searches.vectors[block], None
        for last in (False, True):
            # The best leaves come first; what they hold raises the least score that is still of use.
            low = np.array([min(-best[w][-1][0] if len(best[w]) == searches.keep else searches.low[w] for w in own) for own in windows])
            reached, greatest = tree.reached(queries, vectors, low, high)
            if last:
                reached &= todo
            else:
                promising = np.where(reached, greatest, -np.inf)
                part = min(len(tree.leaves), max(1, len(tree.leaves) // FIRST_PART))
                now = reached & (promising >= -np.partition(-promising, part - 1, axis=1)[:, part - 1 : part])
                reached, todo = now, reached & ~now
            scores = np.full((len(block), len(ids)), -np.inf)
            for leaf, rows in zip(tree.leaves, reached.T):
                a, b = tree.starts[leaf], tree.stops[leaf]
                if rows.all():
                    scores[:, a:b] = queries @ members[a:b].T
                elif rows.any():
                    scores[rows, a:b] = queries[rows] @ members[a:b].T
            for k, anchor in enumerate(block.tolist()):
                fit = (scores[k] >= low[k]) & (scores[k] <= high[k]) & (scores[k] > -np.inf)
                fit &= ((labels == searches.labels[anchor]) == searches.same_label) & (ids != searches.ids[anchor])
                found = np.flatnonzero(fit)
                order = np.lexsort((ids[found], -scores[k][found]))
                costs, names = -scores[k][found][order], ids[found][order]
                for w in windows[k]:
                    a = np.searchsorted(costs, -searches.high[w])
                    b = min(a + searches.keep, np.searchsorted(costs, -searches.low[w], "right"))
                    if a < b:
                        best[w] = sorted([*best[w], *zip(costs[a:b].tolist(), names[a:b].tolist())])[: searches.keep]


def search(rows: DataFrame, searches: Searches) -> DataFrame:
    """``window``, ``id``, ``score`` and ``rank`` of the best rows for each window, ties by the smaller id."""
    sent = rows.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        best = [[] for _ in wanted.anchor]
        for batch in batches:
            if batch.num_rows:
                ids, labels = (np.asarray(batch.column(c)) for c in ("id", "label"))
                search_batch(ids, labels, matrix(batch.column("vector"), wanted.vectors.shape[1]), wanted, best)
        found = [(w, name, -int(cost)) for w, rows in enumerate(best) for cost, name in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["window", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    found = rows.mapInArrow(run, "window long, id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= searches.keep)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.flatten())
    return out


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, of the rows that take part."""
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fit)
    named = usable.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return named.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = POSITIVES, negatives: int = NEGATIVES, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """The ``negatives`` best hard negatives for each anchor and each of its ``positives`` best positives.

    Anchors are the rows of ``rows`` (``vec_id``, ``embedding``, ``label``) whose id
    ``every`` divides. Components are scaled by 256 and rounded down, and the
    score is the inner product. Positives are the best other rows of the
    anchor's label. Negatives have other labels and a score from 50 to 95
    percent of the positive's. Ties go to the smaller id. Rows with a null id,
    label, vector or component, or one that is not finite, take no part. Rows
    that repeat an id count once, with the least label and vector. Shorter
    vectors are filled up with zeros; other columns are not used. Anchors
    without a positive or a negative have no row, so an empty table gives none.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "hard_negatives")
    usable = stage(spark, usable_vectors(rows), folder)
    anchors = usable.where(F.col("id") % every == 0)
    count, width = anchors.count(), usable.agg(F.max(F.size("vector"))).first()[0] or 0
    rounds = -(-count // anchors_at_once)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    for k in range(rounds):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == k).orderBy("id").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        ids, labels = (chosen["id"].to_numpy(), chosen["label"].to_numpy())
        vectors = matrix(chosen["vector"].combine_chunks(), width)
        anchor, every_score = np.arange(len(ids)), np.full(len(ids), np.inf)
        found = search(usable, Searches(ids, labels, vectors, anchor, -every_score, every_score, True, positives)).orderBy("window", "rank").toArrow()
        anchor, positive, score = (found[c].to_numpy() for c in ("window", "id", "score"))
        low, high = -(-LOW * score // 100), HIGH * score // 100
        windows = pa.table({"window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
        best = search(usable, Searches(ids, labels, vectors, anchor, low, high, False, negatives))
        named = best.join(spark.createDataFrame(windows), "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        result = result.union(stage(spark, named, folder))
    return result
