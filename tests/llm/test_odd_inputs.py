"""Inputs that strain the text operators: one repeated word, scripts without blanks, scarce surrogates, clashing columns. All made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlens.llm import decontamination, surrogates, toxicity


def plain_tiles(document: list, item: list, size: int) -> int:
    """How many words greedy string tiling covers, by trying every pair of places in every round."""
    free_d, free_i, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(document)):
            for b in range(len(item)):
                n = 0
                while a + n < len(document) and b + n < len(item) and document[a + n] == item[b + n] and free_d[a + n] and free_i[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < size:
            return covered
        free_d[a : a + n] = free_i[b : b + n] = [False] * n
        covered += n


def test_tiling_matches_trying_all_places():
    rng = random.Random(3)
    for _ in range(60):
        item, document = ([rng.choice("abc") for _ in range(n)] for n in (12, rng.randint(0, 40)))
        items = decontamination.Items([1], [" ".join(item)], 4, 8)
        found = decontamination.matches(pa.array([" ".join(document)]), items, 0.01)[0]
        assert (found[0]["covered_words"] if found else 0) == plain_tiles(document, item, 4)


def test_one_word_repeated_without_end_is_matched_in_little_memory():
    items = decontamination.Items([1, 2], ["very " * 400, "one two three four " * 3], 4, 8)
    document = np.full(100_000, "very")
    at, _ = items.seeds(*(np.repeat(x, 100_000) for x in (items.keys[items.item == 0][:1], items.words[:1])))
    assert len(at) == 100_000
    assert [m["item_id"] for m in decontamination.matches(pa.array([" ".join(document)]), items, 0.5)[0]] == [1]


def test_items_without_blanks_and_clashing_columns(spark):
    question = "下列哪一项最能说明光合作用的过程"
    docs = spark.createDataFrame([(1, f"前文\n{question}\n后文", 7), (2, "光合作用", 8), (3, None, 9)], "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(5, question), (6, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).select("doc_id", "found", F.inline("benchmark_matches")).collect()
    assert [(r[0], r[1], r.item_id, r.coverage) for r in found] == [(1, 7, 5, 1.0)]
    assert sorted(map(tuple, decontamination.drop_contaminated(docs, benchmark).collect()), key=str) == [(2, "光合作用", 8), (3, None, 9)]
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == decontamination.benchmark_matches(docs, benchmark.limit(0)).count() - 3 == 0


def test_toxicity_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "some text", "kept", 2)], "doc_id long, text string, word string, worst int")
    scored = toxicity.toxicity_scores(docs, toxicity.Machine(["blarghead"], ["some", "text"]))
    assert scored.columns == [*docs.columns, "score"] and tuple(scored.first())[:4] == (1, "some text", "kept", 2)


def test_more_short_names_than_short_surrogates(spark):
    letters = "abcdefghij"
    names = [a.upper() + b + c for a in letters for b in letters for c in letters]
    rows = [(i, f"Mr {n} wrote") for i, n in enumerate(names)]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r.text for r in out}) == len(names) and all(r.replaced == 1 for r in out)
