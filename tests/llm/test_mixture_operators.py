"""Packing, source divergence and hard negatives against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import divergence, negatives, packing

WORDS = ["the", "of", "Größe", "Ünïcode's", "data", "日本語", "spark", "it's", "a1b2", "<|endoftext|>", "é", "x\x1cy", "ΟΔΟΣ"]
ODD = [None, "", " \n", "x", "x" * 9000, "a\x00b", "tab\tand\x0bform\x0cfeed wide", "𝄞 ß"]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choice(WORDS) for _ in range(draw.choice([3, 40, 900]))) for _ in range(150)]
    rows = [(i, t, draw.choice(["de", "en", None]), "hot" if i % 3 else draw.choice(["a", "b", "c", None, ""]), "clash") for i, t in enumerate(texts)]
    return rows + [rows[20], rows[21], (None, "no id", "en", "rare", "clash")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string").repartition(5, "text")


@pytest.mark.parametrize("shares", [None, {"hot": 0.2, "a": 0.5}])
def test_pieces_give_back_every_text_in_full_sequences(spark, documents, shares):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL))
    pieces = packing.packed(frame(spark, documents), length=512, shares=shares).collect()
    wanted = Counter(tuple([r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in documents)
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) > 0 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        whole[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    once = {k: n for k, n in Counter(r[0] for r in documents).items() if n == 1}
    for key in once:
        parts = sorted(whole[key], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        ids = [i for p in parts for i in p.ids]
        assert wanted[tuple([key, *ids])] == 1 and {p.doc_tokens for p in parts} == {len(ids)}
    assert sum(p.length for p in pieces) == sum((len(k) - 1) * n for k, n in wanted.items())
    sizes = []
    for k in range(len(sequences)):
        parts = sorted(sequences[k], key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        sizes.append(sum(p.length for p in parts))
    assert all(n == 512 or n & (n - 1) == 0 for n in sizes) and sizes == sorted(sizes, reverse=True)


def test_words_have_the_ids_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL)) as file:
        words = packing.WordIds(file.read())
    characters = [chr(c) for c in (*range(0x21, 0x180), *range(0x2010, 0x2028), 0x307, 0x30C, 0x3A3)]
    texts = [f"{c} {a}{c}{b} {c}{c}" for c in characters for a in ("J", "é", "7", "'") for b in ("", "S", "'re", "-")] + [t or "" for t in ODD] + WORDS
    for part in (texts[:2000], texts[1000:], texts[:3]):
        ids, sizes = words.encode(pa.array(part), 2)
        found = [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [[*words.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in part]
    assert len(words.keys) < len({w for t in texts for w in t.split()})


def test_every_sequence_holds_the_mixture():
    totals, length = [400_000, 90_001, 10_007], 4096
    rounds = packing.Rounds(totals, None, length)
    spans = [(q, s, min(997, n - s)) for q, n in enumerate(totals) for s in range(0, n, 997)]
    queue, start, size = map(np.array, zip(*spans))
    span, first, count, sequence, offset = rounds.pieces(queue, start, size)
    held = np.zeros((rounds.full, 3))
    inside = sequence < rounds.full
    np.add.at(held, (sequence[inside], queue[span[inside]]), count[inside])
    assert (held.sum(axis=1) == length).all()
    share = np.array(totals) / sum(totals) * length
    assert np.abs(held.cumsum(axis=0) - share * np.arange(1, rounds.full + 1)[:, None]).max() <= 3 * packing.PACKET


def expected_divergence(rows, top):
    docs = [((r[2] or ""), (r[3] or ""), [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[1] or "")]) for r in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        held, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            held.update(set(terms))
            counts[source].update(terms)
        kept = [t for t, n in held.items() if n >= 3]
        counts["", "lang"] = sum((Counter(c) for c in list(counts.values())), Counter())
        shares = {}
        for key, c in counts.items():
            total = sum(c[t] for t in kept)
            shares[key] = {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}
        whole = shares.pop(("", "lang"))
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("shard_terms", [1_000_000, 4])
def test_divergence_is_exact(spark, documents, shard_terms):
    rows = documents + [(900, "nothing kept here", "xx", "a", "clash"), (901, None, "xx", "b", "clash")]
    found = divergence.source_divergence(frame(spark, rows), top=5, shard_terms=shard_terms).collect()
    assert {tuple(r) for r in found} == expected_divergence(rows, 5)
    assert len(found) == len({tuple(r) for r in found})


def test_tasks_send_term_counts_on_in_parts(spark):
    rows = [(i, f"Alpha word{chr(97 + i % 26)} beta alpha " * 2000, "en", "a" if i % 2 else "b", "") for i in range(60)]
    docs = frame(spark, rows).coalesce(1)
    found = {at_once: divergence.term_counts(docs, at_once).where("term <> ''").collect() for at_once in (1, 1_000_000)}
    sums = {k: Counter() for k in found}
    for k, parts in found.items():
        for r in parts:
            sums[k].update({(r.source, r.term, "count"): r["count"], (r.source, r.term, "documents"): r.documents})
    assert sums[1] == sums[1_000_000] and sums[1]["a", "alpha", "count"] == 120_000 and sums[1]["a", "alpha", "documents"] == 30
    assert len(found[1_000_000]) == len({(r.source, r.term) for r in found[1]}) < len(found[1])


def expected_negatives(rows, every):
    fit = {}
    for i, vector, label in rows:
        if None not in (i, label, vector) and None not in vector and np.isfinite(vector).all():
            key = label, [np.floor(256 * float(x)) for x in vector]
            fit[i] = min(fit.get(i, key), key)
    out = set()
    for anchor, (label, vector) in fit.items():
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, (other, v) in fit.items() if i != anchor)
        for positive, name, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out |= {(anchor, name, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(hard, 1)}
    return out


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(6, 8)) / 3
    rows = [(i, (centers[i % 6] + draw.normal(size=8) / 9).astype("f4").tolist(), int(draw.integers(4))) for i in range(900)]
    rows += [(i, rows[7][1], i % 4) for i in range(900, 1300)]  # one vector many times over
    rows += [(2000, None, 1), (2010, [None] * 8, 1), (2020, [float("nan")] * 8, 1), (2030, [0.0] * 8, 1), (2040, [0.5] * 8, None), (None, [0.5] * 8, 1), rows[10], (20, [0.1] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = negatives.hard_negatives(table, every=10, anchors_at_once=60).collect()
    assert {tuple(r) for r in found} == expected_negatives(rows, 10)
    assert len(found) == len({tuple(r) for r in found})


def test_empty_tables_give_no_rows(spark, documents):
    none = frame(spark, documents).limit(0)
    assert packing.packed(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
