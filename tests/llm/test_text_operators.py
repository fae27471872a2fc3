"""The operators on web text against plain versions of what they compute, on small made-up rows, odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm import decontamination, katz, line_dedup, preferences, quality_rules, segmentation, simhash, surrogates, toxicity, url_filters

random.seed(7)
VOCABULARY = ["the", "of", "Größe", "été", "data", "日本", "spark", "join", "a", "shuffle"]
ODD = [None, "", " ", "\n\n", "x", "x" * 30_000, "a\x00b", "tab\tand\x0bform\x0cfeed", "𝄞 ▁ ß"]


def sentence(n: int) -> str:
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + ["\n".join(sentence(random.randint(1, 40)) for _ in range(random.randint(1, 9))) for _ in range(60)]
    texts += texts[20:24] + [texts[30] + " more"]
    rows = [(i, t, "made up", i) for i, t in enumerate(texts)] + [(5, texts[5], "again", 0), (None, "no id", "none", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long").repartition(3)


def test_url_verdicts_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://A.Example.org/es/x?q#f", "https://example.org/en/12", "http://org", "ftp://x.com/fr/", "http://com/de/1", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.url_verdicts(pages, url_filters.DEFAULT_RULES).orderBy("page_id").collect()
    assert [r.rule for r in found] == [None, None, None, "example.org/es/", "example.org/en/1", None, "com/fr/", "com/de/", "org/"]
    assert [r.verdict for r in found] == ["allow", "allow", "allow", "block", "block", "allow", "allow", "block", "allow"]
    parts = pages.withColumns({"host": url_filters.url_host(F.col("url")), "path": url_filters.url_path(F.col("url"))})
    joined = url_filters.joined_verdicts(parts, url_filters.DEFAULT_RULES, "allow").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in joined] == [(r.rule, r.verdict) for r in found]


def test_repetition_measures_match_counting(docs):
    for r in quality_rules.quality_verdicts(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_shared_passages_go_and_every_line_survives_somewhere(spark, docs):
    passage = "\n".join(f"short line {k} of a passage" for k in range(12))
    long_line = "a single long line of the test " * 12
    rows = [(i, f"own start {i}\n{passage}\nown middle {i}\n{long_line}\nown end {i}") for i in range(4)] + list(enumerate(ODD, 100))
    before = spark.createDataFrame(rows, "doc_id long, text string")
    after = {r.doc_id: r for r in line_dedup.drop_repeated_lines(before).collect()}
    assert after[0].lines_removed == 0 and after[0].text == rows[0][1]
    for i in (1, 2, 3):
        assert long_line not in after[i].text
        assert not any(f"short line {k} of" in after[i].text for k in range(12))
        assert {f"own start {i}", f"own middle {i}", f"own end {i}"} <= set(after[i].text.split("\n"))
    assert [after[i].text for i, _ in enumerate(ODD, 100)] == ODD
    cut = line_dedup.drop_repeated_lines(docs)
    lines = lambda rows: {x for r in rows for x in (r.text or "").split("\n")}
    assert lines(docs.collect()) <= lines(cut.collect()) and cut.count() == docs.count()


def test_shared_passages_of_few_short_lines_go_whole(spark):
    # Made-up passages of 3 to 6 lines and at least 50 words, each between other short lines in two texts.
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    line = lambda n: " ".join(word() for _ in range(n))
    passages = [[line(n) for n in sizes] for sizes in ([20, 20, 20], [3, 27, 22], [24, 24, 3], [13] * 4, [2, 15, 15, 18, 2], [9] * 6) for _ in range(10)]
    passages += [["日本語" * 20 + str(k), "", "文章" * 30 + str(k), "終" * 40] for k in range(5)]
    rows = [(2 * k + i, "\n".join([line(5), line(6), *p, line(4), line(7)])) for k, p in enumerate(passages) for i in (0, 1)]
    after = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        lines = text.split("\n")
        assert after[k] == (lines[:2] + lines[-2:] if k % 2 else lines)


def test_different_texts_of_one_id_are_different_documents(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("first", "second", "third")]
    rows = spark.createDataFrame([(1, t) for t in texts] + [(1, texts[0]), (2, texts[1])], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one_of_each_group(rows).collect()) == [(1, t) for t in texts]
    shared = "a long line that two texts share " * 8
    rows = spark.createDataFrame([(0, f"start\n{shared}"), (1, f"own\n{shared}"), (1, "other\nunique line")], "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_repeated_lines(rows).collect()} == {f"start\n{shared}", "own", "other\nunique line"}


def test_simhash_groups_match_all_pairs(docs):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))))
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, (_, q) in enumerate(rows) if (p ^ q).bit_count() <= 3) for _, p in rows]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted(((i, f"{p:016x}", least[g]) for (i, p), g in zip(rows, group)), key=str)
    assert sorted((tuple(r) for r in simhash.near_duplicate_groups(docs).collect()), key=str) == expected
    assert simhash.keep_one_of_each_group(docs).count() == len(set(group))


def test_a_large_group_is_connected_over_its_tiles():
    prints = np.unique(np.random.default_rng(1).integers(0, 2**14, 3000).astype(np.uint64) << np.uint64(5))
    node, root = simhash.forest(prints, 3)
    assert len(set(node)) == len(prints) - 1 and len(set(root)) == 1


def test_reordered_benchmark_items_are_found(spark):
    words = [f"word{k}" for k in range(40)]
    item = " ".join(words)
    reordered = "Intro. " + " ".join(words[20:]).upper() + ", then: " + " ".join(words[:20]) + " end"
    texts = [item, reordered, " ".join(words[:15]), " ".join(sorted(words, key=lambda w: hash(w) % 7)), *ODD]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string"),
    )
    hits = {r.doc_id: (r.item_id, r.tiles, r.coverage) for r in found.select("doc_id", F.inline("benchmark_matches")).collect()}
    assert hits[0] == (1, 1, 1.0) and hits[1] == (1, 2, 1.0) and not set(hits) - {0, 1, 3}


def test_segmentation_decodes_and_orders_its_ways(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a SentencePiece model")
    out = segmentation.segmented(docs)
    pieces = segmentation.load_pieces(None)
    for r in out.collect():
        if r.text is None:
            assert r.ids is None and r.decodes is None
            continue
        assert r.decodes and pieces.decode(r.ids) == r.text.encode()
        scores = [r.score, *(a.score for a in r.alternatives)]
        assert scores == sorted(scores, reverse=True)
        ways = [tuple(r.ids)]
        for a in r.alternatives:
            ids = list(r.ids)
            for c in reversed(a.changes):
                ids[c.at : c.at + c.dropped] = c.ids
            assert pieces.decode(ids) == r.text.encode()
            ways.append(tuple(ids))
        assert len(set(ways)) == len(ways)
    again = segmentation.decoded(out.select("doc_id", F.col("text").alias("before"), "ids"))
    assert again.where(~F.col("before").eqNullSafe(F.col("text"))).count() == 0


def test_search_finds_the_best_of_all_ways():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a SentencePiece model")
    pieces = segmentation.load_pieces(None)

    def ways(word):
        if not word:
            return [(0.0, [])]
        return [(s + rest, [i, *ids]) for n in range(1, len(word) + 1) if word[:n] in pieces.scores for i, s in [pieces.scores[word[:n]]] for rest, ids in ways(word[n:])]

    for word in [" the", " mapping", " tomorrow"]:
        every = sorted((-s for s, _ in ways(word)))[:6]
        assert [-s for s, _ in pieces.n_best(word, 6)] == every
        ids, sizes, top, behind = pieces.best_of_each([word])
        assert top[0] == -every[0] and behind[0] == every[1] - every[0] and sizes[0] == len(ids)


def test_katz_scores_match_a_plain_model_that_sums_to_one(spark, docs):
    rare = [(100 + i, " ".join(f"w{int(random.paretovariate(0.7))}" for _ in range(40)), "made up", i) for i in range(60)]
    docs = docs.where("doc_id IS NOT NULL AND doc_id != 5").union(spark.createDataFrame(rare, docs.schema))
    split = lambda text: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]
    texts = {r.doc_id: split(r.text) for r in docs.collect()}
    training = [t for i, t in texts.items() if i % 3]
    words, pairs = Counter(w for t in training for w in t), Counter(p for t in training for p in zip([None, *t], t))
    factors = [katz.discounts(Counter(c.values())) for c in (words, pairs)]
    assert all((f[1:6] < 1).any() for f in factors)
    total = sum(words.values()) + 0.5
    own = {w: n * factors[0][min(n, 6)] / total for w, n in words.items()}
    unseen = 1 - sum(own.values())
    known = {(c, w): n * factors[1][min(n, 6)] / (words[c] + 0.5) for (c, w), n in pairs.items()}
    weight = {}
    for c in words:
        after = [w for w in words if (c, w) in known]
        weight[c] = (1 - sum(known[c, w] for w in after)) / (1 - sum(own[w] for w in after))
        assert np.isclose(sum(known.get((c, w), weight[c] * own[w]) for w in words) + weight[c] * unseen, 1)
    for r in katz.katz_scores(docs, F.col("doc_id") % 3 != 0).collect():
        text = texts[r.doc_id]
        expected = sum(np.log10(known.get((c, w), weight.get(c, 1) * own.get(w, unseen))) for c, w in zip([None, *text], text))
        assert np.isclose(r.score, expected) and (r.n_tokens, r.n_known) == (len(text), sum(w in words for w in text))


def test_katz_knows_pairs_that_are_rare_in_a_large_collection(spark):
    rows = [(0, "a b " * 2_000_000), (1, "green ideas sleep"), (2, "green ideas sleep"), (3, "loud songs end"), (4, "loud songs end"), (5, "green ideas"), (6, "green songs")]
    found = {r.doc_id: r.score for r in katz.katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 5).collect()}
    assert found[5] > found[6] + 3


def test_katz_scores_write_a_few_bytes_a_token(spark, tmp_path, monkeypatch):
    for name in ("BLOCK_TOKENS", "BUCKET_TOKENS"):
        monkeypatch.setattr(katz, name, 50_000)
    draw = random.Random(5)
    rows = [(i, " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(1000))) for i in range(400)]
    scores = katz.katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2, str(tmp_path))
    assert scores.agg(F.sum("n_tokens")).first()[0] == 400 * 1001
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 12 * 400 * 1001


def test_katz_scores_cover_every_text(docs):
    scores = katz.katz_scores(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))).collect()
    assert len(scores) == docs.count() and all(np.isfinite([r.score, r.base_score]).all() and r.n_tokens > 0 for r in scores)


def test_toxicity_tolerates_inserted_and_spaced_characters(spark):
    insults = ["blarghead", "snorfle", "grumpface"]  # made up for this test
    rows = [(sentence(12) + (f" {random.choice(insults)} " if i % 5 == 0 else " ") + sentence(5), int(i % 5 == 0)) for i in range(400)]
    machine = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you blarghead", "you blarxghead", "you s n o r f l e", "you grump-face", "the data of spark", None, ""]
    scored = toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), machine).orderBy("doc_id").collect()
    assert all(r.score > 0.7 for r in scored[:4]) and all(r.score < 0.3 for r in scored[4:])


def test_surrogates_are_distinct_consistent_and_of_the_same_form(spark):
    # All personal data here is made up for the test.
    texts = ["Mail a.b7@x1.example.com or A.B7@x1.example.com.", "+1 (255) 555-8013 is +12555558013", "Mr. Smith met Mr Smith and Frau Müller", "card 4111 1111 1111 1111, host 10.20.30.40", None, "", "clean v1.2.3"]
    texts += [f"h{k}@y.example.org" for k in range(30)]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    out = [r.text for r in rows]
    a, b = re.findall(r"\S+@\S+\.com", out[0])
    assert a == b and "x1" not in a
    phones = re.fullmatch(r"(\+1 \(\d{3}\) \d{3}-\d{4}) is (\+1\d{10})", out[1])
    assert re.sub(r"\D", "", phones[1]) == re.sub(r"\D", "", phones[2]) != "12555558013"
    names = re.fullmatch(r"Mr\. (\w+o) met Mr (\w+o) and Frau (\w+a)", out[2])
    assert names[1] == names[2] != "Smith"
    digits = [int(c) for c in re.search(r"card (\d{4} \d{4} \d{4} \d{4}),", out[3])[1].replace(" ", "")]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert out[4:7] == texts[4:7]
    assert len(set(out[7:])) == 30 and not set(out[7:]) & set(texts)


def test_preferences_share_the_common_turns(spark):
    # Made-up chat turns.
    start, good, bad = [("system", "s"), ("user", "q")], [("assistant", "yes")], [("assistant", "no"), ("user", None)]
    pairs = [(1, start + good, start + bad), (2, start, start), (3, start, start + good), (4, None, good), (5, good, bad)]
    made = spark.createDataFrame(pairs, "id int, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>")
    found = preferences.preference_examples(made).orderBy("id").collect()
    whole = lambda turns: "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns or [])
    for r, (_, chosen, rejected) in zip(found, pairs):
        assert r.prompt + "".join(s.text for s in r.chosen) == whole(chosen)
        assert r.prompt + "".join(s.text for s in r.rejected) == whole(rejected)
    assert [r.shared_turns for r in found] == [2, 2, 2, 0, 0]
    assert [s.text for s in found[0].rejected if s.learned] == ["no<|im_end|>\n"]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert quality_rules.keep_good_texts(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert katz.katz_scores(none, F.lit(True)).count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == 0
