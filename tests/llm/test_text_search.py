"""Test passages, phrases and ranked search against plain-Python versions, on small rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import decontamination, phrases, search

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def terms(text):
    return re.findall(WORD, lower(text))


def sentence(rng, n):
    return "".join(rng.choice(["a", "The", "of", "Ünit", "x1", "é語", "go", "sun", "Über"]) + rng.choice([" ", " ", ", ", "-", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice([12, 15, 30]))) for i in range(12)]
    rows += [(100, "sun go sun"), (101, "Gone"), (3, "another text of item three " * 3), (102, None), (103, " .,"), (None, sentence(rng, 11))]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark, items):
    """Texts with whole and partial items in them, repeated rows, and columns named like the operators' own."""
    rng, held = random.Random(5), [r.text for r in items.collect() if r.text]
    texts = [None, "", " ", "gone", "GONE, gone", "x" * 5000]
    for _ in range(150):
        parts = [sentence(rng, rng.choice([1, 5, 40])) for _ in range(rng.randint(1, 4))]
        if rng.random() < 0.6:
            words = rng.choice(held).split(" ")
            cut = rng.randint(0, 3)
            parts.insert(rng.randint(0, len(parts)), " ".join(words[cut:]))
        texts.append("".join(parts))
    rows = [(i, t, ["en", "de", None][i % 3], "a", 7) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, items string, n_words int"
    return spark.createDataFrame(rows + rows[5:9], schema).repartition(3)


def windows_of(items, width=10):
    held = {}
    for r in items.collect():
        words = terms(r.text)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            held.setdefault(tuple(words[i : i + width]), set()).add(r.item_id)
    return held


def hit_words(text, held):
    words, hit, found = terms(text), set(), set()
    for width in {len(w) for w in held}:
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in held:
                hit |= set(range(i, i + width))
                found |= held[window] - {None}
    return len(words), hit, sorted(map(str, found))


@pytest.mark.parametrize("block_bytes", [32 << 20, 3000])
def test_passages_of_items_equal_a_word_by_word_search(docs, items, block_bytes):
    held, got = windows_of(items), decontamination.with_passages(docs, items, block_bytes=block_bytes).collect()
    assert Counter(r.document for r in got) == Counter(docs.collect())
    some = 0
    for r in got:
        n, hit, found = hit_words(r.document.text, held)
        assert (r.n_words, r.n_hit, r.items) == (n, len(hit), found)
        assert {i for p in r.passages for i in range(p.first, p.last + 1)} == hit
        some += bool(hit)
    assert 50 < some < len(got)


def test_passages_are_cut_out(docs, items):
    held = windows_of(items)
    clean = decontamination.without_test_passages(docs, items)
    assert clean.columns == docs.columns
    got = Counter((r.doc_id, r.text is not None, tuple(terms(r.text))) for r in clean.collect())
    want = Counter()
    for r in docs.collect():
        hit = hit_words(r.text, held)[1]
        want[r.doc_id, r.text is not None, tuple(w for i, w in enumerate(terms(r.text)) if i not in hit)] += 1
    assert got == want
    left = decontamination.without_test_passages(docs, items, whole_documents=True)
    assert sorted(left.collect(), key=str) == sorted((r for r in docs.collect() if not hit_words(r.text, held)[1]), key=str)


def test_passages_without_documents_or_items(docs, items):
    assert decontamination.with_passages(docs.limit(0), items).count() == 0
    assert decontamination.with_passages(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_report_of_benchmark_items(spark, docs, items, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    held, texts = windows_of(items), {r.doc_id: r.text for r in docs.collect()}
    for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect():
        n, hit, found = hit_words(texts[r.doc_id], held)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def phrases_of(rows, least, top):
    """Collocations by counting every run of words."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower(text)):
            words = re.findall("[^\\x20\\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *p), a in f.items():
        if len(p) > 1 and a >= least:
            if not any(q[0] == lang and 100 * b >= 50 * a for q, b in f.items() if b >= least and len(q) == 4 > len(p) + 1 and tuple(p) in (q[1:3], q[2:4])):
                sides = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
                found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, i, p.decode(), -a, l, r, total[lang], -score) for lang, ps in found.items() for i, (score, a, p, l, r) in enumerate(sorted(ps)[:top], 1)}


@pytest.mark.parametrize(("top", "bits"), [(2000, 24), (5, 8)])
def test_phrases_equal_a_count_of_all_runs(docs, top, bits):
    got = phrases.collocations(docs, least=4, top=top, bits=bits)
    want = phrases_of([(r.text, r.lang) for r in docs.collect()], 4, top)
    assert {tuple(r) for r in got.collect()} == want and len(want) >= 15


def test_phrases_of_nothing(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def best_of(docs, query, k):
    """The best documents by scoring every document."""
    held = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    count, total = len(held), sum(n for _, _, n in held)
    df, found = Counter(t for _, c, _ in held for t in c), []
    for i, c, n in held:
        m, score = 100 - 75 + 75 * n * count // total, 0
        for t in terms(query):
            if t in c:
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
        if score > 0 and i is not None:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]


@pytest.mark.parametrize(("k", "block_bytes"), [(10, 16 << 20), (3, 500)])
def test_best_documents_equal_scoring_all(docs, items, k, block_bytes):
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 20, F.col("doc_id")))
    got, rows = {}, docs.collect()
    for r in search.best_documents(docs, items.union(items), k, block_bytes).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    want = {}
    for r in items.collect():
        want.setdefault(r.item_id, []).extend(best_of(rows, r.text, k))
    assert {i: sorted(found) for i, found in got.items()} == {i: sorted(found) for i, found in want.items() if found}


def test_new_scores_stop_when_they_cannot_reach_the_best():
    """Terms 0 and 1 are rare and heavy, term 2 is in every document; only those with a score are added to."""
    best = search._Best([0, 1, 2], [100, 100, 1], 2)
    first, holders = np.array([0, 2, 4, 10]), np.array([0, 1, 0, 1, 0, 1, 2, 3, 4, 5])
    best.add(np.arange(6) * 10, first, holders, np.full(10, 5), np.full(3, 5))
    assert (best.docs.tolist(), best.scores.tolist()) == ([0, 10], [1005, 1005])
    best.add(np.array([5, 6]), np.array([0, 1, 2, 3]), np.array([0, 0, 0]), np.full(3, 5), np.full(3, 5))
    assert best.docs.tolist() == [0, 5]


def test_search_of_nothing(docs, items):
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
