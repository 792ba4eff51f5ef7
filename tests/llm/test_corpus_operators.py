"""Corpus operators against plain-Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from logwarden import session
from logwarden.llm import exact, language, mixing, near, neighbours, passages, personal_data, pieces, token_counts, token_files
from logwarden.llm.texts import tokenizer_file

ODD = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nbreak\n\n\nend\n", "é語😀\x00\x7f", "1.2.3.4", "x" * 3000, "▁ <s> <|endoftext|> don't", "Word, word. Word,"]


def words(rng, n):
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = words(rng, 200)
    edited = base.split()
    edited[100] = "changed"
    shared = words(rng, 60)
    lone = [words(rng, n) for n in (1, 4, 5, 30, 400, 5000)]
    return ODD + lone + [base] * 3 + [" ".join(edited), base.replace(" ", "\n")] + [f"{words(rng, 80)} {shared} {words(rng, 70)}" for _ in range(3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids out of order, one of them null; a column named like the operators' own."""
    rows = [(i * 7 % 101 if i else None, t, ["en", None][i % 2], f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long").repartition(3)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_pieces_equal_the_library_and_decode_back(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.encoded_documents(docs, model))
    for r in docs.collect():
        ids = library.encode(r.text or "")
        assert got[r.doc_id].n_tokens == len(ids)
        assert got[r.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[r.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode() if ids else b"").hexdigest()
    coded = pieces.encode(docs.select("text", F.col("text").alias("was")), model).select(F.col("was").alias("text"), pieces.decode("ids", model).alias("back"))
    assert all(r.back == (r.text or "").replace("▁", " ") for r in coded.collect())


def test_pieces_of_random_characters():
    rng, encoder = random.Random(1), pieces.MergeEncoder(tokenizer_file("piece_bpe_32k.model"))
    odd = ["".join(rng.choice("ab \n\t▁é語😀\x00.1 ,the") for _ in range(rng.choice([5, 12, 90]))) for _ in range(3000)]
    assert [i.tolist() for i in encoder.encode_all(odd)] == encoder.library.encode(odd)


def test_token_files_hold_what_the_library_gives(spark, docs, tmp_path):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_buffer(tokenizer)
    parts = token_files.write_tokens(docs, str(tmp_path), tokenizer, 2)
    got, at = by_id(token_files.read_tokens(parts)), 0
    for r in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens) == (at, len(ids))
        assert got[r.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_token_counts_equal_a_unigram_tokenizer():
    vocabulary = token_counts.ranked_pieces(tokenizer_file("piece_bpe_32k.model"))
    single_bytes = [(f"<0x{i:02X}>", -1e4) for i in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *single_bytes, *vocabulary.items()], 0, True))
    rng = random.Random(2)
    some = {"▁" + w for w in words(rng, 2000).split()} | {"é語", "\nThe", "😀"}
    assert dict(token_counts.best_lengths(some, vocabulary)) == {w: len(library.encode(w).ids) for w in some}


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(3))], ids=["spread", "colliding"])
def test_exact_duplicates(docs, hashed):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", r.text or ""), []).append(r.doc_id)
    got = exact.exact_duplicates(docs, capacity=2000, hashed=hashed)
    rows = got.collect()
    assert len(rows) == docs.count() and sum(r.kept for r in rows) == len(groups)
    for text, ids in groups.items():
        same = [r for r in rows if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        first = min((i for i in ids if i is not None), default=None)
        assert {r.doc_id for r in same} == set(ids)
        assert {(r.keep_id, r.group_size) for r in same} == {(first, len(ids))}
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def shingles(text):
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_are_those_of_a_brute_force_comparison(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    got = by_id(near.near_duplicates(docs))
    for a, b in combinations(rows, 2):
        x, y = shingles(a.text or ""), shingles(b.text or "")
        alike = bool(x and y) and len(x & y) / len(x | y) >= 0.8
        assert (got[a.doc_id].class_id == got[b.doc_id].class_id) == alike
    kept = near.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())


def test_no_link_among_edited_copies_is_lost(spark, monkeypatch):
    """Copies of one text with up to six words changed: many are similar to a few others only."""
    monkeypatch.setattr(near, "BLOCK", 200_000)  # so that the group takes several blocks
    rng = random.Random(21)
    base, rows = words(rng, 200).split(), []
    for i in range(400):
        text = base.copy()
        for at in rng.sample(range(200), rng.randint(1, 6)):
            text[at] = f"changed{i}x{at}"
        rows.append((i, " ".join(text)))
    got = by_id(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    held, least = [shingles(text) for _, text in rows], list(range(400))
    for a, b in combinations(range(400), 2):
        if len(held[a] & held[b]) / len(held[a] | held[b]) >= 0.8 and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = [low if c == high else c for c in least]
    assert [got[i].class_id for i in range(400)] == least and 1 < len(set(least)) < 400


def test_repeated_passages(docs, texts):
    rows = passages.repeated_passages(docs).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    sharing = {i * 7 % 101 for i in range(len(texts) - 8, len(texts))}
    assert {r.doc_id for r in rows} == sharing
    for r in rows:
        assert r.n_words >= 50 and r.first_doc_id in sharing and len(text[r.doc_id][r.start : r.end].split()) >= r.n_words


def test_repeats_around_a_common_passage_are_found(spark):
    """Pairs of documents share 50 words, 40 of which stand in every document."""
    rng = random.Random(8)
    line, rows = words(rng, 40), []
    for pair in range(60):
        before, after = words(rng, 5), words(rng, 5)
        rows += [(pair + 100 * k, f"{words(rng, 60)} {before} {line} {after} {words(rng, 60)}") for k in (0, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), at_least=1.0).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i, i % 100) for i, _ in rows}


def test_only_shared_shingles_are_written(spark, monkeypatch):
    """Made-up texts around one common line: what stands in one text only takes no room, and no shuffle files stay."""
    rng, written, cleaned = random.Random(8), {}, []
    line, stored = words(rng, 60), passages._stored

    def counted(rows, folder):
        cleaned.append(spark.conf.get(session.CLEANUP_CONF))
        table = stored(rows, folder)
        written[os.path.basename(folder)] = table.count()
        return table

    monkeypatch.setattr(passages, "_stored", counted)
    before = spark.conf.get(session.CLEANUP_CONF, None)
    rows = [(i, f"{words(rng, 300)} {line} {words(rng, 300)}") for i in range(20)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id for r in found} == set(range(20))
    # 56 shingles of the line in each text, and one row for each range of open stretches.
    assert max(n for name, n in written.items() if "shingles" in name) <= 20 * (56 + 4)
    assert set(cleaned) == {"true"} and spark.conf.get(session.CLEANUP_CONF, None) == before


def test_no_repeat_in_a_large_family_of_edited_passages_is_lost(spark):
    """Passages with a few words changed, so that many are similar to few others only."""
    rng = random.Random(3)
    passage, rows = words(rng, 54).split(), []
    for i in range(300):
        text = passage.copy()
        for at in rng.sample(range(54), rng.randint(1, 3)):
            text[at] = f"changed{rng.randint(0, 2)}x{at}"
        rows.append((i, " ".join([words(rng, 30), *text, words(rng, 30)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    first = {}
    for r in found:
        first[r.doc_id] = min(r.first_doc_id, first.get(r.doc_id, r.first_doc_id))
    held = []
    for _, text in rows:
        w = text.split()
        held.append([tuple(w[i : i + 5]) for i in range(len(w) - 4)])
    for i, runs in enumerate(held):
        # 41 of 46 shingles are a similarity of 0.8.
        partners = [j for j in range(300) if j != i and any(sum(x in others for x in runs[k : k + 46]) >= 41 for others in [set(held[j])] for k in range(25, 40))]
        assert not partners or i in first
        assert not partners or partners[0] > i or first[i] < i


def test_mixing_meets_targets(docs):
    sizes = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    rows = mixing.take(sizes, mixing.mixing_plan(sizes)).collect()
    assert len(rows) == docs.count() and rows == mixing.take(sizes, mixing.mixing_plan(sizes)).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= len(own) and target <= 2 * own[0].source_size + 1e-6
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)


def test_plain_and_disguised_personal_data():
    # Addresses and numbers made up for the test.
    text = "mail a.b@c.example or john [at] example [dot] com, +1 (555) 010 2345, ｘ＠ｙ.example, plus one five five five zero one zero two"
    plain = personal_data.plain_spans(text)
    assert [text[a:b] for _, a, b in plain] == ["a.b@c.example", "+1 (555) 010 2345"]
    hidden = personal_data.disguised_spans(text, plain)
    assert {text[a:b] for _, a, b in hidden} == {"john [at] example [dot] com", "ｘ＠ｙ.example"}
    assert personal_data.disguised_spans("Meet at noon; the point at hand is one or two dots.", []) == []


@pytest.mark.parametrize("hidden", [
    # Addresses made up for the test.
    "max at firma punkt de", "ana arroba correo punto es", "info at firma.example", "jo at firm dot example", "jo (at) firm.example",
    "one nine two dot one six eight dot one dot one", "one zero dot zero dot zero dot seven", "10 punkt 0 punkt 0 punkt 7",
])
def test_each_disguise_is_found_by_itself(hidden):
    text = f"Write: {hidden}, please."
    assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, [])] == [hidden]


def test_plain_prose_is_no_address():
    for text in ("Look at example.com for more.", "We are at this point in time.", "It boils at boiling point and stays.", "Shown at www.firm.example today."):
        assert personal_data.disguised_spans(text, []) == []


def test_language_of_held_out_texts(spark):
    folder = tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(3)
    common = {"en": "the and of with that from have this they".split(), "de": "der und nicht mit eine von sich auch werden".split()}
    rows = [(i, " ".join(rng.choices(common[k], k=12)), k) for i in range(200) for k in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 100"), language.letter_pieces(folder))
    new = docs.filter("doc_id >= 100").select("lang", language.language_of("text", model).alias("of")).collect()
    assert all(r.lang == r.of.lang_pred and 0.5 < r.of.score <= 1 for r in new)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string").select(language.language_of("text", model).alias("of"))
    assert {tuple(r.of) for r in odd.collect()} == {("und", 0.0)}


def test_texts_stay_where_no_language_is_labelled(spark):
    rows = [(1, "plain words", None), (2, "é", None), (3, "12 %", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.in_known_language(docs, language.trained(docs))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_neighbours_find_most_of_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[5] = vectors[6] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10, block=200)
    got, hits = {}, 0
    for r in found.collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    for q, ranked in got.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len({*np.lexsort((np.arange(600), -score))[:10].tolist()} & {*ranked.values()})
    assert len(got) == 30 and hits >= 0.9 * 300


@pytest.mark.parametrize("run", [
    lambda d: exact.exact_duplicates(d), lambda d: near.near_duplicates(d), lambda d: passages.repeated_passages(d), lambda d: mixing.mixed(d),
    lambda d: pieces.encoded_documents(d, tokenizer_file("piece_bpe_32k.model")), lambda d: language.in_known_language(d, language.trained(d)),
])
def test_empty_tables_give_no_rows(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_empty_table_of_token_files(docs, tmp_path):
    parts = token_files.write_tokens(docs.limit(0), str(tmp_path), tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.read_tokens(parts).count() == 0


def _without_dropped(docs, found):
    """Words of each text that are left when its passages to drop are cut out."""
    left = dict(docs)
    for r in sorted(found, key=lambda r: -r.start):
        if r.drop:
            text = left[r.doc_id]
            left[r.doc_id] = text[: r.start] + "\x00" * (len(text[r.start : r.end])) + text[r.end :]
    return {i: t.replace("\x00", "") for i, t in left.items()}


def test_a_copy_of_every_repeated_passage_stays(spark):
    """Documents hold chains of passages, so that each is shared with other partners than its neighbours."""
    rng = random.Random(12)
    held = [words(rng, 60) for _ in range(12)]
    docs = [(1, held[0]), (2, f"{held[0]} {held[1]}"), (9, held[1])]
    docs += [(i, " ".join([words(rng, 20), *rng.sample(held[2:], rng.randint(1, 4)), words(rng, 20)])) for i in range(20, 60)]
    found = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    left = _without_dropped(docs, found)
    for passage in held:
        had = [i for i, text in docs if passage in text]
        assert sum(passage in left[i] for i in had) >= 1
        assert {r.doc_id for r in found} >= set(had)
    assert sum(map(len, left.values())) < 0.75 * sum(len(t) for _, t in docs)
    assert all(len(dict(docs)[r.doc_id][r.start : r.end].split()) == r.n_words for r in found)


def test_only_letters_make_words():
    assert language.words("½ ② Ⅷ 12 _ ab1C é語") == [c for c in "½②Ⅷ".lower() if c.isalpha()] + ["ab", "c", "é語"]


def test_copies_are_combined_and_dealt_in_one_step():
    """A second Python process for the buckets would add its memory to every task."""
    rows = pd.DataFrame({"key": [5, -1, 5], "text_sha256": ["x", "y", "x"], "text": ["a", "b", "a"], "no_id": False, "id": [9, 4, 3], "n": 1})
    (got,) = exact._deal(np.array([0, 1 << 63], np.uint64))(iter([rows]))
    assert sorted(got[["key", "id", "n", "bucket"]].itertuples(index=False, name=None)) == [(-1, 4, 1, 1), (5, 3, 2, 0)]
