"""The training-data operators on small rows made up for these tests, held
against brute force, exact round trips or held-out labels."""

from __future__ import annotations

import hashlib
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import language, packing
from cohortkit.llm.common import text_chunks
from cohortkit.operators.components import components
from cohortkit.llm.decontamination import contaminated, drop_contaminated
from cohortkit.llm.language import codewords, identify_languages
from cohortkit.llm.near_duplicates import drop_near_duplicates, near_duplicates
from cohortkit.llm.neighbours import blocks_of_lists, nearest_neighbours
from cohortkit.llm.packing import WordTokens, best_fit, pack_documents, tokenizer_path
from cohortkit.llm.quality import text_quality
from cohortkit.llm.repeats import cut_repeats, remove_repeats, repeated_short_runs
from cohortkit.llm.sharding import shard_evenly
from cohortkit.llm.toxicity import automaton, drop_toxic, fold, toxicity, weigh
from cohortkit.llm.urls import filter_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up words, each text its own."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghinorstu", k=r.randint(2, 9))) for _ in range(n))


def documents(spark, texts: list[str | None]):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "one", "two words", "same text here again now", "same text here again now", "x" * 30_000]


def test_components_join_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.a: r.b for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120).split()
    texts = list(ODD)
    for i in range(40):  # a crowd of copies, each with words of its own changed
        words = list(base)
        for j in random.Random(i).sample(range(120), 1 + i % 6):
            words[j] = f"changed{i}"
        texts.append(" ".join(words))
    texts += [prose(i, 60) for i in range(50, 60)]

    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), width=4).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_a_repeated_row_keeps_its_text_once(spark, tmp_path):
    texts = [prose(i, 80) for i in range(40)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id = 1"))
    for number, stage in enumerate([lambda d: drop_toxic(d, labels), drop_near_duplicates, lambda d: cut_repeats(d, 240)]):
        stage(docs).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == list(enumerate(texts))


def test_documents_without_an_id_are_judged_like_others(spark):
    good, bad, item, shared = prose(1, 80), prose(2, 20) + " idiot moron" * 5, prose(3, 40), prose(4, 60)
    rows = lambda *texts: spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], DOCS)
    left = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert left(drop_toxic(rows((None, good), (None, bad), (None, None)), labels)) == sorted([(None, good), (None, None)], key=str)
    assert left(drop_near_duplicates(rows((7, good), (None, good + " more"), (None, item), (None, item), (None, None), (None, None)))) == sorted([(7, good), (None, item), (None, None), (None, None)], key=str)
    assert left(drop_contaminated(rows((None, shared + " " + item), (None, good), (None, None)), spark.createDataFrame([(1, item)], "item_id long, text string"))) == sorted([(None, good), (None, None)], key=str)
    assert left(cut_repeats(rows((None, shared + "!a"), (None, shared + "?b"), (5, good), (None, None)), 240)) == sorted([(None, "!a"), (None, "?b"), (5, good), (None, None)], key=str)


@pytest.mark.parametrize("window", [40, 400])
def test_repeats_match_brute_force(spark, window):
    shared = prose(2, 90)
    texts = [*ODD, shared, prose(3, 20) + shared + prose(4, 20), "é" + shared[5:] + "ü", prose(5, 200), "ab " * 300, shared[:window] + "q", shared[: window - 1]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[s : s + window] for b in raw for s in range(len(b) - window + 1))
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts), window).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - window + 1):
            if seen[b[s : s + window]] > 1:
                gone[s : s + window] = True
        left = np.frombuffer(b, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (int(gone.sum()), runs, hashlib.sha256(left).hexdigest()), i


def test_texts_that_share_an_id_are_judged_alone(spark):
    copy, clean, leak = prose(70, 60), prose(71, 60), prose(72, 40)
    docs = spark.createDataFrame([(1, copy), (5, copy), (5, clean), (6, leak), (6, clean + " more"), (7, None)], "doc_id long, text string")
    kept = drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) in (sorted([(1, copy), (5, clean), (6, leak), (7, "")]), sorted([(1, copy), (6, clean + " more"), (6, leak), (7, "")]))
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert sorted((r.doc_id, r.text or "") for r in drop_contaminated(docs, benchmark).collect()) == sorted([(1, copy), (5, copy), (5, clean), (6, clean + " more"), (7, "")])


def test_cut_repeats_keeps_other_columns(spark):
    shared = prose(2, 90)
    docs = documents(spark, [shared + " tail", "head " + shared, "short", None])
    rows = {r.doc_id: r for r in cut_repeats(docs, 200).collect()}
    assert rows[2].text == "short" and rows[3].text is None
    assert rows[0].text.endswith("tail") and rows[0].n_chars == len(rows[0].text) < 20
    assert cut_repeats(docs, 200).columns == docs.columns


def test_repeats_of_many_short_words_are_cut(spark):
    r = random.Random(1)
    short = lambda n: " ".join(r.choice("abcdefgh") + r.choice("ijklmnop") for _ in range(n))
    passage, fifty = short(51), short(50)
    docs = documents(spark, ["head " + passage + " one", "é two " + passage, "three " + fifty + " x", "four " + fifty + " y", passage[:-3], None])
    rows = {r.doc_id: r.text for r in cut_repeats(docs, 240, 51).collect()}
    assert rows == {0: "head  one", 1: "é two ", 2: "three " + fifty + " x", 3: "four " + fifty + " y", 4: passage[:-3], 5: None}


def test_shards_are_even_and_gapless(spark):
    texts = [*ODD, *(prose(i, 5 + i % 90) for i in range(600)), *["the same long copy " * 9] * 300]
    rows = shard_evenly(documents(spark, texts), 6).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    for s in range(6):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


@pytest.mark.parametrize("tolerance", [0.001, 0.05])
def test_shards_miss_equal_sizes_by_no_more_than_the_tolerance(spark, tolerance):
    texts = [*(prose(i, 5 + i % 90) for i in range(600)), *["the same long copy " * 9] * 300]
    sizes = Counter()
    for r in shard_evenly(documents(spark, texts), 6, tolerance).collect():
        sizes[r.shard] += r["size"]
    mean = sum(sizes.values()) / 6
    # Each of a shard's two ends is off by the tolerance or by half a text.
    miss = max(tolerance * mean, max(map(len, texts)) / 2 + 8)
    assert len(sizes) == 6 and all(abs(size - mean) <= 2 * miss for size in sizes.values())


def test_packing_round_trip(spark):
    texts = [*ODD[:-1], prose(1, 3000), "It's <|endoftext|> \x01 ok"]
    words = WordTokens(tokenizer_path())
    rows = pack_documents(documents(spark, texts), tokenizer_path(), 512).collect()
    for i, t in enumerate(texts):
        ids = np.array(words.tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want = [(p, s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512].tobytes())) for p, s in enumerate(range(0, len(ids), 512))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == want
    for number in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    assert list(best_fit([6, 3, 4, 4], 10, 9)) == [(0, 0), (0, 6), (1, 0), (1, 4)]
    assert list(best_fit([9, 5, 1], 10, 1)) == [(0, 0), (1, 0), (1, 5)]


def test_toxicity_folds_and_spares():
    terms = automaton({"idiot": 4.0, "trash": 3.0}, ["trash can"])
    assert weigh(fold("You 1D10Ts"), terms) > 0
    assert weigh(fold("an іdiоt"), terms) > 0  # Cyrillic letters
    assert weigh(fold("the trash can is full, superidiot"), terms) == 0
    assert weigh("", terms) == 0
    assert weigh(fold("an ídïöt"), terms) == weigh(fold("an ｉｄｉｏｔ"), terms) == weigh("an idiot", terms) > 0


def test_phrases_spare_the_terms_that_lie_in_them():
    """Against a check of every term with every phrase, on made-up words."""
    weights, phrases = {"ab": 1.0, "abc": 2.0, "b c": 4.0, "ca": 8.0}, ["ab c", "c ca b", "abc abc"]
    terms = automaton(weights, phrases)
    r = random.Random(6)
    for _ in range(300):
        text = " ".join(r.choices(["ab", "abc", "c", "ca", "b"], k=r.randint(1, 12)))
        begins = [i for i in range(len(text)) if i == 0 or text[i - 1] == " "]
        spared = [(i, i + len(p)) for i in begins for p in phrases if text.startswith(p, i)]
        longest = {i: max((t for t in weights if text.startswith(t, i)), key=len, default=None) for i in begins}
        want = sum(weights[t] for i, t in longest.items() if t and not any(a <= i and i + len(t) <= b for a, b in spared))
        assert weigh(text, terms) == pytest.approx(want / np.sqrt(text.count(" ") + 1))


def test_long_texts_of_spared_terms_are_weighed_in_linear_time():
    terms = automaton({"trash": 3.0}, ["trash can"])
    started = time.process_time()
    assert weigh("trash can " * 200_000, terms) == 0
    assert time.process_time() - started < 20  # hours when each term meets each phrase


@pytest.mark.parametrize("label", [0, 1, None])
def test_quality_with_labels_of_one_class_is_that_class(spark, label):
    labels = spark.createDataFrame([(i, label) for i in range(20)], "doc_id long, quality int")
    rows = text_quality(documents(spark, ODD + [prose(i, 9) for i in range(20)]), labels).collect()
    assert {(r.score, r.predicted) for r in rows} == {(0.0, 0) if label == 0 else (1.0, 1)}


def test_models_learn_from_labels(spark):
    texts = [prose(i, 60) + (" grumbling zorgs" if i % 4 == 0 else "") + (" !!! !!! ***" * 5 if i % 5 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(400)] + [(3, None, None)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    good = {r.doc_id: r for r in text_quality(docs, labels).collect()}
    assert len(toxic) == len(good) == 402
    held = [i for i in range(400) if toxic[i].held_out]
    assert held == [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([toxic[i].predicted == (i % 4 == 0) for i in held]) > 0.95
    assert np.mean([good[i].predicted == (i % 5 != 0) for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in [*toxic.values(), *good.values()])


def test_languages_by_codewords(spark):
    words = {"aa": "the and of house river", "bb": "der und von haus fluss", "cc": "le et de maison rivière"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=12)), lang) for i in range(240) for lang in [sorted(words)[i % 3]]]
    rows += [(900, None, "aa"), (901, "12 34", "aa"), (902, "", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[:240] if got[i].held_out]) > 0.95
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    code = codewords(9)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 7


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 20)
    rows = [(i, prose(i, 9), "common" if i < 400 else f"rare{i}") for i in range(420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train(docs)[0] == sorted({lang for i, _, lang in rows if zlib.crc32(str(i).encode()) % 5})


def test_neighbours_are_exact_on_few_lists(spark):
    x = np.random.default_rng(1).normal(size=(300, 24)).astype(np.float32)
    x[10:40] = x[10]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 50):
        s = (unit @ unit[q]).round(12)
        s[q] = -9
        want = np.lexsort((np.arange(300), -s))[:5].tolist()
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
        hits += len(set(want) & {v for _, v in mine})
    assert hits >= 27 and {r.query_id for r in got} == set(range(0, 300, 50))


def test_neighbours_of_repeated_rows_and_ids(spark):
    x = np.random.default_rng(2).normal(size=(60, 8)).round(3).tolist()
    rows = [(i, v) for i, v in enumerate(x)] * 2 + [(7, x[0])] * 9
    docs = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, list string")
    got = nearest_neighbours(docs, F.col("vec_id") % 20 == 0).collect()
    for q in (0, 20, 40):
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5] and len({v for _, v in mine}) == 5
    assert [r.vec_id for r in got if (r.query_id, r.rank) == (0, 1)] == [7]


def test_lists_fill_blocks_without_overlap():
    sizes = np.array([3, 0, 5, 30, 2, 9, 9, 0, 21])
    first, pieces = blocks_of_lists(sizes, 10)
    held = Counter()
    for f, p, n in zip(first.tolist(), pieces.tolist(), sizes.tolist()):
        for b in range(f, f + p):
            held[b] += n / p
    assert max(held.values()) <= 10 and pieces.tolist() == [1, 1, 1, 3, 1, 1, 1, 1, 3]


def test_url_words_can_be_replaced(spark):
    pages = spark.createDataFrame([(1, "http://a.org/red/blue"), (2, "http://a.org/black"), (3, "http://porn.org/red"), (4, "http://a.org/redder-blue")], "page_id long, url string")
    verdicts = lambda **words: [r.verdict for r in sorted(filter_urls(pages, {}, **words).collect())]
    assert verdicts(strict=["black"], soft=["red", "blue"]) == ["block", "block", "allow", "allow"]
    assert verdicts(strict=[], soft=[]) == ["allow"] * 4
    assert verdicts() == ["allow", "allow", "block", "allow"]


def test_url_rules_come_before_words(spark):
    urls = ["http://a.example.com/en/1", "https://www.Example.com/en/x?q#f", "http://free-pills.example.org/", "http://casino.example.com/de", "http://freedom.org/", None, "no scheme", "http://x.net/fr/1", "http://a.com"]
    rows = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i].verdict for i in range(9)] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "block", "allow"]
    assert [rows[i].rule for i in range(9)] == ["example.com/en/", "www.example.com/en/", None, "com/", None, None, None, "net/fr/", None]
    assert (rows[1].host, rows[1].path, rows[5].host, rows[8].path) == ("www.example.com", "/en/x", "", "")


def test_leaks_are_found_wherever_they_start(spark):
    items = [prose(i, 20 + 3 * i) for i in range(8)] + ["too few words", None]
    texts = [*ODD, items[0], prose(50, 40) + " " + items[5].upper() + ". " + prose(51, 9), prose(52, 300), " ".join(items[7].split()[1:]) + " end"]
    got = contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got if r.similarity == 1} == {(8, 0, 0), (9, 5, 40)}
    assert {(r.doc_id, r.item_id) for r in got} == {(8, 0), (9, 5), (11, 7)}


def test_no_leak_of_the_least_similarity_is_missed(spark):
    """The last words of each item are replaced, by others or by one word."""
    items = [prose(i, 150) for i in range(400)]
    texts = [" ".join(t.split()[:-16] + (prose(1000 + i, 16).split() if i % 4 else ["same"] * 16)) for i, t in enumerate(items)]
    got = contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(0.8 <= r.similarity < 0.81 for r in got)
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(400)]


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [near_duplicates(none), remove_repeats(none, 100), shard_evenly(none, 3), pack_documents(none, tokenizer_path()), toxicity(none, labels), text_quality(none, labels), identify_languages(none), filter_urls(spark.createDataFrame([], "page_id long, url string")), nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)), contaminated(none, spark.createDataFrame([], "item_id long, text string"))]
    assert [r.count() for r in results] == [0] * 10


def test_words_keep_their_tokens_between_calls(monkeypatch):
    """Tokens are right for new, remembered and forgotten words alike."""
    monkeypatch.setattr(packing, "KNOWN_WORDS", 6)
    words = WordTokens(tokenizer_path())
    for texts in (["one two  two", "", "\n"], ["two\nthree \x01 é\x01 one", " "], ["four five six seven"], ["seven one\ttwo", "one"]):
        for text, ids in zip(texts, words.encode([t.encode() for t in texts]), strict=True):
            assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_text_chunks_cover_every_row():
    texts = ["a" * 5, None, "", "b" * 30, "c", "d" * 9, None]
    chunks = list(text_chunks(pa.array(texts), 10))
    assert [t.decode() for _, _, part in chunks for t in part] == [t or "" for t in texts]
    assert [(a, b) for a, b, _ in chunks] == [(0, 4), (4, 6), (6, 7)]
    assert list(text_chunks(pa.array([], pa.string()))) == []


def test_short_runs_of_words_match_brute_force(spark):
    r = random.Random(9)
    phrase = " ".join(r.choices("abcd", k=30))  # repeated in one chunk of texts and across partitions
    texts = [" ".join(r.choices("efghijklmn", k=r.randint(0, 40))) + (" " + phrase if i % 3 else "") + " z" * (i % 5) for i in range(60)]
    width, count = 200, 12
    places, seen = {}, Counter()
    for i, t in enumerate(texts):
        words, at = [], 0
        for w in t.split(" "):
            if w:
                words.append((at, at + len(w)))
            at += len(w) + 1
        places[i] = [(words[k][0], words[k + count - 1][1]) for k in range(len(words) - count + 1)]
        seen.update(t[a:b] for a, b in places[i])
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, text_key long, text string").repartition(7)
    got = {(s.doc_id, k) for s in repeated_short_runs(docs, width, count).collect() for k in range(s.first, s.end)}
    assert got == {(i, k) for i in places for a, b in places[i] if seen[texts[i][a:b]] > 1 for k in range(a, b)}
