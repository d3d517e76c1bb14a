"""Quality rules, periodic runs and the conversation tree on small rows made
up for these tests, held against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import quality_rules
from cohortkit.llm.common import mix
from cohortkit.llm.conversation_trie import conversation_trie, end_digests
from cohortkit.llm.periodic_runs import find_runs, periodic_runs
from cohortkit.llm.quality_rules import POLICIES, RULES, ablations, apply_policy, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x" * 30_000, "né e 😀😀 $# &", "line one\nline two\nline one\n\nline one", "na " * 40]


def texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice([" ", "\n"]).join(r.choice(["ab", "c", "De", "#x", "fgh"]) for _ in range(r.randint(1, 60))) for _ in range(n)]


def test_ledger_matches_brute_force(spark):
    docs = ODD + texts(1, 60)
    rows = [(None if i == 3 else i, t, "clash", 1) for i, t in enumerate(docs)]
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words string, failures int"))
    got = Counter(tuple(r)[:9] for r in ledger.collect())
    want = Counter()
    for (i, text, _, _) in rows:
        t = text or ""
        w = WORD.findall(t)
        times = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if times[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        letters = [c for c in t if c.isalpha()]
        want[i, len(w), len(covered), len(lines), len(lines) - len(set(lines)), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(letters), sum(c.isupper() for c in letters)] += 1
    assert got == want


def test_policies_and_ablations_read_the_same_bits(spark):
    ledger = rule_ledger(spark.createDataFrame(list(enumerate(ODD + texts(2, 80))), "doc_id long, text string")).cache()
    bits = [r.failures for r in ledger.collect()]
    for version, names in POLICIES.items():
        masks = {n: 1 << list(RULES).index(n) for n in names}
        assert sorted(r.kept for r in apply_policy(ledger, version).collect()) == sorted(not any(b & m for m in masks.values()) for b in bits)
        for r in ablations(ledger, version).collect():
            others = sum(masks.values()) - masks[r.rule]
            assert r.n_failed == sum(b & masks[r.rule] > 0 for b in bits)
            assert r.n_only == sum(b & masks[r.rule] > 0 and not b & others for b in bits)
            assert r.n_kept_without == sum(not b & others for b in bits)
    assert [tuple(r)[1:] for r in ablations(ledger.limit(0), 2).collect()] == [(0, 0, 0)] * len(RULES)


def test_no_python_runs_in_quality_rules(spark, sf0001):
    plan = apply_policy(rule_ledger(spark.read.parquet(f"{sf0001}/documents.parquet")), 2)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
    assert callable(quality_rules.document_rules)


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing every word at every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic(r: random.Random) -> list[int]:
    words = []
    while r.random() < 0.8 or not words:
        words += [r.randint(0, r.choice([1, 2, 5, 100])) for _ in range(r.randint(1, 9))] * r.randint(1, 8)
    return words[:150]


def test_runs_match_brute_force():
    r = random.Random(3)
    for _ in range(400):
        docs = [periodic(r) for _ in range(r.randint(1, 3))] + [[]]
        bounds = np.cumsum([0] + [len(d) for d in docs])
        got = find_runs(mix(np.array([w for d in docs for w in d], np.uint64) + np.uint64(9)), bounds)
        want = [(s + b, s + n + b, q) for d, b in zip(docs, bounds) for s, n, q in runs_of(d)]
        assert sorted(map(tuple, got.tolist())) == sorted(want)


def test_runs_of_long_texts_take_little_time():
    words = mix(np.arange(300_000, dtype=np.uint64) % np.uint64(90_000))
    assert find_runs(words, np.array([0, len(words)])).tolist() == [[0, 300_000, 90_000]]
    # Each word occurs twice, but taking off the last one makes the next rare.
    chain = np.stack([np.arange(20_000), np.arange(20_000) + 2], axis=1).ravel().astype(np.uint64)
    assert len(find_runs(mix(chain), np.array([0, len(chain)]))) == 0


def test_repeated_words_collapse_to_one_period(spark):
    r = random.Random(4)
    docs = ODD + [" ".join(f"w{x}" for x in periodic(r)) for _ in range(40)]
    docs += docs[-1:]
    rows = [(None if i == 3 else i, t, "clash") for i, t in enumerate(docs)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(got) == len(docs)
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(x) for x in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def tree_of(conversations: dict[int, tuple]) -> dict:
    members, kids, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    kids.update(n[:-1] for n in members if n)
    for n, m in members.items():
        for d in range(len(n) + 1):
            saved[n[:d]] += (len(m) - 1) * len((n[-1][1] or "").split()) if n else 0
            leaves[n[:d]] += n not in kids
    return {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), kids[n], leaves[n], saved[n]) for n, m in members.items()}


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_conversation_tree_matches_brute_force(spark, partitions):
    r = random.Random(partitions)
    said = [("user", "hi"), ("assistant", "hi there you"), ("user", "a b c d")]
    talks = {c: tuple(r.choice(said) for _ in range(r.choice([0, 1, 2, 3, 6]))) for c in range(300)}
    talks |= {c: tuple(said[:2]) for c in range(300, 500)}  # a crowd of copies
    talks[500] = talks[501] = tuple(said[i % 3] for i in range(70))  # longer than one block of columns
    rows = [(c, None if i == 0 else i, role, text, "clash") for c, t in talks.items() for i, (role, text) in enumerate(t)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        nodes, ends = conversation_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
        got = {(n.conv_id, n.depth): tuple(n)[2:] for n in nodes.collect()}
        assert got == tree_of(talks) and nodes.count() == len(got)
        depths = {e.conv_id: (e.node_conv_id, e.depth) for e in ends.collect()}
        least = {}
        for c in sorted(talks):
            for d in range(len(talks[c]) + 1):
                least.setdefault(talks[c][:d], c)
        assert depths == {c: (least[t], len(t)) for c, t in talks.items()}
        assert end_digests(ends).count() == len(set(talks.values()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_conversation_tree_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes, ends = conversation_trie(spark.createDataFrame([], schema))
    assert nodes.count() == ends.count() == 0
    rows = [(1, 0, None, None), (2, 0, "", ""), (None, 0, "user", "lost"), (3, 0, "user", "x y"), (3, 0, "user", "x y")]
    nodes, _ = conversation_trie(spark.createDataFrame(rows, schema))
    assert {tuple(n) for n in nodes.collect()} == {(1, 0, None, 3, 2, 2, 0), (1, 1, 1, 2, 0, 1, 0), (3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)}
