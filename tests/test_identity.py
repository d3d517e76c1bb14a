"""Linked records, differences between copies, misspelt names and SAS files, on
rows made up for these tests and on the raw SAS extracts."""

from __future__ import annotations

import random
from collections import Counter

from cohortkit.operators.components import components
from cohortkit.operators.differences import record_differences
from cohortkit.operators.spelling import nearest_names
from cohortkit.plans.sas_extracts import land_sas_records


def test_components_of_texts_match_brute_force(spark):
    r = random.Random(1)
    edges = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)] + [("star", f"s{i}") for i in range(40)] + [("x", "x")]
    edges += [(f"r{r.randint(0, 99)}", f"r{r.randint(0, 99)}") for _ in range(60)]
    root = {n: n for e in edges for n in e}
    for a, b in edges * len(edges):
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if m == high else m for n, m in root.items()}
        elif all(root[x] == root[y] for x, y in edges):
            break
    got = {row.a: row.b for row in components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {n: m for n, m in root.items() if n != m}


def test_differences_match_a_full_comparison(spark):
    r = random.Random(2)
    older = [(r.choice(["k1", "k2", "k3", None, *map(str, range(50))]), r.choice([None, 1.0, 2.0]), r.choice(["", "a", None])) for _ in range(300)]
    newer = older[40:] + [("k1", 9.0, "new"), ("only", 1.0, "a"), ("only", 1.0, "a")]
    r.shuffle(newer)
    schema = "key string, x double, t string"
    got = Counter(tuple(row) for row in record_differences(spark.createDataFrame(older, schema), spark.createDataFrame(newer, schema), "key").collect())
    left, right = Counter(older) - Counter(newer), Counter(newer) - Counter(older)
    both = {k[0] for k in left} & {k[0] for k in right}
    want = Counter(("older", *k, n, "changed" if k[0] in both else "removed") for k, n in left.items())
    want += Counter(("newer", *k, n, "changed" if k[0] in both else "added") for k, n in right.items())
    assert got == want and ("newer", "only", 1.0, "a", 2, "added") in got
    same = spark.createDataFrame(older, schema)
    assert record_differences(same, spark.createDataFrame(older[::-1], schema), "key").count() == 0


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_match_all_comparisons(spark):
    r = random.Random(3)
    stem = "long common start of "
    known = {"".join(r.choices("abé ", k=r.randint(1, 7))): r.randint(1, 3) for _ in range(60)} | {stem + "".join(r.choices("ab", k=6)): 1 for _ in range(20)}
    typed = {"", "zzzzzzz", *("".join(r.choices("abé", k=r.randint(1, 8))) for _ in range(60)), *(k[:3] + k[4:] for k in known), *(k[1:-1] for k in known), *(k + "ab" for k in known)}
    asked = spark.createDataFrame([(t,) for t in typed] * 2 + [(None,)], "typed string")
    got = {row.typed: tuple(row)[1:] for row in nearest_names(asked, spark.createDataFrame(list(known.items()), "name string, weight long")).collect()}
    assert set(got) == typed
    for t in typed:
        near = sorted((d, -w, n.encode()) for n, w in known.items() if (d := edit_distance(t, n)) <= 2)
        assert got[t] == ((len(near), near[0][2].decode(), near[0][0]) if near else (0, None, None)), t


def test_sas_files_land_whole_or_not_at_all(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/sas_extracts.parquet").where("file_name not like '%old%' and file_name not like '%copy%'")
    broken = files.limit(1).selectExpr("'cut.sas7bdat' as file_name", "substring(content, 1, length(content) - 5000) as content")
    empty = spark.createDataFrame([("none", None), ("text", bytearray(b"no SAS file"))], "file_name string, content binary")
    records, unreadable = land_sas_records(files.unionByName(broken).unionByName(empty), f"{tmp_path}/landed")
    assert {r.file_name for r in unreadable.collect()} == {"cut.sas7bdat", "none", "text"}
    counts = {r.file_name: (r["count"], r["max(row_no)"]) for r in records.groupBy("file_name").agg({"*": "count", "row_no": "max"}).withColumnRenamed("count(1)", "count").collect()}
    assert set(counts) == {r.file_name for r in files.collect()} and all(n == last for n, last in counts.values())
    assert records.where("SubjectID is null or SubjectID = '' or Sex = ''").isEmpty()
