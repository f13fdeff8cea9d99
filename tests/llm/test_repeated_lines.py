"""Line removal against a direct reading of its rule, with documents added and removed in parts."""

import hashlib
import random

import numpy as np
from tickcast.llm.cuckoo import CuckooFilter
from tickcast.llm.repeated_lines import LineIndex, line_removal_digests

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    line = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    return line if len(line) >= 10 else None


def expected(documents):
    """(lines, dropped, text left) by id; documents of one id count as one."""
    first = {}
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and key(line) is not None:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    out = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if first.get(key(line), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def sample(n, seed):
    """Made-up documents with common, rare, short, padded and non-ASCII lines."""
    rng = random.Random(seed)
    pool = [f"{w} line number {i}" for i in range(60) for w in ("Éclair", "common")] + ["short", "", "ÄÖÜäöüßéè", "ÄÖÜäöüßéèê"]
    docs = []
    for i in range(n):
        lines = [rng.choice(["", " ", "\t", "\r"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(8))]
        docs.append((i, "\n".join([*lines, f"only document {seed} {i} says this"] * rng.choice([1, 1, 2]))))
    return docs + [(None, "common line number 1\nno id"), (n, None), (n + 1, ""), (n + 2, "\n\n"), docs[0]]


def rows(index, spark, documents):
    df = spark.createDataFrame(documents, "doc_id long, text string")
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in index.cleaned(df).collect()), key=repr)


def test_whole_table_matches_the_rule(spark):
    documents = sample(150, 1)
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in line_removal_digests(df).collect()), key=repr)
    assert got == sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(documents)), key=repr)


def test_adding_and_removing_equals_a_fresh_index(spark):
    documents = [d for d in sample(90, 2) if d[0] is not None]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string")
    index = LineIndex()
    index.add(frame([d for d in documents if d[0] % 3 == 0]))
    index.add(frame([d for d in documents if d[0] % 3 != 0]))
    assert rows(index, spark, documents) == expected(documents)
    index.remove(frame([d for d in documents if d[0] < 30]))
    left = [d for d in documents if d[0] >= 30]
    assert rows(index, spark, left) == expected(left)
    index.add(frame([d for d in documents if d[0] < 30]))
    assert rows(index, spark, documents) == expected(documents)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_removal_digests(empty).collect() == []
    df = spark.createDataFrame([(2, "the same long line", 7, "x"), (1, "the same long line", 8, "y")],
                               "doc_id long, text string, n_dropped int, surplus_id string")
    index = LineIndex()
    index.add(df)
    got = index.cleaned(df).orderBy("doc_id").collect()
    assert [(r.text, r.n_dropped, r.surplus_id) for r in got] == [("the same long line", 0, "y"), ("", 1, "x")]


def test_filter_finds_what_it_holds_and_forgets_what_leaves():
    rng = np.random.default_rng(3)
    hashes = np.unique(rng.integers(0, 1 << 63, 60_000, dtype=np.uint64) * np.uint64(2))
    filter_ = CuckooFilter()
    for part in np.array_split(hashes, 7):
        filter_.add(part)
    filter_ = CuckooFilter(filter_.packed())
    assert filter_.contains(hashes).all()
    assert filter_.contains(hashes + np.uint64(1)).mean() < 0.01
    filter_.remove(hashes[:30_000])
    assert filter_.contains(hashes[30_000:]).all()
    assert filter_.contains(hashes[:30_000]).mean() < 0.01
