"""Manifest, exact copies and resampling on small made-up rows, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from conftest import duck, rows_of, sql_rows

from martworks.llm import exact, merkle, queries, resampling

SCHEMA = "doc_id bigint, text string, lang string, n_chars int, row string, place int, rank string, text_to_weigh int"
COLUMNS = ["doc_id", "lang", "n_chars", "text"]


def documents(spark, held):
    """Rows from (id, text, lang), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, None if t is None else len(t), "r", 1, "k", 2) for i, t, g in held], SCHEMA)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and for each its siblings upwards as (whether it stands left, digest)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, a in zip(paths, at, strict=True):
            path.append((a % 2 == 1, nodes[a ^ 1] if a ^ 1 < len(nodes) else ""))
        nodes, at = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], [a // 2 for a in at]
    return nodes[0], paths


@pytest.mark.parametrize("span", [1, 2, merkle.SPAN])
def test_proofs_lead_to_the_root(spark, monkeypatch, span):
    monkeypatch.setattr(merkle, "SPAN", span)
    groups = {None: 3, "": 1, "de": 8, "en": 21, "ÿ": 2}
    held = [(1000 - n * 100 - k, None if k == 2 else f"über {k}" * (k % 4), lang) for n, (lang, count) in enumerate(groups.items()) for k in range(count)]
    given = documents(spark, held).selectExpr("*", "if(doc_id % 5 = 0, n_chars + 1, n_chars) AS later")
    got = {r.doc_id: r for r in merkle.manifest(given, COLUMNS, found=["doc_id", "lang", "later", "text"]).collect()}

    def leaf(i, text, lang, extra=0):
        values = (i, lang, None if text is None else len(text) + extra, text)
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    members = {g: sorted((r for r in held if r[2] == g), key=lambda r: r[0]) for g in groups}
    trees = {g: tree([leaf(*r) for r in found]) for g, found in members.items()}
    root, upper = tree([trees[g][0] for g in groups])
    for n, g in enumerate(groups):
        for row, path in zip(members[g], trees[g][1], strict=True):
            path, one = path + upper[n], got[row[0]]
            folded = leaf(*row, extra=int(row[0] % 5 == 0))
            for left, sibling in path:
                folded = digest(sibling, folded) if left else digest(folded, sibling)
            assert (one.leaf, one.subroot, one.root) == (leaf(*row), trees[g][0], root)
            assert one.proof_sha256 == digest(*[s for _, s in path]) and [s.hex() if s else "" for s in one.siblings] == [s for _, s in path]
            assert (one.folded_root, one.verified) == (folded, folded == root)
            assert one.verified == (row[0] % 5 != 0 or row[1] is None)


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    one = merkle.manifest(documents(spark, [(5, "a", None)]), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.siblings == [] and one.verified
    same = merkle.manifest(documents(spark, [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, None, None), (1, "b", "x")]), COLUMNS)
    assert [r.verified for r in same.collect()] == [True] * 5
    assert merkle.manifest(documents(spark, []), COLUMNS).count() == 0


def test_trie_tells_texts_apart():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab\x00", b"x" * 5000, b"x" * 4999 + b"y", b"x" * 5000 + b"z"]
    whole, small = exact.Trie(), exact.Trie(6000)
    for n, text in enumerate(texts * 2):
        assert whole.setdefault(text, n) == n % len(texts)
        small.setdefault(text, n)
        assert sum(small.held.values()) <= 6000


@pytest.mark.parametrize("most_bytes", [exact.TRIE_BYTES, 40])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, monkeypatch, keep, most_bytes):
    monkeypatch.setattr(exact, "TRIE_BYTES", most_bytes)
    texts = ["one", "One", "one ", None, "", "one", "é", "é", "long " * 20_000, "long " * 20_000, *["copy"] * 90, "one"]
    frame = documents(spark, [(n * 37 % 1009, t, None) for n, t in enumerate(texts)]).repartition(7)
    groups = collections.defaultdict(list)
    for n, t in enumerate(texts):
        groups[t or ""].append(n * 37 % 1009)
    best = min if keep == "smallest" else max
    want = {i: (best(ids), len(ids), i == best(ids), digest(t)) for t, ids in groups.items() for i in ids}
    assert {r.doc_id: tuple(r)[1:] for r in exact.copies(frame, keep=keep).collect()} == want
    left = exact.without_copies(frame, keep=keep)
    assert left.columns == frame.columns and sorted(r.doc_id for r in left.collect()) == sorted({best(ids) for ids in groups.values()})


def test_exact_copies_of_repeated_and_missing_ids(spark):
    frame = documents(spark, [(4, "a", None), (4, "a", None), (None, "a", None), (None, "b", None), (None, "b", None), (4, "c", None)])
    got = exact.copies(frame)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got.collect()), key=repr) == sorted([(4, 4, 3), (4, 4, 3), (None, 4, 3), (None, None, 2), (None, None, 2), (4, 4, 1)], key=repr)
    assert got.where("kept").count() == 3 and exact.without_copies(frame).count() == 3
    assert exact.copies(frame.limit(0)).count() == 0


def test_exact_copies_equal_their_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert rows_of(queries.exact_copies(spark, folder)) == sql_rows(duck(folder), exact.LATEST_COPIES_SQL)


def test_resampling_equals_its_definition(spark):
    texts = [f"Alpha{n % 5} BETA über{n % 3} don't {'gamma ' * (n % 9)}" * (n % 6) for n in range(300)] + [None, "", "!?", "word " * 40_000]
    target = ["alpha1 beta", "über2 über2 GAMMA gamma", None]
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(documents(spark, [(n, t, None) for n, t in enumerate(texts)]), documents(spark, [(0, t, None) for t in target]), percent=40, buckets=50).collect()}

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 50 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    held = [found(t) for t in texts]
    s, t = (collections.Counter(b for _, buckets in rows for b in buckets) for rows in (held, map(found, target)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for n, (_, buckets) in enumerate(held):
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        draw = (int(digest(f"7:{n}")[:8], 16) + 0.5) / 2**32
        want[n] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(draw))))
    fit = sorted((n for n in want if held[n][0] >= 20), key=lambda n: (-want[n][2], n))
    ranks = {n: k + 1 for k, n in enumerate(fit[: len(fit) * 40 // 100])}
    assert got == {n: (*v, ranks.get(n)) for n, v in want.items()}


def test_resampling_of_ties_missing_ids_and_no_rows(spark):
    text = "a b c d e f g h i j k l m n o p q r s t"
    frame = documents(spark, [(i, text, None) for i in [3, 3, 3, None, None, 3, 3, 3]])
    drawn = resampling.resample(frame, frame.limit(0), percent=50)
    assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == [1, 2, 3, 4] and drawn.count() == 8
    assert resampling.resample(frame.limit(0), frame).count() == 0


def test_the_last_key_is_found_by_halving(spark):
    rng = np.random.default_rng(4)
    keys = [(int(a), int(b), n) for n, (a, b) in enumerate(rng.integers(-9, 9, (500, 2)))]
    frame = spark.createDataFrame(keys, "a long, b long, c long").repartition(5)
    for place in (1, 2, 250, 499, 500):
        assert resampling.smallest(frame, place, last_keys=3) == sorted(keys)[place - 1]
    assert resampling.smallest(frame, 0) is None and resampling.smallest(frame, 501) is None
