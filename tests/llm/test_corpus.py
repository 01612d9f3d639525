"""Corpus operators on small made-up rows, against brute force, a reference encoder or known answers."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm import bpe, jaccard, language_model, lattice, lines, mixing, neighbours, quality, secret_scan, substrings
from martworks.llm.queries import tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, n_words string, class_id int, key string"


def rows(spark, texts, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, f"s{n % 3}" if n % 7 else None, "x", None, "k") for n, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["sun", "moon", "river", "stone", "über", "tree", "cloud", "wind", "sand"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank and very long texts, exact copies, near copies and shared passages."""
    base, long, passage = prose(1, 150), prose(2, 30_000), prose(3, 60)
    near = [" ".join(["changed" if k == 9 * n + 5 else w for k, w in enumerate(base.split())]) for n in range(12)]
    return [None, "", " \n\t ", "one", "one two three", "one", base, base, *near, long, long + " end", f"{prose(4, 80)} {passage}\n{prose(5, 20)}", f"{prose(6, 30)}\n{passage} {prose(7, 90)}", base]


def word_lists(texts):
    return [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def smallest(pairs, n):
    low = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_encoding_equals_the_reference_encoder(spark, texts):
    # made-up text in several scripts with marks, special tokens and odd spaces
    odd = [*texts, "Hello wörld's ΑΣ \x1cfoo <|endoftext|>İx 123 é́ \x00a日本", "aaaaaaa aaaa!!!!!!!", "<|startoftext|><|endoftext|>x ​ \x85"]
    reference = Tokenizer.from_file(tokenizer_path())
    got = {r.doc_id: r for r in bpe.encode_documents(rows(spark, odd), tokenizer_path()).collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(rows(spark, odd), tokenizer_path()).collect()}
    for n, text in enumerate(odd):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[n].ids == ids and got[n].decoded == reference.decode(ids, skip_special_tokens=False)
        assert digests[n].n_tokens == len(ids) and digests[n].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    decoded = bpe.decode_ids(bpe.encode_documents(rows(spark, odd[:8]), tokenizer_path()).drop("decoded"), tokenizer_path())
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {n: got[n].decoded for n in range(8)}


def test_few_texts_are_encoded_at_once():
    texts = pa.array(["word " * 1000, None] * 1000)
    groups = list(bpe._groups(texts))
    assert [t for group in groups for t in group] == texts.to_pylist()
    assert max(sum(len(t or "") for t in group) for group in groups) < 1_000_000


@pytest.mark.parametrize("group", [substrings.GROUP_SUFFIXES, 1])
def test_passages_go_where_a_smaller_id_holds_them(spark, texts, group):
    # words said over and over, in periods shorter and longer than the window
    texts = [*texts, "again " * 90, "start " + "again " * 70 + "end", "a b c " * 40, "b c a " * 30, (prose(8, 25) + " ") * 5, (prose(8, 25) + " ") * 3]
    window, low, held = 20, {}, word_lists(texts)
    for n, words in enumerate(held):
        for k in range(len(words) - window + 1):
            low.setdefault(tuple(words[k : k + window]), n)
    got = {r.doc_id: r for r in substrings.remove_repeats(rows(spark, texts), window=window, group_suffixes=group).collect()}
    for n, words in enumerate(held):
        gone = {k + j for k in range(len(words) - window + 1) if low[tuple(words[k : k + window])] < n for j in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[n].n_words, got[n].n_removed, got[n].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_similar_texts_equal_all_pairs(spark, texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {()} for w in word_lists(texts)]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links = collections.Counter(x for p in pairs for x in p)
    low = smallest(pairs, len(sets))
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.near_duplicates(rows(spark, texts)).collect()}
    assert got == {n: (low[n], links[n]) for n in range(len(sets))}
    kept = jaccard.one_per_class(rows(spark, texts))
    assert kept.columns == rows(spark, texts).columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(low))


def test_pruning_keeps_all_but_hopeless_pairs():
    least = jaccard.least_matches(0.8)
    rng = np.random.default_rng(2)
    matches = np.cumsum(rng.random((20_000, 96)) < 0.8, axis=1)
    assert np.all([matches[:, n - 1] >= m for n, m in least.items()], axis=0).mean() > 0.999


def vector_rows(spark):
    rng = np.random.default_rng(3)
    held = rng.standard_normal((150, 16))
    held = np.concatenate([held, held[:30] + 0.08 * rng.standard_normal((30, 16)), np.repeat(held[:1], 40, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    data = [(n, x.tolist(), n % 2) for n, x in enumerate(held)] + [(1000 + n, x, 0) for n, x in enumerate(odd)]
    return held, spark.createDataFrame(data, "vec_id bigint, embedding array<double>, copies int")


def test_near_embeddings_equal_all_pairs(spark):
    held, frame = vector_rows(spark)
    unit = held / np.linalg.norm(held, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    low = smallest(np.argwhere(near).tolist(), len(held))
    got = {r.vec_id: r for r in lattice.near_embeddings(frame).collect()}
    assert {n: (got[n].n_links, got[n].component_id) for n in range(len(held))} == {n: (int(near[n].sum()), low[n]) for n in range(len(held))}
    assert all(got[n].n_links == 0 and got[n].kept for n in range(1000, 1006))
    assert lattice.near_embeddings(frame.limit(0)).count() == 0


def test_lattice_points_are_nearest():
    x = np.random.default_rng(4).standard_normal((300, 8)) * 2
    point = lattice.nearest_point(x)
    around = point[:, None] + lattice.minimal_vectors()[None]
    assert len(lattice.minimal_vectors()) == 240
    assert (((x[:, None] - around) ** 2).sum(2).min(1) >= ((x - point) ** 2).sum(1) - 1e-9).all()


def test_nearest_neighbours_equal_brute_force(spark):
    held, frame = vector_rows(spark)
    got = collections.defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    found = 0
    for q in range(0, len(held), 10):
        far = np.sqrt(((held - held[q]) ** 2).sum(1))
        want = [int(n) for n in np.lexsort((np.arange(len(held)), far)) if n != q][:5]
        assert len(got[q]) == 5 and all(score == far[n] for n, score in got[q])
        found += len(set(want) & {n for n, _ in got[q]})
    assert found >= 0.9 * 5 * len(range(0, len(held), 10))
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_quality_is_learnt_for_held_out_documents(spark):
    good = [prose(n, 60) for n in range(150)]
    bad = [prose(n, 60).upper().replace(" ", "!! ") for n in range(150, 300)]
    documents = rows(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(n, int(n < 150), None) for n in range(300)], "doc_id bigint, quality int, toxic int")
    got = quality.predictions(documents, labels).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.predicted == int(r.doc_id < 150) for r in held) >= 0.95 * len(held) > 50
    assert quality.predictions(documents.limit(3), labels.limit(0)).count() == 3
    assert quality.good_documents(documents, labels).columns == documents.columns


def test_every_passage_of_a_long_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda bags, labels: [len(b) for b in bags])
    labels = spark.createDataFrame([(n, 1) for n in range(6)], "doc_id bigint, quality int")
    assert set(quality.fit(rows(spark, ["word " * 32_000] * 6), labels)) == {160_000 // quality.PASSAGE_BYTES}


def test_domain_scores_prefer_the_target(spark):
    rng = random.Random(8)
    sea, land = (lambda: " ".join(rng.choice(["ship", "wave", "port", "sail"]) for _ in range(40))), (lambda: " ".join(rng.choice(["hill", "road", "farm", "wave"]) for _ in range(40)))
    documents = rows(spark, [sea() for _ in range(20)] + [land() for _ in range(60)] + [None, ""])
    target = rows(spark, [sea() for _ in range(30)])
    got = {r.doc_id: r for r in language_model.domain_scores(documents, target).collect()}
    assert max(got[n].score for n in range(20)) < min(got[n].score for n in range(20, 80))
    assert got[80].score is None and got[81].n_tokens == 0
    assert language_model.domain_scores(documents, target.limit(0)).count() == 82


@pytest.mark.parametrize("common_share", [language_model.COMMON_SHARE, 0.02, 2.0])
def test_domain_scores_equal_plain_counts(spark, common_share):
    held, aim = [prose(n, 30 + n) for n in range(25)] + ["once", None], [prose(n, 50) for n in range(100, 110)]
    sides = [word_lists(aim), word_lists(held)]
    single = [collections.Counter(w for x in side for w in x) for side in sides]
    pairs = [collections.Counter(p for x in side for p in zip([None, *x], x, strict=False)) for side in sides]
    known = {w for c in single for w, n in c.items() if n >= 2}
    often = {p for c in pairs for p, n in c.items() if n >= 2}

    def loss(k, before, word):
        n = single[k][word] if word in known else sum(m for w, m in single[k].items() if w not in known)
        alone = (n + 0.5) / (single[k].total() + 0.5 * (len(known) + 1))
        history = single[k][before] if before else sum(bool(x) for x in sides[k])
        return -np.log(0.3 * alone + (0.7 * pairs[k][before, word] / max(history, 1) if (before, word) in often else 0))

    got = {r.doc_id: r for r in language_model.domain_scores(rows(spark, held), rows(spark, aim), common_share=common_share).collect()}
    assert len(got) == len(held)
    for n, x in enumerate(sides[1][:-1]):
        want = [np.mean([loss(k, *p) for p in zip([None, *x], x, strict=False)]) for k in (0, 1)]
        assert (got[n].target_loss, got[n].background_loss) == pytest.approx(want) and got[n].n_tokens == len(x)


def test_rare_words_keep_their_estimate_in_a_large_corpus(spark):
    filler = ["wave " * 50_000] * 6
    documents, target = rows(spark, ["anchor", "plough", "plough", "plough", *filler]), rows(spark, ["anchor"] * 3 + filler)
    got = {r.doc_id: r.score for r in language_model.domain_scores(documents, target).collect()}
    assert got[0] < 0 < got[1]


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [prose(n, 5 + n % 40) for n in range(600)] + [None, ""]
    documents = rows(spark, texts)
    got = mixing.mix(documents).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(documents).collect()))
    assert len(got) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in got)
    by = collections.defaultdict(int)
    for r in got:
        by[r.source_size, r.target] += r.taken
    assert len(by) == 4 and all(abs(taken - target) <= 50 for (_, target), taken in by.items())
    assert abs(sum(target for _, target in by) - sum(r.size for r in got)) < 1e-6
    assert mixing.mixed_documents(documents).count() == sum(r.copies for r in got)
    assert mixing.mix(documents.limit(0)).count() == 0


def test_lines_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [prose(n, 25) for n in range(12)]
    held = [None, "", "\n\n", "a\nb\na"]
    for _ in range(40):
        part = rng.sample(base, 3)
        part.append(part[0].replace(part[0].split()[rng.randrange(25)], "other", 1))
        held.append("\n".join([*part, "", f"  {part[1]} "]))
    first, places = {}, []
    for n, text in enumerate(held):
        for at, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line.strip(), (n, at))
                places.append((n, at, line.strip()))
    known = list(first)
    sets = [{x[k : k + 8] for k in range(max(1, len(x) - 7))} for x in known]
    pairs = [(a, b) for a in range(len(known)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    low = smallest(pairs, len(known))
    kept = {}
    for n, line in enumerate(known):
        kept[low[n]] = min(kept.get(low[n], (1 << 40, 0)), first[line])
    gone = collections.defaultdict(list)
    for n, at, line in places:
        if kept[low[known.index(line)]] != (n, at):
            gone[n].append(at)
    report = {r.doc_id: r.removed_lines for r in lines.line_report(rows(spark, held)).collect()}
    assert report == {n: gone[n] for n in range(len(held))}
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(rows(spark, held)).collect()}
    assert out == {n: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[n]) for n, t in enumerate(held)}


def test_lines_lose_outer_white_space_only(spark):
    held = [f"{a}a b{b}" for a in ["", *lines.OUTER, "\t \r"] for b in ["", *lines.OUTER, " \x0b"]]
    got = lines._lines(spark.createDataFrame([(1, "\n".join([*held, " \t", "\x0c"]))], "id long, text string")).collect()
    assert [(r.at, r.line) for r in got] == [(n, "a b") for n in range(len(held))]


def test_alike_lines_of_one_form_are_found(spark):
    # made-up lines: one form filled in 300 ways, each in two spellings
    form, rng = "The shop confirms that the order has been sent to the address below and thanks you, {} and good bye until the next time", random.Random(6)
    fills = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(24)) for _ in range(300)]
    held = [form.format(x) for x in fills] + [form.format(x) + "!?" for x in fills]
    got = {r.doc_id: r.n_removed for r in lines.line_report(rows(spark, held)).collect()}
    assert got == {n: int(n >= 300) for n in range(600)}


def test_short_alike_lines_are_proposed(spark):
    # made-up pairs of 19 and 22 characters, which share 12 of 15 runs of eight
    rng = random.Random(7)
    short = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(19)) for _ in range(2000)]
    report = lines.line_report(rows(spark, [*short, *(x + "123" for x in short)]))
    assert report.where("n_removed = 1").count() >= 0.98 * len(short)


def test_lines_that_repeat_a_pattern_are_alike_at_any_length(spark):
    held = ["-" * 32, "-" * 100, "all is well, " * 10, "all is well, " * 40]
    assert [r.n_removed for r in lines.line_report(rows(spark, held)).orderBy("doc_id").collect()] == [0, 1, 0, 1]


def test_forest_tells_secrets_from_lookalikes(spark):
    # made-up credentials and digests
    digest = lambda n: hashlib.sha1(str(n).encode()).hexdigest()
    learnt = [(f"set {'token = ' if n % 2 else 'commit '}{digest(n)} now", "a.txt", digest(n), n % 2) for n in range(200)]
    findings = spark.createDataFrame(learnt, "text string, path string, value string, real int")
    documents = rows(spark, [f"the token = {digest(-1)}", f"in commit {digest(-2)}", None, "short"])
    got = {r.doc_id: r.is_secret for r in secret_scan.scan(documents, findings).collect()}
    assert got == {0: True, 1: False}
    assert {r.is_secret for r in secret_scan.scan(documents, findings.limit(0)).collect()} == {True}


def test_values_of_secret_words_are_candidates(spark):
    # made-up passwords
    held = ["set password=Summer2024! now", 'pwd: "tr$ee.h@use#9"', "password=", "token=short", f"api_key={'a1' * 10}.", "the summer of 2024"]
    texts = rows(spark, held).selectExpr("doc_id AS id", "source AS path", "text")
    got = {(r.id, r.start, r.value) for r in secret_scan.candidates(texts, []).collect()}
    assert got == {(0, 13, "Summer2024!"), (1, 6, "tr$ee.h@use#9"), (4, 8, "a1" * 10)}


@pytest.mark.parametrize("run", [
    lambda d: bpe.encode_documents(d, tokenizer_path()), substrings.remove_repeats, jaccard.near_duplicates, lines.line_report, mixing.mix,
], ids=["encode", "passages", "similar", "lines", "mix"])
def test_repeated_rows_null_ids_and_no_rows(spark, run):
    held = rows(spark, [prose(1, 80), prose(1, 80), prose(1, 80), "a", None], [4, 4, None, None, 7])
    assert run(held).count() == 5
    assert run(held.limit(0)).count() == 0


def test_cells_of_lines_are_shuffled_once(spark, tmp_path):
    columns = [F.col("id").alias("key"), *[F.xxhash64(F.floor(F.col("id") / 3), F.lit(k)).alias(f"m{k}") for k in range(lines.VALUES)]]
    spark.range(50).select(*columns).write.parquet(f"{tmp_path}/signatures")
    signatures = spark.read.parquet(f"{tmp_path}/signatures")
    cells = lines.shared_cells(lines._cells(signatures)).join(signatures.select(F.col("key").alias("id")).hint("merge"), "id")
    cells.collect()
    assert "ReusedExchange" in cells._jdf.queryExecution().executedPlan().toString()


def test_texts_are_found_by_their_places_before_they_are_shuffled(spark):
    held = spark.range(4000).select("id", F.lit(1).alias("at"), F.concat(F.lit("line "), "id").alias("line"))
    places = spark.range(0, 4000, 100).select((F.col("id") + 7).alias("key"), "id", F.lit(1).alias("at"))
    got = {r.key: r.line for r in lines._texts(held, places).collect()}
    assert got == {n + 7: f"line {n}" for n in range(0, 4000, 100)}
