"""Scanning texts for secrets, with a random forest that sorts out false positives.

Every run of sixteen or more characters that keys are made of is a candidate, and
so is every value of eight or more bytes without white space that a text assigns to
a name such as "password".  What it looks like and what stands around it become features: its
length, how its characters change between kinds, how much of it words of the
corpus cover, the path of its document, and the words before it.  The forest
learns from labelled findings, such as those of an earlier review.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.text import pieces

LEAST_LENGTH = 16
LEAST_NAMED = 8
WORD_SHARE = 1e-4
MOST_FINDINGS = 20_000
TREES, DEPTH = 40, 8
CONTEXT_BYTES = 48

_TOKEN = np.zeros(256, bool)
_TOKEN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]] = True
# Words that name what follows them as a secret, and words that name it as something else.
SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "credential", "bearer")
OTHER_WORDS = ("commit", "sha", "checksum", "etag", "md5", "digest", "hash", "uuid", "revision", "id", "version")
# A secret word, the rest of its name, = or :, and a value in quotes or up to the next white space.
_NAMED = re.compile(
    rb"(?:%s)[\w-]{0,32}[\"']?[ \t]{0,8}[=:][ \t]{0,8}(?:\"([^\s\"]{%d,})\"|'([^\s']{%d,})'|([^\s\"']\S{%d,}))"
    % ("|".join(SECRET_WORDS).encode(), LEAST_NAMED, LEAST_NAMED, LEAST_NAMED - 1), re.IGNORECASE,
)
TEST_PATHS = ("test", "example", "sample", "mock", "fixture", "doc")


def dictionary(texts: DataFrame, share: float = WORD_SHARE) -> list[str]:
    """Lower-case words of three letters and more that make up at least ``share`` of all words of ``text``.

    At most the reciprocal of ``share`` words can do so.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) >= 3")
    counts = words.groupBy("word").count()
    total = words.count()
    return [r.word for r in counts.where(F.col("count") >= max(2.0, total * share)).select("word").orderBy("word").toLocalIterator()]


def _features(value: str, before: str, path: str, known: re.Pattern | None) -> list[float]:
    kinds = ["u" if c.isupper() else "l" if c.islower() else "d" if c.isdigit() else "s" for c in value]
    n = len(value)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(1, n - 1)
    counts = {c: value.count(c) for c in set(value)}
    entropy = -sum(k / n * math.log2(k / n) for k in counts.values())
    covered = sum(len(m) for m in known.findall(value.lower())) / n if known else 0.0
    words = re.findall(r"[a-z0-9]+", before.lower())[-3:]
    near = " ".join(words)
    return [
        float(n), changes, entropy, entropy / math.log2(max(2, n)), covered,
        *(kinds.count(k) / n for k in "ulds"), float(re.fullmatch(r"[0-9a-fA-F]+", value) is not None),
        float(any(w in near for w in SECRET_WORDS)), float(any(w in words for w in OTHER_WORDS)),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(any(w in path.lower() for w in TEST_PATHS)), float(path.count("/")),
    ]


def _named(data: bytes, offsets: np.ndarray) -> set[tuple[int, int]]:
    """Where values assigned to secret words start and end; closing marks after a run of key characters are left out."""
    found = set()
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        for match in _NAMED.finditer(data, first, last):
            start, end = match.span(match.lastindex)
            bare = data[start:end].rstrip(b".,;:!?)]}")
            if len(bare) >= LEAST_LENGTH and _TOKEN[np.frombuffer(bare, np.uint8)].all():
                end = start + len(bare)
            found.add((start, end))
    return found


def candidates(texts: DataFrame, words: list[str]) -> DataFrame:
    """Every candidate of rows (``id``, ``path``, ``text``): ``id``, ``start``, ``value``, ``features``.

    ``start`` counts bytes of the UTF-8 text.  A candidate of any length is
    reported whole.
    """
    pattern = "|".join(map(re.escape, sorted(words, key=len, reverse=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile(pattern) if pattern else None
        for batch in batches:
            paths = batch["path"]
            for piece in pieces(batch["text"]):
                inside = _TOKEN[piece.data]
                edges = np.zeros(len(inside) + 1, bool)
                edges[1:-1] = inside[1:] != inside[:-1]
                edges[piece.offsets] = True
                cuts = np.flatnonzero(edges)
                long = np.flatnonzero((np.diff(cuts) >= LEAST_LENGTH) & inside[cuts[:-1]]) if len(cuts) > 1 else np.zeros(0, np.int64)
                data = piece.data.tobytes()
                spans = _named(data, piece.offsets) | set(zip(cuts[:-1][long].tolist(), cuts[1:][long].tolist(), strict=True))
                start, end = np.array(sorted(spans), np.int64).reshape(-1, 2).T
                row = np.searchsorted(piece.offsets, start, side="right") - 1
                first = piece.offsets[row]
                values = [data[a:b].decode() for a, b in zip(start, end, strict=True)]
                around = [data[max(f, a - CONTEXT_BYTES) : a].decode(errors="ignore") for f, a in zip(first, start, strict=True)]
                where = [paths[int(piece.first + r)].as_py() or "" for r in row]
                found = [_features(v, b, p, known) for v, b, p in zip(values, around, where, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(piece.first + row)), pa.array(start - first, pa.int64()), pa.array(values, pa.string()), pa.array(found, pa.list_(pa.float64())),
                ], ["id", "start", "value", "features"])

    return texts.select("id", "path", "text").mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, start long, value string, features array<double>")


def fit(findings: DataFrame, words: list[str], most_findings: int = MOST_FINDINGS) -> RandomForestClassificationModel | None:
    """Train on labelled findings: ``text``, ``path``, ``value`` and ``real`` (1: a secret).

    At most ``most_findings`` rows are used, drawn by a hash of the text.  Values
    that are no candidate teach nothing; without any finding there is no model.
    """
    drawn = findings.where("text is not null and value is not null and real is not null").orderBy(F.xxhash64("text", "value"), "text").limit(most_findings)
    known = drawn.select(F.struct(F.col("value").alias("wanted"), F.col("real").cast("double").alias("label")).alias("id"), F.coalesce("path", F.lit("")).alias("path"), "text")
    rows = candidates(known, words).where("value = id.wanted").select("id.label", array_to_vector("features").alias("features"))
    rows = rows.repartition(8).cache()
    try:
        if not rows.take(1):
            return None
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=9, minInstancesPerNode=2, featureSubsetStrategy="sqrt")
        return forest.fit(rows)
    finally:
        rows.unpersist()


def scan(documents: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """Every candidate of the documents with the probability that it is a secret.

    Returns ``doc_id``, ``start`` (byte of the text), ``length``, ``shown`` (its
    first four characters), ``value_sha256``, ``probability`` and ``is_secret``
    (a probability of at least 0.5); secrets themselves are not repeated.
    Null and empty texts have no candidates, a null path counts as empty.
    Repeated rows report their candidates each.  Without usable findings the
    probability is null and ``is_secret`` true: every candidate is left to
    review.  Other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"), F.col(text_column).cast("string").alias("text"))
    words = dictionary(texts)
    found = candidates(texts, words).withColumnRenamed("features", "held")
    model = fit(findings, words)
    if model:
        found = model.transform(found.withColumn("features", array_to_vector("held"))).withColumn("chance", vector_to_array("probability")[1])
    else:
        found = found.withColumn("chance", F.lit(None).cast("double"))
    return found.select(
        F.col("id").alias("doc_id"), "start", F.length("value").alias("length"), F.substring("value", 1, 4).alias("shown"), F.sha2("value", 256).alias("value_sha256"),
        F.col("chance").alias("probability"), F.coalesce(F.col("chance") >= 0.5, F.lit(True)).alias("is_secret"),
    )
