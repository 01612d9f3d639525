"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded from how its kinds of characters follow each other and how much of it
repeats earlier words of the document.  A gated attention network weighs the
passages, and a logistic layer scores the weighted sum, so that one bad passage
among many good ones can be told apart from a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.text import Piece, pieces, sequences, words

PASSAGE_BYTES = 800
MOST_LABELLED = 6000
KINDS = 20
FEATURES = KINDS * KINDS + 3
HIDDEN = 24


def _kinds() -> np.ndarray:
    """The kind of each byte: vowel, consonant (upper and lower case), digit, space, line end, common marks, rest."""
    kind = np.full(256, 19, np.uint8)
    for number, letters in enumerate(("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!?", "*#", "$%&", "|", "<>", "{}[]()", "=+-_/\\", ":;", "\"'`")):
        kind[[ord(c) for c in letters]] = number
    kind[128:] = 18
    return kind


_KIND = _kinds()


def passage_features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a piece, and the row of each; every row has at least one passage."""
    sizes = np.diff(piece.offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    place = np.arange(len(piece.data)) - np.repeat(piece.offsets[:-1], sizes)
    passage = np.repeat(first, sizes) + place // PASSAGE_BYTES
    kind = _KIND[piece.data].astype(np.int64)
    inner = passage[1:] == passage[:-1]
    code = (passage[1:] * KINDS + kind[1:]) * KINDS + kind[:-1]
    pairs = np.bincount(code[inner], minlength=total * KINDS * KINDS).reshape(total, -1)
    length = np.maximum(1, np.bincount(passage, minlength=total))[:, None]
    found = words(piece)
    n_words = np.maximum(1, np.bincount(passage[found.start], minlength=total))
    again = np.zeros(total)
    triples = sequences(found.hashes, 3)
    if len(triples):
        row = found.row[: len(triples)]
        keys = triples ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        again = np.bincount(passage[found.start[: len(triples)]][repeated], minlength=total)
    more = np.stack([again / n_words, n_words / length[:, 0], np.log1p(length[:, 0]) / 10], axis=1)
    return np.concatenate([np.sqrt(pairs / length), more], axis=1).astype(np.float32), np.repeat(np.arange(piece.rows), counts)


class Model(NamedTuple):
    """Encoder, the two halves of the gated attention, and the output layer."""

    encoder: np.ndarray
    bias: np.ndarray
    view: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _pooled(model: Model, features: np.ndarray, row: np.ndarray, rows: int):
    """Scores of the rows, with what the gradient needs; ``row`` is sorted."""
    x = (features - model.mean) / model.spread
    h = np.tanh(x @ model.encoder + model.bias)
    view, gate = np.tanh(h @ model.view), 1 / (1 + np.exp(-(h @ model.gate)))
    raw = (view * gate) @ model.attention
    start = np.searchsorted(row, np.arange(rows))
    weight = np.exp(raw - np.maximum.reduceat(raw, start)[row])
    weight /= np.add.reduceat(weight, start)[row]
    bag = np.add.reduceat(weight[:, None] * h, start, axis=0)
    logit = np.clip(bag @ model.output[:-1] + model.output[-1], -30, 30)
    return 1 / (1 + np.exp(-logit)), (x, h, view, gate, weight, bag)


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, seed: int = 5) -> Model:
    """Fit the network by Adam on whole bags; both labels weigh the same."""
    rng = np.random.default_rng(seed)
    features = np.concatenate(bags)
    width = features.shape[1]
    small = lambda *shape: rng.standard_normal(shape) * shape[0] ** -0.5
    model = Model(small(width, HIDDEN), np.zeros(HIDDEN), small(HIDDEN, HIDDEN), small(HIDDEN, HIDDEN), small(HIDDEN), np.zeros(HIDDEN + 1), features.mean(0), features.std(0) + 0.02)
    if len(np.unique(labels)) < 2:
        model.output[-1] = 4.0 if labels.all() else -4.0
        return model
    balance = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model[:6]]
    for step in range(1, steps + 1):
        chosen = rng.permutation(len(bags))[:256]
        row = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
        score, (x, h, view, gate, weight, bag) = _pooled(model, np.concatenate([bags[i] for i in chosen]), row, len(chosen))
        error = (score - labels[chosen]) * balance[chosen] / len(chosen)
        to_bag = error[:, None] * model.output[:-1]
        to_weight = (to_bag[row] * h).sum(1)
        to_raw = weight * (to_weight - np.add.reduceat(weight * to_weight, np.searchsorted(row, np.arange(len(chosen))))[row])
        to_view = to_raw[:, None] * model.attention * gate * (1 - view**2)
        to_gate = to_raw[:, None] * model.attention * view * gate * (1 - gate)
        to_h = (weight[:, None] * to_bag[row] + to_view @ model.view.T + to_gate @ model.gate.T) * (1 - h**2)
        slopes = (x.T @ to_h + 1e-4 * model.encoder, to_h.sum(0), h.T @ to_view, h.T @ to_gate, (view * gate).T @ to_raw, np.append(bag.T @ error, error.sum()))
        for value, slope, (mean, square) in zip(model, slopes, moments, strict=False):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(id_column: str | Column) -> Column:
    """True for the third of ids that is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False)) if isinstance(id_column, str) else F.crc32(id_column.cast("string")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most_labelled: int = MOST_LABELLED) -> Model:
    """Train on at most ``most_labelled`` labelled documents outside the held-out third.

    The sample is drawn by a hash of the id; all passages of its texts are
    learnt from.  Rows without a label or an id are passed over, as are labels of ids that have no document; of several labels
    of one id the smallest counts.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
    known = known.groupBy(F.col(id_column).alias("labelled")).agg(F.min(label_column).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(most_labelled))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                features, row = passage_features(piece)
                parts = np.split(features, np.searchsorted(row, np.arange(1, piece.rows)))
                yield pa.RecordBatch.from_arrays([batch["label"].slice(piece.first, piece.rows), pa.array([p.tobytes() for p in parts], pa.binary())], ["label", "passages"])

    found = texts.join(sample, F.col("id") == F.col("labelled")).select("text", "label").mapInArrow(encode, "label int, passages binary").toArrow()
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["passages"].to_pylist()]
    if not bags:
        return train([np.zeros((1, FEATURES), np.float32)], np.ones(1))
    order = np.lexsort((np.array([float(b.sum()) for b in bags]), [len(b) for b in bags]))
    return train([bags[i] for i in order], found["label"].to_numpy()[order])


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability of good quality for every whole text: ``doc_id``, ``score``, one row per input row.

    Null and empty texts are one passage without characters.  Only the text is
    read for the score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                features, row = passage_features(piece)
                value = _pooled(model, features, row, piece.rows)[0]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, piece.rows), pa.array(value.astype(np.float64))], ["doc_id", "score"])

    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def predictions(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score of every document with ``held_out`` and ``predicted`` (1 from a score of 0.5)."""
    scored = score(documents, fit(documents, labels, **options))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The documents scored at least ``least``, with all their columns; the score reads the text where it lies."""
    model = fit(documents, labels, id_column, text_column)

    @F.pandas_udf("boolean")
    def good(text):
        parts = [np.zeros(0)]
        for piece in pieces(pa.array(text, pa.large_string(), from_pandas=True)):
            features, row = passage_features(piece)
            parts.append(_pooled(model, features, row, piece.rows)[0])
        return pd.Series(np.concatenate(parts) >= least)

    return documents.where(good(F.col(text_column).cast("string")))
