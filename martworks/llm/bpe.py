"""Byte-pair encoding and decoding with cuts at byte pairs that no token holds.

A merge can only join two neighbouring bytes if some token of the vocabulary
holds them side by side.  Every other byte pair is a certain cut: the fragments
between such cuts are encoded on their own and their ids concatenated.  New
fragments of a batch are merged together, one pass over arrays per merge step;
fragments and words met before come from a bounded cache.

The tokenizer file is a published JSON description of a vocabulary with word
ends, which drops white space and lower-cases text.  It is read where the job
is started and travels with the tasks.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 200_000
_GONE = np.iinfo(np.int64).max
_ODD_SPACES = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and certain cuts of a tokenizer file with word ends."""

    def __init__(self, description: str) -> None:
        told = json.loads(description)
        model = told["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.pattern = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters = byte_letters()
        size = 1 + max(self.tokens)
        self.inner = np.array([self.ids[c] for c in letters])
        self.final = np.array([self.ids[c + self.suffix] for c in letters])
        pairs = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"]]
        keys = np.array([a * size + b for a, b, _ in pairs], np.int64)
        order = np.argsort(keys)
        self.size, self.keys, self.ranks = size, keys[order], order
        self.made = np.array([c for _, _, c in pairs], np.int64)
        at = {c: b for b, c in enumerate(letters)}
        self.joined = np.zeros((256, 256), bool)
        for token in self.ids:
            held = [at[c] for c in token.removesuffix(self.suffix)]
            self.joined[held[:-1], held[1:]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and for each id the position of its word."""
        spelled = list(map(str.encode, words))
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        held = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.cumsum(lengths)
        symbols, word = self.inner[held], np.repeat(np.arange(len(words)), lengths)
        symbols[ends - 1] = self.final[held[ends - 1]]
        certain = ~self.joined[held[:-1], held[1:]] | (word[:-1] != word[1:])
        fragment = np.concatenate([[0], np.cumsum(certain)])
        ids, fragment_of = self._merged(symbols, fragment)
        return ids, word[np.flatnonzero(np.concatenate([[True], certain]))][fragment_of]

    def _merged(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join symbols within each fragment, the earliest learnt merge first, until none applies."""
        done = []
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _GONE)
            rank = np.append(rank, _GONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            open_ = best != _GONE
            joins = np.flatnonzero((rank == best) & open_)
            # of overlapping equal pairs (aaa), every second one from the left joins
            run = np.arange(len(joins))
            fresh = np.append(True, np.diff(joins) > 1)[: len(joins)]
            joins = joins[(run - np.maximum.accumulate(np.where(fresh, run, 0))) % 2 == 0]
            symbols[joins] = self.made[rank[joins]]
            done.append((symbols[~open_], owner[~open_]))
            open_[joins + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        ids, owners = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owners, kind="stable")
        return ids[order], owners[order]


class Encoder:
    """Encodes texts, with words met before looked up rather than merged again."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.split = regex.compile(vocabulary.pattern + "|\n")
        self._start()

    def _start(self) -> None:
        self.known: dict[str, str] = {}
        self.spelled: dict[str, str] = {}
        for text, number in self.vocabulary.special.items():
            self.known[text], self.spelled[text] = str(number), text

    def _chunks(self, text: str) -> list[str]:
        """Parts between white space; the strings of special tokens stand alone."""
        if self.marks and "<|" in text and self.marks.search(text):
            out: list[str] = []
            for part in self.marks.split(text):
                out += [part] if part in self.vocabulary.special else self._chunks(part) if part else []
            return out
        if _ODD_SPACES.search(text):
            return [x for x in _SPACES.split(text) if x]
        return text.split()

    def _learn(self, chunks: list[str]) -> None:
        if not chunks:
            return
        v = self.vocabulary
        joined = "\n".join(chunks)
        plain = joined if joined.isascii() else unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        words = self.split.findall(plain.lower())
        breaks = np.fromiter(map("\n".__eq__, words), bool, len(words))
        ids, word = v.encode(words)
        chunk = np.cumsum(breaks)[word]
        real = ~breaks[word]
        found = ids[real].tolist()
        cuts = np.searchsorted(chunk[real], np.arange(len(chunks) + 1)).tolist()
        numbers, tokens = list(map(str, found)), list(map(v.tokens.__getitem__, found))
        for text, a, b in zip(chunks, cuts, cuts[1:], strict=False):
            self.known[text] = " ".join(numbers[a:b])
            self.spelled[text] = " ".join(tokens[a:b])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """For each text, its ids in decimal and its decoded tokens, each joined by one space."""
        chunks = [self._chunks(text or "") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self._start()
        known = self.known
        self._learn(list(set().union(*chunks).difference(known)))
        for part in chunks:
            yield " ".join(map(known.__getitem__, part)), " ".join(map(self.spelled.__getitem__, part))


def _groups(texts: pa.Array, most: int = 1 << 19) -> Iterator[list[str | None]]:
    """Texts in runs of about ``most`` characters."""
    held, size = [], 0
    for value in texts:
        held.append(value.as_py())
        size += len(held[-1] or "")
        if size > most:
            yield held
            held, size = [], 0
    yield held


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids and decoded text of every whole text, one row per input row.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (tokens of the
    ids joined by one space, special tokens included).  A null text counts as
    empty and has no ids; ids repeat as the input repeats them; other columns of
    the input, whatever their names, are not read.
    """
    def reshape(ids: list[str], decoded: list[str]) -> dict:
        return {"ids": pa.array([list(map(int, x.split())) for x in ids], pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())}

    return _encoded(documents, tokenizer_path, id_column, text_column, reshape, "ids array<int>, decoded string")


def token_digests(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count and SHA-256 of ids and decoded text, for comparing two encodings.

    ``ids_sha256`` is taken over the decimal ids joined by one space,
    ``decoded_sha256`` over the decoded text in UTF-8.  Rows as in
    :func:`encode_documents`.
    """
    def reshape(ids: list[str], decoded: list[str]) -> dict:
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        return {
            "n_tokens": pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()),
            "ids_sha256": pa.array(map(digest, ids), pa.string()),
            "decoded_sha256": pa.array(map(digest, decoded), pa.string()),
        }

    return _encoded(documents, tokenizer_path, id_column, text_column, reshape, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(documents, tokenizer_path, id_column, text_column, reshape, columns):
    description = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(Vocabulary(description.value))
            first = 0
            for texts in _groups(batch.column(1)):
                if texts:
                    ids, decoded = map(list, zip(*encoder.encode(texts), strict=True))
                    yield pa.RecordBatch.from_pydict({id_column: batch.column(0).slice(first, len(texts))} | reshape(ids, decoded))
                first += len(texts)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, {columns}")


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Replace ``ids_column`` by ``decoded``: the tokens of its ids joined by one space.

    Null ids give a null text, no ids an empty one.  An id outside the
    vocabulary has no token and is passed over.
    """
    tokens = Vocabulary(read_vocabulary(tokenizer_path)).tokens
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("string")
    def decode(ids):
        names = table.value
        return ids.map(lambda x: None if x is None else " ".join(names[i] for i in x if i in names))

    return encoded.withColumn("decoded", decode(F.col(ids_column))).drop(ids_column)
