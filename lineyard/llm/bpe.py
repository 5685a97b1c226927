"""Byte-pair encoding and decoding of document texts with a pair occurrence index.

The distinct words of a partition are laid out as one row of symbols. An index
maps each mergeable pair to all its positions. Pairs are merged in ascending rank,
each at all its positions at once, and only the lists of the neighbouring pairs
that a merge creates are touched. The vocabulary, its merges and the rules that
split a text into words come from a tokenizer file that every executor can read.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lineyard.llm.tables import Batches, in_slices, read, texts_of
from lineyard.llm.word_table import WordTable, take_runs


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PairIndexEncoder:
    """Encodes lists of words with the merges of one tokenizer file.

    The file's tokenizer must drop white space, so that words stand alone, and
    each merged symbol must come from one merge, listed after those of its parts.
    Ascending order over all words is then the order that each word needs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        rules = Tokenizer.from_file(path)
        self._normalize = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._symbols = max(vocab.values()) + 1
        # Symbol of each character inside a word and at its end, by code point.
        letters = [c for c in vocab if len(c) == 1]
        self._inner, self._last = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for c in letters:
            self._inner[ord(c)], self._last[ord(c)] = vocab[c], vocab[c + suffix]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self._merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        made = {merged: rank for rank, (_, _, merged) in enumerate(self._merges)}
        if len(made) < len(pairs) or any(max(made.get(a, -1), made.get(b, -1)) > made[m] for a, b, m in self._merges):
            raise ValueError(f"{path}: its merges can't be applied in ascending order")
        keys = np.array([self._key(a, b) for a, b, _ in self._merges], np.int64)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _key(self, left, right):
        return left * self._symbols + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where they don't merge."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._by_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and how many each word has."""
        parts, owner, special = [], [], []
        for n, word in enumerate(words):
            for part in self._special_pattern.split(word) if "<|" in word else (word,):
                if part in self._special:
                    special.append((len(parts), self._special[part]))
                    part = ""
                parts.append(part if part.isascii() else self._normalize(part))
                owner.append(n)
        # ASCII text at most changes case when normalised, which is done in one go.
        joined = re.sub("[A-Z]+", lambda m: self._normalize(m[0]), "\n".join(parts))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        found = self._split(joined)
        number: dict[str, int] = {}
        piece = np.fromiter((number.setdefault(text, len(number)) for text, _ in found), np.int64, len(found))
        part = np.searchsorted(ends, np.fromiter((at[0] for _, at in found), np.int64, len(found)), "right")
        ids, sizes = self._merge(list(number))
        if special:
            where, tokens = np.array(special).T
            piece = np.concatenate([piece, len(sizes) + np.arange(len(tokens))])
            ids, sizes = np.concatenate([ids, tokens]), np.concatenate([sizes, np.ones(len(tokens), np.int64)])
            part = np.concatenate([part, where])
            order = np.argsort(part, kind="stable")
            piece, part = piece[order], part[order]
        counts = np.bincount(np.array(owner, np.int64)[part], sizes[piece], len(words)).astype(np.int64)
        return take_runs(ids, np.cumsum(sizes) - sizes, sizes, piece), counts

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of the pieces after all merges, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbol = np.full(len(codes) + len(pieces) + 1, -1, np.int64)  # -1 after each piece: nothing merges across it
        at = np.arange(len(codes)) + np.repeat(np.arange(len(pieces)), sizes)
        symbol[at] = self._inner[codes]
        last = np.cumsum(sizes) - 1
        symbol[at[last]] = self._last[codes[last]]
        right = np.arange(1, len(symbol) + 1)
        left = np.arange(-1, len(symbol) - 1)
        index: list[list[int]] = [[] for _ in self._merges]
        self._note(index, symbol[:-1], symbol[1:], np.arange(len(symbol) - 1))
        for rank, (a, b, merged) in enumerate(self._merges):
            if not index[rank]:
                continue
            i = np.array(index[rank], np.int64)
            index[rank] = []
            i = i[(symbol[i] == a) & (symbol[right[i]] == b)]  # else an earlier merge took one of the two
            if a == b:
                i = _apart(np.sort(i), right)
            j = right[i]
            symbol[i], symbol[j] = merged, -2
            right[i] = k = right[j]
            left[k] = i
            h = left[i]
            self._note(index, symbol[i], symbol[k], i)
            self._note(index, symbol[h], symbol[i], h)
        kept = symbol >= 0
        piece_ends = np.cumsum(kept)[np.cumsum(sizes + 1) - 1]
        return symbol[kept], np.diff(piece_ends, prepend=0)

    def _note(self, index: list[list[int]], a: np.ndarray, b: np.ndarray, at: np.ndarray) -> None:
        """Enter the positions of mergeable pairs in the index."""
        rank = self._ranks(a, b)
        can = rank >= 0
        for r, i in zip(rank[can].tolist(), at[can].tolist()):
            index[r].append(i)


def _apart(i: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of ascending positions of a pair of equal symbols, those merged from the left without overlap."""
    kept, taken = [], -1
    for at, after in zip(i.tolist(), right[i].tolist()):
        if at != taken:
            kept.append(at)
            taken = after
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def _table(path: str) -> WordTable:
    """One encoder per worker process and file; it keeps its words between tasks."""
    return WordTable(PairIndexEncoder(path).encode_words, max_words=400_000)


@lru_cache(maxsize=2)
def _tokens(path: str) -> pa.Array:
    """The text of each token id, special ones included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        tokens[number] = token
    return pa.array(tokens, pa.string())


def _with_field(df: DataFrame, name: str, kind) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != name] + [StructField(name, kind)])


def _append(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != name}
    return pa.RecordBatch.from_pydict({**kept, name: column})


def _encoded(batches: Batches, tokenizer: str, text: str, ids: str) -> Batches:
    table = _table(tokenizer)
    for batch in in_slices(batches, text):
        flat, counts = table.encode(texts_of(batch, text))
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        yield _append(batch, ids, pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32())))


def _decoded(batches: Batches, tokenizer: str, ids: str, text: str) -> Batches:
    tokens = _tokens(tokenizer)
    for batch in batches:
        lists = batch.column(ids)
        mask = lists.is_null() if lists.null_count else None
        words = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values), mask=mask)
        yield _append(batch, text, pc.binary_join(words, " "))


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as an array column.

    Special tokens are not added, but their strings in a text become their ids.
    Null and blank texts give an empty array; a column already named ``ids`` is
    replaced; rows, repeated ones included, stay as they are.
    """
    return df.mapInArrow(lambda batches: _encoded(batches, tokenizer, text, ids),
                         _with_field(df, ids, ArrayType(IntegerType())))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids: the tokens joined by one blank.

    The tokenizer file has no decoder of its own, so word ends stay marked. Null
    gives null, an empty array an empty text.
    """
    return df.mapInArrow(lambda batches: _decoded(batches, tokenizer, ids, text), _with_field(df, text, StringType()))


def round_trip(df: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of documents: ``encode`` and ``decode`` in one pass of the texts."""
    def run(batches: Batches) -> Batches:
        for batch in _decoded(_encoded(batches, tokenizer, "text", "ids"), tokenizer, "ids", "decoded"):
            yield batch.select(["doc_id", "ids", "decoded"])

    return df.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return the counts and digests of both results."""
    return round_trip(read(spark, tables_dir, "documents"), default_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
