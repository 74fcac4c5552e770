"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves, down to short leaves.  Two neighbours join by
encoding the text around their seam again, in a window that grows until it
ends at places where the tokens outside provably stay as they are.  Decoding
concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.batches import add_results, lists

#: How the vocabularies split a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A place between pieces whatever stands before and after it: every piece
#: that holds a letter ends with one, and takes in all letters that follow.
SEAM = regex.compile(r"(?<=\p{L})(?=\P{L})")

LEAF_CHARS = 4096
FIRST_WINDOW = 32
LEAF_TOKENS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS, leaf_tokens: int = LEAF_TOKENS):
        self.leaf_chars, self.leaf_tokens = leaf_chars, leaf_tokens
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        by_rank = sorted(ranks.items(), key=lambda item: item[1])
        for token, rank in by_rank:
            self.sizes[rank] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_rank), np.uint8)

    def encode_leaf(self, text: str) -> np.ndarray:
        return np.array(self.leaf.encode_ordinary(text), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text of any length."""
        if len(text) <= self.leaf_chars:
            return self.encode_leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Token ids of ``left + right`` from those of both.

        The window reaches back to the last seam in the left text and on to
        the first one in the right text.  Tokens before the one and after the
        other depend only on text that the join leaves as it was.
        """
        reach, start = FIRST_WINDOW, None
        while start is None:
            near = max(0, len(left) - reach)
            start = max((m.start() for m in SEAM.finditer(left, near)), default=None if near else 0)
            reach *= 2
        reach, end = FIRST_WINDOW, None
        while end is None:
            found = SEAM.search(right, 0, min(reach, len(right)))
            end = found.start() if found else None if reach < len(right) else len(right)
            reach *= 2
        kept = len(left_ids) - len(self.encode_leaf(left[start:]))
        replaced = len(self.encode_leaf(right[:end]))
        return np.concatenate([left_ids[:kept], self.encode_leaf(left[start:] + right[:end]), right_ids[replaced:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) > self.leaf_tokens:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[places].tobytes()


class Vocabulary(NamedTuple):
    """A vocabulary that all executors can read."""

    key: str
    ranks: Broadcast


def load(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """The vocabulary, broadcast once; its size is that of the file, whatever the corpus.

    ``path`` defaults to the multilingual vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return Vocabulary(uuid.uuid4().hex, spark.sparkContext.broadcast(read_ranks(path)))


_CODERS: dict[str, BytePairs] = {}


def _coder(vocabulary: Vocabulary) -> BytePairs:
    """One coder for each worker process, kept between tasks."""
    if vocabulary.key not in _CODERS:
        _CODERS.clear()
        _CODERS[vocabulary.key] = BytePairs(vocabulary.ranks.value)
    return _CODERS[vocabulary.key]


def encode(documents: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``ids``, the tokens of the whole text; null and empty texts have none."""

    def work(texts: pa.Array) -> list[pa.Array]:
        coder = _coder(vocabulary)
        coded = [coder.encode(text or "") for text in texts.to_pylist()]
        return [lists([len(ids) for ids in coded], pa.array(np.concatenate([np.empty(0, np.int32), *coded])))]

    return add_results(documents, keep, F.col("text"), T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]), work)


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""

    def work(ids: pa.Array) -> list[pa.Array]:
        coder = _coder(vocabulary)
        flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        return [pa.array([coder.decode(part) for part in np.split(flat, ends[:-1])], pa.binary())]

    return add_results(encoded, keep, F.col("ids"), T.StructType([T.StructField("decoded", T.BinaryType())]), work)


def encode_checked(documents: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row``, ``ids`` and ``decodes``, whether the ids decode to the text again; each text is sent to Python once."""

    def work(texts: pa.Array) -> list[pa.Array]:
        coder = _coder(vocabulary)
        values = [text or "" for text in texts.to_pylist()]
        coded = [coder.encode(text) for text in values]
        ids = lists([len(ids) for ids in coded], pa.array(np.concatenate([np.empty(0, np.int32), *coded])))
        return [ids, pa.array([coder.decode(ids) == text.encode() for ids, text in zip(coded, values)], pa.bool_())]

    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decodes", T.BooleanType())])
    return add_results(documents, keep, F.col("text"), fields, work)
