"""BPE encoding and decoding with a vocabulary whose words end in a marker of their own.

A text is put into lower case and split into words; what stands between them is
dropped.  A word is held as a list of its parts and, beside it, the ranks at which
neighbouring parts merge, one for each boundary.  The lowest rank is looked for
again and again, the boundary there is deleted, and the ranks beside it are
looked up anew.  Words repeat, so each worker keeps the tokens of those it has
met.  Long runs of letters, where looking through all ranks each time would take
too long, keep their candidates in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from viewtally.llm.batches import add_results, lists

NEVER = 1 << 62
GONE = -1

#: Words of more parts than this keep their merges in a heap.
SHORT_WORD = 64
#: Words whose tokens a worker keeps.
KNOWN_WORDS = 1 << 18
#: Characters that are split into words at a time; the cut is at white space.
SEGMENT_CHARS = 1 << 18

IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
DECODED = T.StructField("decoded", T.StringType())


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte: itself, or else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in visible else next(others)) for byte in range(256)}


class UnknownCharacter(Exception):
    """A word holds a character that Python's Unicode tables don't know."""


class WordPairs(dict):
    """Encoder and decoder of one vocabulary; as a dictionary, the tokens of the words met so far."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self.library = Tokenizer.from_str(definition)
        self.numbers = model["vocab"]
        self.size = len(self.numbers)
        # For two neighbouring tokens the rank of their merge and, in the last digit to base ``size``, its token.
        self.merges = {self.numbers[left] * self.size + self.numbers[right]: rank * self.size + self.numbers[left + right]
                       for rank, (left, right) in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special_texts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.characters = byte_characters()
        texts = self.numbers | self.special
        self.texts = np.empty(max(texts.values()) + 1, object)
        self.texts[list(texts.values())] = list(texts)

    def __missing__(self, word: str) -> list[int]:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise UnknownCharacter(word)
        tokens = self.merge(word.encode().decode("latin-1").translate(self.characters))
        if len(word) <= SHORT_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = tokens
        return tokens

    def merge(self, word: str) -> list[int]:
        """Tokens of a word given as the characters of its bytes."""
        parts = [self.numbers[c] for c in word[:-1]]
        parts.append(self.numbers[word[-1] + self.word_end])
        return self._merge_long(parts) if len(parts) > SHORT_WORD else self._merge_short(parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        """``merges[i]`` belongs to the boundary between ``parts[i]`` and ``parts[i + 1]``."""
        size, find = self.size, self.merges.get
        merges = [find(left * size + right, NEVER) for left, right in zip(parts, parts[1:])]
        while merges and (lowest := min(merges)) != NEVER:
            at = merges.index(lowest)
            parts[at] = merged = lowest % size
            del parts[at + 1], merges[at]
            if at < len(merges):
                merges[at] = find(merged * size + parts[at + 1], NEVER)
            if at:
                merges[at - 1] = find(parts[at - 1] * size + merged, NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order: lowest rank first, and of equal ones the leftmost."""
        size, count = self.size, len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < count:
                merge = self.merges.get(parts[left] * size + parts[right])
                if merge is not None:
                    heapq.heappush(waiting, (merge, left, parts[left], parts[right]))

        for left in range(count - 1):
            offer(left, left + 1)
        while waiting:
            merge, left, left_part, right_part = heapq.heappop(waiting)
            right = after[left]
            if parts[left] == left_part and right < count and parts[right] == right_part:
                parts[left], parts[right] = merge % size, GONE
                after[left] = after[right]
                if after[right] < count:
                    before[after[right]] = left
                offer(before[left], left)
                offer(left, after[left])
        return [part for part in parts if part != GONE]

    def _segments(self, text: str) -> Iterator[str]:
        """The text in pieces that end before white space, where no word and no composed character goes on."""
        at = 0
        while len(text) - at > SEGMENT_CHARS:
            space = regex.compile(r"\s").search(text, at + SEGMENT_CHARS)
            if space is None:
                break
            yield text[at:space.start()]
            at = space.start()
        yield text[at:]

    def _segment(self, text: str) -> list[int]:
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma
        try:
            return list(chain.from_iterable(map(self.__getitem__, self.words.findall(lower))))
        except UnknownCharacter:
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return list(chain.from_iterable(self.merge(word) for word, _ in split))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text of any length."""
        found = [np.empty(0, np.int32)]
        for i, part in enumerate(self.special_texts.split(text) if any(map(text.__contains__, self.special)) else [text]):
            if i % 2:
                found.append(np.array([self.special[part]], np.int32))
            else:
                found.extend(np.array(self._segment(segment), np.int32) for segment in self._segments(part))
        return np.concatenate(found)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, one blank apart; numbers that stand for no token are left out."""
        known = ids[(ids >= 0) & (ids < len(self.texts))]
        return " ".join(text for text in self.texts[known] if text is not None)


class Vocabulary(NamedTuple):
    """A vocabulary that all executors can read."""

    key: str
    definition: Broadcast


def load(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """The vocabulary, broadcast once; its size is that of the file, whatever the corpus.

    ``path`` defaults to the lower-case vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return Vocabulary(uuid.uuid4().hex, spark.sparkContext.broadcast(file.read()))


_CODERS: dict[str, WordPairs] = {}


def _coder(vocabulary: Vocabulary) -> WordPairs:
    """One coder for each worker process, kept between tasks."""
    if vocabulary.key not in _CODERS:
        _CODERS.clear()
        _CODERS[vocabulary.key] = WordPairs(vocabulary.definition.value)
    return _CODERS[vocabulary.key]


def _encoded(coder: WordPairs, texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    coded = [coder.encode(text or "") for text in texts.to_pylist()]
    return coded, lists([len(ids) for ids in coded], pa.array(np.concatenate([np.empty(0, np.int32), *coded])))


def encode(documents: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``ids``, the tokens of the whole text; null and empty texts have none."""
    return add_results(documents, keep, F.col("text"), T.StructType([IDS]),
                       lambda texts: [_encoded(_coder(vocabulary), texts)[1]])


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``decoded``, the text that ``ids`` stand for; null ids give an empty text."""

    def work(ids: pa.Array) -> list[pa.Array]:
        flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        return [pa.array([_coder(vocabulary).decode(part) for part in np.split(flat, ends[:-1])], pa.string())]

    return add_results(encoded, keep, F.col("ids"), T.StructType([DECODED]), work)


def round_trip(documents: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """``row``, ``ids`` and ``decoded``, the text of just these ids, in one pass over the documents."""

    def work(texts: pa.Array) -> list[pa.Array]:
        coder = _coder(vocabulary)
        coded, ids = _encoded(coder, texts)
        return [ids, pa.array(map(coder.decode, coded), pa.string())]

    return add_results(documents, keep, F.col("text"), T.StructType([IDS, DECODED]), work)
