"""Lower-case tokens against the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from viewtally.config import prepare_session
from viewtally.llm import jobs, word_pairs

ODD = [None, "", " \t\r\n ", "\x00 \x1c b\x85c", "naïve CAFÉ 中文 😀 ΣΑΣ İ", "é ́", "it's IT'S 'll '", "w " * 3000, "ab" * 4000,
       "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> <|", "aꟋa 1\U00010d4a2", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_those_of_the_library(path, monkeypatch):
    monkeypatch.setattr(word_pairs, "SEGMENT_CHARS", 40)
    monkeypatch.setattr(word_pairs, "KNOWN_WORDS", 100)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        coder = word_pairs.WordPairs(file.read())
    rng = random.Random(6)
    anything = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
    texts = ["".join(anything() for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["".join(rng.choice("abcthein ") for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += ["".join(rng.choice("aehint") for _ in range(rng.randrange(60, 200))) for _ in range(200)]
    for text in texts + [t or "" for t in ODD]:
        ids = coder.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_digests_equal_those_of_the_library(spark, path, tmp_path):
    library = Tokenizer.from_file(path)
    prepare_session(spark).createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in jobs.word_token_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *digests]


def test_encoding_and_decoding_apart(spark):
    documents = prepare_session(spark).createDataFrame([(n, t, n) for n, t in enumerate(ODD)], "doc_id long, text string, ids long")
    vocabulary = word_pairs.load(spark)
    encoded = word_pairs.encode(documents, vocabulary, ["doc_id", "ids"]).select("row.doc_id", "ids")
    decoded = {r["row"]["doc_id"]: r["decoded"] for r in word_pairs.decode(encoded, vocabulary, ["doc_id"]).collect()}
    assert decoded == {r["row"]["doc_id"]: r["decoded"] for r in word_pairs.round_trip(documents, vocabulary, ["doc_id"]).collect()}
    assert word_pairs.encode(documents.limit(0), vocabulary, ["doc_id"]).isEmpty()
