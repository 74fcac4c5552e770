"""Benchmark search, tokens, quality, toxicity, shards and archives.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir, prepare_session
from viewtally.llm import byte_pairs, decontaminate, quality, sharding, toxicity, warc

ODD = [None, "", " \t\r\n ", "a", "\x00 \x1c b c", "naïve CAFÉ 中文 😀", "w " * 3000]


def test_benchmark_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    word = lambda: rng.choice("abcdé") + rng.choice(["", "1"])
    items = [(n, " ".join(word() for _ in range(rng.choice([1, 2, 5, 13, 14, 30])))) for n in range(12)]
    items += [(3, "A b; A b"), (None, "c"), (50, None), (51, "--")]
    texts = [" ".join(word() for _ in range(80)) for _ in range(20)]
    texts += [f"X {text.upper()} y {text}" for _, text in items if text] + ODD
    session = prepare_session(spark)
    documents = session.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = session.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    for block in (1 << 20, 60):  # one pass, and many
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = decontaminate.contamination(decontaminate.find_benchmark_text(spark, documents, benchmark, documents.columns))
        for row in found.collect():
            own, hit, names = words(texts[row["row"]["doc_id"]]), set(), set()
            for item, text in items:
                other = words(text)
                size = min(13, len(other))
                windows = {tuple(other[a:a + size]) for a in range(len(other) - size + 1)} if size else ()
                for at in range(len(own) - size + 1):
                    if tuple(own[at:at + size]) in windows:
                        hit.update(range(at, at + size))
                        names.update([] if item is None else [str(item)])
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(names))
            assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own)) and row["row"]["items"] == "kept"


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_joined_halves_equal_the_whole(ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, rng = byte_pairs.BytePairs(ranks, leaf_chars=3, leaf_tokens=2), random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "'re", "'", "r", "!", "é", "1", "22", "　", "中", "'s", "ing", "\t", "😀", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(4000)] + ["a" * 300, " " * 300, "<|endoftext|>"]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_tokens_decode_to_every_text(spark, ranks):
    documents = prepare_session(spark).createDataFrame([(n, t, n) for n, t in enumerate(ODD)], "doc_id long, text string, ids long")
    vocabulary = byte_pairs.load(spark)
    encoded = byte_pairs.encode(documents, vocabulary, ["doc_id", "ids"]).select("row.doc_id", "ids")
    decoded = byte_pairs.decode(encoded, vocabulary, ["doc_id"])
    assert {r["row"]["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == {n: t or "" for n, t in enumerate(ODD)}
    assert byte_pairs.encode(documents.limit(0), vocabulary, ["doc_id"]).isEmpty()
    checked = byte_pairs.encode_checked(documents, vocabulary, ["doc_id", "ids"]).select("row.doc_id", "ids", "decodes")
    assert sorted(checked.collect()) == sorted((*row, True) for row in encoded.collect())


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "b", "#c", "dé\n", "e\n\n"], k=rng.randrange(60))) for _ in range(60)] + ODD + ["x y\nx y\nx y"]
    table = prepare_session(spark).createDataFrame([(n, t, None if n % 5 else "en", f"s{n % 2}") for n, t in enumerate(texts)],
                                                   "doc_id long, text string, lang string, source string")
    found = quality.judge(spark, table).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in (line.strip(" \t\n\x0b\f\r") for line in text.split("\n")) if x]
        whole_lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        windows = Counter(tuple(words[n:n + 8]) for n in range(len(words) - 7))
        repeated = {k for n in range(len(words) - 7) if windows[tuple(words[n:n + 8])] > 1 for k in range(n, n + 8)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(whole_lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality.judge(spark, table.limit(0)).isEmpty()


def test_limits_follow_each_source(spark):
    """One source is full of symbols by nature; the other is not, and there such a text is out."""
    plain, marked = " ".join(f"word{n}" for n in range(40)), " ".join(f"#w{n}" for n in range(40))
    rows = [(n, f"{plain} {n}", "en", "prose") for n in range(300)] + [(n, f"{marked} {n}", "en", "code") for n in range(300, 600)]
    table = prepare_session(spark).createDataFrame([*rows, (600, marked, "en", "prose")], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark, table).collect()}
    assert [doc for doc, keep in kept.items() if not keep] == [600]


def test_a_small_source_has_its_own_limits(spark):
    """A few dozen documents full of symbols stay beside much prose of the language, and a plain outlier among few is out."""
    plain, marked = " ".join(f"word{n}" for n in range(40)), " ".join(f"#w{n}" for n in range(40))
    rows = [(n, f"{plain} {n}", "en", "prose") for n in range(300)] + [(n, f"{marked} {n}", "en", "code") for n in range(300, 330)]
    rows += [(n, f"{plain} {n}", "en", "letters") for n in range(330, 360)] + [(360, marked, "en", "letters")]
    table = prepare_session(spark).createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.judge(spark, table).collect() if not r["kept"]] == [360]


def test_each_measure_alone_rejects_an_outlier(spark):
    """Texts that pass the base rules are out for one unusual measure each."""
    lines = lambda n: [f"word{n} other{k} thing{n + k}" for k in range(40)]
    passage = " ".join(f"again{k}" for k in range(10))
    unusual = {
        "symbol_share": "\n".join(lines(900)).replace("w", "#"),
        "dup_line_share": "\nsimilar\n".join(lines(901)),
        "repeat_share": " ".join([*lines(902), passage, passage]),
        "word_length": " ".join(f"{'long' * 3}{k}" for k in range(60)),
        "short words": " ".join(chr(0x4E00 + k) for k in range(60))}
    rows = [(str(n), "\n".join(lines(n)), "en", "s") for n in range(300)] + [(name, text, "en", "s") for name, text in unusual.items()]
    table = prepare_session(spark).createDataFrame(rows, "doc_id string, text string, lang string, source string")
    found = {r["doc_id"]: r for r in quality.judge(spark, table).collect()}
    assert {doc for doc, r in found.items() if not r["kept"]} == set(unusual)
    for name in unusual:
        row = found[name]
        beyond = {m for m in quality.SPREADS if row[m] > row[f"max_{m}"]} | {
            "short words" for m in quality.TWO_SIDED if row[m] < row[f"min_{m}"]}
        assert not row["base_failed"] and beyond == {name}


def test_toxicity_on_held_out_documents(spark, sf001):
    """Held-out labels are met on texts never learnt from; made-up insults with inserted marks count too."""
    session = prepare_session(spark)
    documents, labels = session.read.parquet(f"{sf001}/documents.parquet"), session.read.parquet(f"{sf001}/labels.parquet")
    model = toxicity.fit(documents, labels)
    scored = toxicity.score(spark, documents, model, ["doc_id"]).select("row.doc_id", "score").join(
        labels.where("toxic is not null"), "doc_id").where(toxicity.is_held_out(F.col("doc_id")))
    right = scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.95 * scored.count()
    values = model.score([b"you are an idiot", b"you i-d-i-o-t", b"s t u p i d", b"the menu of today", b"", b"a b"], {})
    assert (values[:3] >= 0.5).all() and (values[3:] < 0.5).all()


def test_altered_short_insults_and_toxic_documents_are_found(spark, sf001):
    """Made-up alterations: a digit for any inner letter, and two more letters at any two inner places."""
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    session = prepare_session(spark)
    documents, labels = session.read.parquet(f"{folder}/documents.parquet"), session.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(documents, labels)
    held_out = documents.join(labels.where("toxic = 1"), "doc_id").where(toxicity.is_held_out(F.col("doc_id")))
    assert toxicity.score(spark, held_out, model, ["doc_id"]).where("score >= 0.5").count() >= 0.85 * held_out.count()
    insults = ["scum", "idiot", "moron", "clown", "trash", "loser"]
    digits = [f"you {w[:at]}1{w[at + 1:]} there" for w in insults for at in range(1, len(w) - 1)]
    longer = [f"you {w[:a]}q{w[a:b]}q{w[b:]} there" for w in insults for b in range(2, len(w)) for a in range(1, b)]
    assert (model.score([t.encode() for t in digits], {}) >= 0.5).all()
    assert (model.score([t.encode() for t in longer], {}) >= 0.5).mean() >= 0.75


def test_no_word_that_could_be_toxic_is_skipped():
    """The bound never settles a word to which the machine gives a positive value."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 9)))
    texts = [" ".join(word() for _ in range(30)) for _ in range(400)]
    model = toxicity.train([(t + " zyxwv" * (n % 3 == 0)).encode() for n, t in enumerate(texts)], [int(n % 3 == 0) for n in range(400)])
    near = ["zyxwv", "zy1wv", "zayxbwv", "zyxw", "yxwv", "zzzzzzzzzzzz", *(word() for _ in range(500))]
    words = toxicity.words_of([" ".join(near).encode()])
    names = words.symbols.tobytes().split(b"\0")[1:-1]
    toxic = toxicity.decide(names, model.landmarks, model.weights) + model.bias > 0
    assert toxic.any() and model.may_be_toxic(words)[:len(names)][toxic].all()
    assert model.close_to_toxic(names)[toxic].all() and not model.close_to_toxic(names).all()


def test_toxicity_without_labels_or_texts(spark):
    session = prepare_session(spark)
    documents = session.createDataFrame([(n, t, 1.0) for n, t in enumerate(ODD)], "doc_id long, text string, score double")
    labels = session.createDataFrame([(0, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score(spark, documents, toxicity.fit(documents, labels), documents.columns).collect()
    assert [r["score"] for r in found] == [0.0] * len(ODD)


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 10, 97, 1000])
def test_places_are_a_permutation(spark, rows):
    session = prepare_session(spark)
    table = session.range(rows).withColumnRenamed("id", "row_no")
    places = [r[0] for r in table.select(F.expr(sharding.permuted("row_no", max(1, rows), 9))).collect()]
    assert sorted(places) == list(range(rows)) and (rows < 90 or places != sorted(places))


def test_shards_do_not_depend_on_partitions(spark):
    session = prepare_session(spark)
    rows = [(n * 3, "t" * (n % 7)) for n in range(100)] + [(None, None), (4, "é"), (4, "é")]
    table = session.createDataFrame(rows, "doc_id long, text string")
    first = sorted(sharding.document_shards(spark, table.repartition(7)).collect(), key=str)
    assert first == sorted(sharding.document_shards(spark, table.coalesce(1)).collect(), key=str)
    counts = Counter(r["shard"] for r in first)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 16
    for shard in counts:
        assert sorted(r["slot"] for r in first if r["shard"] == shard) == list(range(counts[shard]))
    accented = next(r for r in first if r["doc_id"] == 4)
    assert (accented["size"], accented["text_crc32"]) == (3, zlib.crc32("é".encode()))


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 3)
    page = "<p>\r\n\r\nWARC/1.1\r\n</p>"  # looks like the end of a record
    rows = [(n, f"http://Site{n % 3}.example/{n % 2}?q", page if n % 4 == 0 else f"{page}{n}é") for n in range(20)]
    rows += [(30, None, None), (31, "not a url\r\nX: y", ""), (32, "http://[bad", "z" * 200_000)]
    pages = prepare_session(spark).createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = warc.archive_pages(spark, pages).collect()
    assert sorted(r["page_id"] for r in found) == sorted(r[0] for r in rows)
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert order == sorted(order)
    holder = {}
    for page_id, _, html in rows:
        holder[html or ""] = max(page_id, holder.get(html or "", 0))
    texts = {page_id: html or "" for page_id, _, html in rows}
    for row in found:
        text = texts[row["page_id"]]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert row["payload_bytes"] == len(text.encode())
        revisit = holder[text] != row["page_id"]
        assert (row["record_type"], row["refers_to"]) == (("revisit", holder[text]) if revisit else ("response", None))
    assert warc.archive_pages(spark, pages.limit(0)).isEmpty()


def test_a_changed_archive_is_noticed():
    import gzip

    head = "HTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(b"a").digest()).decode()
    record = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: http://a.b/\r\nWARC-Date: 2024\r\n"
              f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(head) + 1}\r\n\r\n{head}%s\r\n\r\n")
    assert warc.archive_run("x", gzip.compress((record % "a").encode()))[0]["url_key"] == "b,a)/"
    with pytest.raises(ValueError, match="damaged"):
        warc.archive_run("x", gzip.compress((record % "b").encode()))


def test_merge_of_runs_is_sorted():
    rng = random.Random(6)
    for count in range(8):
        runs = [sorted(({"url_key": rng.choice("ab"), "captured_at": str(rng.randrange(3)), "page_id": rng.randrange(50)}
                        for _ in range(rng.randrange(6))), key=warc._order) for _ in range(count)]
        merged = [warc._order(e) for e in warc.merge_runs(runs)]
        assert merged == sorted(warc._order(e) for run in runs for e in run)


def test_pipeline_on_odd_rows(spark):
    import corpus_pipeline

    session = prepare_session(spark)
    folder = fresh_work_dir(spark, "odd-corpus")
    rows = [(n, t, None, None, None) for n, t in enumerate(ODD * 2)] + [(None, "no id", "en", "s", 5)]
    session.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    session.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    session.createDataFrame([(1, "b c")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r["decodes"] for r in found)
    assert None in {r["doc_id"] for r in found} and len(found) < len(rows)
