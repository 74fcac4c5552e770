"""Passages, strings, lines and near-duplicates against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from viewtally.config import prepare_session
from viewtally.llm import boilerplate, parcels, repeated_passages, simhash, suffix_levels

SCHEMA = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts over few words that copy passages from each other, and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["ab", "Cd", "é", "fgh", "x,", "中文"]) + str(rng.randrange(40))
    rows, passages = [], [[word() for _ in range(rng.randrange(5, 40))] for _ in range(6)]
    for n in range(80):
        words = [word() for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((n * 7 % 101, " ".join(words).replace(",", "\n"), f"site{n % 9}", "clash"))
    rows += [(200, None, "a", None), (201, "", None, None), (202, " \t\n", "b", "x"), (203, "z " * 4000, "c", "y"),
             (204, "z " * 30, "c", "y"), (205, rows[5][1], "d", "copy"), (205, rows[5][1], "d", "copy")]
    return prepare_session(spark).createDataFrame(rows, SCHEMA).repartition(5)


def removed_by_brute_force(documents, length, split):
    """(units, kept units) of each id: a unit goes if a window over it starts in a smaller document too."""
    texts = {row["doc_id"]: split((row["text"] or "").encode()) for row in documents.collect()}
    first = {}
    for doc in sorted(texts):
        for at in range(len(texts[doc]) - length + 1):
            first.setdefault(tuple(texts[doc][at:at + length]), doc)
    result = {}
    for doc, units in texts.items():
        gone = set()
        for at in range(len(units) - length + 1):
            if first[tuple(units[at:at + length])] < doc:
                gone.update(range(at, at + length))
        result[doc] = (len(units), [u for n, u in enumerate(units) if n not in gone])
    return result


@pytest.fixture
def many_slices(monkeypatch):
    """Small slices and buckets, so that copies meet across tasks."""
    monkeypatch.setattr(parcels, "SLICE_BYTES", 500)
    monkeypatch.setattr(parcels, "BUCKET_BYTES", 2000)


def test_passages_equal_brute_force(spark, documents, many_slices):
    expected = removed_by_brute_force(documents, 13, bytes.split)
    found = repeated_passages.remove_repeated_passages(spark, documents).collect()
    assert len(found) == documents.count()
    for row in found:
        count, kept = expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"], row["text"].encode()) == (count, count - len(kept), b" ".join(kept))


def test_strings_equal_brute_force(spark, documents, many_slices):
    expected = removed_by_brute_force(documents, 50, list)
    found = suffix_levels.remove_repeated_strings(spark, documents).collect()
    assert len(found) == documents.count()
    for row in found:
        count, kept = expected[row["doc_id"]]
        assert (row["n_bytes"], bytes(row["text"])) == (count, bytes(kept))
        assert sum(s["end"] - s["start"] for s in row["spans"]) == count - len(kept)


@pytest.mark.parametrize("remove, length, split", [
    (repeated_passages.remove_repeated_passages, 13, bytes.split), (suffix_levels.remove_repeated_strings, 50, list)])
def test_common_anchors_and_few_partitions_change_nothing(spark, documents, many_slices, monkeypatch, remove, length, split):
    monkeypatch.setattr(parcels, "COMMON_PART", 0.01)
    monkeypatch.setattr(parcels, "MOST_PARTITIONS", 3)
    expected = removed_by_brute_force(documents, length, split)
    for row in remove(spark, documents).collect():
        kept = row["text"].split() if length == 13 else list(row["text"])
        assert [w.encode() if length == 13 else w for w in kept] == expected[row["doc_id"]][1]


@pytest.mark.parametrize("find, pack, column", [
    (lambda ids, texts: repeated_passages._edges(ids, texts)[2], repeated_passages.edge_parcels, "edge"),
    (lambda ids, texts: suffix_levels._hashed(ids, texts)[1], suffix_levels.suffix_parcels, "count")])
def test_a_short_line_in_all_documents_fills_no_bucket(spark, tmp_path, monkeypatch, find, pack, column):
    """Its surroundings differ, so nothing repeats; still, all windows over it hold the same few runs."""
    monkeypatch.setattr(parcels, "BUCKET_BYTES", 50_000)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    line = " ".join(word() for _ in range(9))
    rows = [(n, " ".join([*(word() for _ in range(20)), line, *(word() for _ in range(20))])) for n in range(6000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    buckets, common = parcels.plan_buckets(spark, texts, find, str(tmp_path))
    assert len(common.value)
    loads = sorted(r[1] for r in pack(texts, buckets, common).groupBy("bucket").agg(F.sum(F.octet_length(column))).collect())
    assert len(loads) == buckets > 30 and loads[-1] < 3 * loads[buckets // 2]


def test_strings_of_a_very_long_text(spark):
    """A copy that begins elsewhere goes whole, though both texts are hashed in several segments."""
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh", k=2 * suffix_levels.HASHED_BYTES + 77))
    rows = [(1, text), (2, "#" * 30 + text[1000:] + "#")]
    found = suffix_levels.remove_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {row["doc_id"]: (bytes(row["text"]), len(row["spans"])) for row in found.collect()}
    assert kept == {1: (text.encode(), 0), 2: (b"#" * 31, 1)}


@pytest.mark.parametrize("segment", [7, 64, 1000])
def test_every_window_is_in_one_piece(monkeypatch, segment):
    monkeypatch.setattr(suffix_levels, "HASHED_BYTES", segment)
    texts = [random.Random(n).randbytes(n) for n in (0, 49, 50, 51, 113, 400, 1500)]
    ids, found = suffix_levels._hashed([9, 8, 7, 6, 5, 4, 3], texts)
    places = sorted((int(ids[t]), int(f) + k) for t, f, c in zip(found.text, found.first, found.count) for k in range(c))
    assert places == sorted((doc, at) for doc, text in zip([9, 8, 7, 6, 5, 4, 3], texts) for at in range(len(text) - 49))


def test_empty_tables(spark, documents):
    nothing = documents.limit(0)
    assert repeated_passages.remove_repeated_passages(spark, nothing).isEmpty()
    assert suffix_levels.remove_repeated_strings(spark, nothing).isEmpty()
    assert simhash.near_duplicates(spark, nothing).isEmpty()
    assert boilerplate.remove_shared_lines(nothing).isEmpty()


def plain_fingerprint(text, size=4):
    """SimHash bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[n:n + size]) for n in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_brute_force(spark, documents):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark, documents).collect()}
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in documents.collect()}
    assert {doc: r["fingerprint"] % (1 << 64) for doc, r in found.items()} == prints
    check_components({doc: r["component_id"] for doc, r in found.items()}, prints)


def test_a_null_label_does_not_break_up_its_group(spark):
    session = prepare_session(spark)
    nodes = session.createDataFrame([(1, None), (2, 7), (3, 5), (4, None)], "node long, label long")
    links = session.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert dict(simhash.components(spark, nodes, links).collect()) == {1: 5, 2: 5, 3: 5, 4: None}


def check_components(components, prints):
    expected = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and expected[a] > expected[b]:
                    expected[a], changed = expected[b], True
    assert components == expected


@pytest.mark.parametrize("block", [4096, 7])
def test_links_join_every_chain_of_near_fingerprints(spark, monkeypatch, block):
    """Chains and dense groups of fingerprints, also when posting lists are split into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    rng = random.Random(5)
    prints, label = {}, 0
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 3, 4, 6]))})
            prints[label] = value
            label += 1
    rows = [(doc, value - (1 << 64) if value >> 63 else value) for doc, value in prints.items()]
    nodes = prepare_session(spark).createDataFrame(rows, "label long, node long").groupBy("node").agg(F.min("label").alias("label"))
    links = simhash.similar_pairs(spark, nodes.select(F.col("node").alias("fingerprint")), 4)
    groups = {r["node"] % (1 << 64): r["component"] for r in simhash.components(spark, nodes, links).collect()}
    check_components({doc: groups[value] for doc, value in prints.items()}, prints)


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_index_sets_catch_every_choice_of_equal_bytes(width):
    from itertools import combinations

    sets = simhash.index_positions(4, width)
    assert all(any(set(chosen) <= set(equal) for chosen in sets) for equal in combinations(range(8), 4))


def test_shared_lines_go_from_all_but_the_first_document(spark):
    rows = [(n, f"own {n}\n  menu \nnear", f"site{n}", "x") for n in range(6)]
    rows += [(10, "rare\nmenu", "site1", None), (11, "rare", "site1", None), (12, None, "s", None), (13, "", None, None), (14, "a\n\nb", None, None)]
    table = prepare_session(spark).createDataFrame(rows, "doc_id long, text string, source string, n_lines string")
    found = {r["row"]["doc_id"]: r for r in boilerplate.remove_shared_lines(table, min_sites=6).collect()}
    assert found[0]["text"] == "own 0\n  menu \nnear" and found[0]["n_removed"] == 0
    assert [found[n]["text"] for n in range(1, 6)] == [f"own {n}" for n in range(1, 6)]
    assert (found[10]["text"], found[11]["text"], found[12]["text"], found[13]["text"], found[14]["text"]) == ("rare", "rare", None, "", "a\n\nb")
    assert found[3]["row"]["n_lines"] == "x" and found[3]["n_lines"] == 3
    assert boilerplate.shared_lines(boilerplate.document_lines(table, "source"), 7).isEmpty()
