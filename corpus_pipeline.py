"""Clean a text corpus and turn it into tokens, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns tokens.  Every stage's result is
written to the shared work folder and read again, so that a later failure
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir, prepare_session
from viewtally.llm import boilerplate, byte_pairs, decontaminate, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half; the labels to learn from are a table beside the documents."""
    labels = prepare_session(spark).read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score(spark, docs, toxicity.fit(docs, labels), docs.columns)
    return scored.where("score < 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    prepare_session(spark)
    cleaned = boilerplate.remove_shared_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; documents without an id stay."""
    prepare_session(spark)
    groups = simhash.near_duplicates(spark, docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = prepare_session(spark).read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_text(spark, docs, benchmark, docs.columns)
    return decontaminate.contamination(found).where("not contaminated").select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    prepare_session(spark)
    vocabulary = byte_pairs.load(spark)
    encoded = byte_pairs.encode_checked(docs, vocabulary, ["doc_id", "lang", "source"])
    return encoded.select("row.*", "ids", F.size("ids").alias("n_tokens"), "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the cleaned ``documents`` table in ``sf_dir``."""
    docs = prepare_session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
