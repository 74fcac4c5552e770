"""Quality rules with thresholds that adapt to each language and source.

Each document is measured with built-in column functions; mergeable quantile
sketches of every measure per language and source give the range that is usual
there, and a join brings the limits back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Measures under an adaptive limit, with the least spread that counts: a
#: group whose documents are almost all alike still tolerates a little more.
SPREADS = {"symbol_share": 0.01, "dup_line_share": 0.05, "repeat_share": 0.02, "word_length": 0.3}

#: Measures that can also be too low.
TWO_SIDED = ("word_length",)

#: Rank of the quantile that the upper limits start from; the lower ones start
#: from its mirror image.  Up to a fifth of a group may be junk without moving them.
HIGH = 0.8

#: A document is out when it lies further beyond that quantile of its group
#: than this many times the quantile's distance from the median.
REACH = 3.0


def word_array(text: Column) -> Column:
    """Words between blanks (space, tab to carriage return); none for null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the base measures of every whole text.

    A word repeats if an 8-word window that covers it occurs more than once
    in the text.  Windows are compared by a 64-bit hash inside the row.  Null,
    empty and blank texts have no words and zero in every measure.
    """
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", "lang", "source", word_array(F.col("text")).alias("_words"), lines.alias("_lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    rows = rows.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes")).drop("_words", "_lines")
    rows = rows.withColumn("_joined", F.col("_hashes"))
    for reach in (1, 2, 4):  # hashes of 2, 4 and then 8 neighbouring words
        rows = rows.withColumn("_joined", F.expr(
            f"if(size(_joined) > {reach}, zip_with(slice(_joined, 1, size(_joined) - {reach}),"
            f" slice(_joined, {reach + 1}, size(_joined) - {reach}), (a, b) -> xxhash64(a, b)), array())"))
    rows = rows.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_joined)) < size(_joined),"
        " array_sort(transform(_joined, (h, i) -> named_struct('h', h, 'i', i))), null)")).drop("_joined", "_hashes")
    rows = rows.withColumn("_starts", F.expr(
        "array_sort(transform(filter(_sorted, (x, j) -> (j > 0 and _sorted[greatest(j - 1, 0)].h = x.h)"
        " or (j + 1 < size(_sorted) and _sorted[least(j + 1, size(_sorted) - 1)].h = x.h)), x -> x.i))"))
    covered = (f"aggregate(_starts, named_struct('n', 0L, 'last', -{WINDOW}),"
               f" (a, i) -> named_struct('n', a.n + least({WINDOW}, i - a.last), 'last', i), a -> a.n)")
    return rows.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0)).cast("long")).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the relative measures the adaptive limits are set on; zero where there is nothing to divide by."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return measured.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")})


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Limits of each measure per language and source, from mergeable quantile sketches.

    A source is judged by its own documents however few they are: what is usual
    elsewhere in the language says nothing about a small source of code or tables.
    """
    sketches = measured.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in SPREADS))
    quantile = lambda m, rank: F.kll_sketch_get_quantile_double(F.col(m), F.lit(rank))
    limit = lambda m, rank, sign: quantile(m, rank) + sign * REACH * F.greatest(
        F.abs(quantile(m, rank) - quantile(m, 0.5)), F.lit(SPREADS[m]))
    return sketches.select(
        "_lang", "_source", *(limit(m, HIGH, 1).alias(f"max_{m}") for m in SPREADS),
        *(limit(m, 1 - HIGH, -1).alias(f"min_{m}") for m in TWO_SIDED))


def judge(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Measures and verdict of each document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words repeated.
    ``kept``: not failed, and no measure beyond the limits of its language and
    source.  Null languages and sources form groups of their own.  The
    measures are written once, so that every text is read once.
    """
    folder = fresh_work_dir(spark, "quality-measures")
    measure(documents).write.parquet(folder)
    rows = with_shares(spark.read.parquet(folder)).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    limits = adaptive_limits(rows.where(~F.col("base_failed")))
    within = F.lit(True)
    for m in SPREADS:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    for m in TWO_SIDED:
        within = within & (F.col(m) >= F.col(f"min_{m}"))
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("_lang", "_source")
