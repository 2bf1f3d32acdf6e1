"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one measure of a document with a cutoff from a fixed grid.
For every rule and length stratum the cutoffs are tested from the loosest to
the strictest: labelled good documents must show, by an exact binomial tail
test, that the false-rejection rate is within the limit.  The first failure
ends the sequence, and the last cutoff before it is taken.  Such a sequence
needs no correction for its length, so the level is divided by the number of
(rule, stratum) pairs only, and with probability ``1 - RISK`` every chosen
cutoff keeps its limit at once.  Without enough labelled documents no cutoff is
proven and the rule rejects nothing.

Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.packing import WORD
from courtflow.llm.storage import stored
from courtflow.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The share of good documents that all rules together may reject in a stratum,
# and the probability that any of the limits fails.
FALSE_REJECTION = 0.02
RISK = 0.05

# Lower ends of the length strata, in words.
STRATA = (MIN_WORDS, 200, 1000)

# SQL expression of each measure, and its grid of cutoffs.  A document is rejected
# when its measure exceeds the cutoff.
RULES = {
    "symbols_per_100_words": ("100 * n_symbols / n_words",
                              (1, 2, 3, 5, 8, 12, 20, 30, 50, 80, 120, 200)),
    "duplicate_line_percent": ("100 * n_dup_lines / greatest(n_lines, 1)",
                              (1, 2, 5, 10, 15, 20, 30, 40, 50, 60, 70, 80)),
    "repeated_word_percent": ("100 * n_repeat_words / n_words",
                              (1, 2, 3, 5, 8, 10, 15, 20, 25, 30, 35, 40)),
    "mean_word_length": ("word_chars / n_words",
                         (5.5, 6, 6.5, 7, 7.5, 8, 8.5, 9, 10, 12, 15, 20)),
}


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text measures of every row of ``docs``.

    Words are runs without white space.  ``n_repeat_words`` counts the words
    inside three-word windows that occur twice or more.  A null text has no
    words, and all its measures are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    df = df.select(
        "doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        (F.char_length("text") - F.regexp_count("text", F.lit(SPACES))).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"))
    # Only documents with a repeated window are sorted to find where it stands.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("placed", placed).drop("windows")
    twice = F.filter("placed", lambda w, i: (w["h"] == F.get("placed", i - 1)["h"])
                     | (w["h"] == F.get("placed", i + 1)["h"]))
    df = df.withColumn("starts", F.transform(twice, lambda w: w["i"])).drop("placed")
    covered = F.array_distinct(F.concat("starts", F.transform("starts", lambda i: i + 1),
                                        F.transform("starts", lambda i: i + 2)))
    return df.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("starts")


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def stratum() -> Column:
    return sum((F.col("n_words") >= low).cast("int") for low in STRATA)


def at_most(rejected: Column, good: Column, rate: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(good, rate): the exact level at which
    a true rate of ``rate`` or more is refuted.  Terms are summed from their
    logarithms, so large counts do not underflow."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = good * F.log(F.lit(1 - rate))
    tail = F.aggregate(
        F.sequence(F.lit(0).cast("long"), rejected),
        F.struct(start.alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] + F.when(i == 0, 0.0).otherwise(F.log((good - i + 1) / F.greatest(i, F.lit(1))) + odds))
            .alias("term"),
            (acc["total"] + F.exp(acc["term"] + F.when(i == 0, 0.0).otherwise(
                F.log((good - i + 1) / F.greatest(i, F.lit(1))) + odds))).alias("total")))["total"]
    # More rejections than the limit expects can never refute it.
    return F.when((good > 0) & (rejected <= good * rate), tail).otherwise(1.0)


def proven_cutoffs(measures: DataFrame, labels: DataFrame) -> dict[tuple[int, str], float]:
    """The strictest proven cutoff of each (stratum, rule); absent if none is.

    A stricter cutoff rejects every document that a looser one does, so its test
    never passes where a looser one failed: the strictest cutoff that passes is
    the last one before the first failure.
    """
    good_ids = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    good = measures.where(~base_failed()).join(good_ids, "doc_id", "left_semi")
    counted = [F.count(F.when(F.expr(measure) > cutoff, 1)).alias(f"{rule}>{i}")
               for rule, (measure, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs)]
    counts = good.groupBy(stratum().alias("stratum")).agg(F.count(F.lit(1)).alias("good"), *counted)
    limit = FALSE_REJECTION / len(RULES)
    sequences = len(STRATA) * len(RULES)
    proven = [F.array_min(F.array(*[
        F.when(at_most(F.col(f"`{rule}>{i}`"), F.col("good"), limit) <= RISK / sequences, float(cutoff))
        for i, cutoff in enumerate(cutoffs)])).alias(rule) for rule, (_, cutoffs) in RULES.items()]
    return {(row["stratum"], rule): row[rule] for row in counts.select("stratum", *proven).collect()
            for rule in RULES if row[rule] is not None}


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its measures, ``base_failed``, the
    first rule that rejects it (``rejected_by``, null if none) and ``kept``.

    ``labels`` (``doc_id``, ``quality``) may be empty; then only the base rules
    reject.  Other columns are ignored.
    """
    measures = with_measures(docs).transform(stored)
    cutoffs = proven_cutoffs(measures, labels)
    broken = [F.when((stratum() == level) & (F.expr(RULES[rule][0]) > cutoff), F.lit(rule))
              for (level, rule), cutoff in sorted(cutoffs.items())]
    reason = F.when(base_failed(), F.lit("base")).otherwise(F.coalesce(*broken, F.lit(None).cast("string")))
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed().alias("base_failed"), reason.isNull().alias("kept"),
                           reason.alias("rejected_by"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged with cutoffs proven on all labelled documents."""
    return judge_documents(spark.read.parquet(table_path(folder, "documents")),
                           spark.read.parquet(table_path(folder, "labels")))
