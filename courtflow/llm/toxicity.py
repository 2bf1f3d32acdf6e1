"""Toxicity scores from class-conditional Kneser-Ney language models.

Two word-bigram models, one of toxic and one of ordinary texts, share their
backoff: what neither class has seen gets the same probability in both, and a rare
expression moves away from it with every occurrence.  A passage's
score is the difference of the log-likelihoods per word.  A text is as toxic
as its most toxic passage; a logistic curve, fitted on labelled texts that the
models have not counted, turns that into a probability.

The models count every labelled text, and scoring reads whole texts.  Only
expressions that occur more than once in a class are kept in the models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.language_mixture import in_fold
from courtflow.llm.storage import stored
from courtflow.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, group_starts, slices, span_hashes, word_spans
from courtflow.sources.tables import table_path

DISCOUNT = 1                   # leaves what was seen once wholly to the backoff
BACKOFF_COUNT = 1              # occurrences that the backoff gives a word which the other class never uses
BACKOFF_WEIGHT = 100           # occurrences a context needs to speak as loud as the backoff
PASSAGE = 1                    # words; toxic expressions are short
BROADCAST_LABELS = 2_000_000   # up to so many labels go to the texts; above that, both are shuffled


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, the number of the word before it (0 at the start) and text of each word."""
    lowered = LOWER[data]
    starts, ends, of = word_spans(lowered, offsets, NOT_ALPHANUMERIC)
    words = (span_hashes(lowered, starts, ends) >> np.uint64(1)).astype(np.int64)
    before = np.zeros_like(words)
    before[1:] = np.where(of[1:] == of[:-1], words[:-1], 0)
    return words, before, of


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair of neighbouring words once per text."""
    for batch in batches:
        for part, data, offsets in slices(batch):
            words, before, of = _words(data, offsets)
            order = np.lexsort((words, before, of))
            words, before, of = words[order], before[order], of[order]
            new = np.ones(len(of), bool)
            new[1:] = (words[1:] != words[:-1]) | (before[1:] != before[:-1]) | (of[1:] != of[:-1])
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[of].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(column[new]) for column in (before, words, toxic)],
                                             ["before", "word", "toxic"])


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key, or the place after the last for an unknown one."""
    at = np.searchsorted(sorted_keys, keys)
    if len(sorted_keys):
        at[sorted_keys[np.minimum(at, len(sorted_keys) - 1)] != keys] = len(sorted_keys)
    return at


def _sorted_columns(rows: DataFrame, key: str, *values: str) -> list[np.ndarray]:
    """The columns of ``rows`` as arrays in the order of ``key``."""
    table = rows.select(key, *values).toArrow()
    order = np.argsort(table[key].to_numpy())
    return [table[c].to_numpy()[order] for c in (key, *values)]


def train(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Kneser-Ney model of both classes from ``labelled`` (``text``, ``toxic``).

    Pairs count once per different text, so that a fixed phrase is learned; words count
    once per distinct word before them, so that copied passages weigh no more than one.

    Scores need only the log-likelihood difference of the classes.  It is worked out
    on the cluster, so that one number per known pair and two per known word reach the driver: a
    pair that is not known has the difference of its word plus that of its context.
    """
    # Dealt out by word, pairs and words are both counted after one shuffle.
    pairs = (labelled.select("text", "toxic").distinct().mapInArrow(_count_pairs, "before long, word long, toxic int").repartition("word")
             .groupBy("before", "word").agg(F.sum("toxic").cast("int").alias("t1"), F.sum(1 - F.col("toxic")).cast("int").alias("t0")))
    # Discounting leaves nothing of the others, so they are not part of the model.  A pair is
    # known by one number of both words, which have 63 bits each.
    enough = F.greatest("t0", "t1") > DISCOUNT
    contexts = (pairs.groupBy("word")
                .agg(F.count_if(F.col("t1") > 0).cast("int").alias("t1"), F.count_if(F.col("t0") > 0).cast("int").alias("t0"),
                     F.collect_list(F.when(enough, F.struct("before", "t1", "t0"))).alias("pairs")).transform(stored))
    classes = ("t0", "t1")
    totals = contexts.agg(F.count(F.lit(1)).alias("words"), *[F.sum(c).alias(c) for c in classes],
                          *[F.sum(F.greatest(F.col(c) - DISCOUNT, F.lit(0))).alias(f"left_{c}") for c in classes]).first()
    # Counts are scaled to the class with less text.  The shared count of an expression is
    # that of the class that uses it less, so what only one class uses is rare in the backoff.
    size = {c: max(totals[c] or 0, 1) for c in classes}
    less = min(size.values())
    scale = {c: less / size[c] for c in classes}
    left = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0)) * scale[c] for c in classes}
    shared = BACKOFF_COUNT * (F.least(*[F.col(c) * scale[c] for c in classes]) + 1)
    whole = {c: (totals[f"left_{c}"] or 0) * scale[c] + BACKOFF_COUNT * (less + totals["words"]) for c in classes}
    words = contexts.where(enough).withColumns({f"word_{c}": (left[c] + shared) / whole[c] for c in classes})
    # A pair's shared count is split between the classes as its second word is.
    both = F.col("word_t0") + F.col("word_t1")
    before = words.select(F.col("word").alias("before"), *[(F.col(c) * scale[c] + BACKOFF_WEIGHT).alias(f"rest_{c}") for c in classes])
    context = Window.partitionBy("before")
    known = (words.select("word", "word_t0", "word_t1", F.inline("pairs")).join(before, "before")
             .withColumns({f"pair_{c}": left[c] + shared * 2 * F.col(f"word_{c}") / both for c in classes})
             .withColumns({f"all_{c}": F.sum(f"pair_{c}").over(context) + F.col(f"rest_{c}") for c in classes}))
    chance = {c: (F.col(f"pair_{c}") + F.col(f"rest_{c}") * F.col(f"word_{c}")) / F.col(f"all_{c}") for c in classes}
    kept = {c: F.col(f"rest_{c}") / F.col(f"all_{c}") for c in classes}
    known = known.select("before", F.col("before").bitwiseXOR(F.shiftleft("word", 1)).alias("pair"),
                         F.log(chance["t1"] / chance["t0"]).alias("difference"), F.log(kept["t1"] / kept["t0"]).alias("context")).transform(stored)
    words = (words.select("word", F.log(F.col("word_t1") / F.col("word_t0")).alias("difference"))
             .join(known.groupBy(F.col("before").alias("word")).agg(F.max("context").alias("context")), "word", "left").na.fill(0.0, ["context"]))
    model = dict(zip(("words", "word", "context"), _sorted_columns(words, "word", "difference", "context")))
    model |= dict(zip(("pairs", "pair"), _sorted_columns(known, "pair", "difference")))
    # The last place is that of unknown words.
    model["word"] = np.append(model["word"], np.log(whole["t0"] / whole["t1"]))
    model["context"] = np.append(model["context"], 0.0)
    return model


def passage_scores(data: np.ndarray, offsets: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Per text: the log-likelihood difference per word of the whole text and of
    its most toxic passage; zeros without words."""
    n = len(offsets) - 1
    words, before, of = _words(data, offsets)
    out = np.zeros((n, 2))
    if not len(words):
        return out
    difference = model["context"][_find(model["words"], before)] + model["word"][_find(model["words"], words)]
    pair = _find(model["pairs"], before ^ (words << 1))
    known = pair < len(model["pairs"])
    difference[known] = model["pair"][pair[known]]
    running = np.concatenate([[0.0], np.cumsum(difference)])
    bounds = group_starts(of, n)
    filled = np.flatnonzero(np.diff(bounds))
    out[filled, 0] = (running[bounds[filled + 1]] - running[bounds[filled]]) / np.diff(bounds)[filled]
    # Passages begin at every word and end after PASSAGE words or with the text.
    begin = np.arange(len(words))
    end = np.minimum(begin + PASSAGE, bounds[of + 1])
    out[filled, 1] = np.maximum.reduceat((running[end] - running[begin]) / PASSAGE, bounds[filled])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights (intercept last) of a logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * len(y) * np.append(weights[:-1], 0)
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty * len(y) + 1e-9) * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def _score(docs: DataFrame, model, columns: tuple[str, ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                scores = passage_scores(data, offsets, model.value)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(scores[:, 0]),
                                                  pa.array(scores[:, 1])], [*columns, "whole", "passage"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select("text", *columns).mapInArrow(run, f"{kinds}, whole double, passage double")


def _fit_curve(seen: DataFrame, penalty: float = 1e-3, rounds: int = 30) -> np.ndarray | None:
    """:func:`fit_logistic` of ``toxic`` on ``whole`` and ``passage``, each step summed on
    the cluster; None without texts of both classes."""
    terms = [F.col("whole"), F.col("passage"), F.lit(1.0)]
    pairs = [(j, k) for j in range(3) for k in range(j + 1)]
    weights, curve = np.zeros(3), np.zeros((3, 3))
    for _ in range(rounds):
        logit = sum(F.lit(float(w)) * term for w, term in zip(weights, terms))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))
        n, toxic, *sums = seen.agg(F.count(F.lit(1)), F.sum("toxic"), *[F.sum((p - F.col("toxic")) * term) for term in terms],
                                   *[F.sum(p * (1 - p) * terms[j] * terms[k]) for j, k in pairs]).first()
        if not 0 < (toxic or 0) < n:
            return None
        for (j, k), value in zip(pairs, sums[3:]):
            curve[j, k] = curve[k, j] = value
        step = np.linalg.solve(curve + (penalty * n + 1e-9) * np.eye(3), np.array(sums[:3]) + penalty * n * np.append(weights[:-1], 0))
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5 on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored) for
    texts of ``examples``, by default ``docs``.  A null or empty text gets the
    score of a text without evidence.  Without labels of both classes every
    score is 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    if known.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    rows = (docs if examples is None else examples).select("doc_id", "text").join(known, "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    model = docs.sparkSession.sparkContext.broadcast(train(rows.where(~fold)))
    weights = _fit_curve(stored(_score(rows.where(fold), model, ("toxic",))))
    if weights is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    logit = float(weights[0]) * F.col("whole") + float(weights[1]) * F.col("passage") + float(weights[2])
    score = 1 / (1 + F.exp(-logit))
    return (_score(docs, model, ("doc_id",)).select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, held out, is never learned from."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels")).where(~in_fold("doc_id", 5, 0))
    return (score_toxicity(docs, labels)
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted"))
