"""Length buckets with the least padding, and token-budget batches inside them.

A histogram of all document lengths reaches the driver; its size is bounded
(lengths keep 12 significant bits, so there are at most 4096 cells and 2048
more per doubling).  Dynamic programming over it chooses the bucket ends with
the least total padding.  Documents are then numbered inside their bucket and
cut into batches whose padded size stays within the token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.numbering import cells_for, number_rows
from courtflow.llm.storage import stored
from courtflow.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 16
TOKENS_PER_BATCH = 65_536


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def bucket_ends(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """The ends (largest lengths) of at most ``buckets`` buckets with the least padding.

    ``histogram`` holds (length, documents).  With L the ordered lengths and C
    the running document count, the cost of ending a bucket at j after one
    ending at i is L[j] * (C[j] - C[i]) (the tokens themselves are constant).
    For a fixed j that is a line in C[i], so the lower envelope of the lines
    gives each layer in one pass.
    """
    lengths = [0] + sorted(length for length, _ in histogram)
    sizes = dict(histogram)
    running = [0]
    for length in lengths[1:]:
        running.append(running[-1] + sizes[length])
    n = len(lengths) - 1
    if n < 1:
        return []
    best: list[float] = [0.0] + [float("inf")] * n
    back: list[list[int]] = []
    for _ in range(min(buckets, n)):
        hull: list[int] = []          # candidate i, best for growing L[j] from left to right
        at = 0
        layer, previous = [float("inf")] * (n + 1), [0] * (n + 1)
        for j in range(1, n + 1):
            i = j - 1
            if best[i] < float("inf"):
                while len(hull) - at >= 2 and _covered(best, running, hull[-2], hull[-1], i):
                    hull.pop()
                hull.append(i)
            def cost(k: int) -> float:
                return best[k] + lengths[j] * (running[j] - running[k])
            while at + 1 < len(hull) and cost(hull[at + 1]) <= cost(hull[at]):
                at += 1
            if at < len(hull):
                layer[j], previous[j] = cost(hull[at]), hull[at]
        back.append(previous)
        best = layer
    ends, j = [], n
    for previous in reversed(back):
        if j == 0:
            break
        ends.append(lengths[j])
        j = previous[j]
    return ends[::-1]


def _covered(best: list[float], running: list[int], a: int, b: int, c: int) -> bool:
    """Whether line b is nowhere below both a and c (slopes -running, falling)."""
    return ((best[c] - best[a]) * (running[b] - running[a])
            <= (best[b] - best[a]) * (running[c] - running[a]))


def pack_documents(docs: DataFrame, length: Column | None = None, key: str = "doc_id",
                   buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, the bucket's
    ``padded_length``, ``batch`` (unique over all buckets as
    (padded_length, batch)) and ``place`` in the batch.

    ``length`` defaults to the number of words.  An empty or null text has
    length 0 and is padded like any other.  A document longer than the budget
    is a batch of its own.  An empty table gives an empty result.
    """
    # Cut to 12 significant bits, rounded up, so the histogram stays small.
    rows = docs.select(F.col(key).alias("doc_id"), (length if length is not None else word_count())
                       .cast("long").alias("n_tokens"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 11, F.lit(0)))
    rows = rows.withColumn("_cell", (F.ceil(F.col("n_tokens") / step) * step).cast("long")).transform(stored)
    histogram = [(r["_cell"], r["n"]) for r in rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()]
    n_rows = sum(n for _, n in histogram)
    ends = bucket_ends(histogram, buckets) or [0]
    padded = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("_cell")))
    numbered = number_rows(rows.withColumn("padded_length", padded.cast("long")), "padded_length",
                           ["doc_id", "n_tokens"], cells_for(n_rows), "_place")
    capacity = F.greatest(F.floor(F.lit(tokens_per_batch) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return numbered.select("doc_id", "n_tokens", "padded_length",
                           F.floor(F.col("_place") / capacity).cast("long").alias("batch"),
                           (F.col("_place") % capacity).cast("int").alias("place"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 length buckets and batches of 65,536 padded words."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
