"""Text quality by co-training on two views of a document.

One classifier sees the text's content (frequencies of hashed byte pairs), the
other its metadata (language, source and layout).  Both start from labelled
documents.  In each round either view adds the unlabelled documents it is most
certain about, with its own label, to the other view's training set.  Each
view is then calibrated on labelled documents it was not trained on, and a
document's score combines both calibrated views.

Labelled documents are sampled (about ``SAMPLE``); the unlabelled ones all take
part.  Their views stay on the cluster, and the classifiers are fitted to them
through sums of slopes and curvatures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.storage import stored
from courtflow.llm.text_arrays import LOWER, WHITE, slices
from courtflow.llm.toxicity import fit_logistic
from courtflow.sources.tables import table_path

SAMPLE = 6000
ROUNDS = 3
CONFIDENT_SHARE = 0.1          # of the unlabelled documents, added per class, round and view
TEXT_CELLS, META_CELLS = 256, 64
SURE = np.log(0.95 / 0.05)     # log odds from which a view may teach the other
LOG_ODDS = np.linspace(-30, 30, 6001)
PENALTY = 1e-3


def content_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: square roots of the frequencies of hashed neighbouring bytes
    (digits and white space each count as one byte)."""
    n = len(offsets) - 1
    if not len(data):
        return np.zeros((n, TEXT_CELLS), np.float32)
    kind = np.where(WHITE[data], 32, LOWER[data]).astype(np.uint32)
    kind[(kind >= 48) & (kind < 58)] = 48
    cell = ((kind[:-1] * np.uint32(256) + kind[1:]) * np.uint32(2654435761)) >> np.uint32(24)
    of = np.repeat(np.arange(n), np.diff(offsets))
    same = of[1:] == of[:-1]
    counts = np.bincount(of[:-1][same] * TEXT_CELLS + cell[same], minlength=n * TEXT_CELLS).reshape(n, TEXT_CELLS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def metadata_view(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: hashed language and source, size, line count and line length."""
    n = len(offsets) - 1
    out = np.zeros((n, META_CELLS), np.float32)
    for column in ("lang_cell", "source_cell"):
        out[np.arange(n), part.column(column).to_numpy()] = 1
    size = np.diff(offsets)
    breaks = np.searchsorted(np.flatnonzero(data == 10), offsets)
    lines = np.diff(breaks) + 1
    out[:, -3:] = np.column_stack([np.log1p(size), np.log1p(lines), np.log1p(size / lines)]) / 5
    return out


def _views(docs: DataFrame, *columns: str) -> DataFrame:
    """The text and what the metadata view reads, null values as a value of their own."""
    def cell(name: str, low: int, high: int):
        if name not in docs.columns:
            return F.lit(low)
        return (F.pmod(F.xxhash64(F.col(name).cast("string"), F.lit(name)), F.lit(high - low)) + low).cast("int")
    return docs.select("text", cell("lang", 0, 20).alias("lang_cell"),
                       cell("source", 20, META_CELLS - 3).alias("source_cell"), *columns)


def _vectors(*columns: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Both views of every document side by side, and ``columns``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                both = np.hstack([content_view(data, offsets), metadata_view(part, data, offsets)]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in both], pa.binary()),
                                                  *(part.column(c) for c in columns)], ["views", *columns])
    return run


def _unpacked(views: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    both = np.frombuffer(b"".join(views.to_pylist()), np.float16).reshape(-1, TEXT_CELLS + META_CELLS).astype(np.float32)
    return [both[:, :TEXT_CELLS], both[:, TEXT_CELLS:]]


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def _total(pool: DataFrame, part: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | float:
    """The sum of ``part`` over all documents of ``pool``; 0 if there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_unpacked(batch.column("views").slice(at, 4096)))
                    for batch in batches for at in range(0, len(batch), 4096))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % 16], pa.int32()),
                                              pa.array([total.tobytes()], pa.binary())], ["slot", "total"])

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"total": pa.array([sum(map(np.frombuffer, group["total"].to_pylist())).tobytes()], pa.binary())})

    # Added up on the cluster first, so that the driver receives a fixed number of sums.
    sums = pool.mapInArrow(run, "slot int, total binary").groupBy("slot").applyInArrow(add, "total binary").collect()
    return sum(np.frombuffer(row["total"]) for row in sums)


def lessons(views: list[np.ndarray], taught: list[tuple]) -> tuple[list[np.ndarray], np.ndarray]:
    """The label that each view was given for every document (NaN if none), and
    which documents are still free.  ``taught`` lists (teacher, its weights, the
    log odds up to which it taught 0 and from which it taught 1) in order."""
    given, free = [np.full(len(views[0]), np.nan) for _ in views], np.ones(len(views[0]), bool)
    for teacher, weights, low, high in taught:
        odds = views[teacher] @ weights[:-1] + weights[-1]
        sure = free & ((odds <= low) | (odds >= high))
        given[1 - teacher][sure] = odds[sure] > 0
        free &= ~sure
    return given, free


def _newton_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, number of rows, slope and curvature of a logistic regression at ``weights``."""
    x = np.column_stack([x, np.ones(len(x))])
    odds = x @ weights
    p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.concatenate([[np.sum(np.logaddexp(0, odds) - y * odds), len(y)], x.T @ (p - y),
                           ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def _refit(known: list[np.ndarray], labels: np.ndarray, pool: DataFrame, taught: list[tuple],
           weights: list[np.ndarray], worth: float = 1.0) -> list[np.ndarray]:
    """Both views fitted to the labelled documents and to what they were taught
    (each such document counts as ``worth`` labelled ones), by Newton's method
    from ``weights`` on; a step that raises the loss is halved."""
    def sums(at: list[np.ndarray]) -> Callable[[list[np.ndarray]], np.ndarray]:
        def part(views: list[np.ndarray]) -> np.ndarray:
            given, _ = lessons(views, taught)
            return np.concatenate([_newton_sums(x[~np.isnan(y)], y[~np.isnan(y)], w) for x, y, w in zip(views, given, at)])
        return part

    best, trial = [(np.inf, w, None) for w in weights], list(weights)
    for _ in range(30):
        total = worth * _total(pool, sums(trial)) + np.concatenate([_newton_sums(x, labels, w) for x, w in zip(known, trial)])
        moved = False
        for v, part in enumerate(np.split(total, [2 + len(trial[0]) * (len(trial[0]) + 1)])):
            size, ridge = len(trial[v]), PENALTY * part[1]
            loss = part[0] + ridge / 2 * np.sum(trial[v][:-1] ** 2)
            if loss <= best[v][0]:
                slope = part[2:2 + size] + ridge * np.append(trial[v][:-1], 0)
                step = np.linalg.solve(part[2 + size:].reshape(size, size) + (ridge + 1e-9) * np.eye(size), slope)
                gain = slope @ step / part[1]
            else:
                step, gain = best[v][2] / 2, np.inf
            best[v] = (loss, trial[v], step) if loss <= best[v][0] else (*best[v][:2], step)
            trial[v] = best[v][1] - step
            moved |= gain > 1e-5
        if not moved:
            break
    return [w for _, w, _ in best]


def co_train(known: list[np.ndarray], labels: np.ndarray, pool: DataFrame) -> list[np.ndarray]:
    """Weights of both views after ``ROUNDS`` exchanges of confident labels over
    all documents of ``pool``, which together weigh no more than the labelled ones."""
    weights, taught, size = [fit_logistic(x, labels) for x in known], [], pool.count()
    for _ in range(ROUNDS if size else 0):
        for teacher in (0, 1):
            def spread(views: list[np.ndarray], teacher=teacher, own=weights[teacher], before=tuple(taught)) -> np.ndarray:
                _, free = lessons(views, before)
                odds = views[teacher][free] @ own[:-1] + own[-1]
                return np.histogram(np.clip(odds, -30, 30), LOG_ODDS)[0].astype(float)

            counts, take = _total(pool, spread), max(1, CONFIDENT_SHARE * size)
            low = LOG_ODDS[1:][min(np.searchsorted(np.cumsum(counts), take), len(counts) - 1)]
            high = LOG_ODDS[:-1][::-1][min(np.searchsorted(np.cumsum(counts[::-1]), take), len(counts) - 1)]
            taught.append((teacher, weights[teacher], min(low, -SURE), max(high, SURE)))
        weights = _refit(known, labels, pool, taught, weights, min(1.0, len(labels) / size))
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[np.ndarray] | None:
    """Weights of the content view, the metadata view and their combination, or
    ``None`` if the labels do not hold both classes."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    # A rare class gives up to a quarter of the sample, or all that it has.
    good, bad = (min(1.0, max(sample / sum(sizes.values()), sample / 4 / sizes[label])) if label in sizes else 1.0 for label in (1, 0))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    known = known.withColumn("drawn", place < F.when(F.col("quality") == 1, good).otherwise(bad))
    # The sample bounds the drawn labels, so they go to the texts, which stay where they are.
    rows = _views(docs, "doc_id").join(F.broadcast(known.where("drawn").drop("drawn")), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)).cast("int"))
    table = rows.mapInArrow(_vectors("quality", "fold"), "views binary, quality int, fold int").toArrow()
    quality, checked = table["quality"].to_numpy(), table["fold"].to_numpy() == 0
    if len(np.unique(quality[~checked])) < 2 or len(np.unique(quality[checked])) < 2:
        return None
    views = _unpacked(table["views"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    pool = (_views(docs, "doc_id").mapInArrow(_vectors("doc_id"), f"views binary, doc_id {kind}")
            .join(known, "doc_id", "left_anti").select("views").transform(stored))
    weights = co_train([v[~checked] for v in views], quality[~checked], pool)
    logits = np.column_stack([v[checked] @ w[:-1] + w[-1] for v, w in zip(views, weights)])
    combined = fit_logistic(logits, quality[checked])
    combined[-1] -= np.log(good / bad)             # undo what drawing the classes apart did to their odds
    return [*weights, combined]


def score_quality(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None,
                  sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; ``lang`` and ``source``
    if present): the ``quality`` probability and ``kept`` (0.5 or more).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for documents of ``examples``,
    by default ``docs``; the model is learned from all of these.  A null text is
    scored like an empty one.  If the labels lack one of the classes, every document
    has quality 1.
    """
    weights = train(docs if examples is None else examples, labels, sample)
    if weights is None:
        return docs.select("doc_id", F.lit(1.0).alias("quality"), F.lit(True).alias("kept"))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, metadata, combined = model.value
        for batch in batches:
            for part, data, offsets in slices(batch):
                logits = np.column_stack([content_view(data, offsets) @ content[:-1] + content[-1],
                                          metadata_view(part, data, offsets) @ metadata[:-1] + metadata[-1]])
                score = _probability(logits, combined)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(score >= 0.5)],
                                                 ["doc_id", "quality", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _views(docs, "doc_id").mapInArrow(run, f"doc_id {kind}, quality double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return score_quality(spark.read.parquet(table_path(folder, "documents")),
                         spark.read.parquet(table_path(folder, "labels")))
