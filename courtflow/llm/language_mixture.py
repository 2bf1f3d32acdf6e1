"""Language mixtures: which languages a text is written in, and how much of each.

A table of byte trigram frequencies per language gives every word a
likelihood under each language.  For one document, expectation-maximisation
estimates the proportions of the languages its words were drawn from; the
language set is the one with the best penalised likelihood (BIC), of any size.

Training counts the trigrams of all labelled texts.  The model has a fixed
size of 65,536 cells per language, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.text_arrays import LOWER, WHITE, group_starts, group_sums, slices, word_spans
from courtflow.sources.tables import table_path

CELLS = 1 << 16
ROUNDS = 12
UNKNOWN = "und"


def _trigram_cells(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The cell of the trigram centred on each byte; outside a text lie spaces."""
    here = LOWER[np.where(WHITE[data], 32, data)].astype(np.uint32)
    left, right = np.full_like(here, 32), np.full_like(here, 32)
    left[1:], right[:-1] = here[:-1], here[1:]
    edges = offsets[offsets < len(data)]
    left[edges] = 32
    right[edges[edges > 0] - 1] = 32
    return (((left << 16 | here << 8 | right) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part, data, offsets in slices(batch):
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            cells, of = _trigram_cells(data, offsets), np.repeat(np.arange(len(names)), np.diff(offsets))
            for name in set(names):
                own = cells[(names == name)[of] & ~WHITE[data]]
                counts[name] = counts.get(name, 0) + np.bincount(own, minlength=CELLS)
    for name, count in counts.items():
        cell = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(cell), pa.string()), pa.array(cell.astype(np.int32)),
                                          pa.array(count[cell])], ["lang", "cell", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the log frequency of every cell under each, from all
    rows of ``labelled`` (``text``, ``lang``) that have both."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = (rows.mapInArrow(_count_trigrams, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(names)), 0.5)
    table[counts["cell"], np.searchsorted(names, counts["lang"])] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, bounds: np.ndarray, of: np.ndarray,
             allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (documents x languages) and log-likelihoods by
    expectation-maximisation over the ``allowed`` languages of each document."""
    size = np.maximum(np.diff(bounds), 1)[:, None].astype(np.float32)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * share[of]
        joint /= joint.sum(axis=1, keepdims=True) + np.float32(1e-30)
        share = group_sums(joint, bounds) / size
    fit = np.log((likelihood * share[of]).sum(axis=1) + np.float32(1e-30))
    return share, group_sums(fit, bounds)


def mixtures(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: all languages' proportions, and those of the selected set."""
    n, languages = len(offsets) - 1, table.shape[1]
    starts, ends, of = word_spans(data, offsets)
    bounds = group_starts(of, n)
    if not len(starts):
        return np.zeros((n, languages), np.float32), np.zeros((n, languages), np.float32)
    logs = table[_trigram_cells(data, offsets)]
    logs[WHITE[data]] = 0
    logs = np.add.reduceat(logs, starts, axis=0)
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -40))
    everything, whole_fit = _mixture(likelihood, bounds, of, np.ones((n, languages), np.float32))
    rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1, kind="stable")
    best, chosen = np.full(n, np.inf), np.zeros_like(everything)
    price = np.log(np.maximum(np.diff(bounds), 1))
    for size in range(1, languages + 1):
        # Likelihoods are at most 1, so a set whose price alone reaches the best value cannot win, nor can larger ones.
        left = size * price < best
        if not left.any():
            break
        if size == languages:
            share, fit = everything[left], whole_fit[left]
        else:
            inside = left[of]
            own = (np.cumsum(left) - 1)[of[inside]]
            share, fit = _mixture(likelihood[inside], group_starts(own, int(left.sum())), own,
                                  (rank[left] < size).astype(np.float32))
        penalised = -2 * fit + size * price[left]
        better = penalised < best[left]
        at = np.flatnonzero(left)[better]
        best[at], chosen[at] = penalised[better], share[better]
    return everything, chosen


def identify(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the main language
    ``lang_pred``, its proportion ``score`` and the selected ``mixture``.

    A text that is null or has no letter is ``und`` with score 0 and no
    mixture, as is every text when no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((names, table))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for batch in batches:
            for part, data, offsets in slices(batch):
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                everything, chosen = mixtures(data, offsets, table)
                main = chosen.argmax(axis=1)
                score = np.clip(everything[np.arange(len(main)), main].astype(float), 0, 1)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([names[i] if ok else UNKNOWN for i, ok in zip(main, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array([[(names[i], float(row[i])) for i in np.flatnonzero(row > 0.001)] if ok else None
                              for row, ok in zip(chosen, known)], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "mixture"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))
    if not names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("map<string,double>").alias("mixture"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, mixture map<string,double>"
    return docs.select("doc_id", "text", letters.alias("has_letter")).mapInArrow(predict, schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a third of them, held out, is never learned from."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    names, table = train(docs.where(~in_fold("doc_id", 3, 1)))
    return (identify(docs, names, table)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "mixture"))
