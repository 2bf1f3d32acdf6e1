"""Near-duplicate texts by min-max hashing.

A text is the set of its distinct word shingles.  Each permutation of the
shingles yields two signature values, the smallest and the largest, so half
the hash evaluations fill the bands.  Texts that share a band are candidates;
a link counts only after the two full sets have been compared.

Large groups of copies stay cheap.  Texts with equal sets are one class from the
start.  In each band bucket every member is first compared with one centre;
only members that this leaves in different components are compared pairwise.
Those members get long signatures of one bit a value, which rule out pairs that
are clearly below the limit, so that few texts are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.components import connected_components
from courtflow.llm.storage import stored
from courtflow.llm.text_arrays import LOWER, group_starts, mix, slices, span_hashes, word_spans
from courtflow.sources.tables import table_path

PERMUTATIONS = 128
MISSED = 1e-4                  # largest share of links right at the limit that no band finds
SKETCH_BITS = 2048             # one bit for each smallest and largest value of half as many permutations
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_SKETCH_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, SKETCH_BITS // 2, dtype=np.uint64) | np.uint64(1)
# A slice has at most 4096 texts, so a text number and 52 bits of a shingle sort as one integer.
TEXT_BITS = 12


def band_rows(percent: int) -> int:
    """The most signature values per band that still miss no more than ``MISSED``
    of the pairs right at the similarity limit.  Longer bands keep texts apart
    that only share a common passage."""
    def missed(rows: int) -> float:
        return (1 - (percent / 100) ** rows) ** (2 * PERMUTATIONS // rows)
    return max((rows for rows in range(1, 33) if missed(rows) <= MISSED), default=1)


def most_differences(percent: int) -> int:
    """How many sketch bits may differ for a pair still to be compared in full.
    Pairs right at the similarity limit exceed it with a chance of ``MISSED / 10``;
    the bits of unequal values are equal half the time."""
    chance = (1 - percent / 100) / 2
    spread = sqrt(SKETCH_BITS * chance * (1 - chance))
    return ceil(SKETCH_BITS * chance + NormalDist().inv_cdf(1 - MISSED / 10) * spread)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ordered by text and value, and where
    each text begins.  A text with fewer than ``words`` words is one shingle;
    without words it has none."""
    lowered = LOWER[data]
    starts, ends, of = word_spans(lowered, offsets)
    hashes = span_hashes(lowered, starts, ends)
    n = len(offsets) - 1
    bounds = group_starts(of, n)
    count = np.diff(bounds)
    # Position k of a shingle adds the hash of its k-th word, if the text has one.
    at = np.arange(len(hashes))
    rolled = np.zeros_like(hashes)
    for k in range(words):
        there = at + k < bounds[of + 1]
        word = np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(0))
        rolled = mix(rolled * np.uint64(3) + word)
    first = at == bounds[of]
    keep = first | (at + words <= bounds[of + 1])
    keys = np.sort((of[keep].astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | (rolled[keep] >> np.uint64(TEXT_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(64 - TEXT_BITS))
    if n == 1 << TEXT_BITS:
        bounds[n] = len(keys)
    return keys & np.uint64((1 << (64 - TEXT_BITS)) - 1), bounds


def _signatures(words: int, rows: int):
    n_bands = 2 * PERMUTATIONS // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), (1 << TEXT_BITS) - 1):
                for part, data, offsets in slices(batch.slice(at, (1 << TEXT_BITS) - 1)):
                    shingles, bounds = shingle_sets(data, offsets, words)
                    sizes = np.diff(bounds)
                    filled = np.flatnonzero(sizes)
                    begin = bounds[filled]
                    values = np.empty((len(filled), 2 * PERMUTATIONS), np.uint64)
                    digest = np.zeros((len(sizes), 2), np.uint64)
                    if len(filled):
                        for i, factor in enumerate(_FACTORS):
                            permuted = shingles * factor
                            values[:, i] = np.minimum.reduceat(permuted, begin)
                            values[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, begin)
                        digest[filled, 0] = np.add.reduceat(mix(shingles), begin)
                        digest[filled, 1] = np.add.reduceat(mix(shingles + np.uint64(1)), begin)
                    bands = np.zeros((len(filled), n_bands), np.uint64)
                    for row in range(rows):
                        bands = mix(bands * np.uint64(3) + values[:, row:n_bands * rows:rows])
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum((sizes > 0) * n_bands)).astype(np.int32)),
                        pa.array(bands.ravel().view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(digest[:, 0].view(np.int64)),
                         pa.array(digest[:, 1].view(np.int64)), lists],
                        ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sketches(words: int):
    """One bit of each value of a long min-max signature, for classes that need a close estimate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), (1 << TEXT_BITS) - 1):
                for part, data, offsets in slices(batch.slice(at, (1 << TEXT_BITS) - 1)):
                    shingles, bounds = shingle_sets(data, offsets, words)
                    filled = np.flatnonzero(np.diff(bounds))     # a repeated id may have an empty text as well
                    if not len(filled):
                        continue
                    bits = np.empty((len(filled), SKETCH_BITS), bool)
                    for i, factor in enumerate(_SKETCH_FACTORS):
                        permuted = shingles * factor
                        for at_bit, ends in ((2 * i, np.minimum), (2 * i + 1, np.maximum)):
                            bits[:, at_bit] = mix(ends.reduceat(permuted, bounds[filled])) & np.uint64(1)
                    packed = np.packbits(bits, axis=1).view(np.int64)
                    starts = np.arange(0, packed.size + 1, packed.shape[1], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("class").take(pa.array(filled)), pa.ListArray.from_arrays(pa.array(starts), pa.array(packed.ravel()))],
                        ["class", "sketch"])
    return run


def _differences(left: str, right: str):
    """The number of bits in which two sketch columns differ."""
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _similar(words: int, percent: int):
    """Keep the pairs whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sides = []
                for column in ("text_a", "text_b"):
                    sets = []
                    for _, data, offsets in slices(part, column):
                        shingles, bounds = shingle_sets(data, offsets, words)
                        sets += np.split(shingles, bounds[1:-1])
                    sides.append(sets)
                keep = []
                for left, right in zip(*sides):
                    union = np.sort(np.concatenate([left, right]))
                    shared = int((union[1:] == union[:-1]).sum())
                    keep.append(shared > 0 and 100 * shared >= percent * (len(union) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_similar(words, percent), "a long, b long").transform(stored))


def _unsettled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets whose classes lie in several components, with each one's ``component``."""
    found = connected_components(links)
    placed = (buckets.drop("component").join(found, F.col("class") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "class")).drop("node"))
    mixed = placed.groupBy("band", "key").agg((F.min("component") < F.max("component")).alias("mixed"))
    return placed.join(mixed.where("mixed").drop("mixed"), ["band", "key"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the own one
    included) and ``kept`` (whether it is that smallest one).

    Two texts are linked when their shingle sets overlap by ``percent`` or more
    (intersection over union).  A null text, or one without words, has no
    shingles and no links.  Rows that repeat an id count as one document.
    """
    signed = (docs.select("doc_id", "text").mapInArrow(
        _signatures(words, band_rows(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").transform(stored))
    filled = signed.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class"))
    members = (filled.join(classes, ["set_a", "set_b", "n_shingles"]).select("doc_id", "class", "n_shingles", "bands")
               .transform(stored))
    buckets = (members.where(F.col("doc_id") == F.col("class"))
               .select("class", "n_shingles", F.posexplode("bands").alias("band", "key")).distinct())
    crowded = buckets.groupBy("band", "key").agg(F.min("class").alias("centre"), F.count(F.lit(1)).alias("n"))
    buckets = buckets.join(crowded.where("n > 1"), ["band", "key"]).transform(stored)
    # Each class is compared with the centre that shares most of its bands.
    stars = (buckets.where(F.col("class") != F.col("centre")).groupBy("class", "centre").count()
             .groupBy("class").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("b"))
             .select(F.col("class").alias("a"), "b"))
    links = _confirmed(stars, docs, words, percent)
    buckets = _unsettled(buckets, links).transform(stored)
    sketched = (docs.select(F.col("doc_id").alias("class"), "text").join(buckets.select("class").distinct(), "class")
                .mapInArrow(_sketches(words), "class long, sketch array<long>").dropDuplicates(["class"]))
    buckets = buckets.join(sketched, "class").transform(stored)
    # Classes that still share a bucket but no component are compared one by one.
    left, right = buckets.alias("l"), buckets.alias("r")
    rest = (left.join(right, ["band", "key"])
            .where((F.col("l.component") < F.col("r.component"))
                   & (100 * F.least("l.n_shingles", "r.n_shingles") >= percent * F.greatest("l.n_shingles", "r.n_shingles"))
                   & (_differences("l.sketch", "r.sketch") <= most_differences(percent)))
            .select(F.greatest("l.class", "r.class").alias("a"), F.least("l.class", "r.class").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    links = links.unionByName(_confirmed(rest, docs, words, percent))
    found = connected_components(links)
    ids = (members.select("doc_id", "class").join(found, F.col("class") == F.col("node"), "left")
           .select("doc_id", F.coalesce("component", "class").alias("component_id")).distinct())
    return (signed.select("doc_id", "n_shingles").join(ids, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=3, percent=85)
