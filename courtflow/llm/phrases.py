"""Phrases whose words stand together more often than chance would have it.

Toivonen's way of mining: a sample of the texts proposes phrases, and one pass over
all texts counts these and their negative border, which is every other phrase whose
parts were all proposed.  Where a border phrase proves frequent, longer phrases
around it may be frequent as well, so another pass counts the phrases that are new
by then, until a pass finds nothing to go on from.  The sample only decides how many
passes that takes; every count covers all texts.

Proposed phrases are kept as a bit field of fixed size.  Two phrases may share a bit;
then a phrase is counted that need not be, and no result changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.storage import stored
from courtflow.llm.text_arrays import LOWER, group_starts, mix, slices, span_hashes, word_spans
from courtflow.sources.tables import table_path

SAMPLE_ONE_IN = 16
TEXT_BYTES = 1 << 22           # texts whose phrases are counted at a time
FIELD_BITS = 1 << 26           # 8 MB: the most that is sent to the driver and to each task
BITS = 64
UNKNOWN = "und"
SPACE = pa.scalar(" ", pa.large_string())
SHARES = 32

# White space and the marks that end a piece; words hold neither.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True


def _seed(language: str) -> np.uint64:
    """Sets the hashes of different languages apart."""
    return mix(np.frombuffer(language.encode().ljust(8)[:8], np.uint64))[0]


def _longer(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of the same phrases without their last word and of that word."""
    return mix(heads * np.uint64(3) + words)


def _phrase_counts(data: np.ndarray, offsets: np.ndarray, language: str, longest: int, known: np.ndarray | None,
                   before: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(length, phrases, their counts) for the texts of one language.

    A phrase is counted if what it is without its last word and what it is without its
    first word are both ``known``, unless they were so ``before``, in the last pass.
    Without ``known`` every phrase is counted.  Length 0 is the number of words.
    """
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, SEPARATORS)
    if not len(starts):
        return
    # Words as numbers into a dictionary; so are the phrases of each length, below.
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[~SEPARATORS[data]])]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    word_of, spelled = words.indices.to_numpy().astype(np.int64), words.dictionary
    somewhere = np.empty(len(spelled), np.int64)
    somewhere[word_of] = np.arange(len(starts))
    word_hashes, word_spelled = mix(span_hashes(data, starts, ends)[somewhere] + _seed(language)), spelled
    piece = np.cumsum(BREAKS[data])[starts] + text       # grows with every text and every break

    at, phrase_of, hashes = np.arange(len(starts)), word_of, word_hashes
    old = np.ones(len(spelled), bool)                    # phrases counted in earlier passes
    if before is None:
        yield 0, pa.array([""], pa.large_string()), np.array([len(starts)])
        yield 1, spelled, np.bincount(word_of)
    for length in range(2, longest + 1):
        # Phrases a word shorter begin at ``at``; two that follow each other make a longer one.
        last = np.minimum(at[:-1] + length - 1, len(starts) - 1)
        joined = (at[1:] == at[:-1] + 1) & (piece[at[:-1]] == piece[last])
        if known is not None:
            there = _has(known, hashes)[phrase_of]
            joined &= there[:-1] & there[1:]
        if not joined.any():
            return
        if before is not None:
            counted = (old & _has(before, hashes))[phrase_of]
            counted = (counted[:-1] & counted[1:])[joined]
        head, last, at = phrase_of[:-1][joined], last[joined], at[:-1][joined]
        _, first, phrase_of, counts = np.unique(head * len(word_spelled) + word_of[last], return_index=True,
                                                return_inverse=True, return_counts=True)
        head, tail = head[first], word_of[last[first]]
        hashes = _longer(hashes[head], word_hashes[tail])
        spelled = pc.binary_join_element_wise(spelled.take(pa.array(head)), word_spelled.take(pa.array(tail)), SPACE)
        old = np.zeros(len(first), bool) if before is None else counted[first]
        yield length, spelled.filter(pa.array(~old)), counts[~old]


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FIELD_BITS)).astype(np.int64)


def _has(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = _places(hashes)
    return (field[place // BITS] >> (place % BITS).astype(np.uint64)) & np.uint64(1) == 1


COUNTS = "lang string, length int, phrase string, n long"


def _counter(longest: int, known, before):
    """Counts of the phrases in each batch, by language; the fields are broadcast."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [None if field is None else field.value for field in (known, before)]
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            for number, language in enumerate(languages.dictionary.to_pylist()):
                for _, data, offsets in slices(batch.filter(pc.equal(languages.indices, number)), limit=TEXT_BYTES):
                    for length, phrases, counts in _phrase_counts(data, offsets, language, longest, *fields):
                        n = len(phrases)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(language, n), pa.repeat(pa.scalar(length, pa.int32()), n), phrases.cast(pa.string()),
                             pa.array(counts.astype(np.int64))], ["lang", "length", "phrase", "n"])
    return run


def _count(texts: DataFrame, longest: int, known=None, before=None) -> DataFrame:
    # The tasks have added up their own counts; most phrases are rare, so adding up again before the shuffle saves nothing.
    return (texts.mapInArrow(_counter(longest, known, before), COUNTS).repartition("lang", "length", "phrase")
            .groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")))


def _phrase_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each ``phrase`` in the bit field."""
    for batch in batches:
        for part, data, offsets in slices(batch, "phrase"):
            languages = part.column("lang").dictionary_encode()
            seeds = np.array([_seed(language) for language in languages.dictionary.to_pylist()], np.uint64)
            starts, ends, phrase = word_spans(data, offsets, SEPARATORS)
            words = mix(span_hashes(data, starts, ends) + seeds[languages.indices.to_numpy()[phrase]])
            bounds = group_starts(phrase, len(part))
            hashes = words[bounds[:-1]]
            for place in range(1, int(np.diff(bounds).max())):
                there = bounds[:-1] + place < bounds[1:]
                hashes[there] = _longer(hashes[there], words[bounds[:-1][there] + place])
            yield pa.RecordBatch.from_arrays([pa.array(_places(hashes))], ["place"])


def _bit_field(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases`` (without the empty one) as bits.  Spark gathers them, so
    the driver gets one row for each 64 bits of the field at most."""
    rows = (phrases.where("length > 0").select("lang", "phrase").mapInArrow(_phrase_places, "place long").groupBy(F.floor(F.col("place") / BITS).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(place % {BITS} as int))")).alias("bits")).toArrow())
    field = np.zeros(FIELD_BITS // BITS, np.uint64)
    field[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return field


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and ``n`` of every word, and of every phrase of up to
    ``longest`` words, that stands ``least`` times or more in ``docs`` (``text``, ``lang``).

    Letters A-Z are lower-cased.  Phrases stay within a piece of text between the
    marks ``.,;:!?`` and line ends; occurrences may overlap.  A null ``lang`` is
    ``und``, a null text is empty, and a row that comes twice counts twice.  The row of
    length 0 has the number of all words of the language.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_one_in)) == 0)
    # A phrase at the limit stands least / sample_one_in times in the sample; one that stands there once is chance.
    proposed = _count(sample, longest - 1).where(F.col("n") >= max(2, least // sample_one_in))
    known, before, passes = context.broadcast(_bit_field(proposed)), None, []
    while True:
        found = stored(_count(texts, longest, known, before).where(F.col("n") >= least))
        passes.append(found)
        # Frequent phrases that this pass did not know of: longer ones around them are not counted yet.
        field = known.value | _bit_field(found.where(F.col("length") < longest))
        if (field == known.value).all():
            return reduce(DataFrame.unionByName, passes)
        known, before = context.broadcast(field), known


# -- scores ---------------------------------------------------------------------

def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 14 digits."""
    count = "cast({} as decimal(14, 0))".format
    return F.expr(f"({count(a)} * {count(a)} * 1000000bd) div ({count(left)} * {count(right)})")


def _part(first: str, length: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')")


def _weakest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the two parts that explain it best, and the
    ``score``.  Many phrases share a common first or last word; adaptive execution splits
    such a key."""
    cuts = (phrases.select("lang", "phrase", "length", "a", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
            .withColumns({"head": _part("1", "k"), "tail": _part("k + 1", "length - k")}))
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", _score("a", "l", "r"))
    return (scored.groupBy("lang", "phrase", "length", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "length", "a", "cut.*").drop("k"))


def _mostly_within_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases of which ``percent`` or more stand inside one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    within = (phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (phrases.join(within, ["lang", "phrase"])
            .where(100 * F.col("longer") >= percent * F.col("a")).select("lang", "phrase"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, within_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by how much more often their words stand together
    than apart: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are the :func:`frequent_phrases` of two words and more, ``a`` times each.
    Cut in two at its weakest place, a phrase has parts that stand ``l`` and ``r`` times,
    which gives its score; ``n`` is the number of words of the language.  Phrases that
    mostly (``within_percent``) stand inside a longer candidate are left out.  Equal
    scores are ordered by ``a``, then by phrase.  Nulls are as in
    :func:`frequent_phrases`.
    """
    found = stored(frequent_phrases(docs, least, longest))
    phrases = found.where("length > 1").withColumnRenamed("n", "a")
    scored = (_weakest_cut(phrases, found.where(F.col("length").between(1, longest - 1)))
              .join(_mostly_within_longer(phrases, within_percent), ["lang", "phrase"], "left_anti"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks all its phrases.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*best)
    leaders = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = (leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= top))
    words = found.where("length = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
