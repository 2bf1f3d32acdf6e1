"""Spelling variants: words that differ by one letter, and the usual form of each.

Near words are found with bit-sliced indexes.  An index holds, for each position and
letter, one bit per word.  Going through a word's letters, a few logical operations
on whole bit rows tell at once which of the indexed words are equal so far and
which differ by exactly one letter so far: replaced, missing or extra, the latter two
by looking one position ahead or behind.

One index over the whole vocabulary would mean comparing all pairs, 64 at a time.
So each index covers a block of words that are equal but for one stretch of letters,
which must then hold the difference.  A block with too many letters is halved: the
difference lies in the first half of the stretch or in the second, and words
that differ elsewhere part ways.  A stretch of a single letter has no more words than
the alphabet, so every block ends small, whatever words are common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.storage import stored
from courtflow.llm.text_arrays import LOWER, slices, word_spans

BLOCK_LETTERS = 1 << 15        # letters in the stretches of one block
QUERY_ROWS = 1024              # words of a block that are looked up at a time

# In UTF-8 the letters U+00C0 to U+00FF are the byte C3 and one of 80 to BF.
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the maximal runs of ``[A-Za-z\\u00C0-\\u00FF]``."""
    letters = ASCII_LETTERS[data]
    wide = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80))
    letters[wide] = letters[wide + 1] = True
    # word_spans takes a table of separating bytes: 0 here, 1 for letters.
    return word_spans(letters.astype(np.uint8), offsets, np.arange(256) == 0)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a string."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    ends = np.append(0, np.cumsum(ends - starts))
    return pa.Array.from_buffers(pa.large_string(), len(starts),
                                 [None, pa.py_buffer(ends), pa.py_buffer(data[np.cumsum(inside[:-1]) > 0])])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in slices(batch):
            starts, ends, _ = letter_runs(data, offsets)
            counts = strings(LOWER[data], starts, ends).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters (A-Z lower-cased) in ``text``, and how often
    they stand there.  A null text has none."""
    return docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# -- blocks ---------------------------------------------------------------------

# Words of ``size`` letters, and of one less, that agree before letter ``low`` and from
# letter ``high`` on (as counted in the longer words).
BLOCK = ["size", "low", "high", "before", "after"]


def _narrowed(entries: DataFrame, low: str, high: str) -> DataFrame:
    """The words of ``entries`` by what surrounds their letters ``low`` to ``high``."""
    return entries.selectExpr("word", "n", "size", f"{low} low", f"{high} high", f"substring(word, 1, {low}) before",
                              f"substring(word, {high} + 1 - size + length(word)) after")


def _halved(entries: DataFrame) -> DataFrame:
    entries = entries.withColumn("middle", F.expr("(low + high) div 2").cast("int"))
    return _narrowed(entries, "low", "middle").unionByName(_narrowed(entries, "middle", "high")).where("low < high")


def _blocks(words: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK_LETTERS`` letters, each a row of ``size``, ``low``, ``high`` and
    the ``members`` (minus their count, word), most frequent first."""
    sizes = words.withColumn("size", F.explode(F.expr("array(length(word), length(word) + 1)")))
    entries, small = _halved(sizes.withColumns({"low": F.lit(0), "high": F.col("size")})), []
    while True:
        entries = stored(entries)
        # Each crowded block holds many letters, so that there are few of them.
        crowded = (entries.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("words"))
                   .where((F.col("words") * (F.col("high") - F.col("low")) > BLOCK_LETTERS)
                          & (F.col("words") > 1) & (F.col("high") - F.col("low") > 1)).select(*BLOCK))
        small.append(entries.join(crowded, BLOCK, "left_anti"))
        entries = entries.join(crowded, BLOCK, "left_semi")
        if entries.isEmpty():
            break
        entries = _halved(entries)
    return (reduce(DataFrame.unionByName, small).groupBy(*BLOCK)
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word"))).alias("members"))
            .where(F.size("members") > 1).select("size", "low", "high", "members"))


# -- the index --------------------------------------------------------------------

def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis as bits of 64-bit integers, the first bit lowest."""
    filled = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    filled[..., :bits.shape[-1]] = bits
    return np.packbits(filled, axis=-1, bitorder="little").view("<u8")


def near_words(letters: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of some words, for each of them the words that differ by one letter, as bits).

    ``letters`` has a row for each word: its letters at the places that may differ.
    Words that are not ``longer`` have one letter less in all.  They are not compared with
    each other, since they are the longer words of another block.
    """
    width = letters.shape[1]
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    # index[place, letter] has the words with that letter at that place.
    index = _packed(codes.T[:, None, :] == np.arange(len(alphabet))[:, None])
    is_longer, is_shorter = _packed(longer), _packed(~longer)
    for kind in (True, False):
        rows = np.flatnonzero(longer == kind)
        for own in np.split(rows, range(QUERY_ROWS, len(rows), QUERY_ROWS)):
            same = np.broadcast_to(is_longer | is_shorter, (len(own), index.shape[-1]))     # no difference so far
            replaced, shifted = np.zeros_like(same), np.zeros_like(same)                   # one difference so far
            for place in range(width):
                letter = codes[own, place]
                there = index[place, letter]
                differs = same & ~there
                if kind:
                    # The other word has another letter here, or lacks this one and stays one place behind.
                    replaced = replaced & there | differs & is_longer
                    shifted = (shifted & index[place - 1, letter] if place else shifted) | differs & is_shorter
                else:
                    # The other word has an extra letter here and stays one place ahead.
                    shifted = shifted | differs & is_longer
                    if place + 1 < width:
                        shifted = shifted & index[place + 1, letter]
                same = same & there
            yield own, replaced | shifted


NEAR = "word string, n_near long, minus_n long, form string"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for size, low, high, members in zip(*(column.to_pylist() for column in batch.columns)):
            words = np.array([member["word"] for member in members], object)
            letters = np.array([word[low:high] for word in words], f"U{high - low}").view(np.uint32).reshape(len(words), -1)
            for own, near in near_words(letters, np.array([len(word) == size for word in words])):
                counts = np.bitwise_count(near).sum(axis=1)
                own, near, counts = own[counts > 0], near[counts > 0], counts[counts > 0]
                # Members are ordered by count, so the lowest bit is the most frequent word.
                block = (near != 0).argmax(axis=1)
                bits = near[np.arange(len(near)), block]
                best = 64 * block + np.bitwise_count((bits & -bits) - np.uint64(1))
                found += zip(words[own], counts.tolist(), (members[i]["minus_n"] for i in best), words[best])
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                         ["word", "n_near", "minus_n", "form"])


# -- variants ---------------------------------------------------------------------

def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms.  Each round doubles the steps taken;
    counts at least double from word to form, so chains are short."""
    reached = stored(words.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(reached.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        reached = after.drop("moved")
        if after.where("moved").isEmpty():
            return words.join(reached, "word")


def spelling_variants(counts: DataFrame, letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """The usual form of each word in ``counts`` (``word``, ``n``) that has ``letters`` letters or
    more and stands ``least`` times or more.

    ``n_near`` words differ from it by one inserted, deleted or replaced letter.  The most
    frequent of them is its ``form`` if it stands ``times`` times as often (``form_n``) or
    more; of equally frequent ones it is the first in code-point order.  ``root`` is
    where the forms lead in the end.  Rows that repeat a word are added up; null words
    are left out.
    """
    words = stored(counts.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    near = (_blocks(words).mapInArrow(_search, NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best")))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"))
    return _with_roots(stored(formed)).select("word", "form", "root", "n", "n_near", "form_n")
