"""Removal of long byte strings that already occurred, within and across texts.

A byte goes when a string of ``length`` bytes around it starts earlier, in a text
with a smaller id or before in the same text.

Every window of ``length`` bytes has an anchor, the piece of ``PIECE`` bytes with
the smallest hash, so equal windows have equal anchors.  Neighbouring windows
mostly share their anchor; the bytes they span together are a context.

1. Anchors are matched over the whole table, and each text learns which of its
   anchors occur again.
2. The contexts of those anchors are grouped by anchor.  A group's contexts form
   one string, whose Burrows-Wheeler transform is extended backwards, breadth
   first: the common prefixes of neighbouring suffixes appear in rising order,
   and the expansion stops at ``length``.  Suffixes that no boundary separates
   by then start with the same window; all but the first are repeats.
3. The repeats are cut out of the texts.

Of equal contexts only the first takes part in a transform; the later copies are
repeats already.  That keeps passages that very many texts share small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtflow.llm.text_arrays import mix, slices, span_hashes
from courtflow.sources.tables import table_path

LENGTH = 100
PIECE = 32
POSITION_BITS = np.uint64(30)
GROUP_BYTES = 2 << 20          # text per group of anchors
MIN_GROUPS = 256
TRANSFORM_BYTES = 1 << 19      # contexts in one transform
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first window, last window and text number of every context."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty, empty
    hashes, span = _BYTES[data], 1
    while span < PIECE:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15) + hashes[span:]
        hashes ^= hashes >> np.uint64(31)
        span *= 2
    # The place in the low bits makes the leftmost of equal pieces the anchor.
    places = np.arange(len(hashes), dtype=np.uint64)
    anchor = _window_minima((hashes >> POSITION_BITS << POSITION_BITS) | places, length - PIECE + 1)
    anchor = (anchor & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    # Windows that would cross into the next text do not count.
    inside = np.zeros(len(anchor) + 1, np.int64)
    long_enough = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long_enough], 1)
    np.add.at(inside, offsets[long_enough + 1] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:-1])
    if not len(windows):
        return empty.astype(np.uint64), empty, empty, empty
    new = np.append(True, (anchor[windows[1:]] != anchor[windows[:-1]]) | (windows[1:] != windows[:-1] + 1))
    first = windows[new]
    last = windows[np.append(np.flatnonzero(new)[1:], len(windows)) - 1]
    return hashes[anchor[first]], first, last, np.searchsorted(offsets, first, side="right") - 1


def _packed(group: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """One row per group, each column's values as the bytes of one array."""
    order = np.argsort(group, kind="stable")
    groups, starts = np.unique(group[order], return_index=True)
    out: dict[str, list] = {"bucket": groups.tolist()}
    for name, values in columns.items():
        out[name] = [part.tobytes() for part in np.split(values[order], starts[1:])[:len(groups)]]
    return out


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(value for value in column.to_pylist() if value is not None), kind)


ANCHORS = "bucket int, anchor binary, twice binary, doc binary, first binary"


def _find_anchors(length: int, buckets: int):
    """Packed anchors per bucket.  Of an anchor that occurs repeatedly in a batch
    only the first goes to its bucket, marked as repeated; the others are known
    to be repeated and spread over all buckets without an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, data, offsets in slices(batch):
                anchor, first, _, of = contexts(data, offsets, length)
                found.append((anchor, part.column("doc_id").to_numpy()[of], first - offsets[of]))
            anchor, doc, first = (np.concatenate(x) for x in zip(*found))
            if not len(anchor):
                continue
            _, index, count = np.unique(anchor, return_index=True, return_counts=True)
            leads = np.zeros(len(anchor), bool)
            leads[index] = True
            rows = _packed((mix(anchor[index]) % np.uint64(buckets)).astype(np.int32), {
                "anchor": anchor[index], "twice": count > 1, "doc": doc[index], "first": first[index].astype(np.int32)})
            yield pa.RecordBatch.from_pydict(rows, schema=_schema(ANCHORS))
            if not leads.all():
                rows = _packed((doc[~leads] % buckets).astype(np.int32),
                               {"doc": doc[~leads], "first": first[~leads].astype(np.int32)})
                rows["anchor"] = rows["twice"] = [None] * len(rows["bucket"])
                yield pa.RecordBatch.from_pydict(rows, schema=_schema(ANCHORS))
    return run


def _schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _per_document(doc: np.ndarray, **columns: np.ndarray) -> pa.Table:
    rows = _packed(doc, columns)
    return pa.table({"doc_id": pa.array(rows.pop("bucket"), pa.int64()),
                     **{name: pa.array(values, pa.binary()) for name, values in rows.items()}})


def _match_anchors(group: pa.Table) -> pa.Table:
    """The contexts, by document and first window, whose anchor occurs again."""
    with_anchor = group.filter(group["anchor"].is_valid())
    anchor, twice = _unpacked(with_anchor["anchor"], np.uint64), _unpacked(with_anchor["twice"], bool)
    _, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
    again = (count[which] > 1) | (np.bincount(which, twice, len(count)) > 0)[which] if len(anchor) else twice
    known = group.filter(group["anchor"].is_null())
    doc = np.append(_unpacked(with_anchor["doc"], np.int64)[again], _unpacked(known["doc"], np.int64))
    first = np.append(_unpacked(with_anchor["first"], np.int32)[again], _unpacked(known["first"], np.int32))
    return _per_document(doc, first=first.astype(np.int32))


CONTEXTS = "bucket int, anchor binary, doc binary, first binary, size binary, bytes binary"


def _send_contexts(length: int, buckets: int):
    """Packed contexts per bucket; copies of one that came before, in document
    order, go without bytes: all their windows are repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, highest = np.zeros(0, np.uint64), None
        for batch in batches:
            batch = batch.sort_by("doc_id")
            for part, data, offsets in slices(batch):
                ids = part.column("doc_id").to_numpy()
                anchor, first, last, of = contexts(data, offsets, length)
                wanted = [np.frombuffer(b"".join(x), np.int32) for x in part.column("firsts").to_pylist()]
                wanted = np.concatenate([w + at for w, at in zip(wanted, offsets)]).astype(np.int64)
                keep = np.isin(first, wanted)
                anchor, first, last, of = anchor[keep], first[keep], last[keep], of[keep]
                if not len(first):
                    continue
                doc, begin, size = ids[of], (first - offsets[of]).astype(np.int32), (last - first + length).astype(np.int32)
                content = span_hashes(data, first, first + size)
                # Contexts sent before can stand in for later documents only.
                if highest is not None and ids[0] < highest:
                    sent = np.zeros(0, np.uint64)
                highest = ids[-1]
                fresh, index = np.unique(content, return_index=True)
                new = np.zeros(len(first), bool)
                new[index[~np.isin(fresh, sent, assume_unique=True)]] = True
                sent = np.union1d(sent, fresh)
                if new.any():
                    group = (mix(anchor[new]) % np.uint64(buckets)).astype(np.int32)
                    rows = _packed(group, {"anchor": anchor[new], "doc": doc[new], "first": begin[new], "size": size[new]})
                    order = np.argsort(group, kind="stable")
                    at, long = first[new][order], size[new][order].astype(np.int64)
                    ends = np.cumsum(long)
                    content = data[np.arange(ends[-1]) + np.repeat(at - ends + long, long)]
                    cuts = ends[np.searchsorted(group[order], rows["bucket"][1:]) - 1] if len(rows["bucket"]) > 1 else []
                    rows["bytes"] = [piece.tobytes() for piece in np.split(content, cuts)]
                    yield pa.RecordBatch.from_pydict(rows, schema=_schema(CONTEXTS))
                if not new.all():
                    rows = _packed((doc[~new] % buckets).astype(np.int32),
                                   {"doc": doc[~new], "first": begin[~new], "size": size[~new]})
                    rows["anchor"] = rows["bytes"] = [None] * len(rows["bucket"])
                    yield pa.RecordBatch.from_pydict(rows, schema=_schema(CONTEXTS))
    return run


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ordered by their first ``depth`` bytes or more (rank doubling).
    The end of the text comes before every byte."""
    n = len(data)
    padded = np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64))
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key * np.uint64(257) + padded[i:n + i]
    known = 7
    # As many ranks go into the next key as its 64 bits hold.
    bits = max(n.bit_length(), 1)
    joined = min(64 // bits, -(-depth // known))
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ranked = key[order]
        rank = np.zeros(n + known * joined, np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64) + np.uint64(1)
        key = rank[:n]
        for i in range(1, joined):
            key = key << np.uint64(bits) | rank[i * known:i * known + n]
        known *= joined


def prefix_groups(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix, in ``order``, differs from the one before within
    ``length`` bytes.

    The transform's intervals of strings of growing length are extended to the
    left by every letter found in them.  An interval whose right end is new
    marks a common prefix of exactly the current length.
    """
    # The transform: the letter before each suffix.  The empty suffix comes first,
    # and a mark below all letters stands before the whole text.
    data = data.astype(np.int16)
    letters = np.append(data[-1:], np.where(order > 0, data[order - 1], np.int16(-1)))
    n = len(letters)
    by_letter = np.argsort(letters, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)                             # where the suffix one letter longer stands
    step[by_letter] = np.arange(n)
    same = letters[by_letter[1:]] == letters[by_letter[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_letter[:-1][same]] = by_letter[1:][same]
    previous[by_letter[1:][same]] = by_letter[:-1][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        ends = np.cumsum(size)
        rows = np.arange(ends[-1]) + np.repeat(low - ends + size, size)
        # Each letter's first and last row in an interval bound the longer string's interval.
        firsts = np.sort(step[rows[previous[rows] < np.repeat(low, size)]])
        lasts = np.sort(step[rows[following[rows] >= np.repeat(high, size)]]) + 1
        new = ~parted[lasts]
        low, high = firsts[new], lasts[new]
        parted[high] = True
        if not len(low):
            break
    return parted[1:n]


def repeated_windows(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which ``valid`` places of ``data`` start a window that a valid place before starts too."""
    order = suffix_order(data, length)
    group = np.flatnonzero(prefix_groups(data, order, length))   # begins with 0: the empty suffix stands apart
    earliest = np.minimum.reduceat(np.where(valid[order], order, len(data)), group)
    out = np.zeros(len(data), bool)
    out[order] = order != np.repeat(earliest, np.diff(np.append(group, len(data))))
    return out & valid


def _find_repeats(length: int) -> Callable[[pa.Table], pa.Table]:
    """The repeated byte ranges of the bucket's contexts, by document."""
    def run(group: pa.Table) -> pa.Table:
        known = group.filter(group["anchor"].is_null())
        docs, starts = [_unpacked(known["doc"], np.int64)], [_unpacked(known["first"], np.int32)]
        ends = [starts[0] + _unpacked(known["size"], np.int32)]
        group = group.filter(group["anchor"].is_valid())
        anchor, doc = _unpacked(group["anchor"], np.uint64), _unpacked(group["doc"], np.int64)
        first, size = _unpacked(group["first"], np.int32), _unpacked(group["size"], np.int32).astype(np.int64)
        data = _unpacked(group["bytes"], np.uint8)
        at = np.cumsum(size) - size
        # Copies that different tasks sent are repeats too; the first one stays.
        order = np.lexsort((first, doc))
        _, lead = np.unique(span_hashes(data, at, at + size)[order], return_index=True)
        new = np.zeros(len(order), bool)
        new[order[lead]] = True
        docs.append(doc[~new])
        starts.append(first[~new])
        ends.append(first[~new] + size[~new])
        anchor, doc, first, size, at = anchor[new], doc[new], first[new], size[new], at[new]
        part = anchor % np.uint64(max(1, -(-int(size.sum()) // TRANSFORM_BYTES)))
        for number in np.unique(part):
            # In document order, so that the first place in the string is the first in the table.
            own = np.flatnonzero(part == number)
            own = own[np.lexsort((first[own], doc[own]))]
            long = size[own]
            stop = np.cumsum(long)
            text = data[np.arange(stop[-1]) + np.repeat(at[own] - stop + long, long)]
            valid = np.ones(len(text), bool)
            valid[(stop[:, None] - np.arange(1, length)).ravel()] = False
            again = np.concatenate([[False], repeated_windows(text, valid, length), [False]])
            begin = np.flatnonzero(again[1:] & ~again[:-1])
            end = np.flatnonzero(~again[1:] & again[:-1]) + length - 1
            of = np.searchsorted(stop, begin, side="right")
            shift = first[own][of] - (stop - long)[of]
            docs.append(doc[own][of])
            starts.append(begin + shift)
            ends.append(end + shift)
        return _per_document(np.concatenate(docs), starts=np.concatenate(starts).astype(np.int32),
                             ends=np.concatenate(ends).astype(np.int32))
    return run


def _cut(with_text: bool, other: bool):
    """Cut each text's repeated ranges out of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                removed, spans, digests, kept = [], [], [], []
                for i, (starts, ends) in enumerate(zip(part.column("starts").to_pylist(), part.column("ends").to_pylist())):
                    text = data[offsets[i]:offsets[i + 1]]
                    count = 0
                    if starts:
                        change = np.zeros(len(text) + 1, np.int32)
                        np.add.at(change, np.frombuffer(b"".join(starts), np.int32), 1)
                        np.add.at(change, np.frombuffer(b"".join(ends), np.int32), -1)
                        gone = np.cumsum(change[:-1]) > 0
                        count = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        text = text[~gone]
                    removed.append(int(offsets[i + 1] - offsets[i]) - len(text))
                    spans.append(count)
                    digests.append(hashlib.sha256(text.tobytes()).hexdigest())
                    if with_text:
                        # A cut may fall inside a character; what is left of it goes too.
                        kept.append(text.tobytes().decode("utf-8", "ignore"))
                columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                           pa.array(spans, pa.int64()), pa.array(digests, pa.string())]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if with_text:
                    columns.append(pa.array(kept, pa.string()))
                    names.append("kept_text")
                if other:
                    columns.append(part.column("other"))
                    names.append("other")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True,
                   other: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` (of the remaining
    bytes) and, if asked for, the ``kept_text`` and a struct ``other`` of more
    columns of ``docs``.

    A null text is taken as empty.  Ids should be unique: rows that repeat an id
    must repeat its text.  They count as one document, so neither is a repeat of the
    other, and both lose the same bytes.  Texts without an id are left whole.
    """
    # Both joins below read the same columns, so that they share one shuffle of the texts.
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        *([F.struct(*other).alias("other")] if other else []))
    texts = every.where(F.col("doc_id").isNotNull())
    # Only rows that repeat an id cost a shuffle here; finding that there are none reads the ids alone.
    repeated_ids = texts.groupBy("doc_id").count().where("count > 1")
    single = texts if repeated_ids.isEmpty() else texts.dropDuplicates(["doc_id"])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_GROUPS, -(-size // GROUP_BYTES))
    anchors = (single.select("doc_id", "text")
               .mapInArrow(_find_anchors(length, buckets), ANCHORS))
    again = (anchors.groupBy("bucket").applyInArrow(_match_anchors, "doc_id long, first binary")
             .groupBy("doc_id").agg(F.collect_list("first").alias("firsts")))
    repeats = (single.join(again, "doc_id").mapInArrow(_send_contexts(length, buckets), CONTEXTS)
               .groupBy("bucket").applyInArrow(_find_repeats(length), "doc_id long, starts binary, ends binary")
               .groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends")))
    result = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                                + (", kept_text string" if with_text else ""))
    if other:
        result.add(texts.schema["other"])
    nothing = F.lit(None).cast("array<binary>")
    return (texts.join(repeats, "doc_id", "left")
            .unionByName(every.where(F.col("doc_id").isNull()).withColumns({"starts": nothing, "ends": nothing}))
            .mapInArrow(_cut(with_text, bool(other)), result))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 100 bytes or more that occurred before, removed from all documents."""
    return remove_repeats(spark.read.parquet(table_path(folder, "documents")), with_text=False)
