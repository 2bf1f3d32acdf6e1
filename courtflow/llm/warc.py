"""Web archives (WARC): written from pages, made seekable, read record by record.

An archive that was compressed as one gzip stream can only be read from its
start.  :func:`normalise_archives` inflates such a file once, front to back,
writes every record again as a gzip member of its own and lists the members in
an index file beside the archive.  :func:`read_records` then reads any choice of
records by their place.

Archives are files that the tasks write and read themselves, under any address
that Arrow's file systems know.  Each attempt of a task writes files with new names,
and only those of successful attempts are listed in the result, so a lost executor
leaves no record twice.  Records are copied in pieces; memory does not grow with
an archive.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from io import BufferedReader, BytesIO
from zlib import error as DeflateError

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.storage import stored
from courtflow.session import work_path, work_root
from courtflow.sources.tables import table_path

ARCHIVE_BYTES = 1 << 30        # an archive of more uncompressed bytes than this is closed
PIECE_BYTES = 1 << 20
LEVEL = 6                      # of gzip
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

ARCHIVES = "archive string, n_records long"
NORMALISED = "source string, archive string, index string, n_records long, n_bytes long, complete boolean"
INDEX = ("archive string, offset long, length long, record_type string, record_id string, refers_to string, "
         "uri string, payload_digest string")
RECORDS = ("record_type string, page_id long, refers_to long, uri string, payload_bytes long, "
           "payload_digest string, payload binary")


class Damaged(Exception):
    """The archive does not go on with a whole record."""


def _open(path: str, write: bool = False):
    """A stream of the file at ``path``, an address as Spark writes it."""
    scheme, _, rest = path.rpartition(":")
    if scheme in ("", "file"):
        path = "file:///" + rest.lstrip("/")
    files, name = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    if not write:
        return files.open_input_file(name)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a Spark schema string."""
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for (_, kind), values in zip(fields, columns)],
                                      [name for name, _ in fields])


# -- writing ------------------------------------------------------------------

def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit holds the reply's head, which tells the payload's
    length, and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        # White space and control characters can't stand in an address.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return b"".join([b"WARC/1.1\r\n", *(f"{name}: {value}\r\n".encode() for name, value in fields), b"\r\n",
                     block, b"\r\n\r\n"])


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for i in range(len(batch)):
                    page_id, url, payload, refers_to = (column[i].as_py() for column in batch.columns)
                    yield page_record(page_id, url, payload, refers_to, date)

        record, rest = None, records()
        while (record := next(rest, None)) is not None:
            path, n, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
            with _open(path, write=True) as file, gzip.GzipFile("", "wb", LEVEL, file, 0) as archive:
                while record is not None:
                    archive.write(record)
                    n, size = n + 1, size + len(record)
                    record = next(rest, None) if size < ARCHIVE_BYTES else None
            yield _batch(ARCHIVES, [(path, n)])
    return run


def with_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the largest ``page_id``
    with the same payload, null on that page itself.

    Payloads below ``least_bytes`` refer to nothing, nor do pages without an id;
    rows that repeat the largest id all keep their payload.  A payload that a large
    share of all pages have makes a skewed join, which adaptive execution splits.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    last = (sized.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull())
            .groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    return (sized.join(last, "digest", "left")
            .select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("last"), F.col("last")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files, each one gzip
    stream; return each ``archive`` with ``n_records``.

    A null ``html`` is an empty payload; a record of a page without ``url`` has no
    target address.  Pages that repeat a payload become revisits, as
    :func:`with_copies` decides.  Without pages there are no archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(with_copies(pages, least_bytes).mapInArrow(_writer(folder, date), ARCHIVES))


# -- making archives seekable ---------------------------------------------------

def _header(archive) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-case name; None at the end."""
    line = archive.readline(PIECE_BYTES)
    while line in (b"\r\n", b"\n"):
        line = archive.readline(PIECE_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise Damaged("no record begins here")
    raw, fields, name = [line], {}, None
    while (line := archive.readline(PIECE_BYTES)) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends inside a header")
        raw.append(line)
        text = line.decode("utf-8", "replace").strip()
        if line[:1] in b" \t" and name:                       # a folded line continues the one before
            fields[name] += " " + text
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("the record has no length")
    return b"".join([*raw, line]), fields


def _copy(source, target, n: int) -> None:
    while n:
        piece = source.read(min(n, PIECE_BYTES))
        if not piece:
            raise EOFError("the archive ends inside a record")
        target.write(piece)
        n -= len(piece)


def split_members(source, target, index) -> tuple[int, int, bool]:
    """Inflate ``source`` once, write each record to ``target`` as its own gzip member
    and a line for it to ``index``.  Returns the number of records, where the last one
    ends, and whether the source was whole."""
    n = end = 0
    with gzip.GzipFile(fileobj=source) as archive:
        try:
            while (header := _header(archive)) is not None:
                raw, fields = header
                with gzip.GzipFile("", "wb", LEVEL, target, 0) as member:
                    member.write(raw)
                    _copy(archive, member, int(fields["content-length"]))
                    member.write(b"\r\n\r\n")
                line = {"offset": end, "length": target.tell() - end, "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
                        "uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest")}
                index.write(json.dumps(line).encode() + b"\n")
                n, end = n + 1, target.tell()
        except (Damaged, EOFError, gzip.BadGzipFile, DeflateError):
            return n, end, False
    return n, end, True


def _normaliser(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                index = archive + ".index"
                with _open(path) as source, _open(archive, True) as target, _open(index, True) as lines:
                    found = split_members(source, target, lines)
                yield _batch(NORMALISED, [(path, archive, index, *found)])
    return run


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member a record and an index file.

    Returns ``source``, ``archive``, ``index``, ``n_records``, ``n_bytes`` and
    ``complete``.  Archives may be one gzip stream or several.  Of an archive that is
    cut off or damaged, the records before the damage are kept and indexed, they
    end at ``n_bytes``, and ``complete`` is false.  Null paths are left out.
    """
    return stored(archives.select("archive").where("archive is not null").mapInArrow(_normaliser(folder), NORMALISED))


# -- reading ------------------------------------------------------------------

def _index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in INDEX.split(", ")][1:]
    for batch in batches:
        for path, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
            with _open(index) as file:
                rows = []
                for line in BufferedReader(file, PIECE_BYTES):
                    fields = json.loads(line)
                    rows.append((path, *(fields[name] for name in names)))
                    if len(rows) == 10_000:
                        yield _batch(INDEX, rows)
                        rows = []
            yield _batch(INDEX, rows)


def archive_index(normalised: DataFrame) -> DataFrame:
    """One row per record of the normalised archives: its place and what it is."""
    return normalised.select("archive", "index").mapInArrow(_index_lines, INDEX)


def _page_number(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE)
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _record(data: bytes) -> tuple:
    """The columns of ``RECORDS`` for one gzip member."""
    with gzip.GzipFile(fileobj=BytesIO(data)) as member:
        _, fields = _header(member)
        head, _, payload = member.read(int(fields["content-length"])).partition(b"\r\n\r\n")
    size, digest = len(payload), payload_digest(payload)
    if fields["warc-type"] == "revisit":
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
        size, payload = int(told[1]) if told else None, None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (fields["warc-type"], _page_number(fields.get("warc-record-id")), _page_number(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"), size, digest, payload)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        rows, size = [], 0
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
            if archive != path:
                if file:
                    file.close()
                path, file = archive, _open(archive)
            file.seek(offset)
            rows.append(_record(file.read(length)))
            size += len(rows[-1][-1] or b"")
            if size > 16 * PIECE_BYTES:
                yield _batch(RECORDS, rows)
                rows, size = [], 0
        yield _batch(RECORDS, rows)
    if file:
        file.close()


def read_records(index: DataFrame) -> DataFrame:
    """The HTTP records at the places in ``index`` (``archive``, ``offset``, ``length``).

    ``payload`` is null for a revisit; its ``payload_bytes`` and ``payload_digest``
    still describe the full payload.  ``page_id`` and ``refers_to`` are null in
    records that :func:`write_archives` did not write.
    """
    return index.select("archive", "offset", "length").mapInArrow(_reader, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as archives, made seekable and read back: size and digest of
    each payload, and which page holds it."""
    work_root(spark)
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = write_archives(pages, work_path(spark, "archives"))
    seekable = normalise_archives(archives, work_path(spark, "seekable-archives"))
    return read_records(archive_index(seekable)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
