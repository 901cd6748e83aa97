r"""Web archives compressed record by record with a shared dictionary (``.warc.zst``).

An archive starts with a skippable frame that holds a Zstandard dictionary, and
each record after it is a frame of its own.  So every record can be decoded by
itself, and the dictionary makes up for what short records would otherwise lose.

Pages are written as HTTP responses.  Where several have the same payload, one
is stored and the others are revisits, which have only headers and name the
record that holds the payload.  Each task writes archives under names of its own
and returns them; only archives in the stored list of paths count, so those of
lost or repeated attempts are never read.

The reader takes archives of any origin.  It decodes one frame at a time, checks
the headers, lengths and digests of its record, and says what is wrong with
those that fail.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.joins import join_facts
from transitflow.session import ensure_checkpoint_dir
from transitflow.storage import open_location, qualified

#: The frame that holds the dictionary, and the frames that a decoder skips.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: An archive ends with the record that takes it beyond this size.
ARCHIVE_BYTES = 256 << 20
#: Records that a dictionary is trained on, in bytes, and its own size.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10

_READ_BYTES = 1 << 16
_BREAK = b"\r\n\r\n"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("archive string, record_id string, record_type string, url string, refers_to string,"
                 " payload_bytes bigint, payload_digest string, payload binary, problem string")


# --- records -----------------------------------------------------------------

class Record(NamedTuple):
    """What the headers of a record say, and its payload unless it is a revisit."""

    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(record: Record, date: str) -> bytes:
    """A record as it stands in an archive; one without a payload must have its size and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % record.payload_bytes + _BREAK
    block = http + (record.payload or b"")
    fields = {"WARC-Type": record.record_type, "WARC-Record-ID": f"<{record.record_id}>", "WARC-Date": date,
              "WARC-Target-URI": record.url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", record.url),
              "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
              "WARC-Profile": REVISIT_PROFILE if record.refers_to else None,
              "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]
    return "\r\n".join(lines).encode() + _BREAK + block + _BREAK


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with a blank goes on with the one before it."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(data: bytes) -> tuple[Record, str | None]:
    """A record and what is wrong with it, if anything."""
    head, found, rest = data.partition(_BREAK)
    if not found or not re.match(rb"WARC/1\.[01]\r\n", head):
        return Record(), "no WARC header"
    fields = _fields(head)
    link = {name: fields[name].strip("<>") for name in ("warc-record-id", "warc-refers-to") if name in fields}
    record = Record(link.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), link.get("warc-refers-to"),
                    payload_digest=fields.get("warc-payload-digest", "").removeprefix("sha1:") or None)
    if missing := [name for name in _REQUIRED if not fields.get(name)]:
        return record, f"no {missing[0]}"
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + len(_BREAK) or not rest.endswith(_BREAK):
        return record, "wrong content-length"
    payload, size = rest[:-len(_BREAK)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_BREAK)
        size = _fields(http).get("content-length")
        if size is not None and not size.isdecimal():
            return record, "wrong payload length"
    if record.record_type == "revisit":
        return record._replace(payload_bytes=size and int(size)), None
    record = record._replace(payload=payload, payload_bytes=len(payload))
    if size is not None and int(size) != len(payload):
        return record, "wrong payload length"
    if record.payload_digest is None:
        return record._replace(payload_digest=payload_digest(payload)), None
    return record, None if record.payload_digest == payload_digest(payload) else "wrong payload digest"


# --- frames ------------------------------------------------------------------

def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``; none where they are too few or too much alike to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """The frame that an archive starts with; the dictionary in it is compressed itself."""
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary that it starts with."""
    dictionary, held, first = None, b"", True
    while held := held or stream.read(_READ_BYTES):
        while len(held) < 8 and (more := stream.read(_READ_BYTES)):
            held += more
        magic, size = struct.unpack("<II", held[:8].ljust(8, b"\0"))
        if magic in SKIPPABLE_FRAMES:
            while len(held) < 8 + size and (more := stream.read(max(_READ_BYTES, size))):
                held += more
            content, held = held[8:8 + size], held[8 + size:]
            if len(content) < size:
                raise zstandard.ZstdError("the archive ends within a frame")
            if first and magic == DICTIONARY_FRAME:
                packed = content.startswith(zstandard.FRAME_HEADER)
                dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(content) if packed else content)
        else:
            frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            parts = [frame.decompress(held)]
            while not frame.eof:
                more = stream.read(_READ_BYTES)
                if not more:
                    raise zstandard.ZstdError("the archive ends within a frame")
                parts.append(frame.decompress(more))
            held = frame.unused_data
            yield b"".join(parts)
        first = False


# --- archives ----------------------------------------------------------------

def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` (columns as in :class:`Record`) to archives in ``folder``.

    Returns the stored ``path`` and number of ``records`` of each archive.
    Every task writes at least one archive, unless it has no rows, and starts
    another after ``archive_bytes``.  A dictionary is trained on each archive's
    first records.
    """
    root, date = qualified(records.sparkSession, folder), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(root)
        written = (write_record(Record(**row), date) for batch in batches for row in _rows(batch))
        waiting = next(written, None)
        while waiting is not None:
            samples, size = [], 0
            while waiting is not None and size < SAMPLE_BYTES:
                samples.append(waiting)
                size += len(waiting)
                waiting = next(written, None)
            dictionary = train_dictionary(samples)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary)
            filesystem.create_dir(base, recursive=True)
            path, count = f"{uuid.uuid4().hex}.warc.zst", 0
            with filesystem.open_output_stream(f"{base}/{path}", compression=None) as out:
                out.write(dictionary_frame(dictionary) if dictionary else b"")
                for data in samples:
                    out.write(compressor.compress(data))
                    count += 1
                del samples
                while waiting is not None and out.tell() < archive_bytes:
                    out.write(compressor.compress(waiting))
                    count += 1
                    waiting = next(written, None)
            yield _batch([{"path": f"{root}/{path}", "records": count}], schema)

    listed = f"{folder}/archives.parquet"
    records.select(*Record._fields).mapInArrow(write, "path string, records bigint").write.parquet(listed)
    return records.sparkSession.read.parquet(listed)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, so that long payloads are not copied all at once."""
    for i in range(batch.num_rows):
        yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives whose ``path`` is given; the columns are those of ``RECORD_SCHEMA``.

    ``problem`` is null for a good record.  An archive that can't be decoded
    further has a last row that says so.  A revisit has no payload, but the size
    and digest of the one it refers to.  Without ``payloads`` they are checked
    and left out.
    """
    schema = pa.schema([("archive", pa.string()), *((name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload"
                                                     else pa.string()) for name in Record._fields), ("problem", pa.string())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, size = [], 0
            filesystem, inner = open_location(path)
            with filesystem.open_input_stream(inner, compression=None) as stream:
                try:
                    for data in read_frames(stream):
                        record, problem = read_record(data)
                        size += len(data) if payloads else 512
                        rows.append({"archive": path, **(record if payloads else record._replace(payload=None))._asdict(), "problem": problem})
                        if size > SAMPLE_BYTES:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                except zstandard.ZstdError as error:
                    rows.append({"archive": path, "problem": f"unreadable frame: {error}"})
            yield _batch(rows, schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


def _base32(digest: str) -> Column:
    """A hexadecimal SHA-1 in upper-case base32: five digits make four letters."""
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substr(F.col(digest), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """A record for each of ``pages`` (page_id, url, html), the payload being the text in UTF-8.

    Of equal payloads of at least ``min_revisit_bytes``, the page with the
    largest id has the payload and the others revisit it.  Null texts are empty
    payloads.  Rows that repeat that id and payload have the payload too.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    shared = (rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint())
    rows = join_facts(rows, shared, "digest", "n", F.xxhash64("page_id"))
    revisit = F.col("n").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    def name(page: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")))

    return rows.select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "url",
        F.when(revisit, name("holder")).alias("refers_to"), "payload_bytes", _base32("digest").alias("payload_digest"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def page_of(record_id: str) -> Column:
    """The page id in the id of a record made by :func:`page_records`; null for any other."""
    return F.regexp_extract(record_id, "^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")
