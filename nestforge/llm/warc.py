"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds a compression dictionary,
followed by one Zstandard frame per record.  A page whose payload equals that
of another page becomes a ``revisit`` record without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize, opened
from nestforge.session import run_dir

#: Magic number of the skippable frame that carries the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
READ_BYTES = 1 << 20
#: Most tasks that archives are read in; with more archives, each task reads several.
READERS = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(record_id: str | None) -> int | None:
    text = (record_id or "")[len("<urn:page:") : -1]
    return int(text) if text else None


def record(page: dict, date: str) -> bytes:
    """One WARC record for ``page`` (page_id, url, html, keeper)."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["keeper"] is not None and page["keeper"] != page["page_id"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_id(page['page_id'])}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {_id(page['keeper'])}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Check one record's headers, lengths and digest, and take it apart."""
    head, found, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = dict(line.partition(": ")[::2] for line in lines[1:])
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - fields.keys()
    if missing:
        raise ValueError(f"headers missing: {sorted(missing)}")
    size = int(fields["Content-Length"])
    if len(block) != size + 4 or block[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(block) - 4} bytes, its header says {size}")
    http, _, payload = block[:size].partition(b"\r\n\r\n")
    declared = next(int(h[16:]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length: "))
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != declared or digest_of(payload) != digest):
        raise ValueError("the payload does not match its length or digest")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": declared,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _dictionary(sample: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples: use their text as it is
        return b"".join(sample)[-DICTIONARY_BYTES:]


class _Archive:
    """An archive being written; it learns its dictionary from its first records."""

    def __init__(self, folder: str) -> None:
        files, root = opened(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.out = f"{folder}/{name}", files.open_output_stream(f"{root}/{name}")
        self.sample: list[bytes] = []
        self.pack: zstandard.ZstdCompressor | None = None
        self.records, self.held = 0, 0

    def _begin(self) -> None:
        raw = _dictionary(self.sample)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw))
        for data in self.sample:
            self.out.write(self.pack.compress(data))
        self.sample = []

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.pack:
            self.out.write(self.pack.compress(data))
            return
        self.sample.append(data)
        self.held += len(data)
        if self.held >= SAMPLE_BYTES:
            self._begin()

    def close(self) -> dict:
        if self.sample:
            self._begin()
        size = self.out.tell()
        self.out.close()
        return {"path": self.path, "records": self.records, "bytes": size}


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for i in range(len(batch)):
                page = {c: batch.column(c)[i].as_py() for c in ("page_id", "url", "html", "keeper")}
                archive = archive or _Archive(folder)
                archive.add(record(page, date))
                if archive.out.tell() >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        done += [archive.close()] if archive else []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return write


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8; a null html is an empty one.  Of equal
    payloads of ``revisit_from`` bytes or more, the one with the largest
    page_id is stored as a response and the others refer to it.  Rows that
    repeat that page_id are responses too.  A null page_id or url is left out
    of the record.  Other columns are ignored.

    Returns the archives written: path, records, bytes.  A task that is run
    again writes new archives; the list names only those that count.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    keepers = (rows.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_from)
               .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    return materialize(rows.join(keepers, "digest", "left").select("page_id", "url", "html", "keeper")
                       .mapInArrow(_write(folder, date), "path string, records long, bytes long"), "warc-list")


def frames(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The decoded frames of an archive, using the dictionary it begins with."""
    data = b""

    def fill(size: int) -> None:
        nonlocal data
        while len(data) < size and (more := next(chunks, b"")):
            data += more

    fill(8)
    dictionary = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        fill(8 + size)
        raw, data = data[8 : 8 + size], data[8 + size :]
        if len(raw) != size:
            raise ValueError("the dictionary is cut off")
        raw = zstandard.ZstdDecompressor().decompress(raw) if raw[:4] == ZSTD_MAGIC else raw
        dictionary = zstandard.ZstdCompressionDict(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while True:
        fill(1)
        if not data:
            return
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            fill(1)
            if not data:
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        yield b"".join(parts)


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = opened(path)
                with files.open_input_stream(name) as f:
                    rows: list[dict] = []
                    held = 0
                    for n, data in enumerate(frames(iter(lambda f=f: f.read(READ_BYTES), b""))):
                        try:
                            row = parse_record(data)
                        except ValueError as e:
                            raise ValueError(f"{path}, record {n}: {e}") from e
                        row["payload"] = row["payload"] if with_payload else None
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if len(rows) >= 2000 or held >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return read


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives named in column ``path``, one row per record.

    Headers, lengths and payload digests are checked; a damaged archive fails
    with its path and the record's number.  ``payload`` is null for revisits.
    """
    # Paths are tiny rows, which Spark would put into one task if it chose their number.
    tasks = min(max(archives.count(), 1), READERS)
    return archives.select("path").repartition(tasks).mapInArrow(
        _read(with_payload), "page_id long, url string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, payload binary")


def new_folder(spark) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return run_dir(spark, "warc")
