"""Convert legacy ARC web archives to WARC 1.1.

The first record of an ARC file names its version, and the version decides which fields a record's header line has; each
record's length is declared there. The WARC records get identifiers made from what they hold, so a repeated run writes the
same files. Of captures with equal payloads the newest holds the payload, and the others are revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import small_side, stored

#: Fields of a record's header line after its address, by version of the format.
HEADER_FIELDS = {
    1: ["ip", "date", "type", "length"],
    2: ["ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for addresses


@dataclass(frozen=True)
class Capture:
    url: str
    ip: str
    date: str
    kind: str
    block: bytes

    @property
    def is_http(self) -> bool:
        return self.block[:5] == b"HTTP/"

    @property
    def is_description(self) -> bool:
        return self.url.startswith("filedesc://")

    @property
    def head_size(self) -> int:
        """Bytes of the HTTP header with its empty line; 0 for other records."""
        ends = [at + len(end) for end in (b"\r\n\r\n", b"\n\n") if self.is_http and (at := self.block.find(end)) >= 0]
        return min(ends, default=len(self.block) if self.is_http else 0)

    @property
    def payload(self) -> bytes:
        return self.block[self.head_size :]

    @property
    def record_id(self) -> str:
        return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, ' '.join((self.url, self.ip, self.date, digest(self.block))))}>"

    @property
    def warc_date(self) -> str:
        d = self.date.ljust(14, "0")
        return f"{d[:-10]}-{d[-10:-8]}-{d[-8:-6]}T{d[-6:-4]}:{d[-4:-2]}:{d[-2:]}Z"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(line: str, fields: list[str]) -> tuple[str, dict[str, str]] | None:
    """Address and fields of a header line; None if it is none. An address may hold spaces."""
    parts = line.rsplit(" ", len(fields))
    named = dict(zip(fields, parts[1:], strict=False))
    whole = len(named) == len(fields) and named["date"].isdecimal() and named["length"].isdecimal()
    return (parts[0], named) if whole else None


def read_arc(content: bytes) -> Iterator[Capture]:
    """The records of an ARC file, compressed or not, its description first. A cut last record is left out.

    A damaged header line costs its own record: reading goes on at the next line that is a header. A file of an unknown version
    is read as one of version 1.
    """
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at, fields = 0, HEADER_FIELDS[1]
    while (end := data.find(b"\n", at)) >= 0:
        line = data[at:end].decode("utf-8", "replace").strip()
        if line.startswith("filedesc://"):
            version = data[end + 1 : end + 2]
            fields = HEADER_FIELDS.get(int(version) if version.isdigit() else 1, HEADER_FIELDS[1])
        found = _header(line, fields)
        begin, at = end + 1, end + 1
        if found:
            url, named = found
            at += int(named["length"])
            if at > len(data):
                return
            yield Capture(url, named["ip"], named["date"], named["type"], data[begin:at])


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def to_warc(capture: Capture, original: dict | None) -> bytes:
    """One compressed WARC record; ``original`` describes the capture that holds the payload if this one does not.

    The description of the ARC file becomes the ``warcinfo`` record of the WARC file.
    """
    if capture.is_description:
        return _record({"WARC-Type": "warcinfo", "WARC-Record-ID": capture.record_id, "WARC-Date": capture.warc_date,
                        "WARC-Filename": capture.url.removeprefix("filedesc://"), "Content-Type": capture.kind}, capture.block)
    payload = capture.payload
    kind = "revisit" if original else "response" if capture.is_http else "resource"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": capture.record_id, "WARC-Date": capture.warc_date, "WARC-Target-URI": capture.url,
        "WARC-IP-Address": capture.ip, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response" if capture.is_http else capture.kind}
    if original:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": original["record_id"], "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": original["warc_date"]}
    return _record(fields, capture.block[: capture.head_size] if original else capture.block)


def convert(archives: DataFrame, folder: str) -> int:
    """Write a WARC file into ``folder`` for each row ``(archive, content)`` of ARC files, and return the number of captures.

    ``folder`` must be one that all executors share. A null or empty content gives no file. Archive names must differ.
    """

    def describe(batches):
        for batch in batches:
            for archive, content in zip(batch.column("archive"), batch.column("content"), strict=True):
                found = [(archive.as_py(), at, digest(c.payload), c.record_id, c.url, c.warc_date) for at, c in enumerate(read_arc(content.as_py() or b"")) if not c.is_description]
                if found:
                    yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], ["archive", "at", "digest", "record_id", "url", "warc_date"])

    captures = stored(archives.select("archive", "content").mapInArrow(describe, "archive string, at long, digest string, record_id string, url string, warc_date string"), "captures")
    newest = captures.groupBy("digest").agg(F.max(F.struct(F.length("warc_date"), "warc_date", "archive", "at", "record_id", "url")).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    revisits = captures.select("archive", "at", "digest").join(newest, "digest").where("archive <> original.archive or at <> original.at")
    revisits = stored(revisits.groupBy(F.col("archive").alias("of")).agg(F.collect_list(F.struct("at", "original.record_id", "original.url", "original.warc_date")).alias("revisits")), "revisits")

    def write(batches):
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            for archive, content, originals in zip(*(batch.column(c) for c in ("archive", "content", "revisits")), strict=True):
                known = {r["at"]: r for r in originals.as_py() or []}
                captures = list(read_arc(content.as_py() or b""))
                records = [to_warc(capture, known.get(at)) for at, capture in enumerate(captures)]
                if records:
                    name = f"{root}/{hashlib.sha1(archive.as_py().encode()).hexdigest()}"
                    part = f"{name}.{uuid.uuid4().hex}.part"  # a repeated task replaces the whole file
                    with files.open_output_stream(part, compression=None) as out:
                        out.write(b"".join(records))
                    files.move(part, f"{name}.warc.gz")
                yield pa.record_batch([pa.array([sum(not c.is_description for c in captures)], pa.int64())], ["n_records"])

    joined = archives.select("archive", "content").join(small_side(revisits, 200 * F.size("revisits")), F.expr("archive = of"), "left").drop("of")
    return joined.mapInArrow(write, "n_records long").agg(F.sum("n_records")).first()[0] or 0


def _members(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture in the WARC files of a folder. Digests and lengths of stored payloads are computed anew."""
    names = ["record_id", "record_type", "url", "warc_date", "payload_bytes", "payload_digest", "refers_to", "refers_to_date"]

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in _members(content.as_py()):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    payload = Capture("", "", "", "", block).payload
                    known = fields["WARC-Type"] == "revisit"
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"],
                                 int(fields["X-Payload-Length"]) if known else len(payload), fields["WARC-Payload-Digest"].removeprefix("sha1:") if known else digest(payload),
                                 fields.get("WARC-Refers-To"), fields.get("WARC-Refers-To-Date")))
                if rows:
                    yield pa.record_batch([pa.array(x, pa.int64() if n == "payload_bytes" else pa.string()) for n, x in zip(names, zip(*rows, strict=True), strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    return files.mapInArrow(run, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names))
