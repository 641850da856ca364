"""Converts legacy ARC archives of crawled pages to WARC, and reads WARC archives.

An ARC record is a header line, whose fields depend on the version that the archive's first
record declares, followed by as many bytes as the line says. Each becomes a WARC record with
an identifier derived from its place, an ISO date, a type and payload digests. Payloads that
were captured before or again are written once; the other captures refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.sizing import materialize
from tarmac.session import run_id, shared_dir

# Fields of a record's header line by version; an address may itself hold spaces.
FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
# Payloads shorter than this are always stored in full.
LEAST_SHARED_BYTES = 1000
READ_BYTES = 1 << 13

CAPTURES = "archive string, position long, rank long, date string, payload_bytes long, digest string"
RECORDS = (
    "record_id string, record_type string, url string, date string, http_head string, "
    "payload_bytes long, payload_digest string, refers_to string"
)


@dataclass
class ArcRecord:
    position: int
    url: str
    ip: str
    date: str
    content_type: str
    body: bytes

    @property
    def iso_date(self) -> str:
        d = self.date.ljust(14, "0")
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"

    def http(self) -> tuple[bytes, bytes]:
        """Head and payload of an HTTP response; a body without a status line is all payload."""
        if not self.body.startswith(b"HTTP/"):
            return b"", self.body
        head, _, payload = self.body.partition(b"\r\n\r\n")
        return head, payload


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of one archive, gzipped or not, after the record that describes it.

    A header line that does not fit the declared version ends the archive's readable part
    with an error, because the following lengths can't be trusted.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, version, first = 0, 1, True
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        # Only the first record describes the archive; a later one with such an address is a capture.
        description, first = first and line.startswith("filedesc://"), False
        names = FIELDS[1 if description and len(line.split(" ")) == 5 else 2 if description else version]
        values = line.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC record header at byte {at}: {line[:200]!r}")
        found = dict(zip(names, values))
        body = data[end + 1 : end + 1 + int(found["length"])]
        if len(body) < int(found["length"]):
            raise ValueError(f"the record at byte {at} is cut short")
        if description:
            version = int(body.split(b" ", 1)[0])
        else:
            yield ArcRecord(at, found["url"], found["ip"], found["date"], found["content_type"], body)
        at = end + 1 + len(body)


def _captures(rank_header: str | None):
    """Task function: place, rank and payload digest of every record of an archive."""
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in CAPTURES.split(", ")]
    ranked = re.compile(rf"(?:^|\r\n){re.escape(rank_header)}:[ \t]*([+-]?\d+)[ \t]*(?:\r\n|$)".encode(), re.I) if rank_header else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*(batch.column(c) for c in ("archive", "content"))):
                rows = []
                for record in parse_arc(content.as_py() or b""):
                    head, payload = record.http()
                    rank = ranked.search(head) if ranked else None
                    rows.append((archive.as_py(), record.position, int(rank[1]) if rank else None, record.date, len(payload), hashlib.sha1(payload).hexdigest()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return read


def _member(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1, mtime=0)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _warc_members(archive: str, content: bytes, kept: dict[int, dict]) -> Iterator[bytes]:
    yield _member(
        {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, archive)}>",
         "WARC-Filename": f"{archive}.warc.gz", "Content-Type": "application/warc-fields"},
        b"format: WARC file version 1.1\r\n",
    )
    for record in parse_arc(content):
        head, payload = record.http()
        original = kept.get(record.position)
        block = head + b"\r\n\r\n" if original else record.body
        yield _member(
            {
                "WARC-Type": "revisit" if original else "response" if head else "resource",
                "WARC-Record-ID": _located(archive, record.position),
                "WARC-Target-URI": record.url, "WARC-Date": record.iso_date, "WARC-IP-Address": record.ip,
                "WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block),
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if original else None,
                "WARC-Refers-To": _located(original["archive"], original["position"]) if original else None,
                "Payload-Length": len(payload),
                "Content-Type": "application/http; msgtype=response" if head else record.content_type,
            },
            block,
        )


def _located(archive: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def _write(folder: str):
    """Task function: writes one WARC file per archive and returns its name and size."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's name for S3 is not known here.
        files, root = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
        files.create_dir(root, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                kept = {k["own"]: k["original"] for k in row["revisits"] or ()}
                # Readers skip names with an underscore. An attempt that is repeated writes the same bytes.
                name = f"{row['archive']}.warc.gz"
                part = f"{root}/_{uuid.uuid4().hex}-{name}"
                with files.open_output_stream(part, compression=None) as out:
                    size = sum(out.write(m) for m in _warc_members(row["archive"], row["content"] or b"", kept))
                files.move(part, f"{root}/{name}")
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64())], ["name", "bytes"])

    return write


def convert_archives(
    archives: DataFrame, folder: str | None = None, least_shared: int = LEAST_SHARED_BYTES, rank_header: str | None = None
) -> str:
    """Writes every ARC archive (``archive``, its unique name, and ``content``) as a WARC file and returns the folder.

    Of captures with equal payloads of at least ``least_shared`` bytes, the latest is written
    as a response (ties: the last by archive and position) and the others as revisits that
    refer to it. ``rank_header`` names a header of the captured responses whose number, a 64-bit
    integer, comes before the date in telling which is the latest. An empty or null archive becomes a file with only its description. The
    folder, by default a new one in the shared folder, must be reachable by all executors.
    """
    spark = archives.sparkSession
    folder = folder or _uri(shared_dir(spark, "warc", run_id()))
    captures = archives.select("archive", "content").mapInArrow(_captures(rank_header), CAPTURES)
    captures = materialize(captures.filter(F.col("payload_bytes") >= least_shared), "captures")
    place = F.struct("rank", "date", "archive", "position")
    originals = captures.groupBy("digest").agg(F.max(place).alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = (
        captures.join(originals, "digest")
        .filter("archive <> original.archive OR position <> original.position")
        .groupBy("archive")
        .agg(F.collect_list(F.struct(F.col("position").alias("own"), "original")).alias("revisits"))
    )
    written = archives.select("archive", "content").join(revisits, "archive", "left").mapInArrow(_write(folder), "name string, bytes long")
    written.agg(F.sum("bytes")).collect()
    return folder


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path.removeprefix("file:")


def _members(data: bytes) -> Iterator[bytes]:
    """Contents of the gzip members one after another, read in small steps: what follows a member is copied."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof and at < len(data):
            parts.append(member.decompress(data[at : at + READ_BYTES]))
            at += READ_BYTES
        at -= len(member.unused_data) + max(0, at - len(data))
        yield b"".join(parts)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-cased name, and block of each record of a gzipped archive."""
    for member in _members(data):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
        yield headers, rest[: int(headers["content-length"])]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, block in parse_warc(content.as_py()):
                if headers["warc-type"] == "warcinfo":
                    continue
                head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                if headers["warc-type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
                length = int(headers["payload-length"]) if headers["warc-type"] == "revisit" else len(payload)
                rows.append(
                    (headers["warc-record-id"], headers["warc-type"], headers["warc-target-uri"], headers["warc-date"],
                     head.decode("utf-8", "replace"), length, digest, headers.get("warc-refers-to"))
                )
            if rows:
                kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder, each payload checked against its digest.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are those of the full payload, for
    revisits too; ``refers_to`` is the record that holds it. A folder without files gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(_records, RECORDS)


def original_keys(records: DataFrame, header: str) -> DataFrame:
    """Adds two columns to ``records``: ``key``, the number in a header of the response, and ``original_key``.

    The latter is the key of the record that a revisit refers to, null for all others.
    """
    keyed = materialize(records.withColumn("key", F.expr(f"try_cast(regexp_extract(http_head, '(?i)(?:^|\\\\r\\\\n){header}:[ \\\\t]*([+-]?[0-9]+)', 1) AS BIGINT)")), "warc-records")
    # Most records refer to nothing and stay out of the join.
    refers = F.col("refers_to").isNotNull()
    originals = keyed.select(F.col("record_id").alias("refers_to"), F.col("key").alias("original_key"))
    found = keyed.where(refers).join(originals, "refers_to", "left")
    return found.unionByName(keyed.where(~refers).withColumn("original_key", F.lit(None).cast("long")))
