"""WARC records in seekable Zstandard bundles, with an index by record.

A bundle is a file of independent Zstandard frames, each with some dozens of
records, and ends in a seek table: a skippable frame with the sizes of all frames,
which plain Zstandard readers pass over. The index beside the bundles maps every
page to its file, frame and place in the unpacked frame, so that one record costs
one small read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.session import run_folder

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 256_000_000
MIN_REVISIT_BYTES = 100
SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_bytes long, payload_digest string")


def record_bytes(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of a record. A response's length and digest are those of the payload that was read."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    found = {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
             "refers_to": page("WARC-Refers-To")}
    if found["record_type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return found | {"payload": None, "payload_bytes": size,
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


class BundleWriter:
    """Writes records to one bundle and tells where each of them stands."""

    def __init__(self, folder: str):
        self.files, self.root = FileSystem.from_uri(folder)
        # A retried task writes under new names; only files that the index names count.
        self.file = f"bundle-{uuid.uuid4().hex}.warc.zst"
        self.out = self.files.open_output_stream(f"{self.root}/{self.file}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.frames: list[tuple[int, int]] = []
        self.offset, self.open, self.places = 0, bytearray(), []

    def add(self, page_id: int, record: bytes) -> list[dict]:
        self.places.append((page_id, len(self.open), len(record)))
        self.open += record
        return self.end_frame() if len(self.open) >= FRAME_BYTES else []

    def end_frame(self) -> list[dict]:
        """Write the open frame and return the index rows of its records."""
        if not self.places:
            return []
        packed = self.packer.compress(bytes(self.open))
        self.out.write(packed)
        rows = [{"page_id": page, "file": self.file, "frame_offset": self.offset, "frame_bytes": len(packed),
                 "record_offset": at, "record_bytes": size} for page, at, size in self.places]
        self.frames.append((len(packed), len(self.open)))
        self.offset, self.open, self.places = self.offset + len(packed), bytearray(), []
        return rows

    def close(self) -> list[dict]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload, its length and digest, and the page that each repeated payload refers to.

    Of equal payloads of at least 100 bytes, that of the smallest page_id is the
    original. Null html is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    originals = (rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    found = rows.join(originals.hint("shuffle_hash"), "digest", "left").withColumn("refers_to", refers_to)
    return found.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("original")


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page of (page_id, url, html) to bundles in ``folder``, and their index."""
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in INDEX.split(", ")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                writer = writer or BundleWriter(folder)
                rows += writer.add(page["page_id"], record_bytes(date=date, **page))
                if writer.offset >= BUNDLE_BYTES:
                    rows, writer = rows + writer.close(), None
            yield pa.RecordBatch.from_pylist(rows, schema)
        if writer:
            yield pa.RecordBatch.from_pylist(writer.close(), schema)

    rows = with_revisits(pages).select("page_id", "url", "payload", "size", "digest", "refers_to")
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """The records of a folder of bundles, or those whose index row meets ``wanted``.

    Only frames that hold wanted records are read. A revisit has no payload of
    its own: look it up under refers_to.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    index = index if wanted is None else index.filter(wanted)
    frames = index.groupBy("file", "frame_offset", "frame_bytes").agg(
        F.collect_list(F.struct("record_offset", "record_bytes")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                            for name, kind in map(str.split, RECORD.split(", "))])
        for batch in batches:
            for frame in batch.to_pylist():
                with files.open_input_file(f"{root}/{frame['file']}") as bundle:
                    data = zstandard.decompress(bundle.read_at(frame["frame_bytes"], frame["frame_offset"]))
                rows = [parse_record(data[p["record_offset"]:p["record_offset"] + p["record_bytes"]]) for p in frame["places"]]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return frames.mapInArrow(read, RECORD)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    folder = run_folder(spark, "warc")
    write_bundles(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
