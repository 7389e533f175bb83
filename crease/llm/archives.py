"""Converting legacy ARC web archives to WARC.

An ARC file names its own header fields in its first record; each record then has
one header line and as many bytes as that line declares. The converter gives
every record what WARC asks for and ARC lacks: an id, a date in ISO form, a type
and digests. Of captures with the same payload one keeps it, and the others
become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import materialize

RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = {"record_id": pa.string(), "uri": pa.string(), "ip": pa.string(), "date": pa.string(), "http_header": pa.string(),
          "payload": pa.binary(), "payload_digest": pa.string()}
WARC = {**RECORD, "record_type": pa.string(), "refers_to": pa.string()}


def digest(data: bytes) -> str:
    """Upper-case Base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, bytes]:
    """The header of an HTTP response, with its empty line, and the payload; a block without one is all payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end].decode("latin-1"), block[end:]) if end >= 4 else ("", block)


def parse_arc(path: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file of either version; a file cut short ends with its last whole record."""
    at, fields = 0, []
    while (line_end := data.find(b"\n", at)) >= 0:
        line = data[at:line_end].decode("latin-1").strip()
        if not line:
            at = line_end + 1
            continue
        opens = line.startswith("filedesc://")
        values = line.rsplit(" ", 4 if opens else len(fields) - 1)
        begin, end = line_end + 1, line_end + 1 + int(values[-1])
        if end > len(data):
            return
        if opens:
            fields = data[begin:end].decode("latin-1").split("\n")[1].strip().split(" ")
        else:
            header = dict(zip(fields, values, strict=True))
            http_header, payload = split_http(data[begin:end])
            day, time = header["Archive-date"][:8], header["Archive-date"][8:14].ljust(6, "0")
            yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", header["URL"], header["IP-address"],
                   f"{day[:4]}-{day[4:6]}-{day[6:]}T{time[:2]}:{time[2:4]}:{time[4:]}Z", http_header, payload, digest(payload))
        at = end


def parse_warc(path: str, data: bytes) -> Iterator[tuple]:
    """The response and revisit records of one WARC file; a revisit has no payload of its own."""
    at = 0
    while (header_end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:header_end].decode("utf-8").split("\r\n")[1:]
        header = dict(line.split(": ", 1) for line in lines)
        begin = header_end + 4
        end = begin + int(header["Content-Length"])
        http_header, payload = split_http(data[begin:end])
        revisit = header["WARC-Type"] == "revisit"
        yield (header["WARC-Record-ID"][1:-1], header["WARC-Target-URI"], header["WARC-IP-Address"], header["WARC-Date"], http_header,
               None if revisit else payload, header["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
               header["WARC-Type"], header["WARC-Refers-To"][1:-1] if revisit else None)
        at = end + 4


def write_record(row: dict) -> bytes:
    """One WARC record without the two line ends that close it."""
    revisit = row["refers_to"] is not None
    block = row["http_header"].encode("latin-1") + (b"" if revisit else row["payload"])
    lines = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {row['date']}",
             f"WARC-Target-URI: {row['uri']}", f"WARC-IP-Address: {row['ip']}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
             f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def read_files(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], fields: dict[str, pa.DataType]) -> DataFrame:
    """What ``parse`` finds in each file of a folder; the files may be compressed with gzip."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_py()
                rows = list(parse(name.as_py(), gzip.decompress(data) if data[:2] == GZIP else data))
                columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, fields.values(), strict=True)], list(fields))

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of ARC files, each with a new id, an ISO date and its payload's digest."""
    return read_files(spark, path, parse_arc, RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of WARC files, with record_type and refers_to."""
    return read_files(spark, path, parse_warc, WARC)


def link_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Adds refers_to: the record of the same payload with the greatest ``order``, or null for that record itself.

    The links are written first, so that Spark knows their size: where they are
    few, it sends them to the records and no payload is shuffled.
    """
    narrow = records.select("record_id", "payload_digest", order.alias("rank"))
    keepers = narrow.groupBy("payload_digest").agg(F.max(F.struct("rank", "record_id"))["record_id"].alias("refers_to"))
    revisits = narrow.join(keepers, "payload_digest").where("record_id <> refers_to").select("record_id", "refers_to")
    return records.join(materialize(revisits, "revisits"), "record_id", "left")


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files of up to 2,000 records to a new folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([write_record(row)], pa.binary())], ["record"])

    written = records.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Converts a folder of ARC files to WARC files in a new folder.

    Of captures with the same payload the last by ``order`` (by default their
    date) keeps it. Empty payloads count like others.
    """
    write_warc(link_revisits(read_arc(spark, source), order if order is not None else F.col("date")), target)
