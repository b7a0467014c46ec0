"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one frame per
record.  Any reader of ``.warc.zst`` files can seek to a record and decode it alone.

Archives are written by Spark's own text writer, so they may lie on any file system that Spark
knows, and a retried task leaves no half-written file.  The writer ends every row with a
separator; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

from collections.abc import Iterator
import datetime
import hashlib
import struct

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
import zstandard

DICTIONARY_MAGIC = 0x184D2A5D      # a skippable frame that holds the dictionary
SEPARATOR = "P*M\x18\0\0\0\0"      # magic 0x184D2A50 and length 0: a skippable frame without content
DICTIONARY_BYTES = 64 * 1024
SAMPLES = 500                      # records that the dictionary is trained on, at most
SAMPLE_BYTES = 16 * 1024           # bytes of each of them
FEED = 32 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, error string")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for similar records; with too few samples to train on, the samples' own text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def format_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``error`` says what is wrong with its headers, lengths or digest."""
    out = dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest",
                         "payload", "error"))
    head, end, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = _headers(lines)
    urn = lambda name: fields[name].strip("<>").removeprefix("urn:record:") if name in fields else None
    out |= {"record_id": urn("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": urn("warc-refers-to")}
    length = fields.get("content-length", "")
    if not end or not version.startswith("WARC/1."):
        return out | {"error": "no WARC header"}
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "the block's length differs from Content-Length"}
    http, end, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _headers(http.decode("utf-8", "replace").split("\r\n")[1:]).get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if not end or not stated.isdigit():
        return out | {"error": "no HTTP header"}
    out |= {"payload_bytes": int(stated), "payload_digest": digest}
    if out["record_type"] == "revisit":
        return out if not payload else out | {"error": "a revisit with a payload"}
    out["payload"] = payload
    if len(payload) != int(stated):
        return out | {"error": "the payload's length differs from its HTTP header"}
    if hashlib.sha256(payload).hexdigest() != digest:
        return out | {"error": "the payload's digest differs from its header"}
    return out


def frames(archive: memoryview) -> Iterator[bytes | zstandard.ZstdError]:
    """The decoded records of an archive.  A damaged frame ends it with the error."""
    at, codec = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, size = struct.unpack("<II", bytes(archive[at:at + 8]).ljust(8, b"\0"))
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                words = zstandard.ZstdCompressionDict(bytes(archive[8:8 + size]))
                codec = zstandard.ZstdDecompressor(dict_data=words)
            at += 8 + size
            continue
        frame, out = codec.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(archive):
                    raise zstandard.ZstdError("the last frame is cut")
                piece = archive[at:at + FEED]
                out.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield error
            return
        yield b"".join(out)


def _write(batches: Iterator[pa.RecordBatch], dictionary: Broadcast, date: str):
    codec, first = None, []
    for batch in batches:
        if codec is None:
            words = dictionary.value
            codec = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words),
                                             write_checksum=True, write_content_size=True)
            first = [struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words]
        out = [codec.compress(format_record(i or "", uri, date, (text or "").encode(), refers_to))
               for i, uri, text, refers_to in zip(*(batch.column(c).to_pylist() for c in range(4)))]
        yield pa.RecordBatch.from_arrays([pa.array(first + out, pa.binary())], names=["frame"])
        first = []


def _read(batches: Iterator[pa.RecordBatch]):
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def rows(held):
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], k) for n, k in zip(names, kinds)], names=names)

    for batch in batches:
        for i in range(batch.num_rows):
            held, size = [], 0
            for record in frames(memoryview(batch.column(0)[i].as_buffer())):
                held.append(dict.fromkeys(names) | {"error": f"damaged frame: {record}"}
                            if isinstance(record, Exception) else parse_record(record))
                size += 0 if isinstance(record, Exception) else len(record)
                if size > 8_000_000:
                    yield rows(held)
                    held, size = [], 0
            if held:
                yield rows(held)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   text_col: str = "html", least_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` to a new folder of archives.

    Of rows with equal payloads of at least ``least_bytes``, the one with the smallest id is
    stored and the others are revisits of it.  Shorter payloads are always stored.  A NULL text
    is an empty payload, a NULL URI is left out, and a NULL id gives a record without number
    that is never a revisit nor revisited.  Rows that repeat an id are separate records.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{uri_col}`").cast("string").alias("uri"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    sums = rows.where("id IS NOT NULL").where(F.octet_length("text") >= least_bytes).select(
        "id", F.sha2(F.col("text").cast("binary"), 256).alias("sum"))
    stored = sums.groupBy("sum").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(stored, "sum").where("id <> refers_to").select(
        F.col("id").alias("known"), "sum", "refers_to").distinct()
    again = rows.join(revisits, (F.col("id") == F.col("known")) & (
        F.sha2(F.col("text").cast("binary"), 256) == F.col("sum")), "left")

    samples = [r[0].encode()[:SAMPLE_BYTES] for r in rows.select(F.substring("text", 1, SAMPLE_BYTES)).limit(SAMPLES).collect()]
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = [format_record(str(i), "https://", date, s, None) for i, s in enumerate(samples)]
    dictionary = spark.sparkContext.broadcast(train_dictionary(head))
    (again.select(F.col("id").cast("string"), "uri", "text", F.col("refers_to").cast("string"))
     .mapInArrow(lambda b: _write(b, dictionary, date), "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0)
     .option("compression", "none").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with its payload and, if it is damaged, an error.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits too.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, RECORD)
