"""Write pages to byte-for-byte reproducible WARC 1.1 archives, and read them back.

Pages are range-partitioned and sorted by id into shards of about equal size. Each task compresses
its shard's records as individual gzip members and rolls over to a new file at a given compressed
size. Headers, record ids and digests depend only on the page. A file is renamed to its final name
only when complete, the manifest lists the output of successful tasks, and the whole directory is
committed in one rename. Task retries and speculative execution are therefore safe.

Executors access the directory through PyArrow, which must support its file system.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from lightyard.llm.batches import CHUNK_BYTES, arrow_schema
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch
from lightyard.storage import Folder

MAX_SHARDS = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SAMPLES_PER_SHARD = 20
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = """file string, n_records bigint, n_bytes bigint, sha256 string,
    first_page_id bigint, last_page_id bigint"""
_RECORDS_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary, file string"""


def write(
    pages: DataFrame,
    path: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = 2**27,
    file_bytes: int = 2**25,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) at a new ``path``; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the others as revisit records without a body. Null html
    becomes an empty payload, and a null url is replaced by a URN. Every row produces a record,
    including duplicate rows. Rows with the same id are ordered by url, and null ids sort last.
    ``captured_at`` is the date of all records.

    Each shard holds about ``shard_bytes`` of payload, or more if needed to stay within
    :data:`MAX_SHARDS`. Only a single-page file can exceed ``file_bytes``.
    """
    spark = pages.sparkSession
    pages = pages.select(
        struct(isnull("page_id").alias("unnamed"), "page_id", "url"),
        coalesce("html", lit("")).cast("binary"),
    ).toDF("page", "payload")
    pages = pages.withColumn("digest", sha2("payload", 256))
    schema = arrow_schema(_MANIFEST_SCHEMA)

    with Folder(spark, path).drafted() as staging_dir, Scratch(spark) as scratch:
        digests = scratch.pin(
            pages.select("page", "digest", length("payload").alias("size"))
        )
        revisit_markers = _find_revisits(
            digests.filter(col("size") >= min_revisit_bytes)
        )
        bucketizer = Bucketizer(
            splits=_shard_boundaries(digests, shard_bytes),
            inputCol="at",
            outputCol="shard",
        )
        (staging_dir / "archives").create()
        archives_uri = (staging_dir / "archives").uri()

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                writer = _ShardWriter(archives_uri, shard, captured_at, file_bytes)
                yield pa.RecordBatch.from_pylist(
                    writer.write(_iter_gzip_members(shard_rows, captured_at)), schema
                )

        # Each revisit marker sorts just before its page, so the payloads are shuffled only once.
        range_key = coalesce(col("page.page_id").cast("double"), lit(math.inf))
        (
            bucketizer.transform(
                pages.unionByName(revisit_markers, True).withColumn("at", range_key)
            )
            .select(col("shard").cast("int"), "page", "digest", "original", "payload")
            .repartitionById(len(bucketizer.getSplits()) - 1, "shard")
            .sortWithinPartitions("shard", "page", "digest", isnull("original"))
            .mapInArrow(write_shards, _MANIFEST_SCHEMA)
            .write.parquet((staging_dir / "manifest").path)
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive file, with its size, SHA-256 checksum and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The page records in the files that the manifest lists. Anything damaged raises an error.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit ``payload``
    is null, and ``refers_to`` is the id of the page that has it.
    """
    archives_uri = (Folder(spark, path) / "archives").uri()
    schema = arrow_schema(_RECORDS_SCHEMA)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            for row in _read_file(archives_uri, entry):
                rows.append(row)
                buffered_bytes += row["payload_bytes"] + len(row["url"])
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = read_manifest(spark, path)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_files, _RECORDS_SCHEMA
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to ``original``, the first page with that payload."""
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicate_pages = lookup(
        digests, duplicate_digests, ["digest"], "inner", spread_by="page"
    )
    return duplicate_pages.select("page", "digest", "original")


def _shard_boundaries(digests: DataFrame, shard_bytes: int) -> list[float]:
    """Compute the page id boundaries of the shards from a deterministic, size-weighted sample.

    Spark's own range partitioning samples randomly, so its boundaries would vary between runs.
    """
    record_bytes = col("size").cast("bigint") + 512
    total_bytes = digests.agg(F.sum(record_bytes)).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    bytes_per_sample = math.ceil(total_bytes / (n_shards * _SAMPLES_PER_SHARD))
    sample = (
        digests.filter(
            ~col("page.unnamed")
            & (pmod(xxhash64("page"), lit(bytes_per_sample)) < record_bytes)
        )
        .select(col("page.page_id").cast("double"))
        .distinct()
    )
    ids = sorted(sample.toArrow()[0].to_pylist())
    inner_boundaries = {
        ids[len(ids) * shard // n_shards] for shard in range(1, n_shards) if ids
    }
    # The last shard starts above all 64-bit ids and holds the pages with a null id.
    return [-math.inf, *sorted(inner_boundaries), 2.0**64, math.inf]


def _encode_record(
    record_type: str, name: str, date: str, fields: dict[str, object], block: bytes
) -> bytes:
    """Encode a record as a gzip member without a timestamp, omitting fields that are ``None``."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    compressor = zlib.compressobj(level=3, wbits=31)
    return compressor.compress(record) + compressor.flush()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record_name(page: dict, digest: str, occurrence: int = 0) -> str:
    return ascii((page["page_id"], page["url"], digest, occurrence))


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", _URI_CHARACTERS)


def _iter_gzip_members(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the id and compressed record of each page in a shard's sorted rows."""
    for (page, digest), page_rows in groupby(rows, itemgetter("page", "digest")):
        original, occurrence = None, 0
        for row in page_rows:
            if row["original"]:
                original = row["original"]
                continue
            record_type, body = "response", row["payload"]
            fields = {
                "WARC-Target-URI": _target_uri(page),
                "Page-ID": page["page_id"],
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http;msgtype=response",
            }
            if original and (original != page or occurrence):
                record_type, body = "revisit", b""
                fields |= {
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(_record_name(original, digest)),
                    "WARC-Refers-To-Target-URI": _target_uri(original),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            block = (
                b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                b"Content-Length: %d\r\n\r\n%b" % (len(row["payload"]), body)
            )
            name = _record_name(page, digest, occurrence)
            occurrence = occurrence + 1
            yield page["page_id"], _encode_record(
                record_type, name, date, fields, block
            )


class _ShardWriter:
    """Writes one shard's files, each under an attempt-specific temporary name until complete."""

    def __init__(self, archives_uri: str, shard: int, date: str, file_bytes: int):
        self.files, self.folder = FileSystem.from_uri(quote(archives_uri, "/:@"))
        self.shard = shard
        self.date = date
        self.file_bytes = file_bytes

    def write(self, members: Iterator[tuple[int | None, bytes]]) -> list[dict]:
        entries, pending = [], next(members, None)
        while pending:
            filename = f"pages-{self.shard:06}-{len(entries):05}.warc.gz"
            temp_path = f"{self.folder}/.{filename}.{uuid.uuid4().hex}"
            warcinfo = self._info(filename)
            entry = {
                "file": filename,
                "n_records": 0,
                "n_bytes": len(warcinfo),
                "first_page_id": pending[0],
            }
            digest = hashlib.sha256(warcinfo)
            with self.files.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
                stream.write(warcinfo)
                while pending and self._has_room(entry, pending[1]):
                    entry["last_page_id"], member = pending
                    entry["n_records"] += 1
                    entry["n_bytes"] += stream.write(member)
                    digest.update(member)
                    pending = next(members, None)
            self.files.move(temp_path, f"{self.folder}/{filename}")
            entries.append(entry | {"sha256": digest.hexdigest()})
        return entries

    def _has_room(self, entry: dict, member: bytes) -> bool:
        return (
            not entry["n_records"] or entry["n_bytes"] + len(member) <= self.file_bytes
        )

    def _info(self, filename: str) -> bytes:
        fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: lightyard\r\nformat: WARC File Format 1.1\r\n"
        return _encode_record("warcinfo", filename, self.date, fields, block)


class _HashingReader:
    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self.stream.read(size)
        self.digest.update(data)
        return data


def _read_file(archives_uri: str, entry: dict) -> Iterator[dict]:
    filesystem, directory = FileSystem.from_uri(quote(archives_uri, "/:@"))
    with filesystem.open_input_stream(
        f"{directory}/{entry['file']}", None, CHUNK_BYTES
    ) as stream:
        hashing_reader = _HashingReader(stream)
        gzip_file = gzip.GzipFile(fileobj=hashing_reader, mode="rb")
        while gzip_file.readline():
            fields = {}
            while line := gzip_file.readline().decode().rstrip("\r\n"):
                name, _, fields[name] = line.partition(": ")
            block = gzip_file.read(int(fields["Content-Length"]) + 4)[:-4]
            if fields["WARC-Type"] != "warcinfo":
                yield _page_row(fields, block) | {"file": entry["file"]}
    if hashing_reader.digest.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} is not the file that the manifest lists.")


def _page_row(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    size = int(http_header.rpartition(b" ")[2])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    is_response = fields["WARC-Type"] == "response"
    if is_response and (size, digest) != (
        len(payload),
        hashlib.sha256(payload).hexdigest(),
    ):
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged."
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
