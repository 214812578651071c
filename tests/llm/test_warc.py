"""Tests for WARC archives: round trips, deterministic output and atomic commits."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from lightyard.llm import warc
from tests.llm.corpus import generate_text
from tests.support import assert_rows

COMMON = generate_text(1, 80, "fr")
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
PAGES = [
    *((i, f"https://example.org/{i}", generate_text(i, 200)) for i in range(100, 300)),
    *((i, "https://example.org/copy", COMMON) for i in (999, -4, 7, 7, None)),
    *(
        (i, None, html)
        for i, html in enumerate([None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50])
    ),
    (8, "https://example.org/ü\r\nPage-ID: 9", TRICKY),
    (2**63 - 1, "", generate_text(2, 30_000)),
]
REVISITS = {999: -4, 7: -4, None: -4, 5: 4}
SMALL_SIZE_LIMITS = {"shard_bytes": 100_000, "file_bytes": 20_000}


def pages(spark, rows=PAGES):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: lit(1) for name in ("page", "payload", "digest", "shard")}
    )


def files(output_dir):
    return {
        path.name: path.read_bytes() for path in Path(output_dir, "archives").iterdir()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warc") / "first run")
    warc.write(pages(spark), output_dir, **SMALL_SIZE_LIMITS)
    return output_dir


def test_round_trip_preserves_all_pages(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        original_id = REVISITS.get(page_id)
        record = ("response", data) if original_id is None else ("revisit", None)
        expected.append(
            (
                page_id,
                record[0],
                original_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                record[1],
            )
        )
    assert_rows(warc.read(spark, archive).drop("url", "file"), expected)


def test_files_have_ascending_id_ranges_and_roll_over_at_size_limit(spark, archive):
    manifest = warc.read_manifest(spark, archive).sort("file").collect()
    assert {e.file: e.n_bytes for e in manifest} == {
        n: len(d) for n, d in files(archive).items()
    }
    assert all(entry.n_bytes <= 20_000 or entry.n_records == 1 for entry in manifest)
    assert len(manifest) > len({entry.file[:12] for entry in manifest}) > 3
    id_bounds = [
        i for entry in manifest[:-1] for i in (entry.first_page_id, entry.last_page_id)
    ]
    assert id_bounds == sorted(id_bounds)


def test_record_ids_are_unique_and_revisits_reference_existing_records(archive):
    content = b"".join(map(gzip.decompress, files(archive).values()))
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", content)
    assert len(set(record_ids)) == len(PAGES) + len(files(archive))
    assert (
        len(set(re.findall(rb"WARC-Refers-To: (\S+)", content)) & set(record_ids)) == 2
    )


def test_output_is_byte_identical_regardless_of_row_order(spark, archive, folder):
    warc.write(
        pages(spark, PAGES[::-1]).repartition(7), f"{folder}/again", **SMALL_SIZE_LIMITS
    )
    assert files(f"{folder}/again") == files(archive)


def test_write_is_atomic_and_does_not_overwrite(spark, archive, folder):
    with pytest.raises(Exception, match="unreadable"):
        warc.write(
            pages(spark).withColumn("html", raise_error("unreadable")), f"{folder}/out"
        )
    assert not list(Path(folder).iterdir())
    with pytest.raises(FileExistsError):
        warc.write(pages(spark), archive)


def test_read_detects_corrupted_file(spark, folder):
    file_name = warc.write(pages(spark, PAGES[:2]), f"{folder}/out").first().file
    path = Path(folder, "out", "archives", file_name)
    # Simulate file corruption.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"https", b"httpx"))
    )
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        warc.read(spark, f"{folder}/out").collect()
