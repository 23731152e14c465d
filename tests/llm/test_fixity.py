"""Test WARC files against the standard library's gzip, and the fixity audit against injected corruption."""

import gzip
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from groundplan.llm.fixity import MerkleForest, audit_fixity
from groundplan.llm.warc import ArchiveReader, resource_record, write_warc
from tests.llm.documents import EDGE_CASE_DOCS, generate_text
from tests.support.tables import group_rows, collect_rows


def make_record(page_id, revision="a"):
    html = f"<p>{revision} {generate_text(page_id, 60)}</p>".encode()
    return resource_record(
        page_id, f"https://example.org/{page_id}".encode(), html, "2024-08-01T00:00:00Z"
    )


PLAIN_RECORDS = [make_record(page_id) for page_id in range(60)]
GZIPPED_RECORDS = [gzip.compress(content, mtime=0) for content in PLAIN_RECORDS]


def record_offset(records, index):
    return sum(map(len, records[:index]))


def flipped(records, index):
    content = bytearray(b"".join(records))
    content[record_offset(records, index + 1) - 20] ^= 1
    return bytes(content)


def make_copies_df(spark, folder, files):
    for (archive, replica), content in files.items():
        if content is not None:
            (folder / f"{replica}-{archive}").write_bytes(content)
    rows = [
        (archive, replica, f"{folder}/{replica}-{archive}")
        for archive, replica in files
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:1], (None, "a", None)],
        "archive string, replica string, path string",
    )
    return df.withColumns({name: lit(name) for name in ("offset", "digest", "root")})


def test_pages_are_readable_at_indexed_offsets(spark, tmp_path):
    rows = [
        (page_id, url, html)
        for (page_id, html), url in zip(
            EDGE_CASE_DOCS, [None, "", "http://ä.example/\r\nX: y"] * 5
        )
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("archive", lit("clash"))
    index = collect_rows(
        write_warc(
            pages, str(tmp_path), datetime(2024, 8, 1, tzinfo=UTC), archive_bytes=500
        )
    )
    actual = []
    for (archive,), entries in group_rows(index, "archive").items():
        content = (tmp_path / archive).read_bytes()
        reader = ArchiveReader(pa.BufferReader(content))
        extents = {extent[:2] for extent in reader.extents() if extent.state == "sound"}
        assert extents == {(entry["offset"], entry["length"]) for entry in entries}
        for entry in entries:
            header, _, block = gzip.decompress(
                content[entry["offset"] :][: entry["length"]]
            ).partition(b"\r\n\r\n")
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
                and b"\nX: " not in header
            )
            actual.append((str(entry["page_id"]), block[:-4].decode()))
    assert sorted(actual) == sorted(
        (str(page_id), html or "") for page_id, _, html in rows
    )
    assert write_warc(pages.limit(0), str(tmp_path), datetime.now(UTC)).isEmpty()


@settings(deadline=None)
@given(
    strategies.sampled_from([PLAIN_RECORDS, GZIPPED_RECORDS]),
    strategies.integers(0, 900),
    strategies.binary(max_size=40),
)
def test_extents_cover_corrupt_file_and_reader_recovers(records, offset, garbage):
    original = b"".join(records[:8])
    content = original[:offset] + garbage + original[offset + 9 :]
    extents = list(ArchiveReader(pa.BufferReader(content)).extents())
    assert [0, *(extent.offset + extent.length for extent in extents)] == [
        *(e.offset for e in extents),
        len(content),
    ]
    assert [
        extent.url[-1] for extent in extents[-4:] if extent.state == "sound"
    ] == list("4567")


@pytest.mark.parametrize(("range_bytes", "fan_out"), [(1 << 16, 16), (1024, 4)])
def test_audit_locates_each_corruption_type(spark, tmp_path, range_bytes, fan_out):
    plain = b"".join(PLAIN_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    edited = b"".join([*PLAIN_RECORDS[:30], make_record(30, "b"), *PLAIN_RECORDS[31:]])
    cases = {
        "sound": [gzipped, gzipped, gzipped],
        "flipped": [gzipped, flipped(GZIPPED_RECORDS, 41), gzipped],
        "rotten": [flipped(PLAIN_RECORDS, 7), flipped(PLAIN_RECORDS, 7)],
        "outvoted": [edited, plain, plain],
        "tied": [edited, plain],
        "cut": [gzipped, gzipped[: record_offset(GZIPPED_RECORDS, 58) + 50]],
        "padded": [
            plain,
            plain,
            b"".join([*PLAIN_RECORDS[:58], b"junk", *PLAIN_RECORDS[58:]]),
        ],
        "lost": [PLAIN_RECORDS[0], None, b""],
    }
    files = {
        (archive, replica): content
        for archive in cases
        for replica, content in zip("abc", cases[archive])
    }
    rows = collect_rows(
        audit_fixity(make_copies_df(spark, tmp_path, files), range_bytes, fan_out)
    )
    faults = [
        (r["archive"], r["replica"], r["finding"], r["offset"], r["length"])
        for r in rows
        if r["length"]
    ]
    assert sorted(faults) == [
        (
            "cut",
            "b",
            "missing",
            record_offset(GZIPPED_RECORDS, 59),
            len(GZIPPED_RECORDS[59]),
        ),
        ("cut", "b", "unreadable", record_offset(GZIPPED_RECORDS, 58), 50),
        (
            "flipped",
            "b",
            "unreadable",
            record_offset(GZIPPED_RECORDS, 41),
            len(GZIPPED_RECORDS[41]),
        ),
        *(("lost", replica, "missing", 0, len(PLAIN_RECORDS[0])) for replica in "bc"),
        (
            "outvoted",
            "a",
            "differs",
            record_offset(PLAIN_RECORDS, 30),
            len(PLAIN_RECORDS[30]),
        ),
        (
            "padded",
            "c",
            "moved",
            record_offset(PLAIN_RECORDS, 59),
            len(PLAIN_RECORDS[59]),
        ),
        ("padded", "c", "unreadable", record_offset(PLAIN_RECORDS, 58), 4),
        *(
            (
                "rotten",
                replica,
                "bad_digest",
                record_offset(PLAIN_RECORDS, 7),
                len(PLAIN_RECORDS[7]),
            )
            for replica in "ab"
        ),
        *(
            (
                "tied",
                replica,
                "disputed",
                record_offset(PLAIN_RECORDS, 30),
                len(PLAIN_RECORDS[30]),
            )
            for replica in "ab"
        ),
    ]
    by_replica = group_rows(rows, "archive", "replica")
    assert {key for key in files if by_replica[key][0]["finding"] != "intact"} == {
        fault[:2] for fault in faults
    }
    assert by_replica["flipped", "b"][0]["url"] == "https://example.org/41"
    assert len({row["root"] for row in rows}) == len(
        {content or b"" for content in files.values()}
    )


def test_merkle_comparison_skips_matching_subtrees(spark, tmp_path):
    files = {
        ("x", "a"): b"".join(GZIPPED_RECORDS),
        ("x", "b"): flipped(GZIPPED_RECORDS, 41),
    }
    forest = MerkleForest.build(make_copies_df(spark, tmp_path, files), 1024, 4)
    forest.levels[0] = forest.levels[0].withColumn(
        "digest", col("replica").cast("binary")
    )
    assert {row.offset // 1024 for row in forest.disputed_offsets().collect()} == {
        record_offset(GZIPPED_RECORDS, 41) // 1024
    }


def test_empty_input(spark, tmp_path):
    assert audit_fixity(make_copies_df(spark, tmp_path, {})).isEmpty()
