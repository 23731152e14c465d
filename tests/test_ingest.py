"""Tests for downloading archives and extracting them into the raw zone."""

import hashlib
from pathlib import Path
from urllib.error import HTTPError

import pytest

from groundplan.plans.failures import FailedInputsError
from groundplan.plans.ingest import downloads, unpack
from groundplan.sources import archives
from tests.support import files
from tests.support.made_up import make_download
from tests.support.tables import assert_rows, frame, group_rows, collect_rows


def snapshot_files(raw_dir):
    paths = (path for path in Path(raw_dir).glob("day=*/**/*") if path.is_file())
    return {path.relative_to(raw_dir).as_posix(): path.read_bytes() for path in paths}


def test_reports_download_status_and_writes_retry_list(spark, data, tmp_path):
    expected = []
    for attempts in group_rows(data.rows["archive_downloads"], "url", "day").values():
        latest = max(attempts, key=lambda row: row["fetched_at"])
        entries = files.read_archive_entries(latest)
        http_status = latest["http_status"]
        failure_checks = {
            "no_response": http_status is None,
            "http_error": (http_status or 0) >= 400,
            "bad_archive": entries is None,
        }
        status = next(filter(failure_checks.get, failure_checks), "ok")
        expected.append(
            latest
            | {
                "n_attempts": len({row["fetched_at"] for row in attempts}),
                "last_fetched_at": latest["fetched_at"],
            }
            | {"status": status, "n_members": len(entries) if status == "ok" else None}
            | {"n_bytes": None if latest["content"] is None else len(latest["content"])}
        )
    downloads_df = frame(spark, "archive_downloads", data.rows["archive_downloads"])
    assert_rows(downloads.report_downloads(downloads_df, str(tmp_path)), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/commit=*"),
        [row for row in expected if row["status"] != "ok"],
    )


def test_archive_members(spark, data):
    expected = []
    for row, *_ in group_rows(
        data.rows["archive_downloads"], "url", "day", "fetched_at"
    ).values():
        for member_no, (entry, content) in enumerate(
            files.read_archive_entries(row) or [], 1
        ):
            name, (stem, extension) = entry.filename, files.split_name(entry.filename)
            member = {
                "member_no": member_no,
                "member": name,
                "stem": stem,
                "extension": extension,
            }
            member |= {"n_bytes": entry.file_size, "intact": content is not None}
            flags = {
                "wanted": stem in files.FIELDS,
                "unsafe": name[0] == "/" or "../" in name,
            }
            expected += [] if entry.is_dir() else [row | member | flags]
    assert_rows(downloads.run_archive_members(spark, data.path), expected)


def test_ingest_writes_only_deduplicated_members(spark, data, tmp_path):
    expected_files = files.unpack_downloads(data.rows["archive_downloads"])
    raw_dir = tmp_path / "deep" / "raw"
    expected = [
        {
            "path": path,
            "url": download["url"],
            "n_bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
        }
        for path, (content, download) in expected_files.items()
    ]
    for rows in (data.rows["archive_downloads"], data.rows["archive_downloads"][::-1]):
        result = unpack.ingest_archives(
            frame(spark, "archive_downloads", rows), str(raw_dir)
        )
        assert_rows(result.files.select(*expected[0]), expected)
        assert snapshot_files(raw_dir) == {
            path: content for path, (content, _) in expected_files.items()
        }
        failure_reasons = {row["problem"] for row in collect_rows(result.failures)}
        assert failure_reasons == {
            "no_response",
            "http_error",
            "bad_archive",
            "damaged_member",
        }
    assert expected_files["day=20240801/twice/Flurstueck.txt"][0] == b"second"
    assert [*tmp_path.glob("*"), *tmp_path.glob("*/*")] == [raw_dir.parent, raw_dir]
    assert not list(raw_dir.glob("_staging*"))


def test_ingest_fetches_urls_when_given_no_content(spark, tmp_path):
    large_content = bytes(range(256)) * 9000
    (tmp_path / "one.zip").write_bytes(
        files.archive([("town/Flurstueck.shp", large_content), ("town/Other.shp", b"")])
    )
    urls = [
        ((tmp_path / name).as_uri(), "20240801")
        for name in ("one.zip", "one.zip", "absent.zip")
    ]
    result = unpack.ingest_archives(
        spark.createDataFrame(urls, "url string, day string"), f"{tmp_path}/raw"
    )
    assert snapshot_files(tmp_path / "raw") == {
        "day=20240801/town/Flurstueck.shp": large_content
    }
    assert_rows(
        result.failures.select("url", "problem"),
        [{"url": urls[2][0], "problem": "no_response"}],
    )


def test_http_error_is_recorded_as_download_status(monkeypatch):
    def failing_urlopen(url, timeout):
        assert timeout == 300
        raise HTTPError(url, 503, "Busy", None, None)

    monkeypatch.setattr(archives, "urlopen", failing_urlopen)
    assert (
        archives._download(
            "https://made-up.example/a", None, archives.FETCH_TIMEOUT_SECONDS
        )["http_status"]
        == 503
    )


def test_unwritable_member_path_does_not_block_other_members(spark, tmp_path):
    members = [
        ("x" * 300 + "/Flurstueck.shp", b"lost"),
        ("town/Flurstueck.shp", b"kept"),
    ]
    downloads_df = frame(spark, "archive_downloads", [make_download("a", members)])
    with pytest.raises(FailedInputsError, match="1 downloads or members failed"):
        unpack.ingest_archives(downloads_df, str(tmp_path), strict=True)
    assert snapshot_files(tmp_path) == {"day=20240801/town/Flurstueck.shp": b"kept"}
