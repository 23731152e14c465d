"""Test that each stream produces the same final table regardless of batching, restarts and replayed micro-batches."""

import random
from datetime import UTC, datetime, time, timedelta

import pyarrow.parquet as pq
import pytest

from groundplan.sources.tables import read_table, stream_table
from groundplan.streaming import buildings, deliveries
from groundplan.streaming.runner import await_final_table
from tests.support import files, plane
from tests.support.tables import (
    make_arrow_table,
    assert_rows,
    group_rows,
    find_candidate_pairs,
)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a function that streams shuffled rows in two runs, deleting the first run's commit to force a replay."""

    def run_with_replay(table_name, rows, start_stream):
        rows = random.Random(2).sample(rows, len(rows))
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(table_name, rows[part::2]),
                source_dir / f"part-{part}.parquet",
            )
            result = await_final_table(
                *start_stream(
                    stream_table(spark, str(tmp_path), table_name), f"{tmp_path}/out"
                )
            )
            for commit in tmp_path.glob("out/_progress/commits/*0*"):
                commit.unlink()
        return result

    return run_with_replay


def test_ingest(data, interrupted, tmp_path):
    downloads = data.rows["archive_downloads"]
    ingest_log = interrupted(
        "archive_downloads", downloads, deliveries.stream_ingest_archives
    )
    raw_files = files.unpack_downloads(downloads)
    expected = [
        origin | {"path": path, "n_bytes": len(content)}
        for path, (content, origin) in raw_files.items()
    ]
    assert_rows(ingest_log.select("path", "url", "fetched_at", "n_bytes"), expected)
    assert all(
        (tmp_path / "out" / path).read_bytes() == content
        for path, (content, _) in raw_files.items()
    )


def test_ingest_folder_summary(spark, data):
    raw_files = files.unpack_downloads(data.rows["archive_downloads"])
    file_rows = [
        {
            "folder": path.rpartition("/")[0],
            "size": len(raw_files[path][0]),
            **raw_files[path][1],
        }
        for path in raw_files
    ]
    expected = [
        {
            "folder": folder,
            "n_files": len(group),
            "n_bytes": sum(file["size"] for file in group),
        }
        | {"last_fetched_at": max(file["fetched_at"] for file in group)}
        for (folder,), group in group_rows(file_rows, "folder").items()
    ]
    assert_rows(deliveries.run_stream_ingest_archives(spark, data.path), expected)


def test_readiness(data, interrupted):
    result = interrupted(
        "raw_files", data.rows["raw_files"], deliveries.stream_dataset_readiness
    )
    assert_rows(result, data.stated_by("streaming/dataset_readiness.sql"))


def test_delivery_monitor(data, interrupted):
    windowed_rows = [
        row | {"window_start": datetime.combine(row["received_at"], time(), UTC)}
        for row in data.buildings
    ]
    metric_predicates = {
        "n_rows": lambda row: True,
        "n_late": lambda row: row["received_at"]
        - datetime.fromisoformat(f"{row['day']}T00Z")
        >= timedelta(days=30),
        "n_no_identifier": lambda row: not (row["oid"] or "").strip(" "),
        "n_no_system": lambda row: row["srid"] is None,
        "n_bad_geometry": lambda row: row["shape"] is None,
    }
    expected = [
        rows[0]
        | {
            name: sum(map(predicate, rows))
            for name, predicate in metric_predicates.items()
        }
        for rows in group_rows(windowed_rows, "window_start", "dataset").values()
    ]
    result = interrupted(
        "building_features",
        data.rows["building_features"],
        deliveries.stream_delivery_monitor,
    )
    assert_rows(result, expected)


def test_matching(spark, valid_data, interrupted):
    parcels = read_table(spark, valid_data.path, "parcel_features")
    result = interrupted(
        "building_features",
        valid_data.rows["building_features"],
        lambda stream, output_dir: buildings.stream_match_buildings(
            stream, parcels, output_dir
        ),
    )
    candidates = find_candidate_pairs(valid_data.buildings, valid_data.parcels)
    pairs = [(b, p) for b, p in candidates if plane.within(b["shape"], p["shape"])]
    matched_ids = {building["feature_id"] for building, _ in pairs}
    pairs += [
        (building, {})
        for building in valid_data.buildings
        if building["feature_id"] not in matched_ids
    ]
    expected = [
        {
            "building_feature_id": b["feature_id"],
            "building_area": b["shape"] and b["shape"].area,
            "type": b["funktion"],
        }
        | {"parcel_feature_id": p.get("feature_id"), "district": p.get("gemarkung")}
        for b, p in pairs
    ]
    assert_rows(result, expected)


def test_upsert(spark, data, interrupted):
    stored_df = read_table(spark, data.path, "stored_buildings")
    result = interrupted(
        "prepared_records",
        data.rows["prepared_records"],
        lambda stream, output_dir: buildings.stream_upsert_buildings(
            stream, stored_df, output_dir
        ),
    )
    assert result.filter("synced_at IS NULL").isEmpty()
    assert_rows(
        result.drop("synced_at"), data.stated_by("streaming/latest_buildings.sql")
    )


def test_indicators(data, interrupted):
    result = interrupted(
        "prepared_records",
        data.rows["prepared_records"],
        buildings.stream_district_indicators,
    )
    assert_rows(result, data.stated_by("streaming/district_indicators.sql"))
