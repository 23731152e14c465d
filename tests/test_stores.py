"""Test that writes to versioned tables, the prepared store and exports are atomic and safe to rerun."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from groundplan import session, storage
from groundplan.plans.export import records
from groundplan.schemas import RECORD_COLUMNS
from groundplan.sinks import versions
from groundplan.sinks.prepared_store import PreparedStore, materialize_records
from tests.support import made_up, plane
from tests.support.made_up import DAYS
from tests.support.tables import (
    make_arrow_table,
    assert_rows,
    final_plan,
    frame,
    group_rows,
)

ROWS = made_up.make_tables()["prepared_records"]


def test_replace_days_is_atomic(spark, tmp_path):
    store = PreparedStore(spark, f"{tmp_path}/a store")
    assert store.read().isEmpty()
    store.replace_days(frame(spark, "prepared_records", ROWS), DAYS)
    snapshot_df = store.read()
    assert_rows(snapshot_df, ROWS)

    district_names = ("007", "__HIVE_DEFAULT_PARTITION__", "ß" * 300, "x" * 300)
    redelivery = [
        ROWS[0] | {"day": DAYS[-1], "district": name} for name in district_names
    ]
    failing_df = frame(spark, "prepared_records", redelivery).withColumn(
        "type", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace_days(failing_df, DAYS[-1:])
    assert_rows(store.read(), ROWS)

    store.replace_days(frame(spark, "prepared_records", redelivery), DAYS[-2:])
    assert_rows(
        store.read(), [row for row in ROWS if row["day"] == DAYS[0]] + redelivery
    )
    assert_rows(store.read(DAYS[-1:]), redelivery)
    assert [folder.split("/")[-2] for folder in store.superseded()] == [
        f"day={day}" for day in DAYS[-2:]
    ]
    assert_rows(snapshot_df, ROWS)


def test_replace_days_counts_missing_districts_when_no_valid_rows_remain(
    spark, tmp_path
):
    store = PreparedStore(spark, str(tmp_path))
    invalid_rows = [ROWS[0] | {"district": name} for name in (None, "", "  ")]
    assert store.replace_days(frame(spark, "prepared_records", invalid_rows), DAYS) == 3
    assert store.replace_days(store.read(), DAYS) == 0 and store.read().isEmpty()


def test_store_prunes_district_partitions_and_reads_external_files(spark, tmp_path):
    store = PreparedStore(spark, str(tmp_path))
    rows_by_day = group_rows(ROWS, "day")
    store.replace_days(frame(spark, "prepared_records", ROWS), DAYS[:1])
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))
    assert "PartitionFilters: [(isnull(district_key" in final_plan(
        store.read(district="007")
    )
    (tmp_path / f"day={DAYS[1]}").mkdir()
    external_table = make_arrow_table(
        "prepared_records", rows_by_day[DAYS[1:2]]
    ).drop_columns("day")
    pq.write_table(external_table, tmp_path / f"day={DAYS[1]}/all.parquet")
    expected = rows_by_day[DAYS[:1]] + rows_by_day[DAYS[1:2]]
    assert_rows(store.read(), expected)
    assert_rows(
        store.read(district="Müller"),
        [row for row in expected if row["district"] == "Müller"],
    )
    with pytest.raises(ValueError, match="yyyyMMdd"):
        store.read(["../elsewhere"])


def test_materialize_records_coalesces_small_files_up_to_max_partition_bytes(
    spark, tmp_path, settings
):
    store = PreparedStore(spark, str(tmp_path))
    assert materialize_records(store.read()).isEmpty()
    store.replace_days(frame(spark, "prepared_records", ROWS), DAYS)
    n_files = len(store.read().inputFiles())

    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    coalesced_df = materialize_records(store.read())
    assert_rows(coalesced_df, ROWS)
    assert coalesced_df.rdd.getNumPartitions() <= n_files / 4
    assert store.read().rdd.getNumPartitions() == n_files

    settings({"spark.sql.files.maxPartitionBytes": "256k"})
    assert materialize_records(store.read()).rdd.getNumPartitions() >= n_files / 2


def test_upserts_are_consistent_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PENDING_UPSERTS", 2)
    changes = [{1: "a", 2: "b"}, {2: None, 3: "c"}, {}, {1: "d"}]
    batches = [
        spark.createDataFrame(list(change.items()), "key int, value string")
        for change in changes
    ]
    table = versions.VersionedTable(spark, str(tmp_path), batches[0].schema, ["key"])
    expected = {}
    for change, batch in zip(changes, batches):
        table.stage(batch.withColumn("value", lit("never committed")))
        table.upsert(batch)
        expected |= change
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sum("full" in version for version in table.log.versions()) == 1
    assert len(table.log.superseded()) == 3


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PENDING_UPSERTS", 1)
    table = versions.VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    for count in range(1, 6):
        table.append(spark.range(count - 1, count), {"batch": count})
        assert sorted(row.id for row in table.read().collect()) == list(range(count))
        assert len(
            table.log.live_versions()[1]
        ) == count.bit_count() and table.last_note() == {"batch": count}


def test_geoparquet_export_writes_one_file_per_district_with_geo_metadata(
    spark, tmp_path
):
    groups = group_rows(ROWS, "day", "district")
    expected = {}
    for key, rows in groups.items():
        areas = [
            row["building_area"] for row in rows if row["building_area"] is not None
        ]
        bbox = plane.bounds(
            point for row in rows for point in plane.shape_of(row["geometry"]).points
        )
        geometry_types = sorted(
            {"Polygon" if row["geometry"][1] == 3 else "MultiPolygon" for row in rows}
        )
        totals = {
            "n_rows": len(rows),
            "total_building_area": sum(areas) if areas else None,
        }
        bounds = dict(zip(("min_lon", "min_lat", "max_lon", "max_lat"), bbox))
        expected[key] = (
            rows[0]
            | totals
            | bounds
            | {"geometry_types": ",".join(geometry_types), "box": list(bbox)}
        )
    for _ in range(2):
        summary = records.export_district_geoparquet(
            frame(spark, "prepared_records", ROWS), str(tmp_path)
        )
    assert_rows(summary, list(expected.values()))

    export_path = Path(
        records.get_latest_export_path(spark, str(tmp_path)).removeprefix("file:")
    )
    output_files = [path for path in export_path.rglob("*") if path.is_file()]
    assert len(output_files) == len(groups)
    for path in output_files:
        table = pq.ParquetFile(path).read()
        key = (path.parent.name.removeprefix("day="), table["district"][0].as_py())
        assert tuple(table.column_names) == RECORD_COLUMNS
        assert_rows(table.to_pylist(), groups[key])
        geo_metadata = json.loads(table.schema.metadata[b"geo"])["columns"]["geometry"]
        assert (geo_metadata["encoding"], geo_metadata["bbox"]) == (
            "WKB",
            expected[key]["box"],
        )
        assert (
            ",".join(geo_metadata["geometry_types"]) == expected[key]["geometry_types"]
        )


def test_latest_geoparquet_export_excludes_stale_rows(spark, tmp_path):
    assert records.export_district_geoparquet(
        frame(spark, "prepared_records", []), str(tmp_path)
    ).isEmpty()
    stale_df = frame(spark, "prepared_records", [ROWS[0] | {"district": "Gone"}])
    records.export_district_geoparquet(stale_df, str(tmp_path))
    rows = [row | {"day": DAYS[0], "district": "Large"} for row in ROWS[:90]]
    summary = records.export_district_geoparquet(
        frame(spark, "prepared_records", rows), str(tmp_path)
    )
    assert summary.select("district", "n_rows").collect() == [("Large", 90)]
    exported_df = spark.read.parquet(
        records.get_latest_export_path(spark, str(tmp_path))
    )
    assert len(exported_df.inputFiles()) == 1
    assert_rows(exported_df.drop("day"), rows)


def test_json_export_includes_all_fields(spark, tmp_path):
    records.export_records_json(frame(spark, "prepared_records", ROWS), str(tmp_path))
    lines = [
        line
        for path in tmp_path.glob("commit=*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert [len(json.loads(line)) for line in lines] == [14] * len(ROWS)


def test_publish_file_is_idempotent_on_task_retry(tmp_path):
    with storage.staging_folder(str(tmp_path)) as staging:
        with storage.create_file(f"{staging}/draft") as file:
            file.write(b"whole")
        for _ in range(2):
            storage.publish_file(f"{staging}/draft", f"file:{tmp_path}/50% done")
        with pytest.raises(FileNotFoundError):
            storage.publish_file(f"{staging}/draft", f"{tmp_path}/other")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "50% done": b"whole"
    }


def test_tuning_respects_explicit_config_and_reverts_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.tuned(spark, {configured_key: "77", unset_key: "77"}):
        assert (
            spark.conf.get(configured_key) != "77" and spark.conf.get(unset_key) == "77"
        )
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_jobs_do_not_modify_shared_config(spark):
    def run_job():
        with session.tuned(spark, {"spark.sql.files.maxRecordsPerFile": "77"}):
            return spark.conf.get("spark.sql.files.maxRecordsPerFile", None)

    assert session.run_concurrently(spark, run_job, run_job) == [None, None]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with session.scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        persisted_df = session.stash(scratch_df)
    assert persisted_df.count() == 3 and not any(
        map(storage.exists, scratch_df.inputFiles())
    )


def test_work_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_work_folder(
        spark, "anything"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)
