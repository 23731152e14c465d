"""End-to-end tests of the CLI commands, in the order an operator would run them."""

from groundplan.cli import main
from tests.support import files, made_up


def test_pipeline_from_ingest_to_query(spark, tmp_path, capsys):
    archive = tmp_path / "town.zip"
    archive.write_bytes(
        files.archive(
            (f"town/{name}", content)
            for name, content in made_up.make_dataset_files().items()
        )
    )
    raw_args, prepared_args, warehouse_args = (
        [f"--{zone}", str(tmp_path / zone)] for zone in ("raw", "prepared", "warehouse")
    )
    day_args = ["--day", "20240801"]
    main(["ingest", *raw_args, *day_args, archive.as_uri()])
    main(["prepare", *raw_args, *prepared_args, *day_args, "--strict"])
    main(["load", *prepared_args, *warehouse_args, *day_args])

    main(["land-use", *prepared_args, "--num-results", "5"])
    assert "|Überall|Büro|196.0|" in capsys.readouterr().out.replace(" ", "")
    main(
        [
            "sql",
            *warehouse_args,
            "--json",
            str(tmp_path / "answer"),
            "SELECT identifier FROM buildings",
        ]
    )
    assert sorted(spark.read.json(f"{tmp_path}/answer/commit=*").collect()) == [
        ("B1",),
        ("B4",),
    ]


def test_runs_job_by_name(spark, data, capsys):
    main(["run", "--data", data.path, "orphan_buildings"])
    assert "names_no_parcel" in capsys.readouterr().out
