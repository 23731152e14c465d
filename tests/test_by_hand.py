"""Test the relational jobs against hand-computed results on a small synthetic registry with nulls, ties and duplicates."""

from datetime import UTC, datetime

import pytest

from groundplan.plans.export import addresses, records
from groundplan.plans.history import buildings as history
from groundplan.plans.ingest import layer_files
from groundplan.plans.load import warehouse
from groundplan.plans.quality import attributes
from groundplan.plans.reports import land_use, listing, potential, stock
from groundplan.streaming import buildings, deliveries
from tests.support import plane
from tests.support.tables import DataFolder, assert_rows

FEB, MAY, AUG = "20240201", "20240501", "20240801"
OLD = datetime(2023, 1, 1)
NOW = datetime(2024, 8, 2)
EARLY, LATE = (datetime(2024, 8, day, tzinfo=UTC) for day in (1, 9))
LAYER_FILES = [
    f"{stem}.{ext}"
    for stem in ("GebaeudeBauwerk", "Flurstueck")
    for ext in ("shp", "shx", "dbf", "prj")
]


def table(columns, *rows, **common_values):
    return [
        dict(zip(columns.split(), row, strict=True)) | common_values for row in rows
    ]


TABLES = {
    "prepared_records": table(
        "day district building_identifier parcel_identifier type building_area parcel_area num_floors municipal",
        (FEB, "A", "b1", "p1", "house", 10.0, 100.0, 2, "M"),
        (FEB, "A", "b2", "p1", None, 20.0, 100.0, None, "M"),
        (MAY, "A", "b1", "p1", "house", 10.0, 100.0, 2, "M"),
        (MAY, "A", "b3", "p2", "shed", None, 50.0, 0, "M"),
        (AUG, "A", "b1", "p1", "shop", 20.0, 100.0, 2, "M"),
        (AUG, "A", "b1", "p1", "shop", 20.0, 100.0, 2, "M"),
        (AUG, "A", "b2", "p1", None, 20.0, 100.0, None, "M"),
        (AUG, "a ", "b4", "p3", "barn", 0.0, 30.0, 1, None),
        (AUG, "a ", "b4", "p4", "Barn", None, 30.0, 1, None),
        (AUG, "007", None, None, None, None, None, None, None),
        geometry=plane.polygon(plane.box(8, 50, 8.5, 51)),
    ),
    "stored_buildings": table(
        "identifier on_parcel type area num_floors",
        ("b3", "q", "hut", 5.0, 2),
        ("b4", "q", "hut", 7.0, None),
        ("b8", None, None, None, 1),
        ("b9", "Q", None, None, 1),
        synced_at=OLD,
    ),
    "stored_parcels": table(
        "identifier municipal area",
        ("qFL", "M", 1.0),
        ("p1", None, None),
        synced_at=OLD,
    ),
    "parcel_features": table(
        "feature_id dataset gemarkung oid lagebeztxt",
        (1, "x", "Süd", "p1", " Am  Markt 1, 03 a;; Deich ,7;Am Markt 1"),
        (2, "x", " süd", "p2", "5b, Am Markt 03A; B12, Weg 4-6"),
        (3, "y", "Süd ", None, "Am Markt 1"),
        (4, "y", "Straße", "p1", "Deich"),
        (5, "y", "Strasse", "p3", " ; "),
        (6, "x", " ", "p4", None),
        day=AUG,
    ),
    "raw_files": table(
        "path modified_at",
        *(
            (f"d/whole/{name}", LATE if name == "Flurstueck.shp" else EARLY)
            for name in LAYER_FILES
        ),
        ("d/whole/Flurstueck.SHP", EARLY),
        ("d/half/Flurstueck.shp", LATE),
        ("d/half/gebaeudebauwerk.shp", EARLY),
        content=b"",
    ),
}

EXPECTED = {
    land_use.run_dominant_land_use: table(
        "district most_popular_land_type total_building_area",
        ("a ", "barn", 0),
        ("A", "shop", 40),
        ("007", None, None),
    ),
    potential.run_building_potential: table(
        "district area_ratio", ("A", 6.5), ("007", None), ("a ", None)
    ),
    land_use.run_land_use_breakdown: table(
        "district type total_building_area",
        ("007", None, None),
        *[("A", "shop", 40), ("A", None, 40), ("A", "house", 20), ("A", "shed", None)],
        *[("a ", "barn", 0), ("a ", "Barn", None)],
    ),
    listing.run_list_records: table(
        "building_identifier type",
        *[
            (None, None),
            ("b1", "house"),
            ("b1", "shop"),
            ("b2", None),
            ("b3", "shed"),
            ("b4", "barn"),
            ("b4", "Barn"),
        ],
        geometry="POLYGON ((8 50, 8.5 50, 8.5 51, 8 51, 8 50))",
    ),
}
ORDERED_QUERIES = set(EXPECTED)
EXPECTED |= {
    records.run_export_listing_pages: table(
        "position type",
        *enumerate([None, "house", "shop", None, "shed", "barn", "Barn"]),
        page=0,
    ),
    records.run_export_records_json: [
        {name: value for name, value in row.items() if name != "geometry"}
        for row in TABLES["prepared_records"]
    ],
    land_use.run_district_report: table(
        "district n_records n_buildings area_ratio",
        ("A", 7, 3, 6.5),
        ("a ", 2, 1, None),
        ("007", 1, 0, None),
    ),
    land_use.run_land_use_shares: table(
        "day type share rank",
        *[(FEB, None, 2 / 3, 1), (FEB, "house", 1 / 3, 2), (MAY, "house", 1, 1)],
        *[(AUG, "shop", 2 / 3, 1), (AUG, None, 1 / 3, 2)],
        location_quotient=1,
    ),
    potential.run_parcel_utilisation: table(
        "day parcel_identifier n_buildings built_area floor_area coverage",
        *[
            (FEB, "p1", 2, 30, 40, 0.3),
            (MAY, "p1", 1, 10, 20, 0.1),
            (MAY, "p2", 1, 0, 0, 0),
        ],
        *[
            (AUG, "p1", 2, 40, 60, 0.4),
            (AUG, "p3", 1, 0, 0, 0),
            (AUG, "p4", 1, 0, 0, 0),
        ],
    ),
    potential.run_potential_parcels_once: table(
        "day district total_parcel_area area_ratio rank",
        *[
            (FEB, "A", 100, 10 / 3, 1),
            (MAY, "A", 150, 15, 1),
            (AUG, "A", 100, 2.5, 1),
            (AUG, "a ", 60, None, 2),
        ],
    ),
    potential.run_infill_candidates: table(
        "district rank parcel_identifier free_area",
        ("A", 1, "p1", 60),
        ("a ", 1, "p3", 30),
        ("a ", 2, "p4", 30),
    ),
    stock.run_adhoc_entity_sql: table(
        "municipal type n_buildings n_parcels footprint_area floor_area",
        *[("M", "hut", 2, 1, 12, 10), (None, None, 2, 0, None, None)],
    ),
    stock.run_municipal_rollup: table(
        "day level n_records n_buildings n_parcels total_building_area mean_floors",
        *((FEB, level, 2, 2, 1, 30, 2) for level in ("district", "municipal", "all")),
        *((MAY, level, 2, 2, 2, 10, 1) for level in ("district", "municipal", "all")),
        *((AUG, level, 3, 2, 1, 60, 2) for level in ("district", "municipal")),
        *[(AUG, "district", 2, 1, 2, 0, 1), (AUG, "district", 1, 0, 0, None, None)],
        *[(AUG, "municipal", 3, 1, 2, 0, 1), (AUG, "all", 6, 3, 3, 60, 1.5)],
    ),
    attributes.run_load_key_conflicts: table(
        "day entity identifier n_rows n_variants", (AUG, "building", "b4", 2, 2)
    ),
    attributes.run_stale_entities: table(
        "identifier last_seen_day",
        ("b3", MAY),
        ("b8", None),
        ("b9", None),
        ("qFL", None),
    ),
    attributes.run_orphan_buildings: table(
        "identifier reason", ("b8", "names_no_parcel"), ("b9", "parcel_not_stored")
    ),
    attributes.run_district_name_clashes: table(
        "name_key n_spellings n_datasets n_rows usual_spelling",
        ("süd", 3, 2, 3, " süd"),
    ),
    history.run_snapshot_changes: table(
        "building_identifier change changed_columns old_area new_area",
        *[
            ("b1", "changed", "building_area,type", 10, 20),
            ("b2", "added", None, None, 20),
        ],
        ("b3", "removed", None, None, None),
    ),
    history.run_building_history: table(
        "building_identifier version valid_from last_seen valid_to type",
        *[
            ("b1", 1, FEB, MAY, AUG, "house"),
            ("b1", 2, AUG, AUG, None, "shop"),
            ("b2", 1, FEB, AUG, None, None),
        ],
        *[("b3", 1, MAY, MAY, None, "shed"), ("b4", 1, AUG, AUG, None, "Barn")],
    ),
    history.run_land_use_transitions: table(
        "day from_type to_type n_buildings building_area n_districts",
        (AUG, "house", "shop", 1, 20, 1),
    ),
    history.run_delivery_gaps: table(
        "building_identifier last_seen missing_on back_on", ("b2", FEB, MAY, AUG)
    ),
    history.run_district_growth: table(
        "district day n_buildings built_area previous_day growth_rate",
        *[
            ("A", FEB, 2, 30, None, None),
            ("A", MAY, 2, 10, FEB, -2 / 3),
            ("A", AUG, 2, 40, MAY, 3),
        ],
        ("a ", AUG, 1, 0, None, None),
    ),
    warehouse.run_load_entities: table(
        "identifier area synced_at",
        *[
            ("b1", 20, NOW),
            ("b2", 20, NOW),
            ("b3", 5, OLD),
            ("b4", None, NOW),
            ("b8", None, OLD),
            ("b9", None, OLD),
        ],
        *[("p1", 100, NOW), ("p3", 30, NOW), ("p4", 30, NOW), ("qFL", 1, OLD)],
    ),
    warehouse.run_replay_snapshot_loads: table(
        "day entity n_inserted n_updated n_rejected n_rows total_area",
        *[
            (FEB, "building", 2, 0, 0, 6, 42),
            (MAY, "building", 0, 2, 0, 6, 37),
            (AUG, "building", 0, 3, 1, 6, 40),
        ],
        *[
            (FEB, "parcel", 0, 1, 0, 2, 101),
            (MAY, "parcel", 1, 1, 0, 3, 151),
            (AUG, "parcel", 2, 1, 1, 5, 211),
        ],
    ),
    layer_files.run_discover_datasets: table(
        "folder n_shapefiles parcel_path paired",
        *[
            ("d/whole", 3, "d/whole/Flurstueck.shp", True),
            ("d/half", 2, "d/half/Flurstueck.shp", False),
        ],
    ),
    deliveries.run_stream_dataset_readiness: table(
        "folder n_present first_at ready_at",
        ("d/whole", 8, EARLY, EARLY),
        ("d/half", 1, LATE, None),
    ),
    buildings.run_stream_upsert_buildings: table(
        "identifier type source_day",
        *[
            ("b1", "shop", AUG),
            ("b2", None, AUG),
            ("b3", "shed", MAY),
            ("b4", "Barn", AUG),
        ],
        *[("b8", None, None), ("b9", None, None)],
    ),
    buildings.run_stream_district_indicators: table(
        "day district n_records most_popular_land_type area_ratio",
        *[
            (FEB, "A", 2, None, 20 / 3),
            (MAY, "A", 2, "house", 15),
            (AUG, "A", 2, "shop", 5),
        ],
        *[(AUG, "a ", 2, "barn", None), (AUG, "007", 1, None, None)],
    ),
    addresses.run_address_register: table(
        "street house_number oid n_parcels",
        *[
            ("Am Markt", "1", "p1", 1),
            ("Am Markt", "03A", "p1", 2),
            ("Deich", None, "p1", 1),
            ("Deich", "7", "p1", 1),
        ],
        *[
            (None, "5B", "p2", 1),
            ("Am Markt", "03A", "p2", 2),
            ("B12", None, "p2", 1),
            ("Weg 4-6", None, "p2", 1),
        ],
        municipal=None,
    ),
}


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    return DataFolder(tmp_path_factory.mktemp("by-hand"), TABLES).path


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, registry, job):
    assert_rows(
        job(spark, registry).select(*EXPECTED[job][0]),
        EXPECTED[job],
        ordered=job in ORDERED_QUERIES,
    )


def test_column_profile(spark, registry):
    profile = (
        attributes.run_profile_prepared_columns(spark, registry)
        .filter(f"day = '{AUG}'")
        .drop("day")
        .collect()
    )
    expected = {
        ("district", 6, 0, 3, 2, 3),
        ("building_area", 6, 2, 2, None, None),
        ("on_parcel", 6, 6, 0, 0, None),
    }
    assert len(profile) == 13 and expected <= set(map(tuple, profile))
