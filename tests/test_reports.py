"""Tests for report pagination, estimates and query plans. Exact results are covered in ``test_stated_in_sql``."""

from bisect import bisect_left, bisect_right

import pytest

from groundplan.operators import ordering
from groundplan.plans.reports import land_use, listing, potential, stock
from groundplan.sources.tables import read_table
from tests.support import made_up
from tests.support.tables import final_plan, frame, group_rows, collect_rows


@pytest.fixture(scope="module")
def prepared(spark):
    return frame(spark, "prepared_records", made_up.make_tables()["prepared_records"])


def test_concatenated_pages_match_full_listing(prepared, monkeypatch):
    all_rows = collect_rows(listing.list_records(prepared, 1000))
    assert len(all_rows) == prepared.drop("day").distinct().count()
    assert [
        row
        for page in range(4)
        for row in collect_rows(listing.list_records(prepared, 100, page))
    ] == all_rows
    assert collect_rows(listing.list_records(prepared, 2, 1)) == all_rows[2:4]
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 10)
    assert collect_rows(listing.list_records(prepared, 100, 1)) == all_rows[100:200]


@pytest.mark.parametrize("num_results", [2, ordering.TOP_K_LIMIT + 1])
def test_null_district_sorts_last_for_any_page_size(spark, num_results):
    df = frame(spark, "prepared_records", [{"district": None}, {"district": "A"}])
    assert [
        row.district for row in listing.list_records(df, num_results).collect()
    ] == ["A", None]


@pytest.mark.parametrize("report", [listing.list_records, land_use.dominant_land_use])
def test_pagination_arguments_are_validated(prepared, report):
    assert report(prepared, 0, 3).isEmpty() and report(prepared, 1000, 2**40).isEmpty()
    for num_results, page in ((-1, 0), (1, -1)):
        with pytest.raises(ValueError, match="negative"):
            report(prepared, num_results, page)


@pytest.mark.parametrize(
    "report", [land_use.dominant_land_use, potential.building_potential]
)
def test_district_rankings_prune_geometry_column_and_use_top_k(spark, data, report):
    plan = final_plan(report(read_table(spark, data.path, "prepared_records")))
    assert (
        "geometry" not in plan
        and "TakeOrderedAndProject" in plan
        and "partial_sum" in plan
    )


def test_approx_counts_are_within_tolerance(spark, data):
    records = data.rows["prepared_records"]
    groups = {
        ("district", *key): rows
        for key, rows in group_rows(records, "district").items()
    } | {("all", None): records}
    estimates = collect_rows(stock.run_approx_entity_counts(spark, data.path))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["level"], estimate["district"]]
        assert estimate["n_records"] == len(rows)
        for entity in ("building", "parcel"):
            exact_count = len({row[f"{entity}_identifier"] for row in rows} - {None})
            assert estimate[f"n_{entity}s"] == pytest.approx(
                exact_count, rel=0.05, abs=2 * bool(exact_count)
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    groups = group_rows(
        (
            row
            for row in data.rows["prepared_records"]
            if row["building_area"] is not None
        ),
        "day",
        "type",
    )
    estimates = collect_rows(stock.run_approx_footprint_quantiles(spark, data.path))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        areas = sorted(
            row["building_area"] for row in groups[estimate["day"], estimate["type"]]
        )
        assert estimate["n_rows"] == len(areas)
        for percentile in (25, 50, 75, 95):
            value = estimate[f"p{percentile}"]
            tolerance = 1 + len(areas) / 100
            assert value in areas
            target_rank = percentile / 100 * len(areas)
            assert (
                bisect_left(areas, value) + 1 - tolerance
                <= target_rank
                <= bisect_right(areas, value) + tolerance
            )
