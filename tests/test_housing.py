import pytest

from ledgerlake.plans import housing as H
from tests.sqlcheck import assert_same

CASES = [
    (H.run_houses_by_region_decade, H.HOUSES_BY_REGION_DECADE_SQL),
    (H.run_house_row_count, H.HOUSE_ROW_COUNT_SQL),
    (H.run_houses_typed, H.HOUSES_TYPED_SQL),
    (H.run_houses_clean, H.HOUSES_CLEAN_SQL),
    (H.run_average_build_year, H.AVERAGE_BUILD_YEAR_SQL),
    (H.run_median_build_year, H.MEDIAN_BUILD_YEAR_SQL),
    (H.run_area_range_by_region, H.AREA_RANGE_BY_REGION_SQL),
    (H.run_buildings_by_decade, H.BUILDINGS_BY_DECADE_SQL),
    (H.run_top_regions, H.TOP_REGIONS_SQL),
    (H.run_top_cities, H.TOP_CITIES_SQL),
    (H.run_extreme_buildings_by_region, H.EXTREME_BUILDINGS_BY_REGION_SQL),
    (H.run_largest_houses, H.LARGEST_HOUSES_SQL),
    (H.run_region_summary, H.REGION_SUMMARY_SQL),
    (H.run_build_year_impute_by_region, H.BUILD_YEAR_IMPUTE_BY_REGION_SQL),
    (H.run_duplicate_houses, H.DUPLICATE_HOUSES_SQL),
    (H.run_houses_ingest_profile, H.HOUSES_INGEST_PROFILE_SQL),
    (H.run_null_rate_audit, H.NULL_RATE_AUDIT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)
