"""End-to-end tests comparing approximate jobs with exact results on fuzzed data."""

import pytest

from tests.helpers import run_crosscheck_sql, sorted_table_rows
from tillwright.reports import dashboard, profiles, sheets


def test_approx_dominant_keys_within_tolerance(spark, hostile_shop):
    counts_sql = """SELECT column_name, text, count(*) FROM typed_cells
                WHERE origin = 'sheet' AND table_name = 'orders' AND text IS NOT NULL
                  AND column_name IN ('customer_id', 'product_id') GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2]
        for row in sorted_table_rows(run_crosscheck_sql(hostile_shop, counts_sql))
    }
    row_count = len(run_crosscheck_sql(hostile_shop, "FROM sheet_orders"))
    estimates = {
        row[:2]: row[2:]
        for row in sorted_table_rows(sheets.approx_dominant_keys(spark, hostile_shop))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * row_count
    }
    for key, (estimate, sheet_rows) in estimates.items():
        assert exact_counts[key] >= 0.005 * row_count
        assert (estimate, sheet_rows) == (
            pytest.approx(exact_counts[key], abs=0.005 * row_count),
            row_count,
        )


def test_approx_active_customers_within_tolerance(spark, hostile_shop):
    counts_sql = """
        SELECT brand, grain, start, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                     unnest([date_trunc('month', order_date), date_trunc('year', order_date),
                             NULL])::DATE AS start
              FROM dashboard_source_refresh WHERE brand IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL"""
    assert sorted_table_rows(
        dashboard.approx_active_customers(spark, hostile_shop)
    ) == [
        (*exact_fields, pytest.approx(customer_count, rel=0.05, abs=2))
        for *exact_fields, customer_count in sorted_table_rows(
            run_crosscheck_sql(hostile_shop, counts_sql)
        )
    ]


def test_approx_quantiles_within_rank_error(spark, hostile_shop):
    values_sql = (
        "SELECT table_name, column_name, list(value) FROM gold_values GROUP BY ALL"
    )
    values_by_column = {
        row[:2]: row[2]
        for row in sorted_table_rows(run_crosscheck_sql(hostile_shop, values_sql))
    }
    estimates = sorted_table_rows(
        profiles.approx_profile_quantiles(spark, hostile_shop)
    )
    assert len(estimates) == len(values_by_column) * len(profiles.PERCENTS)
    for table, column, percentile, count, estimate in estimates:
        values = values_by_column[table, column]
        assert count == len(values)
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_density_within_tolerance(spark, hostile_shop):
    density_sql = """SELECT * EXCLUDE (scaled_count),
                       max(density) OVER (PARTITION BY table_name, column_name)
                FROM profile_density"""
    assert sorted_table_rows(profiles.approx_profile_density(spark, hostile_shop)) == [
        (*point, pytest.approx(x), pytest.approx(density, abs=0.01 * max_density))
        for *point, x, density, max_density in sorted_table_rows(
            run_crosscheck_sql(hostile_shop, density_sql)
        )
    ]


def test_date_inference_covers_all_cells_and_preserves_declared_dates(
    spark, hostile_shop
):
    dates_sql = """SELECT table_name, column_name, row_id, text, value::DATE FROM typed_cells
               WHERE origin = 'sheet' AND kind = 'date' AND text IS NOT NULL"""
    inferred = sorted_table_rows(sheets.coerce_free_form_dates(spark, hostile_shop))
    declared = [
        (*cell, parsed_date if status == "declared" else None)
        for *cell, parsed_date, _, status in inferred
    ]
    assert declared == sorted_table_rows(run_crosscheck_sql(hostile_shop, dates_sql))
    assert {str(row[4]) for row in inferred if row[3] == "5/6/21"} == {"2021-05-06"}
