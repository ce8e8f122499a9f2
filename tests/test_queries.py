"""Tests for the predefined queries against their reference SQL on the sample tables."""

import pytest

from tests.support import assert_matches_sql, assert_same_rows, data_dir, duck
from tripflow.queries import cleaning, layouts, profiles, quality, trips, zones

SQL_BY_QUERY = {
    cleaning.coerce_datetimes: cleaning.COERCE_DATETIMES_SQL,
    cleaning.coerce_integer_key: cleaning.COERCE_INTEGER_KEY_SQL,
    cleaning.coercion_loss_report: cleaning.COERCION_LOSSES_SQL,
    cleaning.csv_null_tokens: cleaning.NULL_TOKENS_SQL,
    layouts.clustered_table: layouts.CLUSTERED_TABLE_SQL,
    layouts.distinct_count: layouts.DISTINCT_COUNT_SQL,
    layouts.distinct_vendors_pruned: trips.DISTINCT_VENDORS_SQL,
    layouts.optimized_table_refresh: layouts.OPTIMIZED_TABLE_REFRESH_SQL,
    layouts.partitioned_table: layouts.PARTITIONED_TABLE_SQL,
    layouts.pruned_range_scan: layouts.PRUNED_RANGE_SCAN_SQL,
    layouts.warehouse_sql: layouts.STATEMENT_RESULTS_SQL,
    profiles.column_size_profile: profiles.COLUMN_SIZE_PROFILE_SQL,
    profiles.scan_size_comparison: profiles.SCAN_SIZE_COMPARISON_SQL,
    quality.reissue_diff: quality.REISSUE_DIFF_SQL,
    quality.repeated_trips: quality.DUPLICATE_TRIPS_SQL,
    quality.reversal_matching: quality.REVERSALS_SQL,
    quality.stray_dated_rows: quality.OUT_OF_PERIOD_ROWS_SQL,
    quality.trip_quality_report: quality.TRIP_QUALITY_REPORT_SQL,
    quality.unbalanced_totals: quality.UNBALANCED_TOTALS_SQL,
    quality.vendor_reporting_gaps: quality.VENDOR_GAPS_SQL,
    trips.daily_max_distance: trips.DAILY_MAX_DISTANCE_SQL,
    trips.distinct_vendors: trips.DISTINCT_VENDORS_SQL,
    trips.longest_trip_day: trips.LONGEST_TRIP_DAY_SQL,
    trips.short_trip_count: trips.SHORT_TRIP_COUNT_SQL,
    trips.total_row_count: trips.TOTAL_ROW_COUNT_SQL,
    trips.zero_fare_count: trips.ZERO_FARE_COUNT_SQL,
    zones.daily_top_revenue_zone: zones.DAILY_TOP_REVENUE_ZONE_SQL,
    zones.top_revenue_zone: zones.TOP_REVENUE_ZONE_SQL,
    zones.top_tip_dropoff_by_pickup_zone: zones.TOP_TIP_DROPOFF_BY_PICKUP_ZONE_SQL,
    zones.top_tip_dropoff_zone: zones.TOP_TIP_DROPOFF_ZONE_SQL,
    zones.unmatched_zone_keys: zones.UNMATCHED_ZONE_KEYS_SQL,
    zones.zone_join: zones.ZONE_JOIN_SQL,
    zones.zone_lookup_changes: zones.LOOKUP_CHANGES_SQL,
    zones.zone_pair_flows: zones.ZONE_PAIR_FLOWS_SQL,
    zones.zone_pair_join: zones.ZONE_PAIR_JOIN_SQL,
    zones.zone_revenue: zones.ZONE_REVENUE_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    folder = data_dir("sf0.01")
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


def test_reclustering_rewrites_only_date_partitions_with_new_data(spark):
    folder = data_dir("sf0.001")
    expected_sql = """
        SELECT tpep_dropoff_datetime::DATE, bool_or(is_new), count(*), true, 1
        FROM (
            SELECT *, false AS is_new FROM yellow_trips
            UNION ALL SELECT *, true FROM yellow_reissue ANTI JOIN yellow_trips USING (source_file)
        )
        GROUP BY 1
    """
    assert_same_rows(
        layouts.recluster_table(spark, folder),
        duck(folder).sql(expected_sql).fetchall(),
    )


def test_partition_pruning_reduces_bytes_read_by_range_query(spark):
    scan_metrics = {
        row.table_name: row
        for row in layouts.measured_scan_bytes(spark, data_dir("sf0.1")).collect()
    }
    unpartitioned = scan_metrics["yellow"]
    partitioned = scan_metrics["yellow_part_clust"]
    assert {row.columns_read for row in scan_metrics.values()} == {2}
    assert 0 < unpartitioned.bytes_read < unpartitioned.file_bytes
    # A date partition has two files when a write task's range boundary falls inside it.
    assert 15 <= partitioned.files_read < 15 + spark.sparkContext.defaultParallelism
    # These partitions are smaller than one read buffer, so all their columns are fetched.
    assert 0 < partitioned.bytes_read * 2 < unpartitioned.bytes_read
    assert 0 < partitioned.rows_scanned * 10 < unpartitioned.rows_scanned
