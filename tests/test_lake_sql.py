"""Lake reports against their reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import lake_cleaning as lc
from lakewatch.plans import lake_geo as lg
from lakewatch.plans import lake_inventory as li
from lakewatch.plans import lake_reports as lr
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over, lake

CASES = [
    ("null_profile", lc.null_profile, lc.NULL_PROFILE_SQL, False),
    ("dedup_rows", lc.dedup_rows, lc.DEDUP_ROWS_SQL, False),
    ("drop_missing_addresses", lc.drop_missing_addresses, lc.DROP_MISSING_ADDRESSES_SQL, False),
    ("cleaning_audit", lc.cleaning_audit, lc.CLEANING_AUDIT_SQL, False),
    ("parquet_scan", lc.parquet_scan, lc.PARQUET_SCAN_SQL, False),
    ("row_count", lc.row_count, lc.ROW_COUNT_SQL, False),
    ("count_by_label", lr.count_by_label, lr.COUNT_BY_LABEL_SQL, False),
    ("protocol_distribution", lr.protocol_distribution, lr.PROTOCOL_DISTRIBUTION_SQL, False),
    ("labels_by_frequency", lr.labels_by_frequency, lr.LABELS_BY_FREQUENCY_SQL, True),
    ("top_destination_ports", lr.top_destination_ports, lr.TOP_DESTINATION_PORTS_SQL, True),
    ("top_source_addresses", lr.top_source_addresses, lr.TOP_SOURCE_ADDRESSES_SQL, True),
    ("preview_rows", lr.preview_rows, lr.PREVIEW_ROWS_SQL, True),
    ("late_arrivals_by_file", lr.late_arrivals_by_file, lr.LATE_ARRIVALS_BY_FILE_SQL, False),
    ("port_scan_suspects", lr.port_scan_suspects, lr.PORT_SCAN_SUSPECTS_SQL, False),
    ("describe_numeric", lr.describe_numeric, lr.DESCRIBE_NUMERIC_SQL, False),
    ("describe_all", lr.describe_all, lr.DESCRIBE_ALL_SQL, False),
    ("label_distributions", lr.label_distributions, lr.LABEL_DISTRIBUTIONS_SQL, False),
    ("select_columns_by_type", lr.select_columns_by_type, lr.SELECT_COLUMNS_BY_TYPE_SQL, False),
    ("resolve_label_column", lr.resolve_label_column, lr.RESOLVE_LABEL_COLUMN_SQL, False),
    ("parity_label", lr.parity_label, lr.PARITY_LABEL_SQL, False),
    ("land_landing_files", lr.land_landing_files, lr.LAND_LANDING_FILES_SQL, False),
    ("ingest_manifest", lr.ingest_manifest, lr.INGEST_MANIFEST_SQL, False),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, table_set, name, query, sql, ordered):
    lake_dir = lake(table_set)
    expected = duckdb_over(lake_dir).execute(sql).fetchall()
    assert_same_rows(query(spark, lake_dir), expected, ordered=ordered)


GEO_CASES = [
    ("ip_ranges_validated", lg.ip_ranges_validated, lg.IP_RANGES_VALIDATED_SQL),
    ("map_ips_to_countries", lg.map_ips_to_countries, lg.MAP_IPS_TO_COUNTRIES_SQL),
    ("country_traffic_summary", lg.country_traffic_summary, lg.COUNTRY_TRAFFIC_SUMMARY_SQL),
    ("attack_sources_by_country", lg.attack_sources_by_country, lg.ATTACK_SOURCES_BY_COUNTRY_SQL),
    ("replace_ips_with_countries", lg.replace_ips_with_countries, lg.REPLACE_IPS_WITH_COUNTRIES_SQL),
    ("client_hostnames_current", li.client_hostnames_current, li.CLIENT_HOSTNAMES_CURRENT_SQL),
    ("logs_with_hostnames", li.logs_with_hostnames, li.LOGS_WITH_HOSTNAMES_SQL),
    ("merge_traffic_reports", li.merge_traffic_reports, li.MERGE_TRAFFIC_REPORTS_SQL),
    ("traffic_hourly_rollup", li.traffic_hourly_rollup, li.TRAFFIC_HOURLY_ROLLUP_SQL),
    ("traffic_missing_windows", li.traffic_missing_windows, li.TRAFFIC_MISSING_WINDOWS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", GEO_CASES, ids=[c[0] for c in GEO_CASES])
def test_geo_matches_reference_sql(spark, table_set, name, query, sql):
    lake_dir = lake(table_set)
    expected = duckdb_over(lake_dir).execute(sql).fetchall()
    assert_same_rows(query(spark, lake_dir), expected)
