"""Job entry points over a lake folder: cleaning, diagnostics, SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.plans import jobs
from lakewatch.plans.lake_cleaning import cleaned_logs, raw_logs
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE
from lakewatch.schemas import IP_COUNTRY
from lakewatch.session import work_dir
from lakewatch.sources.catalog import sql_query as run_sql
from lakewatch.sources.sinks import parquet_sink_verified as verified_sink
from lakewatch.sources.tables import read_table


def clean_lake_logs(spark: SparkSession, lake_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the cleaning job on the lake's raw table; the cleaned rows.

    The result goes to ``output_path``, by default in the run's work folder.
    """
    out = output_path or f"{work_dir(spark, 'cleaned')}/network_logs_cleaned.parquet"
    return jobs.clean_network_logs(spark, raw_logs(spark, lake_dir), out, verbose=False).cleaned


def parquet_sink_verified(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write C to Parquet twice over the same path; counts of the last write."""
    path = f"{work_dir(spark, 'sink')}/network_logs_cleaned.parquet"
    cleaned = cleaned_logs(spark, lake_dir)
    verified_sink(spark, cleaned, path)
    return verified_sink(spark, cleaned, path)


PARQUET_SINK_VERIFIED_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT count(*) AS rows_written, count(*) AS rows_read FROM cleaned
"""


def diagnose_cleaned_logs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Label-like value counts of the cleaned rows, after printed checks."""
    return jobs.diagnose_cleaned_logs(cleaned_logs(spark, lake_dir))


DIAGNOSE_CLEANED_LOGS_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT 'label' AS column_name, label AS value, count(*) AS n FROM cleaned GROUP BY label
"""

#: The label-count report, run when no SQL text is given.
DEFAULT_REPORT_SQL = """
SELECT label, COUNT(*) AS count
FROM network_logs_cleaned
GROUP BY label
ORDER BY count DESC
"""


def sql_query(spark: SparkSession, lake_dir: str, text: str = DEFAULT_REPORT_SQL) -> DataFrame:
    """Run SQL over the lake tables registered as views.

    Views: ``network_logs`` (raw), ``network_logs_cleaned`` (C) and
    ``ip_country``.  Spark's SQL dialect.
    """
    return run_sql(spark, text, {
        "network_logs": raw_logs(spark, lake_dir),
        "network_logs_cleaned": cleaned_logs(spark, lake_dir),
        "ip_country": read_table(spark, lake_dir, IP_COUNTRY),
    })


SQL_QUERY_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT label, COUNT(*) AS count FROM cleaned GROUP BY label ORDER BY count DESC
"""
