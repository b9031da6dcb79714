"""lakewatch: network-log analytics and intrusion detection on Apache Spark.

The package lands raw connection logs, cleans them into Parquet, maps
addresses to countries, answers traffic questions with DataFrames and Spark
SQL, trains and applies a logistic-regression intrusion classifier, and
publishes flat tables for dashboards.  Every function takes and returns
DataFrames (or paths); the caller owns the SparkSession.

Layout:

* ``functions``  column expressions (address parsing, hash split, scores)
* ``sources``    table, CSV and Parquet readers and writers, landing, catalog
* ``operators``  cleaning, profiling, reports, geo, hostnames, traffic,
                 features, model and metrics, all DataFrame -> DataFrame
* ``plans``      end-to-end jobs and report entry points over a lake folder
* ``streaming``  Structured Streaming versions of ingestion and cleaning
"""

__version__ = "0.1.0"
