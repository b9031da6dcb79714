"""End-to-end jobs and report entry points over a lake folder.

Each public function here takes ``(spark, lake_dir)``, where ``lake_dir``
holds one Parquet dataset per table (``network_logs.parquet``, ...), and
returns a DataFrame.  Jobs that write (cleaning, training, scoring,
publishing) put their output under the session's shared work folder and
return what they wrote.  Where a report's result can be stated in plain
SQL, the module keeps that SQL beside the function as a ``*_SQL`` constant;
the tests run it in DuckDB and compare.
"""
