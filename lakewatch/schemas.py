"""Declared schemas of the lake's tables.

Raw CSV files are read with these schemas instead of inferring types, which
saves a full pass over the data and keeps types stable between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Raw connection logs as landed: the declared log columns, the collector's
#: record id, the landing file name and a user agent.
LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("destination_ip", T.StringType()),
    T.StructField("source_port", T.IntegerType()),
    T.StructField("destination_port", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("bytes_received", T.LongType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("attack_type", T.StringType()),
])

#: Landing metadata that is not part of a log record.
SOURCE_FILE = "source_file"

#: The two address columns a usable log record must have.
ADDRESS_COLUMNS = ("source_ip", "destination_ip")

#: Numeric model features, in vector order.  The record id is never a feature.
FEATURE_COLUMNS = ("source_port", "destination_port", "bytes_sent",
                   "bytes_received", "duration")

#: Candidate names of the training target, in priority order (exact case).
LABEL_CANDIDATES = ("label", "Label", "class", "attack_type", "is_intrusion",
                    "target")

#: Value of the label column that marks an intrusion.
POSITIVE_LABEL = "attack"

#: Columns of the raw-log external table as declared for SQL users.
RAW_LOG_TABLE_DDL = (
    "source_ip STRING, destination_ip STRING, source_port INT, "
    "destination_port INT, protocol STRING, timestamp TIMESTAMP, "
    "bytes_sent BIGINT, bytes_received BIGINT, duration DOUBLE, label STRING"
)

#: IP-to-country range rows as published in the free country CSV.
IP_RANGE_SCHEMA = T.StructType([
    T.StructField("ip_start", T.StringType()),
    T.StructField("ip_end", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

#: Five-minute sensor counter reports.
TRAFFIC_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("flows", T.LongType()),
    T.StructField("packets", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("dropped_packets", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

#: Lake table names.
NETWORK_LOGS = "network_logs"
IP_COUNTRY = "ip_country"
CLIENT_HOSTNAMES = "client_hostnames"
TRAFFIC_SERIES = "traffic_series"
LANDED_FILES = "landed_files"
LANDED_TABLES = (NETWORK_LOGS, IP_COUNTRY, CLIENT_HOSTNAMES, TRAFFIC_SERIES,
                 LANDED_FILES)
