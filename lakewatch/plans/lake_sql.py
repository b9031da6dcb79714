"""SQL fragments shared by the reference SQL of the report modules.

The statements are written for DuckDB over the lake tables registered as
views under their table names.
"""

#: The cleaned table C: distinct records (source_file dropped) with both
#: addresses present.
CLEANED_LOGS_CTE = """cleaned AS (
    SELECT DISTINCT log_id, "timestamp", source_ip, destination_ip, source_port,
           destination_port, protocol, bytes_sent, bytes_received, duration,
           user_agent, label, attack_type
    FROM network_logs
    WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL)"""

#: Strict IPv4 text to its 32-bit number, NULL otherwise (DuckDB).
def ipv4_number_sql(expr: str) -> str:
    """DuckDB expression: the number of a strict dotted IPv4 text, else NULL."""
    pattern = r"'^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$'"
    octet = [f"CAST(regexp_extract({expr}, {pattern}, {g}) AS BIGINT)" for g in range(1, 5)]
    valid = (f"regexp_full_match({expr}, {pattern}) AND "
             + " AND ".join(f"CAST(regexp_extract({expr}, {pattern}, {g}) AS INT) <= 255"
                            for g in range(1, 5)))
    number = f"{octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]}"
    return f"(CASE WHEN {valid} THEN {number} END)"
