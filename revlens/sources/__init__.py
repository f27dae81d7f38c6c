"""Sources: stored tables, landed API responses and JSON record files."""

from revlens.sources.json_files import read_json_records, write_json_records
from revlens.sources.responses import (
    SALES_RECORD_FIELDS,
    VENDOR_RECORD_FIELDS,
    failed_calls,
    final_sales_attempts,
    latest_vendor_calls,
    parse_response_bodies,
    sales_response_validation,
    unwrap_sales_records,
    unwrap_vendor_records,
    vendor_feed_keys,
)
from revlens.sources.tables import read_table, sql_query_scan

__all__ = [
    "SALES_RECORD_FIELDS",
    "VENDOR_RECORD_FIELDS",
    "failed_calls",
    "final_sales_attempts",
    "latest_vendor_calls",
    "parse_response_bodies",
    "read_json_records",
    "read_table",
    "sales_response_validation",
    "sql_query_scan",
    "unwrap_sales_records",
    "unwrap_vendor_records",
    "vendor_feed_keys",
    "write_json_records",
]
