"""Sources and sinks: raw readers, table writers and readers."""

from regionlake.sources.sinks import (
    exists,
    is_complete,
    read_table,
    sql_file_view,
    sql_temp_view,
    write_partitions,
    write_table,
)
from regionlake.sources.tables import (
    RawTables,
    raw_path,
    raw_table,
    scan_cases_csv,
    scan_csv_header,
    scan_csv_typed,
    scan_mobility_csv,
    scan_news_tsv,
    scan_policy_csv,
    scan_tsv_lookup,
)

__all__ = [
    "RawTables",
    "exists",
    "is_complete",
    "raw_path",
    "raw_table",
    "read_table",
    "scan_cases_csv",
    "scan_csv_header",
    "scan_csv_typed",
    "scan_mobility_csv",
    "scan_news_tsv",
    "scan_policy_csv",
    "scan_tsv_lookup",
    "sql_file_view",
    "sql_temp_view",
    "write_partitions",
    "write_table",
]
