"""Readers and writers: Parquet tables, text lines, CSV, TSV, JSON lines, catalog and JDBC tables."""

from tablekit.sources.files import (
    csv_to_jsonl,
    date_range,
    format_lines,
    query,
    read_csv,
    read_jsonl,
    read_lines,
    read_table,
    read_tsv,
    table,
    write_csv,
    write_json,
    write_lines,
    write_table,
)

__all__ = [
    "csv_to_jsonl",
    "date_range",
    "format_lines",
    "query",
    "read_csv",
    "read_jsonl",
    "read_lines",
    "read_table",
    "read_tsv",
    "table",
    "write_csv",
    "write_json",
    "write_lines",
    "write_table",
]
