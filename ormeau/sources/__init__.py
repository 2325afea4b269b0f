"""Readers and writers: the project's tables, raw text and CSV files, and
report and table sinks."""

from ormeau.sources.tables import SCHEMAS, read_table
from ormeau.sources.files import read_lines, scan_text, skip_file_headers, scan_delimited, scan_ratings_csv, scan_movies_csv
from ormeau.sources.sinks import (
    write_text_folder,
    write_text_report,
    write_csv_report,
    write_table,
    append_table,
    shared_work_dir,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_lines",
    "scan_text",
    "skip_file_headers",
    "scan_delimited",
    "scan_ratings_csv",
    "scan_movies_csv",
    "write_text_folder",
    "write_text_report",
    "write_csv_report",
    "write_table",
    "append_table",
    "shared_work_dir",
]
