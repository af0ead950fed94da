"""Reading and writing the trial's tables: Parquet stores, the wide sample
sheet (as Parquet or as CSV export files) and CSV result folders."""

from immunotally.sources.csv import read_csv_folder, write_csv_folder
from immunotally.sources.sheet import read_sheet_csv, scan_sheet
from immunotally.sources.tables import (
    copy_tables,
    read_table,
    table_exists,
    table_path,
    write_table,
)

__all__ = [
    "copy_tables",
    "read_csv_folder",
    "read_sheet_csv",
    "read_table",
    "scan_sheet",
    "table_exists",
    "table_path",
    "write_csv_folder",
    "write_table",
]
