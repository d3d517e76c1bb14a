"""Readers and writers for raw extracts."""

from cohortkit.sources.tables import TABLE_NAMES, read_table
from cohortkit.sources.csv import read_csv_text, write_csv

__all__ = ["TABLE_NAMES", "read_table", "read_csv_text", "write_csv"]
