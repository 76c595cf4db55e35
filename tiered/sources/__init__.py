"""Readers: CSV files and directories of them, stored Parquet tables and whole layers."""

from tiered.sources.csv import csv_dataset_scan, csv_scan, list_csv_dataset, table_name_of
from tiered.sources.parquet import layer_scan, list_layer, parquet_scan, read_table, read_tables

__all__ = [
    "csv_scan",
    "csv_dataset_scan",
    "list_csv_dataset",
    "table_name_of",
    "parquet_scan",
    "layer_scan",
    "list_layer",
    "read_table",
    "read_tables",
]
