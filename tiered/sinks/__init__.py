"""Writers for stored tables; each reports what it did instead of swallowing errors."""

from tiered.sinks.parquet import WriteResult, parquet_create, parquet_overwrite, parquet_replace_partitions, table_complete

__all__ = ["WriteResult", "parquet_create", "parquet_overwrite", "parquet_replace_partitions", "table_complete"]
