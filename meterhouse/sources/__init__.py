"""Sources and sinks: Parquet tables, monthly files, CSV and SQL databases."""
