"""Sources and sinks: Parquet tables, saved pages, ZIP downloads, CSV files and JDBC."""
