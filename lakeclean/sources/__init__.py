"""Sources and sinks: raw tables, CSV/Parquet zones, JDBC databases and landing folders."""
