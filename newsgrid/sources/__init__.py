"""Sources and sinks: raw feeds, Parquet, CSV and JDBC."""
