"""Sources and sinks: Parquet tables, text/JSON/CSV folders, JDBC databases, topics and line streams."""
