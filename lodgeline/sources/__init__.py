"""Sources and sinks: Parquet scans, layer tables, tolerant and by-name loads, file audits."""
