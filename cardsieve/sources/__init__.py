"""Sources and sinks: tables, CSV files, topics, databases and the shared scratch directory."""
