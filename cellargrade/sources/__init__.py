"""Sources and sinks: sample files, tables, model directories and resumable output tables."""
