"""Sources and sinks: source tables, landed CSV and JSON objects, write-once landing."""
