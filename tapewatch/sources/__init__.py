"""I/O for tables, topics, JSON records and the shared working directory."""
