"""Data sources and sinks: table definitions, text files, feeds and the warehouse."""
