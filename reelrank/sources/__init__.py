"""Data sources and sinks: tables, CSV files, model directories and the title search."""
