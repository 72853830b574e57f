"""Data sources and sinks: folders, catalog tables, databases and landing files."""
