"""Data sources and sinks: tables, workbooks, topics, landed files and model bundles."""
