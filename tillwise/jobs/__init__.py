"""Batch jobs. Each reads its input, runs one pipeline stage and writes to the given paths."""
