"""Named queries. Each takes ``(spark, data_dir)``; ``data_dir`` holds the retail Parquet tables.

Queries that run a job write its output under the cluster's shared directory and read it back.
Where a query can be expressed in plain SQL, the DuckDB equivalent is defined next to it as a
constant. The library never runs that SQL; the tests use it as a reference for the query's result.
"""

from datetime import datetime, timezone

# Cutoff for queries that compare an earlier period with the full history.
MID_YEAR = datetime(2024, 7, 1, tzinfo=timezone.utc)
