"""Deterministic, bounded-size samples for fitting classifiers, without shuffling the corpus text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_docs: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_docs`` rows of ``candidates`` and join them to their ``text`` in ``docs``.

    ``candidates`` must have one row per ``doc_id``. The ids with the smallest hashes are selected,
    so the sample does not depend on partitioning. Null ids are excluded.
    """
    id_hash = xxhash64("doc_id", lit(seed))
    sampled = (
        candidates.filter(col("doc_id").isNotNull())
        .orderBy(id_hash, "doc_id")
        .limit(max_docs)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
