"""Distinguish duplicates replayed by a restarted publisher from lines that were entered twice."""

from pyspark.sql import DataFrame

from tillwise.functions.sql import columns, with_columns
from tillwise.operators.joins import join_lookup
from tillwise.operators.records import FINGERPRINT, RECORD_HASH
from tillwise.operators.sieve import split_by_bloom_filter


def mark_replays(lines: DataFrame) -> DataFrame:
    """Add an ``is_replay`` flag and the record's ``replay_count`` to each ingested line.

    Among lines with identical fields, those in the earliest batch are originals and all later ones
    are replays. Blank lines are never treated as duplicates and skip the check.

    Only a line whose hash was ingested at different times can have replays. These candidates are
    compared by fingerprint in a single join; no other line is shuffled. Hashes and fingerprints are
    partially aggregated before the shuffle, so a record may repeat any number of times.
    """
    recurring_hashes_df = (
        lines.groupBy(*columns(record=RECORD_HASH))
        .agg(*columns(recurs="min(processed_time) < max(processed_time)"))
        .filter("recurs")
        .select("record")
    )
    candidates_df, passthrough_df = split_by_bloom_filter(
        lines, RECORD_HASH, recurring_hashes_df
    )
    candidates_df = with_columns(candidates_df, _fingerprint=FINGERPRINT)
    replay_stats_df = (
        candidates_df.groupBy("_fingerprint", "processed_time")
        .agg(*columns(copies="count(*)"))
        .groupBy("_fingerprint")
        .agg(
            *columns(
                _first_landed="min(processed_time)",
                _replays="sum(copies) - min_by(copies, processed_time)",
            )
        )
        .filter("_replays > 0")
    )
    input_cols = [f"`{name}`" for name in lines.columns]
    marked_df = join_lookup(
        candidates_df, replay_stats_df, ["_fingerprint"], "left"
    ).selectExpr(
        *input_cols,
        "(processed_time > _first_landed) IS TRUE AS is_replay",
        "coalesce(_replays, 0) AS replay_count",
    )
    return marked_df.union(passthrough_df.selectExpr(*input_cols, "false", "0L"))
