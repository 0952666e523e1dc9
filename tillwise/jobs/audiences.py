"""Audience lists for the marketing channels."""

from pyspark.sql import DataFrame

from tillwise.reports.marketing import aggregate_channel_contacts, compute_channel_reach
from tillwise.session import materialize
from tillwise.sources.versioned import VersionedTable


def write_audiences(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write one row per customer and tone to each ``channel`` partition; return channel reach."""
    contacts_df = materialize(aggregate_channel_contacts(lines_df))
    identified_df = contacts_df.filter("customer_id IS NOT NULL")
    audiences_df = identified_df.select("customer_id", "message_tone", "channel")
    VersionedTable(lines_df.sparkSession, output_path).replace(
        audiences_df, partition_by="channel"
    )
    return compute_channel_reach(contacts_df)
