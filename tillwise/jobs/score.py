"""Batch scoring jobs for request backlogs and historical sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.bundle import FEATURES, Bundle
from tillwise.functions.sql import columns, literal, struct
from tillwise.functions.times import utc_month
from tillwise.operators import scoring
from tillwise.operators.joins import partition_by_size
from tillwise.operators.requests import validate_requests
from tillwise.operators.scoring import Service
from tillwise.session import default_settings
from tillwise.sources.versioned import VersionedTable

# A stored line takes about ten bytes, so a default-sized split holds about ten million rows.
# Smaller splits keep all cores busy, even when a time filter matches only a few files.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}


def quarantine_invalid_requests(
    requests_df: DataFrame, output_path: str
) -> VersionedTable:
    """Split requests into the 'accepted' (with parsed features) and 'quarantine' parts."""
    return _write_with_quarantine(
        requests_df, validate_requests(requests_df), output_path, "accepted", FEATURES
    )


def score_requests(
    requests_df: DataFrame, service: Service, bundle: Bundle, output_path: str
) -> VersionedTable:
    """Score the requests for one service and write the 'responses' and 'quarantine' parts."""
    service_requests_df = requests_df.filter(f"endpoint = {literal(service.endpoint)}")
    scored_df = scoring.with_responses(
        validate_requests(service_requests_df), bundle, service
    )
    return _write_with_quarantine(
        requests_df, scored_df, output_path, "responses", (service.name,)
    )


def score_requests_all_services(
    requests_df: DataFrame, bundle: Bundle, output_path: str
) -> VersionedTable:
    """Like ``score_requests``, but score every request with all three services."""
    scored_df = scoring.with_responses(validate_requests(requests_df), bundle)
    return _write_with_quarantine(
        requests_df, scored_df, output_path, "responses", scoring.RESPONSES
    )


def score_lines(
    lines_df: DataFrame, bundle: Bundle, output_path: str
) -> VersionedTable:
    """Write lines with all three responses to the 'scored' part; quarantine unscorable lines."""
    table = VersionedTable(lines_df.sparkSession, output_path)
    with default_settings(lines_df.sparkSession, _SMALL_SPLITS):
        table.replace_parts(
            scoring.with_responses(scoring.as_purchases(lines_df), bundle),
            f"IF({scoring.IS_SCORABLE}, 'scored', 'quarantine')",
            {
                "scored": [*lines_df.columns, *scoring.RESPONSES],
                "quarantine": lines_df.columns,
            },
            # Every file has the same few labels, so response column statistics only add overhead.
            statistics_for=lines_df.columns,
        )
    return table


def upsert_scores(
    lines_df: DataFrame, bundle: Bundle, output_path: str, model_name: str | None = None
) -> VersionedTable:
    """Upsert lifetime value scores by ``line_id``, using the best model by default.

    New lines are inserted. Lines whose scores changed are updated, with the old values stored in
    ``previous_cluster`` and ``previous_clv``. ``table_version`` records when a line last changed.
    The upsert is idempotent and takes one join and one write of the months in ``lines_df``.
    Join parallelism scales with the table size so each task sorts a bounded number of rows.
    """
    table = VersionedTable(lines_df.sparkSession, output_path)
    version = table.version
    clustered_df = scoring.with_cluster(
        scoring.scorable_purchases(lines_df), bundle, model_name
    )
    month_expr = utc_month("processed_time")
    scores_df = scoring.with_lifetime_value(clustered_df).select(
        "line_id",
        "customer_cluster",
        "estimated_clv",
        "value_tier",
        *columns(table_version=literal(version + 1), landed_month=month_expr),
    )
    if not version:
        null_columns = columns(
            previous_cluster="int(NULL)", previous_clv="double(NULL)"
        )
        table.replace_partitions(scores_df.select("*", *null_columns), "landed_month")
        return table

    # Safe to collect: there is only one row per calendar month.
    month_counts = dict(lines_df.groupBy(expr(month_expr)).count().collect())
    existing_df = table.read().filter(col("landed_month").isin(list(month_counts)))
    row_count = sum(month_counts.values()) + existing_df.count()
    old_df = partition_by_size(
        existing_df.selectExpr("line_id", "struct(*) AS old"), "line_id", row_count
    )
    joined_df = partition_by_size(scores_df, "line_id", row_count).join(
        old_df, "line_id", "full"
    )
    is_unchanged = """table_version IS NULL
        OR (old.customer_cluster <=> customer_cluster AND old.estimated_clv <=> estimated_clv)"""
    new_row = struct(
        *scores_df.columns,
        previous_cluster="old.customer_cluster",
        previous_clv="old.estimated_clv",
    )
    merged_df = joined_df.selectExpr(
        f"IF({is_unchanged}, old, {new_row}) AS line"
    ).select("line.*")
    with default_settings(lines_df.sparkSession, _SMALL_SPLITS):
        table.revise_partitions(merged_df, "landed_month", f"table_version > {version}")
    return table


def _write_with_quarantine(
    requests_df: DataFrame,
    validated_df: DataFrame,
    output_path: str,
    part: str,
    result_columns: tuple[str, ...],
) -> VersionedTable:
    id_columns = [name for name in requests_df.columns if name != "body"]
    table = VersionedTable(requests_df.sparkSession, output_path)
    table.replace_parts(
        validated_df,
        f"IF(reject_reason IS NULL, {literal(part)}, 'quarantine')",
        {
            part: [*id_columns, *result_columns],
            "quarantine": [*id_columns, "body", "reject_reason"],
        },
    )
    return table
