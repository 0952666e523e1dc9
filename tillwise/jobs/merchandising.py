"""Merchandising jobs: market basket recommendations and sales net of returns."""

from pyspark.sql import DataFrame

from tillwise.operators.baskets import recommend_from_rules, mine_association_rules
from tillwise.operators.returns import match_returns
from tillwise.session import materialize
from tillwise.sources.versioned import VersionedTable


def write_basket_offers(
    lines_df: DataFrame,
    output_path: str,
    min_baskets: int = 3,
    min_confidence: float = 0.1,
) -> VersionedTable:
    """Write association rules to the 'rules' part and each customer's top five to 'offers'."""
    rules_df = materialize(
        mine_association_rules(lines_df, min_baskets, min_confidence)
    )
    table = VersionedTable(lines_df.sparkSession, output_path)
    table.replace_tables(
        rules=rules_df, offers=recommend_from_rules(lines_df, rules_df)
    )
    return table


def write_net_sales(lines_df: DataFrame, output_path: str) -> VersionedTable:
    """Write return-to-sale matches to the 'matches' part and sales with net units to 'sales'."""
    matches_df, sales_df = match_returns(lines_df)
    table = VersionedTable(lines_df.sparkSession, output_path)
    table.replace_tables(matches=matches_df, sales=sales_df)
    return table
