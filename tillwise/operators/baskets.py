"""Market basket analysis: association rules and per-customer product recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillwise.functions.sql import columns, literal, with_columns
from tillwise.operators.joins import (
    join_by_size,
    partition_by_size,
    estimate_size_bytes,
)
from tillwise.operators.ordering import top_n_per_group, with_rank
from tillwise.session import materialize

_IS_SALE = "quantity > 0 AND stock_code != ''"
_RULE_METRICS = ("pair_baskets", "rule_confidence", "lift")


def mine_association_rules(
    transactions: DataFrame, min_baskets: int = 3, min_confidence: float = 0.1
) -> DataFrame:
    """Mine association rules with antecedent ``because_of`` and consequent ``stock_code``.

    A basket is the set of products sold on one invoice. A rule requires at least ``min_baskets``
    baskets containing both products and a confidence of at least ``min_confidence``. Its ``lift``
    is the confidence divided by the consequent's support.

    Infrequent products are pruned before pairs are generated.
    """
    sales = transactions.filter(f"{_IS_SALE} AND invoice_no != ''")
    items = materialize(sales.select("invoice_no", "stock_code").distinct())
    item_count, basket_count = items.selectExpr(
        "count(*)", "count(DISTINCT invoice_no)"
    ).first()
    product_counts = items.groupBy("stock_code").agg(*columns(held_by="count(*)"))
    frequent_products = product_counts.filter(f"held_by >= {min_baskets}")
    ranked_products = with_rank(
        frequent_products, [], ["held_by", "stock_code"], "product"
    )
    lookup_df = materialize(with_columns(ranked_products, product="int(product)"))
    lookup_bytes = estimate_size_bytes(lookup_df)

    def join_product(
        df: DataFrame, id_col: str, code_col: str, count_col: str
    ) -> DataFrame:
        return join_by_size(
            df, lookup_df.toDF(code_col, count_col, id_col), [id_col], lookup_bytes
        )

    pairs = (
        _count_item_pairs(
            join_by_size(items, lookup_df, ["stock_code"], lookup_bytes), item_count
        )
        .filter(f"pair_baskets >= {min_baskets}")
        .selectExpr(
            "stack(2, one, other, other, one) AS (first, second)", "pair_baskets"
        )
    )
    with_antecedent = join_product(pairs, "first", "because_of", "with_first")
    candidate_rules = join_product(
        with_antecedent, "second", "stock_code", "with_second"
    )
    confidence = "pair_baskets / with_first"
    return candidate_rules.filter(
        f"{confidence} >= {literal(float(min_confidence))}"
    ).select(
        "because_of",
        "stock_code",
        "pair_baskets",
        *columns(
            rule_confidence=confidence,
            lift=f"({confidence}) / (with_second / {basket_count})",
        ),
    )


def recommend_from_rules(
    transactions: DataFrame, rules: DataFrame, top_n: int = 5
) -> DataFrame:
    """Recommend up to ``top_n`` products each customer has not purchased, ranked by confidence.

    ``rules`` is the materialized output of ``mine_association_rules``. Each recommendation
    includes its highest-confidence rule.

    Purchases are partitioned by customer before the join. If the rules can be broadcast,
    candidates are generated, deduplicated and ranked in the same task without a shuffle.
    """
    # One global rank orders both the rules for a product and the products; lower is better.
    rule_order = [desc("rule_confidence"), "stock_code", "because_of"]
    ranked_rules = materialize(with_rank(rules, [], rule_order, "rule_no"))
    # A self-link with rank 0 outranks every rule and flags the product as already purchased.
    self_links = ranked_rules.selectExpr(
        "stock_code AS because_of", "stock_code", "0L AS rule_no"
    )
    links = materialize(
        ranked_rules.select(*self_links.columns).union(self_links.distinct())
    )

    sales = transactions.filter(f"{_IS_SALE} AND customer_id != ''")
    purchases = sales.selectExpr("customer_id", "stock_code AS because_of").distinct()
    by_customer = partition_by_size(purchases, "customer_id", sales.count())
    candidates = (
        join_by_size(by_customer, links, ["because_of"], estimate_size_bytes(links))
        .groupBy("customer_id", "stock_code")
        .agg(*columns(rule_no="min(rule_no)"))
        .filter("rule_no > 0")
        .drop("stock_code")
    )
    top_candidates = top_n_per_group(
        candidates, ["customer_id"], ["rule_no"], top_n, "offer_rank"
    )
    offers = join_by_size(
        top_candidates, ranked_rules, ["rule_no"], estimate_size_bytes(ranked_rules)
    )
    return offers.select(
        "customer_id", "offer_rank", "stock_code", "because_of", *_RULE_METRICS
    )


def _count_item_pairs(items: DataFrame, item_count: int) -> DataFrame:
    """Count the baskets containing each pair of product IDs, where ``one`` < ``other``.

    Basket suffixes are shuffled as arrays keyed by product, so pairs are only exploded in the task
    that counts them. Best sellers have the highest IDs and the shortest suffixes, limiting skew.
    """
    suffixes = (
        items.groupBy("invoice_no")
        .agg(*columns(basket="sort_array(collect_list(product))"))
        .selectExpr(
            "basket", "posexplode(slice(basket, 1, size(basket) - 1)) AS (place, one)"
        )
        .selectExpr("one", "slice(basket, place + 2, size(basket)) AS rest")
    )
    return (
        partition_by_size(suffixes, "one", item_count)
        .selectExpr("one", "explode(rest) AS other")
        .groupBy("one", "other")
        .agg(*columns(pair_baskets="count(*)"))
    )
