"""Reports that profile the served clusters on the current landed history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillwise.bundle import FEATURES, Bundle
from tillwise.functions import money
from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.times import utc_month
from tillwise.functions.values import normalize_id
from tillwise.operators.features import distinct_points, unpivot_features
from tillwise.operators.ordering import top_n_per_group
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.scoring import scorable_purchases, with_cluster
from tillwise.session import create_local_dataframe


def cluster_profiles(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Summarize each cluster of the best model in original units, including empty clusters."""
    centers = create_local_dataframe(
        lines.sparkSession,
        (
            (cluster_no, *bundle.scaler.restore(center))
            for cluster_no, center in bundle.best.centers.items()
        ),
        "customer_cluster int, center_quantity double, center_price double",
    )
    totals = (
        with_cluster(scorable_purchases(lines), bundle)
        .groupBy("customer_cluster")
        .agg(
            *columns(
                line_count="count(*)",
                customer_count=f"count(DISTINCT {normalize_id('customer_id')})",
                mean_quantity="avg(quantity)",
                mean_price="avg(price)",
                revenue=money.total("purchase_value"),
            )
        )
    )
    points = distinct_points(scorable_purchases(lines))
    values = unpivot_features(with_cluster(points, bundle), ["customer_cluster"])
    median_exprs = {
        f"median_{f}": f"max(IF(feature = '{f}', median, NULL))" for f in FEATURES
    }
    medians = (
        exact_quantiles(
            values, ["customer_cluster", "feature"], {"median": 0.5}, points.count()
        )
        .groupBy("customer_cluster")
        .agg(*columns(**median_exprs))
    )
    return (
        centers.join(totals, "customer_cluster", "left")
        .join(medians, "customer_cluster", "left")
        .fillna(0, ["line_count", "customer_count", "revenue"])
        .selectExpr("* EXCEPT (revenue)", "revenue")
    )


def monthly_cluster_mix(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each cluster's monthly line share, prior-month share and median distance to centre."""
    purchases = with_columns(
        scorable_purchases(lines), landed_month=utc_month("processed_time")
    )
    points = distinct_points(purchases, ["landed_month"])
    distances = with_columns(with_cluster(points, bundle), value="distance")
    cluster_stats = exact_quantiles(
        distances, ["landed_month", "customer_cluster"], {"median": 0.5}, points.count()
    )
    stats_map_expr = (
        "map_from_entries(collect_list((customer_cluster, struct(row_count, median))))"
    )
    month_cluster_grid = (
        cluster_stats.groupBy("landed_month")
        .agg(*columns(month_lines="sum(row_count)", cells=stats_map_expr))
        .selectExpr(
            "*", f"explode({literal(list(bundle.best.centers))}) AS customer_cluster"
        )
        .selectExpr("*", "coalesce(cells[customer_cluster].row_count, 0) AS line_count")
    )
    window = "OVER (PARTITION BY customer_cluster ORDER BY landed_month)"
    has_previous_month = f"lag(landed_month) {window} = add_months(landed_month, -1)"
    return month_cluster_grid.select(
        "landed_month",
        "customer_cluster",
        "line_count",
        *columns(
            line_share="line_count / month_lines",
            previous_share=f"IF({has_previous_month}, lag(line_count / month_lines) {window}, NULL)",
            median_distance="cells[customer_cluster].median",
        ),
    )


def farthest_purchases(lines: DataFrame, bundle: Bundle, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` lines in each cluster that are farthest from its centre."""
    detail_columns = (
        "line_id",
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "distance",
    )
    clustered = with_cluster(scorable_purchases(lines), bundle).select(
        "customer_cluster", *detail_columns
    )
    order_by = [desc("distance"), "line_id"]
    ranked = top_n_per_group(
        clustered, ["customer_cluster"], order_by, top_n, "distance_rank"
    )
    return ranked.select("customer_cluster", "distance_rank", *detail_columns)
