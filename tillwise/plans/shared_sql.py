"""Common table expressions (CTEs) shared by the reference SQL queries.

They reimplement the business rules in DuckDB SQL, independently of the Spark code. ``q``, ``p`` and
``v`` are a purchase's quantity, price and unrounded value.
"""

REVENUE = "coalesce(sum(printf('%.2f', v)::DECIMAL(38, 2)), 0)::DOUBLE"
RECORD_COLUMNS = """invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country"""
IS_BLANK = """(coalesce(invoice_no, stock_code, description, invoice_date, customer_id, country)
    IS NULL AND quantity IS NULL AND unit_price IS NULL)"""
LANDED_DAY = "make_timestamp(epoch_us(processed_time))::DATE"
LANDED_MONTH = f"date_trunc('month', {LANDED_DAY})::DATE"
SALE_TIME = """CASE WHEN invoice_date NOT LIKE '0000%' AND invoice_date = strftime(
    try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
    THEN try_cast(invoice_date AS TIMESTAMP) END"""
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def json_object(text_expr: str) -> str:
    """Build a SQL expression that returns ``text_expr`` if it is a JSON object, else null."""
    valid_json = f"CASE WHEN json_valid({text_expr}) THEN {text_expr} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {text_expr} END"


_DECODED_FIELDS = """
    doc ->> 'InvoiceNo' AS invoice_no, doc ->> 'StockCode' AS stock_code,
    doc ->> 'Description' AS description,
    CASE WHEN json_type(doc, '$.Quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'Quantity' AS INTEGER) END AS quantity,
    doc ->> 'InvoiceDate' AS invoice_date,
    CASE WHEN json_type(doc, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (doc ->> 'UnitPrice') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(doc ->> 'UnitPrice' AS DOUBLE) END AS unit_price,
    doc ->> 'CustomerID' AS customer_id, doc ->> 'Country' AS country"""

MESSAGES = f"""
messages AS (
    SELECT *, {_DECODED_FIELDS}
    FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM topic_messages))"""

FILE_LINES = rf"""
file_lines AS (
    SELECT file_path, line_no::INTEGER AS line_no, {json_object("line")} AS doc
    FROM (
        SELECT file_path, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT file_path, string_split(content, chr(10)) AS pieces FROM batch_files))
    WHERE ends_with(file_path, '.json') AND regexp_matches(line, '\S')),
file_records AS (
    SELECT file_path, {_DECODED_FIELDS},
        try_cast(doc ->> 'processed_time' AS TIMESTAMPTZ) AS processed_time
    FROM file_lines)"""


def _request_value_sql(key: str) -> str:
    return rf"""CASE
        WHEN json_type(doc, '$.{key}') = 'BOOLEAN' THEN ((doc ->> '{key}') = 'true')::DOUBLE
        WHEN regexp_full_match(doc ->> '{key}', '\s*{DECIMAL_PATTERN}\s*')
        THEN try_cast(doc ->> '{key}' AS DOUBLE) END"""


REQUESTS = f"""
requests AS (
    SELECT request_id, received_at, endpoint,
        CASE WHEN doc IS NULL THEN 'bad_body'
            WHEN isfinite(given_quantity) IS NOT TRUE THEN 'bad_quantity'
            WHEN isfinite(given_price) IS NOT TRUE THEN 'bad_price' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN given_quantity END AS q,
        CASE WHEN reject_reason IS NULL THEN given_price END AS p
    FROM (
        SELECT *, {_request_value_sql("quantity")} AS given_quantity,
            {_request_value_sql("price")} AS given_price
        FROM (SELECT *, {json_object("body")} AS doc FROM score_requests)))"""

SCALER = """
scaler AS (
    SELECT a.mean_value AS q_mean, a.scale_value AS q_scale,
        b.mean_value AS p_mean, b.scale_value AS p_scale
    FROM scaler_stats a JOIN scaler_stats b ON a.feature = 'quantity' AND b.feature = 'price')"""

MODELS = f"""{SCALER},
models AS (
    SELECT model_name, centers, silhouette_score, (SELECT scaler FROM scaler) AS s
    FROM (
        SELECT model_name, list({{'cluster_no': cluster_no, 'center': center}}) AS centers
        FROM model_centers GROUP BY model_name)
    LEFT JOIN model_scores USING (model_name)),
best AS (
    SELECT * FROM models WHERE silhouette_score::VARCHAR NOT LIKE '%nan'
    ORDER BY silhouette_score DESC, model_name LIMIT 1)"""

# The cluster centre of model ``m`` nearest to the purchase (q, p).
NEAREST_CENTER = """list_min(list_transform(m.centers, lambda c: {
    'gap': pow((q - m.s.q_mean) / m.s.q_scale - c.center[1], 2)
        + pow((p - m.s.p_mean) / m.s.p_scale - c.center[2], 2),
    'cluster_no': c.cluster_no, 'center': c.center}))"""

SPEND_TIER = """CASE WHEN {0} >= 1000 THEN 'VIP Customer' WHEN {0} >= 200 THEN 'Premium Shopper'
    WHEN {0} >= 50 THEN 'Regular Shopper' ELSE 'Budget Shopper' END"""
LIFECYCLE_STAGE = """CASE WHEN {0} > 1000 THEN 'VIP/Loyalty' WHEN {0} > 200 THEN 'Growth'
    WHEN {0} > 50 THEN 'Development' ELSE 'Acquisition' END"""

_LABELLED = f"""
labelled AS (
    SELECT *, printf('%.2f', v)::DOUBLE AS total_value,
        {SPEND_TIER.format("v")} AS customer_type,
        {LIFECYCLE_STAGE.format("v")} AS lifecycle_stage,
        CASE WHEN q > 20 AND p < 10 THEN 'Bulk Buying Pattern'
            WHEN q < 5 AND p > 50 THEN 'Premium Quality Pattern'
            WHEN q > 10 AND p > 50 THEN 'High-Value Bulk Pattern'
            ELSE 'Standard Purchase Pattern' END AS purchase_pattern,
        CASE WHEN p > 100 AND q <= 5 THEN 'Quality Seeker'
            WHEN p <= 25 AND q > 20 THEN 'Value Hunter'
            WHEN v > 500 THEN 'High Spender' ELSE 'Average Consumer' END AS marketing_persona,
        CASE marketing_persona
            WHEN 'Quality Seeker' THEN ['Email', 'Direct Mail', 'Personal Consultation']
            WHEN 'Value Hunter' THEN ['SMS', 'App Notifications', 'Social Media']
            WHEN 'High Spender' THEN ['VIP Events', 'Personal Account Manager']
            ELSE ['Email', 'Website', 'Social Media'] END AS preferred_channels,
        1 + (p > 25)::INT + (p > 100)::INT AS price_band,
        1 + (q > 5)::INT + (q > 20)::INT AS volume_band,
        ['Budget', 'Mid-range', 'Premium'][price_band] AS price_category,
        ['Low Volume', 'Medium Volume', 'High Volume'][volume_band] AS quantity_category,
        ['Low', 'Medium', 'High'][1 + (v > 50)::INT + (v > 200)::INT] AS upsell_potential,
        if(p > 100, 'Exclusive', 'Value-focused') AS message_tone,
        if(p > 100, 'Quality-based', 'Discount-based') AS promotion_type
    FROM purchases)"""

_SCORED = f"""{MODELS},
clustered AS (
    SELECT * EXCLUDE (m), m.model_name AS model_used, m.silhouette_score AS confidence,
        nearest.cluster_no AS customer_cluster, nearest.center AS cluster_center,
        sqrt(nearest.gap) AS distance
    FROM (
        SELECT *, {NEAREST_CENTER} AS nearest
        FROM (SELECT *, (SELECT best FROM best) AS m FROM labelled))),
assumed AS (
    SELECT *, CASE customer_cluster WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS kind,
        [4.5e0, 2.8e0, 3.2e0][kind] AS m0, [0.85e0, 0.7e0, 0.6e0][kind] AS r0,
        [12, 8, 6][kind] AS purchase_frequency_per_year,
        [1.15e0, 1.05e0, 1.02e0][kind] AS aov_growth_rate,
        ['Low', 'Medium', 'High'][kind] AS risk0,
        if(kind < 3, 'Strong', 'Moderate') AS cross_sell_opportunity
    FROM clustered),
adjusted AS (
    SELECT *,
        CASE WHEN v > 1000 THEN m0 * 1.5e0 WHEN v > 500 THEN m0 * 1.3e0
            WHEN v < 25 THEN m0 * 0.7e0 ELSE m0 END AS clv_multiplier,
        CASE WHEN v > 1000 THEN least(0.95e0, r0 + 0.1e0)
            WHEN v > 500 THEN least(0.9e0, r0 + 0.05e0)
            WHEN v < 25 THEN greatest(0.4e0, r0 - 0.1e0) ELSE r0 END AS r,
        CASE WHEN v > 1000 THEN 'Very Low' WHEN v > 500 AND risk0 = 'High' THEN 'Medium'
            WHEN v < 25 THEN 'High' ELSE risk0 END AS churn_risk,
        v * clv_multiplier * r AS clv
    FROM assumed),
scored AS (
    SELECT *, r AS retention_probability, printf('%.2f', clv)::DOUBLE AS estimated_clv,
        printf('%.2f', v * purchase_frequency_per_year * 3 * (r * r))::DOUBLE AS three_year_value,
        CASE WHEN clv > 2000 THEN 'Platinum' WHEN clv > 1000 THEN 'Gold'
            WHEN clv > 500 THEN 'Silver' ELSE 'Bronze' END AS value_tier,
        least(15, greatest(2, trunc(clv / 100)))::INT || '% of CLV' AS marketing_budget_allocation,
        CASE churn_risk
            WHEN 'High' THEN ['Immediate discount offer', 'Personal outreach',
                'Loyalty program enrollment', 'Product usage optimization']
            WHEN 'Medium' THEN ['Targeted email campaign', 'Cross-sell recommendations',
                'Feedback survey', 'Special offers']
            ELSE ['VIP recognition program', 'Early access to new products', 'Referral rewards',
                'Exclusive events'] END AS retention_actions
    FROM adjusted)"""

_PURCHASES = """
purchases AS (
    SELECT *, quantity::DOUBLE AS q, unit_price AS p, quantity * unit_price AS v
    FROM {0} WHERE isfinite(quantity * unit_price))"""

LABELLED_LINES = f"{_PURCHASES.format('landed_lines')}, {_LABELLED}"
LABELLED_MESSAGES = f"{MESSAGES}, {_PURCHASES.format('messages')}, {_LABELLED}"
SCORED_LINES = f"{LABELLED_LINES}, {_SCORED}"
SCORED_MESSAGES = f"{LABELLED_MESSAGES}, {_SCORED}"
SCORED_FILE_LINES = (
    f"{FILE_LINES}, {_PURCHASES.format('file_records')}, {_LABELLED}, {_SCORED}"
)
SCORED_REQUESTS = f"""{REQUESTS},
purchases AS (SELECT *, q * p AS v FROM requests WHERE reject_reason IS NULL),
{_LABELLED}, {_SCORED}"""

OFFERS = """
offers(customer_type, recommended_products, marketing_strategy, recommended_price_range) AS (VALUES
    ('VIP Customer', ['Luxury Jewelry & Watches', 'High-end Vehicles & Accessories',
        'Exclusive Art & Collectibles', 'Premium Real Estate Services', 'Private Banking Services'],
        'White-glove service, exclusive access', 'Ultra-luxury ($1000+)'),
    ('Premium Shopper', ['Designer Clothing & Accessories', 'High-end Electronics',
        'Luxury Home Decor', 'Premium Beauty Products', 'Gourmet Food & Wine'],
        'Focus on quality and exclusivity', 'Premium ($200-$999)'),
    ('Regular Shopper', ['Everyday Clothing & Footwear', 'Home & Kitchen Essentials',
        'Books & Entertainment', 'Health & Personal Care', 'Sporting Goods'],
        'Emphasize value and convenience', 'Mid-range ($50-$199)'),
    ('Budget Shopper', ['Basic Clothing & Accessories', 'Generic/Store Brand Products',
        'Discount Electronics', 'Budget Home Items', 'Sale/Clearance Items'],
        'Highlight discounts and savings', 'Budget ($1-$49)'))"""

LINE_FEATURES = """
features AS (
    SELECT *, coalesce(quantity, 0)::DOUBLE AS q,
        if(isnan(unit_price), 0, coalesce(unit_price, 0)) AS p
    FROM landed_lines)"""

# Adds IQR outlier bounds to each row of ``features``. The ``{0}`` placeholder is the window spec.
FENCED = """
fenced AS (
    SELECT *, qq[1] - 1.5e0 * (qq[2] - qq[1]) AS q_low, qq[2] + 1.5e0 * (qq[2] - qq[1]) AS q_high,
        pq[1] - 1.5e0 * (pq[2] - pq[1]) AS p_low, pq[2] + 1.5e0 * (pq[2] - pq[1]) AS p_high,
        q BETWEEN q_low AND q_high AND p BETWEEN p_low AND p_high AS is_inlier
    FROM (
        SELECT *, quantile_cont(q, [0.25, 0.75]) OVER ({0}) AS qq,
            quantile_cont(p, [0.25, 0.75]) OVER ({0}) AS pq
        FROM features)),
by_feature AS (
    SELECT *, 'quantity' AS feature, q AS x, qq AS quartiles, q_low AS low, q_high AS high
    FROM fenced
    UNION ALL SELECT *, 'price', p, pq, p_low, p_high FROM fenced)"""

FENCED_LINES = f"{LINE_FEATURES}, {FENCED.format('')}"

# Exact silhouette scores from all pairwise distances, which is only feasible for small tables.
SILHOUETTES = f"""{FENCED_LINES}, {MODELS},
points AS (
    SELECT m.model_name, (q - m.s.q_mean) / m.s.q_scale AS x, (p - m.s.p_mean) / m.s.p_scale AS y,
        weight, ({NEAREST_CENTER}).cluster_no AS cluster_no
    FROM (
        SELECT *, unnest((SELECT list(models) FROM models)) AS m
        FROM (SELECT q, p, count(*) AS weight FROM fenced WHERE is_inlier GROUP BY ALL))),
reach AS (
    SELECT model_name, a.x, a.y, a.weight, a.cluster_no, b.cluster_no AS other,
        sum(b.weight * sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distances,
        sum(b.weight) AS size
    FROM points a JOIN points b USING (model_name) GROUP BY ALL),
sides AS (
    SELECT model_name, x, y, weight, cluster_no,
        max(distances / nullif(size - 1, 0)) FILTER (other = cluster_no) AS a,
        min(distances / size) FILTER (other != cluster_no) AS b
    FROM reach GROUP BY ALL),
cluster_sums AS (
    SELECT model_name, cluster_no, sum(weight)::BIGINT AS members,
        sum(weight * coalesce((b - a) / greatest(a, b), 0)) AS summed
    FROM sides GROUP BY ALL),
silhouettes AS (
    SELECT *, CASE WHEN count(*) OVER model BETWEEN 2 AND sum(members) OVER model - 1
        THEN sum(summed) OVER model / sum(members) OVER model END AS overall
    FROM cluster_sums WINDOW model AS (PARTITION BY model_name))"""
