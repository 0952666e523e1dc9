"""Marketing business rules: thresholds, labels, catalogues and lifetime value (CLV) assumptions.

Inputs are ``quantity``, ``price``, their unrounded product ``purchase_value``, the purchase's
``customer_cluster`` and its unrounded lifetime value ``clv``.
"""

from tillwise.functions.decisions import OTHERWISE, DecisionTable

# Spend tiers. Unlike every other band, these have inclusive lower bounds.
SPEND_TIER = DecisionTable(
    ["customer_type"],
    {
        "{purchase_value} >= 1000": ["VIP Customer"],
        "{purchase_value} >= 200": ["Premium Shopper"],
        "{purchase_value} >= 50": ["Regular Shopper"],
        OTHERWISE: ["Budget Shopper"],
    },
)

# Offer catalogue for each spend tier.
TIER_OFFER = DecisionTable(
    ["recommended_products", "marketing_strategy", "recommended_price_range"],
    {
        "{customer_type} = 'VIP Customer'": [
            [
                "Luxury Jewelry & Watches",
                "High-end Vehicles & Accessories",
                "Exclusive Art & Collectibles",
                "Premium Real Estate Services",
                "Private Banking Services",
            ],
            "White-glove service, exclusive access",
            "Ultra-luxury ($1000+)",
        ],
        "{customer_type} = 'Premium Shopper'": [
            [
                "Designer Clothing & Accessories",
                "High-end Electronics",
                "Luxury Home Decor",
                "Premium Beauty Products",
                "Gourmet Food & Wine",
            ],
            "Focus on quality and exclusivity",
            "Premium ($200-$999)",
        ],
        "{customer_type} = 'Regular Shopper'": [
            [
                "Everyday Clothing & Footwear",
                "Home & Kitchen Essentials",
                "Books & Entertainment",
                "Health & Personal Care",
                "Sporting Goods",
            ],
            "Emphasize value and convenience",
            "Mid-range ($50-$199)",
        ],
        OTHERWISE: [
            [
                "Basic Clothing & Accessories",
                "Generic/Store Brand Products",
                "Discount Electronics",
                "Budget Home Items",
                "Sale/Clearance Items",
            ],
            "Highlight discounts and savings",
            "Budget ($1-$49)",
        ],
    },
)

# Purchase pattern by quantity and unit price.
PURCHASE_PATTERN = DecisionTable(
    ["purchase_pattern"],
    {
        "{quantity} > 20 AND {price} < 10": ["Bulk Buying Pattern"],
        "{quantity} < 5 AND {price} > 50": ["Premium Quality Pattern"],
        "{quantity} > 10 AND {price} > 50": ["High-Value Bulk Pattern"],
        OTHERWISE: ["Standard Purchase Pattern"],
    },
)

# Unit price bands.
PRICE_BAND = DecisionTable(
    ["price_category", "price_sensitivity"],
    {
        "{price} > 100": ["Premium", "Low"],
        "{price} > 25": ["Mid-range", "Medium"],
        OTHERWISE: ["Budget", "High"],
    },
)

# Quantity bands.
VOLUME_BAND = DecisionTable(
    ["quantity_category", "purchase_frequency"],
    {
        "{quantity} > 20": ["High Volume", "Bulk Buyer"],
        "{quantity} > 5": ["Medium Volume", "Regular Buyer"],
        OTHERWISE: ["Low Volume", "Selective Buyer"],
    },
)

# Customer lifecycle stage by spend.
LIFECYCLE_STAGE = DecisionTable(
    ["lifecycle_stage", "retention_priority"],
    {
        "{purchase_value} > 1000": ["VIP/Loyalty", "High"],
        "{purchase_value} > 200": ["Growth", "Medium"],
        "{purchase_value} > 50": ["Development", "Medium"],
        OTHERWISE: ["Acquisition", "Low"],
    },
)

# Marketing personas.
PERSONA = DecisionTable(
    ["marketing_persona"],
    {
        "{price} > 100 AND {quantity} <= 5": ["Quality Seeker"],
        "{price} <= 25 AND {quantity} > 20": ["Value Hunter"],
        "{purchase_value} > 500": ["High Spender"],
        OTHERWISE: ["Average Consumer"],
    },
)

# Marketing channels for each persona, in order of preference.
PERSONA_CHANNELS = DecisionTable(
    ["preferred_channels"],
    {
        "{marketing_persona} = 'Quality Seeker'": [
            ["Email", "Direct Mail", "Personal Consultation"]
        ],
        "{marketing_persona} = 'Value Hunter'": [
            ["SMS", "App Notifications", "Social Media"]
        ],
        "{marketing_persona} = 'High Spender'": [
            ["VIP Events", "Personal Account Manager"]
        ],
        OTHERWISE: [["Email", "Website", "Social Media"]],
    },
)

# Campaign tone and promotion type for premium and non-premium purchases.
CAMPAIGN_STYLE = DecisionTable(
    ["message_tone", "promotion_type"],
    {
        "{price} > 100": ["Exclusive", "Quality-based"],
        OTHERWISE: ["Value-focused", "Discount-based"],
    },
)

# Upsell potential by purchase value.
UPSELL = DecisionTable(
    ["upsell_potential"],
    {
        "{purchase_value} > 200": ["High"],
        "{purchase_value} > 50": ["Medium"],
        OTHERWISE: ["Low"],
    },
)

# Cross-sell opportunity by customer cluster.
CROSS_SELL = DecisionTable(
    ["cross_sell_opportunity"],
    {"{customer_cluster} IN (0, 1)": ["Strong"], OTHERWISE: ["Moderate"]},
)

# Baseline CLV assumptions for the premium (0), regular (1) and bulk buyer clusters.
CLUSTER_ASSUMPTIONS = DecisionTable(
    [
        "base_multiplier",
        "base_retention",
        "purchase_frequency_per_year",
        "aov_growth_rate",
    ],
    {
        "{customer_cluster} = 0": [4.5, 0.85, 12, 1.15],
        "{customer_cluster} = 1": [2.8, 0.70, 8, 1.05],
        OTHERWISE: [3.2, 0.60, 6, 1.02],
    },
)

# Adjustments to the baseline assumptions for high- and low-value purchases.
SPEND_ADJUSTMENT = DecisionTable(
    ["multiplier_factor", "retention_change", "retention_floor", "retention_cap"],
    {
        "{purchase_value} > 1000": [1.5, 0.1, 0.0, 0.95],
        "{purchase_value} > 500": [1.3, 0.05, 0.0, 0.90],
        "{purchase_value} < 25": [0.7, -0.1, 0.4, 1.0],
        OTHERWISE: [1.0, 0.0, 0.0, 1.0],
    },
)

# Churn risk. Very high or very low purchase values take precedence over the cluster.
CHURN_RISK = DecisionTable(
    ["churn_risk"],
    {
        "{purchase_value} > 1000": ["Very Low"],
        "{purchase_value} < 25": ["High"],
        "{customer_cluster} = 0": ["Low"],
        "{customer_cluster} = 1 OR {purchase_value} > 500": ["Medium"],
        OTHERWISE: ["High"],
    },
)

# Ordered retention actions for each churn risk level.
RETENTION_ACTIONS = DecisionTable(
    ["retention_actions"],
    {
        "{churn_risk} = 'High'": [
            [
                "Immediate discount offer",
                "Personal outreach",
                "Loyalty program enrollment",
                "Product usage optimization",
            ]
        ],
        "{churn_risk} = 'Medium'": [
            [
                "Targeted email campaign",
                "Cross-sell recommendations",
                "Feedback survey",
                "Special offers",
            ]
        ],
        OTHERWISE: [
            [
                "VIP recognition program",
                "Early access to new products",
                "Referral rewards",
                "Exclusive events",
            ]
        ],
    },
)

# CLV tiers with their service level and investment priority.
VALUE_TIER = DecisionTable(
    ["value_tier", "service_level", "investment_priority"],
    {
        "{clv} > 2000": ["Platinum", "White Glove", "High"],
        "{clv} > 1000": ["Gold", "Premium", "High"],
        "{clv} > 500": ["Silver", "Enhanced", "Medium"],
        OTHERWISE: ["Bronze", "Standard", "Low"],
    },
)

# Marketing budget as a share of CLV: 1% per full 100 of CLV, clamped to 2-15%.
BUDGET_ALLOCATION = "concat(int(least(greatest(clv / 100, 2), 15)), '% of CLV')"
