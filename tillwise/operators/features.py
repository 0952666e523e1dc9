"""Feature extraction, IQR outlier fences and standard scaling for quantity and price.

Many purchases share the same quantity and price, so a single pass aggregates them into distinct
points with a ``weight``. Downstream steps read these weighted points instead of the raw rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.bundle import FEATURES, Scaler
from tillwise.functions.geometry import standardized
from tillwise.functions.moments import weighted_mean, weighted_scale
from tillwise.functions.sql import columns, literal, struct, with_columns
from tillwise.functions.values import zero_if_missing, parse_number
from tillwise.operators.joins import join_lookup
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.records import with_json_object
from tillwise.session import materialize

# Distance from each quartile to its outlier fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}
LOWER_FENCE = f"q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1)"
UPPER_FENCE = f"q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1)"

# Name of the subset that contains all points.
ALL = "all"

# Accepted aliases for each feature, in order of precedence.
_TABLE_COLUMNS = {
    "quantity": ("Quantity", "quantity"),
    "price": ("UnitPrice", "unit_price", "price"),
}
_JSON_KEYS = {"quantity": ("Quantity", "quantity"), "price": ("UnitPrice", "price")}


@dataclass(frozen=True)
class Fence:
    """A feature's quartiles and the outlier bounds derived from them (Tukey's fences)."""

    q1: float = 0.0
    q3: float = 0.0

    @property
    def lower(self) -> float:
        """The inclusive lower bound for inliers."""
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper(self) -> float:
        """The inclusive upper bound for inliers."""
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    def below(self, value: str) -> str:
        """Return a SQL predicate that is true if ``value`` is below the lower fence.

        A NaN fence yields false, because Spark treats every number as less than NaN.
        """
        return (
            "false" if math.isnan(self.lower) else f"({value} < {literal(self.lower)})"
        )

    def above(self, value: str) -> str:
        """Return a SQL predicate that is true if ``value`` is above the upper fence."""
        return f"({value} > {literal(self.upper)})"


@dataclass(frozen=True)
class Fences:
    """Per-feature outlier fences, fitted on ``row_count`` rows."""

    row_count: int
    of: Mapping[str, Fence]

    def outside(self, feature: str) -> str:
        """Return a SQL predicate that is true if ``feature`` is strictly outside its fences."""
        fence = self.of[feature]
        return f"({fence.below(feature)} OR {fence.above(feature)})"

    @property
    def is_inlier(self) -> str:
        """A SQL predicate that is true if neither feature is outside its fences."""
        return f"(NOT ({' OR '.join(map(self.outside, FEATURES))}))"


@dataclass(frozen=True)
class PreprocessingParams:
    """The fences, scaler and inliers derived from historical data before clustering."""

    fences: Fences
    scaler: Scaler
    inlier_count: int
    inliers: DataFrame

    @property
    def points(self) -> DataFrame:
        """The distinct inliers, standardized with the fitted scaler."""
        return standardize_points(self.inliers, self.scaler)


def select_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns plus ``quantity`` and ``price`` as doubles, resolving aliases.

    No rows are dropped: nulls, NaNs and non-numeric strings become 0.
    """
    # Select by position, because Spark's case-insensitive resolution confuses Quantity and quantity.
    names, dtypes = zip(*df.dtypes)
    projection = {name: f"_{names.index(name)}" for name in keep}
    for feature, aliases in _TABLE_COLUMNS.items():
        index = next((names.index(name) for name in aliases if name in names), None)
        if index is None:
            raise ValueError(
                f"No {feature} column: expected one of {', '.join(aliases)}"
            )
        value = f"_{index}"
        if dtypes[index] == "string":
            value = parse_number(value, allow_infinity=True)
        projection[feature] = zero_if_missing(value)
    return df.toDF(*(f"_{index}" for index in range(len(names)))).select(
        *columns(**projection)
    )


def parse_json_features(lines: DataFrame, dataset_expr: str) -> DataFrame:
    """Parse the JSON ``line`` column into ``quantity`` and ``price``.

    Aliases are resolved per dataset, identified by the SQL expression ``dataset_expr``. A feature
    uses its message key if any line in the dataset has it, and otherwise falls back to
    ``quantity`` or ``price``. Missing and non-numeric values become 0.
    """
    return resolve_feature_aliases(
        materialize(parse_feature_aliases(lines, dataset_expr))
    )


def parse_feature_aliases(lines: DataFrame, dataset_expr: str) -> DataFrame:
    """Parse the value of every feature alias from each JSON line.

    This is the row-level first stage of ``parse_json_features``; its output is worth materializing.
    """
    parsed = {"_data_set": dataset_expr}
    for feature, keys in _JSON_KEYS.items():
        preferred, fallback = (_parse_json_number(f"_keys['{key}']") for key in keys)
        has_preferred = f"array_contains(map_keys(_keys), '{keys[0]}')"
        parsed[f"_{feature}"] = struct(
            is_named=has_preferred, preferred=preferred, other=fallback
        )
    json_df = with_json_object(lines, "line", "map<string, string>", "_keys")
    return with_columns(json_df, **parsed).drop("line", "_keys")


def resolve_feature_aliases(parsed_df: DataFrame) -> DataFrame:
    """Select one alias per feature and dataset.

    This is the second stage of ``parse_json_features``. It takes the materialized output of
    ``parse_feature_aliases`` for all lines.
    """
    alias_flags = {f"prefers_{name}": f"any(_{name}.is_named)" for name in FEATURES}
    resolved = {
        name: f"IF(prefers_{name}, _{name}.preferred, _{name}.other)"
        for name in FEATURES
    }
    flags_df = parsed_df.groupBy("_data_set").agg(*columns(**alias_flags))
    keep = parsed_df.drop("_data_set", *(f"_{name}" for name in FEATURES)).columns
    return join_lookup(parsed_df, flags_df, ["_data_set"]).select(
        *keep, *columns(**resolved)
    )


def _parse_json_number(text: str) -> str:
    # When read as a string, a JSON number that overflows a double becomes a quoted "Infinity".
    overflowed = f"""{text} IN ('"Infinity"', '"-Infinity"')"""
    number = parse_number(text, allow_infinity=True)
    return zero_if_missing(
        f"""IF({overflowed}, double(btrim({text}, '"')), {number})"""
    )


def distinct_points(
    features: DataFrame, group_cols: Sequence[str] = (), subset: str = literal(ALL)
) -> DataFrame:
    """Materialize each group's distinct feature pairs, with their row counts as ``weight``.

    ``subset`` is a SQL expression for the subset name. Points in a subset are clustered together.
    """
    grouped = features.groupBy(*columns(subset=subset), *group_cols, *FEATURES)
    return materialize(grouped.agg(*columns(weight="count(*)")))


def unpivot_features(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each point into one (``feature``, ``value``) row per feature."""
    return points.unpivot([*group_cols, "weight"], list(FEATURES), "feature", "value")


def fit_fences(points: DataFrame) -> Fences:
    """Fit outlier fences on the output of ``distinct_points`` using exact quartiles."""
    quartiles = exact_quantiles(
        unpivot_features(points), ["feature"], QUARTILES, points.count()
    )
    fences = dict.fromkeys(FEATURES, Fence())
    row_count = 0
    for row in quartiles.collect():
        fences[row.feature], row_count = Fence(row.q1, row.q3), row.row_count
    return Fences(row_count, fences)


def estimate_fences(features: DataFrame, accuracy: int = 10_000) -> Fences:
    """Estimate outlier fences from approximate quartiles in one pass, without shuffling rows.

    The relative rank error of each quartile is at most ``1 / accuracy``.
    """
    probabilities = literal(list(QUARTILES.values()))
    sketches = (
        f"percentile_approx({name}, {probabilities}, {accuracy})" for name in FEATURES
    )
    row_count, *quartiles = features.selectExpr("count(*)", *sketches).collect()[0]
    return Fences(
        row_count, {name: Fence(*(q or ())) for name, q in zip(FEATURES, quartiles)}
    )


def fit_scaler(points: DataFrame, fences: Fences) -> tuple[Scaler, int]:
    """Fit a scaler on weighted points already within ``fences``; also return their total weight."""
    moments = {"row_count": "sum(weight)"}
    for feature, fence in fences.of.items():
        moments[f"{feature}_mean"] = weighted_mean(feature, literal(fence.q1))
        moments[f"{feature}_scale"] = weighted_scale(feature, literal(fence.q1))
    row = points.agg(*columns(**moments)).collect()[0]
    if not row.row_count:
        return Scaler((0.0, 0.0), (1.0, 1.0)), 0
    scaler = Scaler(
        (row.quantity_mean, row.price_mean), (row.quantity_scale, row.price_scale)
    )
    return scaler, row.row_count


def distinct_inliers(features: DataFrame) -> tuple[DataFrame, Fences]:
    """Fit fences once on all rows, and return the distinct inliers along with the fences."""
    points = distinct_points(features)
    fences = fit_fences(points)
    return points.filter(fences.is_inlier), fences


def fit_preprocessing(features: DataFrame) -> PreprocessingParams:
    """Fit the fences on all rows and the scaler on the inliers, scanning the input once."""
    inliers, fences = distinct_inliers(features)
    return PreprocessingParams(fences, *fit_scaler(inliers, fences), inliers)


def standardize_points(points: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardize points for clustering, returning ``subset``, both z-scores and ``weight``."""
    return points.select("subset", *columns(**standardized(scaler)), "weight")


def fit_group_preprocessing(points: DataFrame, key: str) -> DataFrame:
    """Fit fences and a scaler per group from ``distinct_points``, for any number of groups.

    Returns one row per ``key`` with ``row_count``, ``inlier_count``, ``quantity_stats`` and
    ``price_stats``. Each stats struct holds both fences, ``mean_value`` and ``scale_value``.
    """
    group_cols = [key, "feature"]
    unpivoted = unpivot_features(points, [key])
    quartiles = exact_quantiles(unpivoted, group_cols, QUARTILES, points.count())
    bounds = {
        f"{feature}_{name}": f"max(IF(feature = '{feature}', {expr}, NULL))"
        for feature in FEATURES
        for name, expr in (("q1", "q1"), ("lower", LOWER_FENCE), ("upper", UPPER_FENCE))
    }
    joined = join_lookup(points, quartiles.groupBy(key).agg(*columns(**bounds)), [key])
    is_inlier = within_fences("{feature}_lower", "{feature}_upper")
    masked = with_columns(
        joined, **{name: f"IF({is_inlier}, {name}, NULL)" for name in FEATURES}
    )
    stats = {
        f"{feature}_stats": struct(
            lower_fence=f"max({feature}_lower)",
            upper_fence=f"max({feature}_upper)",
            mean_value=weighted_mean(feature, f"{feature}_q1"),
            scale_value=weighted_scale(feature, f"{feature}_q1"),
        )
        for feature in FEATURES
    }
    counts = {
        "row_count": "sum(weight)",
        "inlier_count": "sum(IF(price IS NULL, 0, weight))",
    }
    return masked.groupBy(key).agg(*columns(**counts, **stats))


def within_fences(lower: str, upper: str) -> str:
    """Return a SQL predicate that is true if both features are within their fences.

    ``lower`` and ``upper`` are column name templates with a ``{feature}`` placeholder.
    """
    template = f"({{feature}} >= {lower} OR isnan({lower})) AND {{feature}} <= {upper}"
    return " AND ".join(template.format(feature=feature) for feature in FEATURES)
