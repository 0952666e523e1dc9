"""SQL expressions for feature standardization and nearest-center assignment."""

from collections.abc import Iterable, Sequence

from tillwise.bundle import FEATURES, Model, Point, Scaler
from tillwise.functions.sql import literal


def standardized(scaler: Scaler, features: Sequence[str] = FEATURES) -> dict[str, str]:
    """Return ``z_quantity`` and ``z_price`` expressions for the two columns in ``features``."""
    return {
        f"z_{name}": f"({column} - {literal(mean)}) / {literal(scale)}"
        for name, column, mean, scale in zip(
            FEATURES, features, scaler.mean, scaler.scale
        )
    }


def squared_distance(quantity: str, price: str) -> str:
    """Compute the squared Euclidean distance from (``z_quantity``, ``z_price``) to a point."""
    quantity_diff = f"(z_quantity - {quantity})"
    price_diff = f"(z_price - {price})"
    return f"({quantity_diff} * {quantity_diff} + {price_diff} * {price_diff})"


def squared_distances(centers: Iterable[Point]) -> str:
    """Build an array of squared distances from (``z_quantity``, ``z_price``) to fixed centers."""
    return f"array({', '.join(squared_distance(*map(literal, center)) for center in centers)})"


def nearest_index(distances: str) -> str:
    """Find the zero-based index of the minimum distance (first on ties), or -1 if all are null."""
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def nearest_cluster(model: Model) -> str:
    """Find the nearest cluster's number (lowest on ties), or null if the model has no centers."""
    if not model.centers:
        return "int(NULL)"
    index = nearest_index(squared_distances(model.centers.values()))
    return f"get({literal(list(model.centers))}, {index})"
