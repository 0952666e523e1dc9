"""Model artifacts shared by training and scoring: a scaler, cluster models and their metrics."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

FEATURES = ("quantity", "price")

Point = tuple[float, float]
Name = TypeVar("Name", str, int)


class UnusableBundleError(ValueError):
    """Raised when a bundle is incomplete or invalid and cannot be used for scoring."""


@dataclass(frozen=True)
class Scaler:
    """Standardization parameters for quantity and price, in that order."""

    mean: Point
    scale: Point

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, self.mean + self.scale)) or 0 in self.scale:
            raise UnusableBundleError(
                f"A scaler needs finite means and non-zero scales: {self}"
            )

    def standardize(self, point: Point) -> Point:
        """Convert a point from original units to z-scores."""
        return tuple(
            (x - mean) / scale for x, mean, scale in zip(point, self.mean, self.scale)
        )

    def restore(self, point: Point) -> Point:
        """Convert a standardized point back to original units."""
        return tuple(
            z * scale + mean for z, mean, scale in zip(point, self.mean, self.scale)
        )


@dataclass(frozen=True)
class Metrics:
    """A model's training row count, silhouette score and training completion time."""

    data_size: int
    silhouette_score: float | None
    training_time: str


@dataclass(frozen=True)
class Model:
    """A cluster model with standardized centers, keyed by cluster number in ascending order."""

    name: str
    centers: Mapping[int, Point]
    metrics: Metrics | None = None

    def __post_init__(self) -> None:
        sorted_centers = {
            cluster_no: tuple(self.centers[cluster_no])
            for cluster_no in sorted(self.centers)
        }
        for cluster_no, center in sorted_centers.items():
            if len(center) != len(FEATURES) or None in center:
                raise UnusableBundleError(
                    f"Centre {cluster_no} of {self.name} is no point: {center}"
                )
        object.__setattr__(self, "centers", sorted_centers)

    @property
    def score(self) -> float | None:
        """The stored silhouette score, or None if unavailable."""
        return self.metrics.silhouette_score if self.metrics else None


@dataclass(frozen=True)
class Bundle:
    """A collection of models that share one scaler."""

    scaler: Scaler
    models: tuple[Model, ...]

    @property
    def fitted(self) -> list[Model]:
        """The models that have cluster centers, sorted by name."""
        return sorted(
            (model for model in self.models if model.centers), key=lambda m: m.name
        )

    @property
    def best_name(self) -> str | None:
        """The name of the fitted model with the highest silhouette score, if any is scored."""
        return argmax({model.name: model.score for model in self.fitted})

    @property
    def best(self) -> Model:
        """The default model for scoring, selected by silhouette score."""
        if self.best_name is None:
            raise UnusableBundleError(
                "No model has both centres and a silhouette score"
            )
        return self.model(self.best_name)

    def model(self, name: str) -> Model:
        """Return the named model, or a placeholder without centers or metrics if not found."""
        return next(
            (model for model in self.models if model.name == name), Model(name, {})
        )


def argmax(scores: Mapping[Name, float | None]) -> Name | None:
    """Return the key with the highest score (smallest key on ties), ignoring None and NaN."""
    candidates = [
        key for key, s in scores.items() if s is not None and not math.isnan(s)
    ]
    return min(candidates, key=lambda key: (-scores[key], key), default=None)
