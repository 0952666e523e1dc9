"""Save and load model bundles.

A saved bundle is three JSON files: ``scaler.json`` keyed by feature, and ``centers.json`` and
``metrics.json`` keyed by model name. They are published atomically as one version, so a service
never loads a scaler and cluster centers from different training runs.
"""

import json
from collections import defaultdict
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillwise.bundle import (
    FEATURES,
    Bundle,
    Metrics,
    Model,
    Scaler,
    UnusableBundleError,
)
from tillwise.sources.manifests import ManifestStore
from tillwise.sources.tables import MODEL_CENTERS, MODEL_SCORES, SCALER_STATS

# Bundles are inlined as literals in every scoring plan, so larger ones are rejected.
MAX_BUNDLE_ROWS = 2_000

_DOCUMENTS = ("scaler", "centers", "metrics")


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Publish ``bundle`` as the latest version in ``folder``, superseding any earlier one."""
    scaler = {
        feature: {"mean_value": mean, "scale_value": scale}
        for feature, mean, scale in zip(
            FEATURES, bundle.scaler.mean, bundle.scaler.scale
        )
    }
    centers = {model.name: model.centers for model in bundle.fitted}
    metrics = {
        model.name: asdict(model.metrics) for model in bundle.models if model.metrics
    }
    store = ManifestStore(spark, folder)
    data_folder, paths = store.new_data_folder(), {}
    for name, document in zip(_DOCUMENTS, (scaler, centers, metrics)):
        paths[name] = f"{data_folder}/{name}.json"
        store.folder.write_text(paths[name], json.dumps(document, indent=2))
    store.publish({"paths": paths}, store.latest())


def load_latest_bundle_version(spark: SparkSession, folder: str) -> tuple[int, Bundle]:
    """Return the latest version number and its bundle, even if it is unusable for scoring."""
    store = ManifestStore(spark, folder)
    manifest = store.latest()
    if manifest is None:
        raise UnusableBundleError(f"No bundle has been saved in {folder}")
    documents = {}
    for name in _DOCUMENTS:
        path = manifest["paths"].get(name)
        if not (path and store.folder.exists(path)):
            raise UnusableBundleError(f"The bundle in {folder} has no {name}")
        documents[name] = json.loads(store.folder.read_text(path))
    return manifest["version"], _assemble_bundle(**documents)


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """Load the latest bundle for scoring; raise if it is incomplete or has no silhouette score."""
    _, bundle = load_latest_bundle_version(spark, folder)
    if bundle.best_name is None:
        raise UnusableBundleError(f"No model in {folder} has a silhouette score")
    return bundle


def bundle_from_tables(
    scaler: DataFrame, centers: DataFrame, scores: DataFrame
) -> Bundle:
    """Build a bundle from the ``scaler_stats``, ``model_centers`` and ``model_scores`` tables."""
    combined_df = scaler.unionByName(centers, True).unionByName(scores, True)
    rows = combined_df.coalesce(1).limit(MAX_BUNDLE_ROWS + 1).collect()
    if len(rows) > MAX_BUNDLE_ROWS:
        raise UnusableBundleError(f"A bundle may have at most {MAX_BUNDLE_ROWS} rows")
    stats_by_feature = {}
    centers_by_model = defaultdict(dict)
    metrics = {}
    for row in rows:
        if row.feature is not None:
            stats_by_feature[row.feature] = row.asDict()
        elif row.center is not None:
            centers_by_model[row.model_name][row.cluster_no] = row.center
        else:
            metrics[row.model_name] = {
                name: row[name] for name in Metrics.__annotations__
            }
    return _assemble_bundle(stats_by_feature, centers_by_model, metrics)


def load_served_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the bundle from the model tables in ``data_dir``."""
    tables = (SCALER_STATS, MODEL_CENTERS, MODEL_SCORES)
    return bundle_from_tables(*(table.load(spark, data_dir) for table in tables))


def _assemble_bundle(scaler: dict, centers: dict, metrics: dict) -> Bundle:
    missing = [feature for feature in FEATURES if feature not in scaler]
    if missing:
        raise UnusableBundleError(
            f"The scaler has no entry for {' and '.join(missing)}"
        )
    means = tuple(scaler[feature]["mean_value"] for feature in FEATURES)
    scales = tuple(scaler[feature]["scale_value"] for feature in FEATURES)
    models = tuple(
        Model(
            name,
            {
                int(cluster_no): center
                for cluster_no, center in centers.get(name, {}).items()
            },
            Metrics(**metrics[name]) if name in metrics else None,
        )
        for name in sorted({*centers, *metrics})
    )
    return Bundle(Scaler(means, scales), models)
