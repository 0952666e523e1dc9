"""Training jobs that fit models on landed data and save the model bundle."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.features import parse_json_features, select_features
from tillwise.operators.kmeans import DEFAULT_SETTINGS, KMeansSettings
from tillwise.operators.slices import LANDING_ORDER
from tillwise.operators.training import SliceFits, fit_groups, fit_slices, to_bundle
from tillwise.sources import landed
from tillwise.sources.bundles import save_bundle
from tillwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def train_from_table(
    lines_df: DataFrame,
    bundle_folder: str,
    order_by: Sequence[str] = LANDING_ORDER,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> SliceFits | None:
    """Train on a table sliced by the unique sort key ``order_by``, and overwrite the saved bundle.

    If there is not enough data to fit any model, write nothing and return None.
    """
    fits = fit_slices(select_features(lines_df, keep=order_by), order_by, settings)
    return _save_trained_bundle(lines_df.sparkSession, fits, bundle_folder)


def train_from_folder(
    spark: SparkSession,
    landed_folder: str,
    bundle_folder: str,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> SliceFits | None:
    """Like ``train_from_table``, but read JSON Lines files recursively from ``landed_folder``."""
    features_df = parse_json_features(
        landed.read_lines(spark, landed_folder), landed.DATA_SET_EXPR
    )
    return _save_trained_bundle(
        spark,
        fit_slices(features_df, landed.WRITE_ORDER_COLUMNS, settings),
        bundle_folder,
    )


def train_by_country(
    lines_df: DataFrame, output_path: str, settings: KMeansSettings = DEFAULT_SETTINGS
) -> VersionedTable:
    """Train one model per country and write the scalers and centroids to the 'models' part.

    Countries that cannot be fitted are logged and written to the 'skipped' part with a reason.
    """
    models_df, skipped_df = fit_groups(
        select_features(lines_df, keep=["country"]), "country", settings
    )
    table = VersionedTable(lines_df.sparkSession, output_path)
    table.replace_tables(models=models_df, skipped=skipped_df)
    return table


def _save_trained_bundle(
    spark: SparkSession, fits: SliceFits | None, folder: str
) -> SliceFits | None:
    if fits is None:
        log.warning("No data to train on; %s is left as it was", folder)
    else:
        save_bundle(spark, to_bundle(fits), folder)
    return fits
