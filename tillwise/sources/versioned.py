"""Versioned Parquet tables with atomic overwrites and upserts, committed through manifests."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillwise.functions.sql import columns, literal
from tillwise.session import WIDE_ROW_SETTINGS, default_settings, create_local_dataframe
from tillwise.sources.files import batched_listing
from tillwise.sources.manifests import ManifestStore

# Maximum number of delta batches to merge on read.
_MAX_OVERLAYS = 30


class VersionedTable:
    """A Parquet table versioned by ``ManifestStore``. Assumes one writer and one write mode."""

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        self._spark = spark
        self._versions = ManifestStore(spark, root, keep_versions)
        self._folder = self._versions.folder

    @property
    def version(self) -> int:
        """The current version number, or 0 if nothing has been published."""
        manifest = self._versions.latest()
        return manifest["version"] if manifest else 0

    def read(self, part: str | None = None) -> DataFrame:
        """Read the latest snapshot, or one of its sub-tables written by ``replace_parts``."""
        manifest = self._versions.latest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.root}")
        df = self._rows(manifest)
        if part is None:
            return df
        return df.filter(f"part = {literal(part)}").select(
            *_quote_identifiers(manifest["parts"][part])
        )

    def create(self, schema: StructType) -> None:
        """Publish an empty first version if the table does not exist."""
        if not self.version:
            self._publish(schema, {}, None)

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        paths = self._write(rows, partition_by)
        self._publish(rows.schema, paths, self._versions.latest())

    def replace_parts(
        self,
        rows: DataFrame,
        route_expr: str,
        parts: Mapping[str, Sequence[str]],
        statistics_for: Sequence[str] | None = None,
    ) -> None:
        """Split ``rows`` into sub-tables in a single pass and overwrite them all atomically.

        ``route_expr`` is SQL for a row's sub-table name; ``parts`` maps each name to its columns.
        If ``statistics_for`` is set, Parquet min/max statistics are written for those columns only.
        """
        column_exprs = {}
        for name in dict.fromkeys(name for names in parts.values() for name in names):
            part_literals = ", ".join(
                literal(part) for part, names in parts.items() if name in names
            )
            is_shared = all(name in names for names in parts.values())
            column_exprs[name] = (
                f"`{name}`"
                if is_shared
                else f"IF(part IN ({part_literals}), `{name}`, NULL)"
            )
        routed_df = rows.withColumn("part", expr(route_expr)).select(
            *columns(**column_exprs), "part"
        )
        # One concurrent writer per part lets tasks skip sorting their rows by part.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(parts) + 1)
        }
        with default_settings(routed_df.sparkSession, writer_settings):
            paths = self._write(
                routed_df, "part", **_build_statistics_options(statistics_for)
            )
        columns_by_part = {part: list(names) for part, names in parts.items()}
        self._publish(
            routed_df.schema, paths, self._versions.latest(), parts=columns_by_part
        )

    def replace_tables(self, **tables: DataFrame) -> None:
        """Like ``replace_parts``, but with a separate DataFrame for each sub-table."""
        tagged_dfs = (df.withColumn("part", lit(name)) for name, df in tables.items())
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        self.replace_parts(
            union_df, "part", {name: df.columns for name, df in tables.items()}
        )

    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows``, rebalancing to limit file counts."""
        self._replace_partitions(rows, partition_by, self._versions.latest())

    def revise_partitions(
        self, rows: DataFrame, partition_by: str, change_predicate: str
    ) -> None:
        """Overwrite the partitions present in ``rows`` without a shuffle.

        The write is committed only if at least one row matches the SQL ``change_predicate``.
        """
        manifest = self._versions.latest()
        observation = Observation()
        observed_df = rows.observe(
            observation, *columns(changed=f"any({change_predicate})")
        )
        new_paths = self._write(observed_df, partition_by)
        if new_paths and observation.get["changed"]:
            self._publish(rows.schema, manifest["paths"] | new_paths, manifest)
        else:
            for path in new_paths.values():
                self._folder.discard(path)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        partition_by: str,
        fold_at: float = 0.0,
    ) -> None:
        """Insert or replace rows by ``keys``. A key must always map to the same partition.

        Changes are written as delta files and merged on read. Once the deltas reach ``fold_at``
        times the base table's size in bytes, the affected partitions are compacted, which keeps
        rewrite cost proportional to the volume of changes. Empty input is a no-op.
        """
        manifest = self._versions.latest()
        if not (manifest and manifest["paths"]):
            self._replace_partitions(changes_df, partition_by, manifest)
            return
        delta_path = self._write(changes_df, None)["all"]
        if self._scan(manifest, [delta_path]).isEmpty():
            self._folder.discard(delta_path)
            return
        new_manifest = manifest | {
            "keys": list(keys),
            "changes": [*manifest.get("changes", []), delta_path],
        }
        if self._bytes(new_manifest["changes"]) < fold_at * self._bytes(
            manifest["paths"].values()
        ):
            if len(new_manifest["changes"]) > _MAX_OVERLAYS:
                latest_changes_df = self._rows(new_manifest | {"paths": {}})
                new_manifest["changes"] = [self._write(latest_changes_df, None)["all"]]
                self._folder.discard(delta_path)
            self._versions.publish(new_manifest, manifest)
            return
        partition_col = col(partition_by)
        partitions_df = (
            self._scan(new_manifest, new_manifest["changes"])
            .select(partition_col)
            .distinct()
        )
        affected_values = [row[0] for row in partitions_df.collect()]
        is_affected = partition_col.isin(affected_values) | (
            partition_col.isNull() & lit(None in affected_values)
        )
        self._replace_partitions(
            self._rows(new_manifest).filter(is_affected), partition_by, manifest
        )
        self._folder.discard(delta_path)

    def _bytes(self, paths: Iterable[str]) -> int:
        return sum(self._folder.tree_size(path)[1] for path in paths)

    def _rows(self, manifest: dict) -> DataFrame:
        column_names = _quote_identifiers(
            field["name"] for field in manifest["schema"]["fields"]
        )
        base_df = self._scan(manifest, list(manifest["paths"].values())).select(
            *column_names
        )
        if "changes" not in manifest:
            return base_df
        keys = _quote_identifiers(manifest["keys"])
        changes_df = self._scan(manifest, manifest["changes"])
        commit_order = f"array_position({literal(manifest['changes'])}, concat('data/write=', write))"
        recency_rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {commit_order} DESC)"
        latest_changes_df = changes_df.withColumn(
            "_recency", expr(recency_rank)
        ).filter("_recency = 1")
        join_condition = expr(
            " AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)
        )
        unchanged_df = base_df.alias("stored").join(
            changes_df.alias("changes"), join_condition, "left_anti"
        )
        return unchanged_df.union(latest_changes_df.select(*column_names))

    def _scan(self, manifest: dict, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", self._folder.path("data")
        )
        with batched_listing(self._spark):
            return reader.parquet(*map(self._folder.path, paths))

    def _replace_partitions(
        self, rows: DataFrame, partition_by: str, manifest: dict | None
    ) -> None:
        # Rebalancing co-locates each partition's rows but splits skewed partitions across tasks.
        # File creation has a fixed overhead, so small partitions are spread across tasks as well.
        coalesce_settings = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
        }
        with default_settings(rows.sparkSession, coalesce_settings):
            new_paths = self._write(rows.hint("rebalance", partition_by), partition_by)
        self._publish(
            rows.schema,
            {**(manifest["paths"] if manifest else {}), **new_paths},
            manifest,
        )

    def _write(
        self, rows: DataFrame, partition_by: str | None, **options: str
    ) -> dict[str, str]:
        data_folder = self._versions.new_data_folder()
        with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
            rows.write.options(**options).parquet(
                self._folder.path(data_folder), partitionBy=partition_by
            )
        if partition_by is None:
            return {"all": data_folder}
        return {
            partition: f"{data_folder}/{partition}"
            for partition in self._folder.names(data_folder)
        }

    def _publish(
        self, schema: StructType, paths: dict, previous_manifest: dict | None, **extra
    ) -> None:
        self._versions.publish(
            {"schema": schema.jsonValue(), "paths": paths, **extra}, previous_manifest
        )


def _build_statistics_options(column_names: Sequence[str] | None) -> dict[str, str]:
    if column_names is None:
        return {}
    option_key = "parquet.column.statistics.enabled"
    column_options = {f"{option_key}#{name}": "true" for name in column_names}
    return {
        option_key: "false",
        "parquet.size.statistics.enabled": "false",
        **column_options,
    }


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
