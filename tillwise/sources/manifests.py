"""Versioned outputs that are updated by publishing a manifest, never by overwriting files.

A job writes to a new folder under ``data/`` and then publishes a numbered manifest under
``versions/``. Readers use the latest manifest, so each commit is atomic and a run that fails
partway leaves the previous output intact.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillwise.sources.files import HadoopFolder

# Data written and published by this process: output folder -> {data path: part name}.
_PUBLISHED: dict[str, dict[str, str]] = defaultdict(dict)


class ManifestStore:
    """Manage the versioned manifests of one output folder.

    A stream publishes one version per micro-batch. If ``keep`` is set, this instance deletes its
    own files once that many newer versions exist. Files from earlier runs are always retained.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.folder = HadoopFolder(spark, root)
        self._keep = keep
        self._own_manifests: dict[str, str] = {}
        self._own_folders: set[str] = set()

    def new_data_folder(self) -> str:
        """Allocate a unique relative path for the next version's data files."""
        name = f"data/write=w{uuid.uuid4().hex}"
        self._own_folders.add(name)
        return name

    def latest(self) -> dict | None:
        """Return the latest manifest, including its 'version' number, or None if there is none."""
        names = self.folder.names("versions")
        return (
            json.loads(self.folder.read_text(f"versions/{names[-1]}"))
            if names
            else None
        )

    def publish(self, content: Mapping, previous: dict | None) -> dict:
        """Publish the version after ``previous``; raise if a concurrent writer committed first."""
        manifest = {**content, "version": previous["version"] + 1 if previous else 1}
        staging_name = f"versions/_{uuid.uuid4().hex}"
        name = f"versions/{manifest['version']:010d}.json"
        text = json.dumps(manifest, indent=1)
        self.folder.write_text(staging_name, text)
        self.folder.publish(staging_name, name)
        for path, part_name in _get_data_paths(manifest).items():
            if path.startswith(tuple(self._own_folders)):
                _PUBLISHED[self.folder.root][path] = part_name
        if self._keep:
            self._own_manifests[name] = text
            self._discard_superseded()
        return manifest

    def current_paths(self) -> list[tuple[str, str, str]]:
        """Return (name, format, full path) per part of the latest version, for external readers.

        Rows in parts named 'changes' supersede rows with the same key in other parts.
        """
        return [
            (
                name,
                "json" if path.endswith(".json") else "parquet",
                self.folder.path(path),
            )
            for path, name in _get_data_paths(self.latest() or {}).items()
        ]

    def superseded_paths(self) -> list[str]:
        """Return the full paths that still exist but are referenced only by earlier versions."""
        manifest_texts = (
            self.folder.read_text(f"versions/{n}")
            for n in self.folder.names("versions")
        )
        *earlier, current = [
            _get_data_paths(json.loads(text)) for text in manifest_texts
        ] or [{}]
        superseded = sorted(set().union(*earlier) - current.keys())
        return [
            self.folder.path(path) for path in superseded if self.folder.exists(path)
        ]

    def expire(self) -> Counter[str]:
        """Delete superseded data written by this process; return deleted file counts by part name.

        The current version is never modified, so this is safe to interrupt. Data written by other
        processes is left for its owner to clean up, and can be listed with ``superseded_paths``.
        """
        owned_paths = _PUBLISHED[self.folder.root]
        deleted_counts = Counter()
        for path in set(owned_paths) - _get_data_paths(self.latest() or {}).keys():
            if self.folder.exists(path):
                deleted_counts[owned_paths[path]] += self.folder.tree_size(path)[0]
                self.folder.discard(path)
            del owned_paths[path]
        return deleted_counts

    def _discard_superseded(self) -> None:
        for name in list(self._own_manifests)[: -self._keep]:
            self.folder.discard(name)
            del self._own_manifests[name]
        for name in list(self._own_folders):
            if not any(name in text for text in self._own_manifests.values()):
                self.folder.discard(name)
                self._own_folders.remove(name)
                owned_paths = _PUBLISHED[self.folder.root]
                for path in [path for path in owned_paths if path.startswith(name)]:
                    del owned_paths[path]


def _get_data_paths(manifest: Mapping) -> dict[str, str]:
    """Map each relative path referenced by a manifest to its part or partition name."""
    names_by_path = {
        path: name.removeprefix("part=")
        for name, path in manifest.get("paths", {}).items()
    }
    return names_by_path | dict.fromkeys(manifest.get("changes", []), "changes")
