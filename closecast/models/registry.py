"""Model registry for publishing trained models and loading them for scoring."""

import logging
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from closecast.models.forest import Forest, ModelUnavailable
from closecast.sources.folders import Folder
from closecast.sources.stored import VersionedTable

log = logging.getLogger(__name__)


class ModelRegistry:
    """Versioned store of published forests. A forest becomes visible only once it is completely written."""

    def __init__(self, folder: Folder):
        self._releases = VersionedTable(folder)
        self._loaded: dict[int, Forest] = {}

    def publish(self, forest: Forest, metadata: dict[str, Any] | None = None) -> None:
        """Make ``forest`` the current model, saving its feature order and ``metadata`` such as settings and metrics.

        A forest without a version gets the next unused one. To roll back, republish an earlier forest.
        """
        max_version = (
            0 if self._releases.is_empty() else self.notes()["highest_version"]
        )
        version = max_version + 1 if forest.version is None else forest.version
        model_info = {
            "model_version": version,
            "highest_version": max(max_version, version),
            "features": forest.features,
        }
        self._releases.replace(forest.nodes, (metadata or {}) | model_info)
        log.info("Published model version %d in %s", version, self._releases.folder)

    def release(self) -> int:
        """Return the latest release number, which equals the number of releases published so far."""
        return self._releases.version()

    def notes(self, release: int | None = None) -> dict[str, Any]:
        """Return the metadata saved with a release, defaulting to the latest."""
        return self._releases.notes(release)

    def current(self) -> Forest:
        """Return the most recently published forest."""
        return self.load(self.release())

    def load(self, release: int) -> Forest:
        """Load the forest for ``release`` (1-based). The most recently loaded release is cached."""
        if not release:
            raise ModelUnavailable(
                f"no model has been published in {self._releases.folder}"
            )
        if release not in self._loaded:
            self._loaded = {release: self._read(release)}
        return self._loaded[release]

    def _read(self, release: int) -> Forest:
        try:
            metadata = self._releases.notes(release)
            return Forest(
                self._releases.read(release),
                metadata["features"],
                metadata["model_version"],
            ).load()
        except (OSError, ValueError, KeyError, Py4JError, PySparkException) as error:
            raise ModelUnavailable(
                f"no readable model in {self._releases.folder}"
            ) from error
