"""Versioned Parquet writes with atomic commits."""

from typing import Any

from pyspark.sql import DataFrame

from tillhouse.runtime.paths import SharedPath

_MARKER_PREFIX = "_generation-"


class Generations:
    """Versioned writes, numbered from 0, that rotate through a fixed number of directories.

    Each write overwrites the oldest generation and is committed once its marker file exists.
    The newer generations remain readable during the write and after a failure, and storage use
    stays bounded. Concurrent writers are not supported.
    """

    def __init__(self, root: SharedPath, kept: int) -> None:
        self._root = root
        self._kept = kept

    def count(self) -> int:
        """Return the number of commits so far, which is also the next generation number."""
        markers = self._root.glob(f"slot-*/{_MARKER_PREFIX}*")
        return max(
            (int(path.name.removeprefix(_MARKER_PREFIX)) + 1 for path in markers),
            default=0,
        )

    def folder(self, generation: int) -> SharedPath:
        return self._root / f"slot-{generation % self._kept}"

    def note(self, generation: int) -> Any:
        """Return the metadata committed with a generation."""
        return self._marker(generation).read_json()

    def write(self, df: DataFrame, metadata: Any = None) -> SharedPath:
        """Commit `df` together with `metadata` as the next generation and return its directory."""
        generation = self.count()
        df.write.parquet(str(self.folder(generation)), mode="overwrite")
        self._marker(generation).write_json(metadata)
        return self.folder(generation)

    def _marker(self, generation: int) -> SharedPath:
        return self.folder(generation) / f"{_MARKER_PREFIX}{generation}"
