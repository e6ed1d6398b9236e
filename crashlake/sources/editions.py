"""A versioned folder that is replaced atomically, so a failed rebuild preserves the last good version."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crashlake.sources.filesystem import make_folder, list_subfolders


@dataclass(frozen=True)
class VersionedFolder:
    """Versions stored under ``root``. The latest marker ``_in_force/<number>-<subfolder>`` names the current one.

    Creating the commit marker is the only step visible to readers. It needs no rename, so it suits object stores too.
    """

    spark: SparkSession
    root: str

    def history(self) -> list[str]:
        """Return the version names in commit order."""
        markers = [
            marker.split("-", 1)
            for marker in list_subfolders(self.spark, f"{self.root}/_in_force")
        ]
        return [name for _, name in sorted(markers, key=lambda marker: int(marker[0]))]

    def current(self) -> str:
        """Return the path of the current version."""
        if not (history := self.history()):
            raise FileNotFoundError(f"Nothing has been completed in {self.root} yet")
        return f"{self.root}/{history[-1]}"

    def put_in_force(self, version: str) -> None:
        make_folder(
            self.spark, f"{self.root}/_in_force/{len(self.history()) + 1}-{version}"
        )

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a folder to overwrite, and commit it as the current version if the block succeeds.

        Writes alternate between two folders, so a read that started before the commit can finish.
        """
        next_version = "b" if self.history()[-1:] == ["a"] else "a"
        yield f"{self.root}/{next_version}"
        self.put_in_force(next_version)
