"""Versioned releases: publish the raw layer, fact table and dimensions of one report edition atomically.

Each release is built in its own numbered directory. It becomes visible to readers only once all layers are
complete, and is then immutable. The previous release is retained, so a rollback needs no rebuild. This module
never deletes releases: cleanup of old and incomplete ones is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crashlake.concurrency import run_concurrently
from crashlake.plans.refresh import layer_totals, model_stages
from crashlake.plans.stages import Progress, Stage
from crashlake.sources.editions import VersionedFolder
from crashlake.sources.filesystem import read_text, list_subfolders, write_text
from crashlake.sources.lakehouse import Lakehouse
from crashlake.warehouse.curation import curate
from crashlake.warehouse.landing import land_reports, read_landed_reports


@dataclass(frozen=True)
class Release:
    """An isolated lakehouse whose catalog database name is suffixed with the release number."""

    number: int
    lake: Lakehouse

    @property
    def edition(self) -> int:
        """The publisher's version number for the reports this release was built from."""
        return int(read_text(self.lake.spark, self.lake.folder("edition")))

    @property
    def progress(self) -> Progress:
        return Progress(self.lake.spark, self.lake.folder("progress"))

    def stages(self, reports: DataFrame | None = None) -> list[Stage]:
        """Return the raw, staging, fact and dimension stages in order. Without ``reports`` they can only be read."""
        raw = Stage(
            "raw",
            partial(land_reports, reports, self.lake),
            partial(read_landed_reports, self.lake),
        )
        return [
            raw,
            *model_stages(lambda: curate(raw.read()), self.lake, gathered=False),
        ]

    def totals(self) -> DataFrame:
        """Return ``layer``, ``edition``, ``n_rows`` and ``fatalities`` (fact table only) per published layer."""
        totals = [
            layer_totals(stage) for stage in self.stages() if stage.layer != "staging"
        ]
        edition = lit(self.edition).alias("edition")
        return reduce(DataFrame.unionByName, totals).select(
            "layer", edition, "n_rows", "fatalities"
        )


@dataclass(frozen=True)
class ReleaseManager:
    lake: Lakehouse

    def in_force(self) -> Release:
        """Return the active release. Read all layers from a single call to get a consistent snapshot."""
        return self._release(int(self._editions.current().rpartition("/")[2]))

    def publish(
        self, reports: DataFrame, edition: int, resume: bool = False
    ) -> Release:
        """Build and activate a release. On ``StageFailed`` the previous release stays active and unchanged.

        To retry with the same ``reports``, pass ``resume`` to reuse the layers that the failed build completed.
        """
        release = self.begin(edition, resume)
        self.complete(release, release.stages(reports))
        return release

    def begin(self, edition: int, resume: bool = False) -> Release:
        """Start a release with a number not used by any complete or incomplete release.

        With ``resume``, return the latest release instead if it is an incomplete build of ``edition``.
        """
        used_numbers = [
            int(name)
            for name in list_subfolders(self.lake.spark, self._editions.root)
            if name.isdigit()
        ]
        if (
            resume
            and used_numbers
            and self._is_unfinished(latest := self._release(max(used_numbers)), edition)
        ):
            return latest
        release = self._release(max(used_numbers, default=0) + 1)
        write_text(self.lake.spark, release.lake.folder("edition"), str(edition))
        return release

    def complete(self, release: Release, stages: Sequence[Stage]) -> None:
        run_raw, run_staging, *mart_runners = release.progress.new_attempt(stages)
        run_raw()
        run_staging()
        run_concurrently(self.lake.spark, mart_runners)
        self._editions.put_in_force(str(release.number))

    def roll_back(self) -> Release:
        """Reactivate the last complete release before the current one."""
        current = self.in_force().number
        earlier_numbers = [
            number for number in map(int, self._editions.history()) if number < current
        ]
        if not earlier_numbers:
            raise ValueError(f"No complete release precedes release {current}")
        self._editions.put_in_force(str(max(earlier_numbers)))
        return self.in_force()

    @property
    def _editions(self) -> VersionedFolder:
        return self.lake.editions("releases")

    def _is_unfinished(self, release: Release, edition: int) -> bool:
        stored_edition = read_text(self.lake.spark, release.lake.folder("edition"))
        return (
            stored_edition == str(edition)
            and str(release.number) not in self._editions.history()
        )

    def _release(self, number: int) -> Release:
        path = f"{self._editions.root}/{number}"
        database = f"{self.lake.database}_release_{number}"
        return Release(number, replace(self.lake, root=path, database=database))
