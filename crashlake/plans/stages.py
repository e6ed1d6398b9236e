"""Refresh stages and persistent tracking of their completion."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashlake.sources.filesystem import make_folder, list_subfolders

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a refresh fails at ``stage``. No downstream stage has run."""

    def __init__(self, stage: str):
        super().__init__(f"The refresh stopped at stage '{stage}'")
        self.stage = stage


@dataclass(frozen=True)
class Stage:
    """A pipeline stage for one layer: ``write`` is an idempotent full overwrite and ``read`` returns the data."""

    layer: str
    write: Callable[[], object]
    read: Callable[[], DataFrame]

    def run(self) -> None:
        log.info("Running stage '%s'", self.layer)
        try:
            self.write()
        except Exception as error:
            raise StageFailed(self.layer) from error


@dataclass(frozen=True)
class Progress:
    """Tracks completed stages across attempts of one refresh, using ``<folder>/<attempt>/<layer>/`` markers."""

    spark: SparkSession
    folder: str

    def attempts(self) -> list[int]:
        return sorted(int(name) for name in list_subfolders(self.spark, self.folder))

    def completed(self) -> dict[str, int]:
        """Map each completed layer to the attempt that completed it."""
        return {
            layer: attempt
            for attempt in self.attempts()
            for layer in list_subfolders(self.spark, f"{self.folder}/{attempt}")
        }

    def run_remaining(self, stages: Sequence[Stage]) -> None:
        """Start a new attempt and run the incomplete stages sequentially."""
        for run_stage in self.new_attempt(stages):
            run_stage()

    def new_attempt(self, stages: Sequence[Stage]) -> list[Callable[[], None]]:
        """Start a new attempt and return one callable per stage that runs it unless already completed.

        The completion marker is created after the write, so partial output is overwritten on retry.
        """
        completed = self.completed()
        attempt = max(self.attempts(), default=0) + 1
        make_folder(self.spark, f"{self.folder}/{attempt}")

        def run_stage(stage: Stage) -> None:
            if stage.layer in completed:
                log.info(
                    "Stage '%s' was completed by attempt %d",
                    stage.layer,
                    completed[stage.layer],
                )
                return
            stage.run()
            make_folder(self.spark, f"{self.folder}/{attempt}/{stage.layer}")

        return [partial(run_stage, stage) for stage in stages]
