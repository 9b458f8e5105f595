"""Daily refresh pipeline: append to bronze, then rebuild silver and gold."""

import logging
import time
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from hoplake.entity import Entity
from hoplake.functions.json_text import extract_string_fields
from hoplake.listings import LISTINGS
from hoplake.operators.counting import total
from hoplake.paths import StorePath
from hoplake.plans.bronze import run_bronze
from hoplake.plans.gold import run_gold
from hoplake.plans.lake import Lake
from hoplake.plans.silver import run_silver
from hoplake.sources.json_lines import read_lines
from hoplake.sources.records import RecordSource

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. The underlying error is the ``__cause__``."""

    def __init__(self, run_id: str, stage: str, error: Exception) -> None:
        super().__init__(f"the {stage} stage of run {run_id} failed: {error}")
        self.run_id, self.stage = run_id, stage


class RunJournal:
    """Tracks a run's stage attempts and completions in marker files that persist across processes."""

    def __init__(self, spark: SparkSession, lake: Lake, run_id: str) -> None:
        self.run_id = run_id
        self._folder = (
            StorePath(spark, lake.bronze) / f"_runs/run-{quote(run_id, safe='')}"
        )

    def tries(self, stage: str) -> int:
        """Return the number of times the stage has been attempted."""
        return len(self._folder.glob(f"{stage}.try-*"))

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has completed successfully."""
        return (self._folder / f"{stage}.finished").exists()

    def attempt(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run the stage once, writing a marker on start and another on success."""
        (self._folder / f"{stage}.try-{self.tries(stage) + 1}").touch()
        stage_fn()
        (self._folder / f"{stage}.finished").touch()


def run_refresh(
    spark: SparkSession,
    source: RecordSource,
    lake: Lake,
    *,
    entity: Entity = LISTINGS,
    run_id: str | None = None,
    spread_years: tuple[int, int] | None = None,
    retries: int = 1,
    retry_delay_seconds: float = 0,
) -> RunJournal:
    """Refresh all three layers in order, fully writing each one before the next stage reads it.

    Reusing a ``run_id`` resumes that run: completed stages are skipped, and no record is ingested
    twice even if the bronze stage was interrupted. Omitting ``run_id`` starts a new run.

    Raises:
        StageFailedError: If a stage still fails after ``retries`` retries. Downstream stages do not run.
    """
    journal = RunJournal(spark, lake, run_id or uuid4().hex)
    stages = {
        "bronze": lambda: run_bronze(
            source, lake.bronze, spread_years=spread_years, once_as=journal.run_id
        ),
        "silver": lambda: run_silver(
            spark, lake.bronze, lake.silver, lake.silver_name, entity
        ),
        "gold": lambda: run_gold(spark, lake.silver, lake.gold, lake.gold_name, entity),
    }
    for stage, stage_fn in stages.items():
        retries_left = retries
        while not journal.is_finished(stage):
            try:
                journal.attempt(stage, stage_fn)
            except Exception as error:
                if retries_left <= 0:
                    raise StageFailedError(journal.run_id, stage, error) from error
                retries_left -= 1
                log.warning(
                    "The %s stage failed and will be tried again: %s", stage, error
                )
                time.sleep(retry_delay_seconds)
    return journal


def get_run_metrics(spark: SparkSession, lake: Lake, journal: RunJournal) -> DataFrame:
    """Return the attempt, row and listing counts for each ``layer`` of a listings lake."""
    layers = {
        "bronze": (
            read_lines(spark, lake.bronze),
            count_distinct(extract_string_fields("line_text", "id")["id"]),
        ),
        "silver": (
            LISTINGS.silver_table(spark, lake.silver).read(),
            count_distinct("id"),
        ),
        "gold": (
            LISTINGS.gold_table(spark, lake.gold).read(),
            total(LISTINGS.count_name),
        ),
    }
    layer_metrics = [
        df.agg(
            lit(layer).alias("layer"),
            lit(journal.tries(layer)).alias("tries"),
            count("*").alias("row_count"),
            listing_count.alias("listings"),
        )
        for layer, (df, listing_count) in layers.items()
    ]
    return reduce(DataFrame.union, layer_metrics)
