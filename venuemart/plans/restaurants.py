"""The restaurant table job: businesses to the final restaurant table through four stages.

Steps and the stage each writes:

1. ``restaurants_filtered``: listings whose lower-cased categories contain ``restaurant``.
2. ``attributes_added``: plus eight attribute flags.
3. ``ambience_added``: plus nine ambience flags.
4. ``final``: listing and helper columns dropped, ``state`` renamed ``etat``.

Each step reads the previous stage with its declared schema, so a run can stop after any stage
and a later run resumes from the last complete one, producing the same final table. A step
whose input stage is missing or empty stops, writes nothing and records why. Each step is
narrow (no shuffle); the stage writes are the only materialisation, done in parallel.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venuemart.runtime import file_system
from venuemart.operators.business import (
    RESTAURANT_TERM,
    ambience_flags,
    attribute_flags,
    filter_category,
    finalize_restaurants,
)
from venuemart.schemas import BUSINESSES
from venuemart.sources.stages import read_stage, write_stage

log = logging.getLogger(__name__)

STAGES = ("restaurants_filtered", "attributes_added", "ambience_added", "final")


@dataclass
class StepReport:
    """What one step did: ``written`` its stage, or ``stopped`` with a reason."""

    step: str
    status: str
    location: str
    reason: str = ""


@dataclass
class RestaurantJob:
    """Runs the four steps against stages below ``stage_root``.

    ``format`` is the stage file format (Parquet by default, JSON lines as an option) and
    ``single_file`` writes each stage as one file, for small outputs. ``attribute_mode`` and
    ``none_as_null`` choose the flag rules (see :mod:`venuemart.operators.business`), and
    ``keep_helpers`` keeps the intermediate JSON, struct and map columns in the stages.
    """

    spark: SparkSession
    stage_root: str
    format: str = "parquet"
    single_file: bool = False
    attribute_mode: str = "presence"
    none_as_null: bool = False
    keep_helpers: bool = False
    term: str = RESTAURANT_TERM
    reports: list[StepReport] = field(default_factory=list)
    _schemas: dict[str, T.StructType] = field(default_factory=dict, repr=False)

    def location(self, stage: str) -> str:
        return f"{self.stage_root.rstrip('/')}/{stage}"

    # Each step as a pure transform of the previous stage's rows.
    def _filter(self, df: DataFrame) -> DataFrame:
        return filter_category(df, term=self.term)

    def _attributes(self, df: DataFrame) -> DataFrame:
        return attribute_flags(df, mode=self.attribute_mode, keep_helpers=self.keep_helpers)

    def _ambience(self, df: DataFrame) -> DataFrame:
        return ambience_flags(df, none_as_null=self.none_as_null, keep_helpers=self.keep_helpers)

    def _final(self, df: DataFrame) -> DataFrame:
        return finalize_restaurants(df)

    def _steps(self):
        return [self._filter, self._attributes, self._ambience, self._final]

    def schema(self, stage: str) -> T.StructType:
        """Declared schema of a stage, derived by analysing the steps over an empty input."""
        if not self._schemas:
            df = self.spark.createDataFrame([], BUSINESSES)
            for name, step in zip(STAGES, self._steps()):
                df = step(df)
                self._schemas[name] = df.schema
        return self._schemas[stage]

    def read(self, stage: str, check_empty: bool = True) -> DataFrame | None:
        """A stage read back with its declared schema, or ``None`` when missing or empty."""
        return read_stage(
            self.spark, self.location(stage), self.schema(stage), format=self.format, check_empty=check_empty
        )

    def _write(self, stage: str, df: DataFrame) -> None:
        write_stage(df, self.location(stage), format=self.format, single_file=self.single_file)
        self.reports.append(StepReport(stage, "written", self.location(stage)))

    def filter_step(self, businesses: DataFrame) -> DataFrame:
        """Step 1: write ``restaurants_filtered`` and return its rows."""
        self._write(STAGES[0], self._filter(businesses))
        return self.read(STAGES[0], check_empty=False)

    def _advance(self, index: int, check_empty: bool = True) -> bool:
        """Run step ``index`` from the previous stage; False when that stage is missing or empty."""
        source, target = STAGES[index - 1], STAGES[index]
        df = self.read(source, check_empty=check_empty)
        if df is None:
            reason = f"input stage {source} is missing or empty"
            log.warning("step %s stopped: %s", target, reason)
            self.reports.append(StepReport(target, "stopped", self.location(target), reason))
            return False
        self._write(target, self._steps()[index](df))
        return True

    def _next_step(self, index: int) -> DataFrame | None:
        if not self._advance(index):
            return None
        return self.read(STAGES[index], check_empty=False)

    def attribute_step(self) -> DataFrame | None:
        """Step 2, from ``restaurants_filtered``; ``None`` when stopped."""
        return self._next_step(1)

    def ambience_step(self) -> DataFrame | None:
        """Step 3, from ``attributes_added``; ``None`` when stopped."""
        return self._next_step(2)

    def final_step(self) -> DataFrame | None:
        """Step 4, from ``ambience_added``; ``None`` when stopped."""
        return self._next_step(3)

    def run(self, businesses: DataFrame) -> DataFrame | None:
        """All four steps; the final stage read back, or ``None`` when a step stopped.

        Every step after the filter keeps its input rows one for one, so only the filtered stage
        is checked for rows; the later steps run without another check.
        """
        self._write(STAGES[0], self._filter(businesses))
        return self._continue(1)

    def _continue(self, start: int) -> DataFrame | None:
        for index in range(start, len(STAGES)):
            if not self._advance(index, check_empty=index == start):
                return None
        return self.read(STAGES[-1], check_empty=False)

    def last_complete_stage(self) -> int:
        """Index of the last stage that is complete and belongs to the latest run; -1 if there is none.

        A stage is complete once Spark has marked its write as ended. A stage older than one before
        it was left by an earlier run.
        """
        last, written = -1, 0
        for index, stage in enumerate(STAGES):
            fs, marker = file_system(self.spark, f"{self.location(stage)}/_SUCCESS")
            if fs.exists(marker):
                time = fs.getFileStatus(marker).getModificationTime()
                if time < written:
                    break
                last, written = index, time
        return last

    def resume(self, businesses: DataFrame | None = None) -> DataFrame | None:
        """Continue from the last complete stage; earlier stages are left untouched.

        When no stage is complete the job starts over from ``businesses``. Resuming a finished
        job returns its final stage unchanged.
        """
        start = self.last_complete_stage()
        if start == -1:
            if businesses is None:
                raise ValueError("no complete stage to resume from and no businesses given")
            return self.run(businesses)
        if start == len(STAGES) - 1:
            return self.read(STAGES[-1], check_empty=False)
        return self._continue(start + 1)
