"""Shared derived tables of one run: dimensions and the validated feed, built once.

``CaseData`` wraps the raw inputs and derives, lazily and at most once per instance,
the dimension tables and the validated feed that the reports and share jobs need.
Dimension tables come from the small reference files. Each is computed once and stored in
the shared folder; its measured size decides whether it is hinted for broadcast, and every
later join reads the stored copy. So is the daily cube of the feed, whose lineage is long.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import dimensions as dims
from epiframe.operators.keys import BROADCAST_BYTES, broadcast_if_small
from epiframe.operators.timeseries import daily_cube
from epiframe.operators.validation import report_facts
from epiframe.plans.ingest import FeedLoad, load_feed
from epiframe.plans.reports import eligible_districts
from epiframe.sources.inputs import RawInputs
from epiframe.sources.store import TableStore, materialize


class CaseData:
    """Raw inputs plus their derived dimensions and validated feed."""

    def __init__(self, spark: SparkSession, inputs: RawInputs | None, broadcast_bytes: int = BROADCAST_BYTES):
        self.spark = spark
        self.inputs = inputs
        self.broadcast_bytes = broadcast_bytes

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "CaseData":
        return cls(spark, RawInputs.from_folder(spark, folder))

    @classmethod
    def from_store(cls, store: TableStore) -> "CaseData":
        """Published dimensions and reports, for reports that read no raw input."""
        data = cls(store.spark, None)
        dimensions = {"groups": "demographic_groups"} | {n: n for n in ("states", "districts", "population")}
        for attribute, table in dimensions.items():
            setattr(data, attribute, broadcast_if_small(store.table(table)))
        data.facts = store.table("report_facts")
        return data

    # -------------------------------------------------------------- size checks

    def small(self, df: DataFrame) -> DataFrame:
        """Store a table derived from the reference files once, and broadcast it if it fits.

        Every join reads this instance's stored copy, whatever its size; another instance
        reads the files afresh and so sees replaced ones.
        """
        return broadcast_if_small(materialize(df), self.broadcast_bytes)

    # -------------------------------------------------------------- dimensions

    @cached_property
    def states(self) -> DataFrame:
        return self.small(dims.dim_states(self.inputs.postal_codes))

    @cached_property
    def districts(self) -> DataFrame:
        return self.small(dims.dim_districts(self.inputs.postal_codes, self.states))

    @cached_property
    def postal_areas(self) -> DataFrame:
        return dims.dim_postal_areas(self.inputs.postal_codes)

    @cached_property
    def district_postal(self) -> DataFrame:
        return dims.bridge_district_postal(self.inputs.postal_codes, self.districts)

    @cached_property
    def groups(self) -> DataFrame:
        return self.small(dims.dim_demographic_groups(self.inputs.demographic_groups))

    @cached_property
    def population(self) -> DataFrame:
        return self.small(dims.load_population(self.inputs.population_wide, self.districts, self.groups))

    @cached_property
    def eligible(self) -> DataFrame:
        """Districts that unfiltered reports cover, with their state and total population."""
        return self.small(eligible_districts(self.districts, self.states, self.population, None))

    # -------------------------------------------------------------- feed

    @cached_property
    def feed(self) -> FeedLoad:
        return load_feed(self.inputs.case_feed, self.districts, self.groups)

    @cached_property
    def facts(self) -> DataFrame:
        return self.feed.facts

    @cached_property
    def facts_with_onset(self) -> DataFrame:
        """Accepted reports with the day on which the illness began, where it is known."""
        feed = load_feed(self.inputs.case_feed, self.districts, self.groups, with_onset=True)
        return report_facts(feed.winners, "onset_date")

    @cached_property
    def cube(self) -> DataFrame:
        """Accepted reports summed per district, group and day, stored once.

        Bounded by districts x groups x calendar days whatever the feed size, so every
        report and share job reads this small table instead of the feed; the feed is
        scanned, validated and deduplicated exactly once per instance.
        """
        return materialize(daily_cube(self.facts))
