"""The audience pipeline wired from one data folder.

:class:`Audience` reads the input tables once per instance (declared schemas) and exposes each
pipeline stage as a lazily built DataFrame: eligible members, the segment table, Wi-Fi flags,
latest affluence, decision makers and dual-SIM devices. Building a stage only extends the
logical plan; nothing runs until a report is acted on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthscope.operators import enrichment as en
from hearthscope.operators import segmentation as sg
from hearthscope.operators.skew import SkewSettings, hot_keys
from hearthscope.sources.tables import read_months, read_table

# Reference date for device age in the standard reports.
REPORT_AS_OF = dt.date(2024, 10, 1)


class Audience:
    """Lazily built stages of the segmentation and enrichment pipeline over ``data_dir``.

    ``months`` names the months to read of a feed, which then lies in ``data_dir`` as one folder per
    month; other tables are single Parquet tables. ``segments`` takes the place of a segmentation,
    for instance the stored segment table. ``age_column`` is the column of ``ages`` with the bands.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_AS_OF,
                 skew: SkewSettings | None = None, segments: DataFrame | None = None,
                 months: Mapping[str, Sequence[str]] | None = None, age_column: str = sg.LABEL):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.skew = skew or SkewSettings.from_session(spark)
        self.months = months or {}
        self.age_column = age_column
        self._segments = segments

    def table(self, name: str) -> DataFrame:
        if name in self.months:
            return read_months(self.spark, self.data_dir, name, self.months[name])
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def households(self) -> DataFrame:
        return self.table("households")

    @cached_property
    def ages(self) -> DataFrame:
        return self.table("ages")

    @cached_property
    def telco(self) -> DataFrame:
        return self.table("telco")

    @cached_property
    def affluence(self) -> DataFrame:
        return self.table("affluence")

    @cached_property
    def apps(self) -> DataFrame:
        return self.table("app_usage")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("segment_rules")

    @cached_property
    def members(self) -> DataFrame:
        return sg.eligible_members(self.households)

    @property
    def has_stored_segments(self) -> bool:
        return self._segments is not None

    @cached_property
    def hot(self) -> DataFrame:
        """Device ids listed in so many household rows that joins on them must be split."""
        rows = self.members if self._segments is None else self._segments
        return hot_keys(rows, "ifa", self.skew.min_rows, self.skew.max_keys, self.skew.sample)

    @property
    def buckets(self) -> int:
        return self.skew.buckets

    @property
    def _pairs(self) -> DataFrame | None:
        """Households and their devices from the household table, which spares a second segmentation."""
        return None if self.has_stored_segments else self.members

    @cached_property
    def segments(self) -> DataFrame:
        if self._segments is not None:
            return self._segments
        return sg.segment_members(self.members, self.ages, sg.DEFAULT_RULES, self.skew, self.age_column)

    @cached_property
    def connections(self) -> DataFrame:
        """Weighted connection entries (one row per entry, or their rollup once materialized)."""
        return en.weighted_connections(self.telco)

    @cached_property
    def wifi(self) -> DataFrame:
        return en.household_wifi_flags(self.segments, self.connections, self.hot, self.buckets, pairs=self._pairs)

    @cached_property
    def latest(self) -> DataFrame:
        return en.latest_affluence(self.affluence)

    @cached_property
    def enriched(self) -> DataFrame:
        """Segment rows with Wi-Fi flag, latest affluence and household rank, in one pass."""
        return en.enrich_households(self.segments, self.connections, self.latest, self.hot, self.buckets, self._pairs)

    @cached_property
    def decision_makers(self) -> DataFrame:
        return en.decision_maker_rows_of(self.enriched)

    @cached_property
    def roles(self) -> DataFrame:
        """Segment rows with affluence and role but no Wi-Fi flag, for reports that need only
        roles: ranked from the segment rows and latest affluence alone, without the telco feed."""
        return en.decision_makers(self.segments, self.latest, self.hot, self.buckets, self._pairs)

    @cached_property
    def wifi_with_roles(self) -> DataFrame:
        """Wi-Fi flags taken from the same pass as the decision makers, for reports using both."""
        return en.wifi_rows_of(self.enriched)

    @cached_property
    def dual_sim(self) -> DataFrame:
        return en.dual_sim_devices(self.connections)
