"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds one Parquet table per input (``households``, ``ages``, ``telco``,
``affluence``, ``app_usage``, ``segment_rules``). Device ages use the report date
:data:`~hearthscope.plans.audience.REPORT_AS_OF`.

Reports defined over the Wi-Fi-flagged or ranked segment rows read only what they need: the
flagged rows are the segment rows plus ``has_wifi``, so reports that never look at the flag
read the segment rows, and reports that need only roles rank without the Wi-Fi pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.operators import age_model as am
from hearthscope.operators import approx as ap
from hearthscope.operators import campaigns as cp
from hearthscope.operators import carriers as ca
from hearthscope.operators import enrichment as en
from hearthscope.operators import graph as gr
from hearthscope.operators import history as hs
from hearthscope.operators import insights as ins
from hearthscope.operators import lookalikes as lk
from hearthscope.operators import profiles as pf
from hearthscope.operators import quality as qa
from hearthscope.operators import reports as rp
from hearthscope.operators import segmentation as sg
from hearthscope.plans import history, jobs
from hearthscope.plans.audience import Audience
from hearthscope.session import checkpoint_dir, work_folder
from hearthscope.sources.sinks import write_months, write_table
from hearthscope.sources.tables import table_path
from hearthscope import streaming as st
from hearthscope.streaming.sources import read_stream

# Months that the monthly deck reads of each feed, and those that are delivered.
DECK_MONTHS = {
    "telco": ("202404", "202405"),
    "affluence": ("202404", "202405", "202406"),
    "app_usage": ("202404", "202405", "202406"),
}
DELIVERED_MONTHS = ("202404", "202405", "202406")


# ------------------------------------------------------------ segmentation


def eligible_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households of size 1-9 flattened to one row per listed member device."""
    return Audience(spark, data_dir).members


def segment_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table: member devices with their life-stage segments."""
    return Audience(spark, data_dir).segments


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households and devices per segment."""
    return sg.segment_sizes(Audience(spark, data_dir).segments)


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households, segment rows, segmented households and devices in one row."""
    a = Audience(spark, data_dir)
    return sg.segment_totals(a.members, a.segments)


def _segment(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return sg.filter_segment(Audience(spark, data_dir).segments, name)

    query.__name__ = f"{name}_segment"
    query.__doc__ = f"Rows of the segment table in segment {name}."
    return query


extended_family_segment = _segment("extended_family")
nuclear_family_segment = _segment("nuclear_family")
starting_family_segment = _segment("starting_family")
empty_nesters_segment = _segment("empty_nesters")
housemates_segment = _segment("housemates")
couples_segment = _segment("couples")
singles_segment = _segment("singles")


def rule_driven_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment households with the enabled rules of the rules table."""
    a = Audience(spark, data_dir)
    return sg.segment_members(a.members, a.ages, sg.rules_from_table(a.rules), a.skew)


# ------------------------------------------------------------ enrichment


def connection_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per connection entry with the device columns repeated."""
    return en.connection_entries(Audience(spark, data_dir).telco)


def device_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in months of each distinct (device, release text)."""
    a = Audience(spark, data_dir)
    return en.device_age(a.telco, a.as_of)


def household_wifi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rows with the household's Wi-Fi flag."""
    return Audience(spark, data_dir).wifi


def latest_affluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's newest monthly affluence record."""
    return Audience(spark, data_dir).latest


def decision_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rows ranked by affluence within each household, with roles."""
    return Audience(spark, data_dir).decision_makers


def dual_sim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen on more than one mobile carrier."""
    return Audience(spark, data_dir).dual_sim


# ------------------------------------------------------------ reports


def role_counts(spark, data_dir):
    """Distinct households and devices per segment and role."""
    return rp.role_counts(Audience(spark, data_dir).roles)


def avg_household_size(spark, data_dir):
    """Mean household size per segment, weighted by member rows."""
    return rp.avg_household_size(Audience(spark, data_dir).segments)


def affluence_distribution(spark, data_dir):
    """Segment devices per affluence class, largest first."""
    a = Audience(spark, data_dir)
    return rp.affluence_distribution(a.segments, a.roles)


def top_states(spark, data_dir):
    """States with the most households reached through each segment's devices."""
    a = Audience(spark, data_dir)
    return rp.top_states(a.segments, a.roles, hot=a.hot, buckets=a.buckets)


def known_state_households(spark, data_dir):
    """Households per segment with a known home state."""
    return rp.known_state_households(Audience(spark, data_dir).segments)


def dm_carriers(spark, data_dir):
    """Mobile carriers of decision makers by distinct devices."""
    a = Audience(spark, data_dir)
    return rp.dm_carriers(a.roles, a.connections)


def member_carriers(spark, data_dir):
    """Mobile carriers of members by distinct devices."""
    a = Audience(spark, data_dir)
    return rp.member_carriers(a.roles, a.connections)


def dual_sim_households(spark, data_dir):
    """Households per segment with a dual-SIM device."""
    a = Audience(spark, data_dir)
    return rp.dual_sim_households(a.segments, a.dual_sim, 1, a.hot, a.buckets)


def dm_device_age(spark, data_dir):
    """Mean device age of decision makers per segment."""
    a = Audience(spark, data_dir)
    return rp.dm_device_age(a.roles, a.connections, a.as_of)


def member_device_age(spark, data_dir):
    """Mean device age of members per segment."""
    a = Audience(spark, data_dir)
    return rp.member_device_age(a.roles, a.connections, a.as_of)


def dm_device_categories(spark, data_dir):
    """Decision-maker devices per device category."""
    a = Audience(spark, data_dir)
    return rp.dm_device_categories(a.roles, a.connections)


def dm_device_vendors(spark, data_dir):
    """Decision-maker devices per vendor, largest first."""
    a = Audience(spark, data_dir)
    return rp.dm_device_vendors(a.roles, a.connections)


def dm_platforms(spark, data_dir):
    """Decision-maker devices per platform."""
    a = Audience(spark, data_dir)
    return rp.dm_platforms(a.roles, a.connections)


def member_device_categories(spark, data_dir):
    """Member connection rows per device category."""
    a = Audience(spark, data_dir)
    return rp.member_device_categories(a.roles, a.connections)


def member_platforms(spark, data_dir):
    """Member connection rows per platform."""
    a = Audience(spark, data_dir)
    return rp.member_platforms(a.roles, a.connections)


def member_device_vendors(spark, data_dir):
    """Member connection rows per vendor, largest first."""
    a = Audience(spark, data_dir)
    return rp.member_device_vendors(a.roles, a.connections)


def dm_top_apps(spark, data_dir):
    """Decision makers' app categories by activity."""
    a = Audience(spark, data_dir)
    return rp.dm_top_apps(a.roles, a.apps)


def dm_app_total(spark, data_dir):
    """Decision makers' total app activity per segment."""
    a = Audience(spark, data_dir)
    return rp.dm_app_total(a.roles, a.apps)


def member_top_apps(spark, data_dir):
    """Members' app categories by activity."""
    a = Audience(spark, data_dir)
    return rp.member_top_apps(a.roles, a.apps)


def member_app_total(spark, data_dir):
    """Members' total app activity per segment."""
    a = Audience(spark, data_dir)
    return rp.member_app_total(a.roles, a.apps)


def connection_counts(spark, data_dir):
    """Wi-Fi and cellular connection counters per segment."""
    a = Audience(spark, data_dir)
    return rp.connection_counts(a.segments, a.connections)


def traffic_by_connection_type(spark, data_dir):
    """Connection activity per segment and connection type."""
    a = Audience(spark, data_dir)
    return rp.traffic_by_connection_type(a.segments, a.connections)


def home_isps(spark, data_dir):
    """Home internet providers per segment by distinct devices."""
    a = Audience(spark, data_dir)
    return rp.home_isps(a.segments, a.connections)


def no_wifi_connection_types(spark, data_dir):
    """Connection types seen in households flagged as lacking Wi-Fi."""
    a = Audience(spark, data_dir)
    return rp.no_wifi_connection_types(a.wifi, a.connections)


def no_wifi_reach(spark, data_dir):
    """Devices and households per segment without Wi-Fi."""
    a = Audience(spark, data_dir)
    return rp.no_wifi_reach(a.wifi, a.connections, a.hot, a.buckets)



# ------------------------------------------------------------ cross-segment analyses


def segment_overlap(spark, data_dir):
    """Households and devices shared by each pair of segments."""
    return ins.segment_overlap(Audience(spark, data_dir).segments)


def shared_devices(spark, data_dir):
    """Devices listed in more than one household."""
    return ins.shared_devices(Audience(spark, data_dir).members)


def state_segment_counts(spark, data_dir):
    """Households per folded home state and segment."""
    return ins.state_segment_counts(Audience(spark, data_dir).segments)


def carrier_reach_by_month(spark, data_dir):
    """Segment devices per month and mobile carrier."""
    a = Audience(spark, data_dir)
    return ins.carrier_reach_by_month(a.segments, a.connections)


def device_release_cohorts(spark, data_dir):
    """Segment devices per handset release year."""
    a = Audience(spark, data_dir)
    return ins.device_release_cohorts(a.segments, a.telco)


def segment_app_affinity(spark, data_dir):
    """App category shares of each segment relative to all segmented devices."""
    a = Audience(spark, data_dir)
    return ins.segment_app_affinity(a.segments, a.apps)


def segment_scorecard(spark, data_dir):
    """One summary row per segment."""
    a = jobs.enrich_once(Audience(spark, data_dir))
    return ins.segment_scorecard(a.wifi_with_roles, a.decision_makers, a.dual_sim, a.hot, a.buckets)


def age_column_impact(spark, data_dir):
    """Segment sizes by the label column of the age feed, by its prediction column, and by both."""
    a = Audience(spark, data_dir)
    return ins.age_column_impact(a.members, a.ages, skew=a.skew)


def feed_coverage(spark, data_dir):
    """Devices per segment and feed, those the feed knows, and those it knows by another spelling."""
    a = Audience(spark, data_dir)
    return ins.feed_coverage(a.segments, {"ages": a.ages, "telco": a.telco, "affluence": a.affluence, "app_usage": a.apps})


def carrier_switching(spark, data_dir):
    """Segment devices per month and move between main mobile carriers, stayers included."""
    a = Audience(spark, data_dir)
    return ca.carrier_switching(a.segments, a.telco)


def inferred_home_states(spark, data_dir):
    """Home states voted by members' affluence records, for households that state none."""
    a = Audience(spark, data_dir)
    return ins.inferred_home_states(a.households, a.latest, a.hot, a.buckets)


# ------------------------------------------------------------ snapshots over time


def segment_migration(spark, data_dir, before="202404", after="202406"):
    """Households whose segments differ between two snapshots, with both lists of segments."""
    a = Audience(spark, data_dir)
    return hs.segment_migration(a.table("household_snapshots"), a.ages, before, after, a.skew)


def segment_history(spark, data_dir):
    """Households' segments with the periods they held, kept in a stored table to which the
    snapshots are added one by one."""
    a = Audience(spark, data_dir)
    snapshots, table = a.table("household_snapshots"), work_folder(spark, "segment-history")
    for row in snapshots.select("snapshot").distinct().orderBy("snapshot").collect():
        history.load_snapshot(spark, table, row.snapshot, snapshots.where(F.col("snapshot") == row.snapshot), a.ages, a.skew)
    return history.read_history(spark, table)


# ------------------------------------------------------------ targeting outputs


def audience_cube(spark, data_dir):
    """Audience sizes for every combination of segment, state, affluence and home Wi-Fi."""
    return cp.audience_cube(Audience(spark, data_dir).enriched)


def campaign_test_groups(spark, data_dir):
    """Segmented households split into a campaign and a control group that share no device."""
    return cp.campaign_test_groups(Audience(spark, data_dir).segments)


def app_media_plan(spark, data_dir):
    """App categories per segment in the order in which each adds most new devices."""
    checkpoint_dir(spark)
    a = Audience(spark, data_dir)
    return cp.app_media_plan(a.segments, a.apps)


def family_plan_leads(spark, data_dir):
    """Households split between mobile carriers, with the devices each carrier could win over."""
    a = Audience(spark, data_dir)
    return ca.family_plan_leads(a.members, a.telco)


def carrier_churn_scores(spark, data_dir, as_of="202405"):
    """How likely each device is to change its main mobile carrier in the month after ``as_of``."""
    return ca.carrier_churn_scores(Audience(spark, data_dir).telco, as_of)


def empty_nester_lookalikes(spark, data_dir):
    """Devices outside every segment, scored by likeness to empty nesters."""
    a = Audience(spark, data_dir)
    checkpoint_dir(spark)
    return lk.lookalikes(a.segments, a.telco, a.affluence, a.apps, "empty_nesters")


def household_targeting_profile(spark, data_dir):
    """One targeting row per segmented household."""
    a = jobs.enrich_once(Audience(spark, data_dir))
    return pf.household_targeting_profile(a.wifi_with_roles, a.decision_makers, a.dual_sim, a.hot, a.buckets)


def device_profile(spark, data_dir):
    """One row per segmented device with bands, affluence, dual-SIM flag and app activity."""
    a = Audience(spark, data_dir)
    return pf.device_profile(a.segments, a.ages, a.latest, a.dual_sim, a.apps)


def segment_audience_export(spark, data_dir):
    """Decision-maker devices of the nuclear and starting family segments."""
    return pf.segment_audience_export(Audience(spark, data_dir).roles)


# ------------------------------------------------------------ quality


def snapshot_inventory(spark, data_dir):
    """Rows and devices per source and period."""
    a = Audience(spark, data_dir)
    return qa.snapshot_inventory(a.ages, a.telco, a.affluence, a.apps)


def late_arrivals_report(spark, data_dir):
    """Late rows per monthly feed and month."""
    a = Audience(spark, data_dir)
    return qa.late_arrivals_report(a.telco, a.apps)


def input_quality_report(spark, data_dir):
    """Rows breaking each input assumption, per table and check."""
    a = Audience(spark, data_dir)
    return qa.input_quality_report({"households": a.households, "ages": a.ages, "telco": a.telco,
                                    "affluence": a.affluence, "app_usage": a.apps})


def segment_table_checks(spark, data_dir):
    """Violations of the laws the reports rely on (all 0 for a correct build)."""
    a = jobs.enrich_once(Audience(spark, data_dir))
    return qa.segment_table_checks(a.segments, a.decision_makers, a.wifi_with_roles, a.connections, a.hot, a.buckets)


# ------------------------------------------------------------ approximate sizing


def approx_segment_sizes(spark, data_dir):
    """Estimated households and devices per segment."""
    return ap.approx_segment_sizes(Audience(spark, data_dir).segments)


def approx_carrier_reach(spark, data_dir):
    """Estimated segment devices per mobile carrier."""
    a = Audience(spark, data_dir)
    pairs = rp.segment_devices(a.segments).join(rp.entry_values(a.connections, "carrier", en.CELLULAR), "ifa")
    return ap.approx_reach(pairs, "carrier")


def approx_app_reach(spark, data_dir):
    """Estimated segment devices per app category."""
    a = Audience(spark, data_dir)
    pairs = rp.segment_devices(a.segments).join(a.apps.select("ifa", "app_l1_name").distinct(), "ifa")
    return ap.approx_reach(pairs, "app_l1_name")


def approx_device_age_quantiles(spark, data_dir):
    """Quartiles of device age per segment."""
    a = Audience(spark, data_dir)
    return ap.device_age_quartiles(a.segments, a.connections, a.as_of)


# ------------------------------------------------------------ graph and model


def household_device_clusters(spark, data_dir):
    """Households linked through shared devices, with cluster id and size."""
    a = Audience(spark, data_dir)
    return gr.household_device_clusters(a.members)


def age_band_model(spark, data_dir):
    """Predicted age bands for unlabelled and held-out devices."""
    a = Audience(spark, data_dir)
    return am.age_band_model(a.ages, a.telco, a.apps)


# ------------------------------------------------------------ streaming


def streaming_latest_affluence(spark, data_dir):
    """Latest affluence per device, maintained by a streaming upsert job over the affluence feed."""
    root = work_folder(spark, "latest-affluence")
    feed = read_stream(spark, table_path(data_dir, "affluence"), "affluence")
    st.run_latest_affluence(feed, f"{root}/table", f"{root}/checkpoint")
    return st.read_latest_table(spark, f"{root}/table")


def streaming_connection_type_totals(spark, data_dir):
    """Running connection activity per month and type from the device feed, late rows set apart."""
    root = work_folder(spark, "connection-type-totals")
    feed = read_stream(spark, table_path(data_dir, "telco"), "telco")
    st.run_totals(st.connection_type_totals(feed), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def streaming_app_usage_totals(spark, data_dir):
    """Running app activity per month and category from the app feed, late rows set apart."""
    root = work_folder(spark, "app-usage-totals")
    feed = read_stream(spark, table_path(data_dir, "app_usage"), "app_usage")
    st.run_totals(st.app_usage_totals(feed), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def streaming_dual_sim_devices(spark, data_dir):
    """Dual-SIM devices detected as connection records stream in."""
    root = work_folder(spark, "dual-sim")
    feed = read_stream(spark, table_path(data_dir, "telco"), "telco")
    st.run_dual_sim(feed, f"{root}/table", f"{root}/checkpoint")
    return st.read_dual_sim_table(spark, f"{root}/table")


# ------------------------------------------------------------ the whole deck


def segment_deck(spark, data_dir):
    """Every per-segment statistic of the audience deck as one long table, computed from
    checkpointed segment, Wi-Fi, affluence and decision-maker stages."""
    return jobs.segment_deck(jobs.materialize(Audience(spark, data_dir)))


def monthly_deck(spark, data_dir):
    """Every report of the audience deck from the stored segment table and chosen monthly folders
    of each feed, as one long table."""
    folder = work_folder(spark, "monthly-deck")
    a = Audience(spark, data_dir)
    write_table(a.segments, f"{folder}/segments")
    for feed in DECK_MONTHS:
        write_months(a.table(feed), f"{folder}/feeds/{feed}", DELIVERED_MONTHS)
    return jobs.run_monthly_deck(spark, f"{folder}/feeds", f"{folder}/segments", DECK_MONTHS, f"{folder}/deck")


def home_isp_households(spark, data_dir):
    """Households per segment and home internet provider, largest first."""
    a = Audience(spark, data_dir)
    return ins.home_isp_households(a.segments, a.connections, hot=a.hot, buckets=a.buckets)


def segment_app_trend(spark, data_dir):
    """Monthly app activity per segment and category."""
    a = Audience(spark, data_dir)
    return ins.segment_app_trend(a.segments, a.apps)
