"""Cross-segment analyses: overlap between segments, shared devices, state and release-year
breakdowns, monthly carrier reach, app affinity, a one-row-per-segment scorecard, and how segments
depend on the age column, on the spelling of device ids and on missing home states."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import fold_state, release_year
from hearthscope.operators.enrichment import CELLULAR, DECISION_MAKER, WIFI
from hearthscope.operators.reports import (
    device_app_totals,
    dual_sim_households,
    entry_values,
    per_segment,
    segment_device_rows,
    segment_devices,
    segment_list,
    top_per_segment,
)
from hearthscope.operators.segmentation import (
    DEFAULT_RULES,
    LABEL,
    PREDICTION,
    SEGMENTS,
    SegmentRule,
    age_band,
    bands_of,
    validate_rules,
    with_segment_names,
)
from hearthscope.operators.skew import SkewSettings, hot_keys, salted_join


def _segment_bit(segment: Column) -> Column:
    """Bit ``2^i`` for the i-th of the seven segments, 0 for any other name."""
    bit = F.lit(0)
    for i, s in reversed(list(enumerate(SEGMENTS))):
        bit = F.when(segment == F.lit(s), F.lit(1 << i)).otherwise(bit)
    return bit


def _pair_masks() -> Column:
    """The 21 unordered segment pairs (alphabetical) with the bit mask of both segments."""
    index = {s: i for i, s in enumerate(SEGMENTS)}
    pairs = combinations(sorted(SEGMENTS), 2)
    return F.array(*[
        F.struct(F.lit(a).alias("segment_a"), F.lit(b).alias("segment_b"),
                 F.lit((1 << index[a]) | (1 << index[b])).alias("bits"))
        for a, b in pairs
    ])


def _shared_counts(segments: DataFrame, key: str, name: str) -> DataFrame:
    """Per segment pair, distinct non-null ``key`` values present in both segments.

    Each key's segments become one bit mask (at most 2^7 distinct masks), masks are counted, and
    only then expanded to the pairs they contain, so no key is ever paired with itself.
    """
    masks = (
        segments.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.bit_or(_segment_bit(F.col("segment"))).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    contained = F.filter(_pair_masks(), lambda p: (F.col("mask").bitwiseAND(p["bits"])) == p["bits"])
    pairs = masks.select(F.explode(contained).alias("p"), "n")
    return pairs.groupBy(F.col("p.segment_a").alias("segment_a"), F.col("p.segment_b").alias("segment_b")) \
        .agg(F.sum("n").alias(name))


def segment_overlap(segments: DataFrame) -> DataFrame:
    """Households and devices shared by each of the 21 pairs of segments (0 if none)."""
    spark = segments.sparkSession
    all_pairs = spark.createDataFrame(list(combinations(sorted(SEGMENTS), 2)), "segment_a string, segment_b string")
    households = _shared_counts(segments, "household_id", "households")
    devices = _shared_counts(segments, "ifa", "devices")
    out = all_pairs.join(F.broadcast(households), ["segment_a", "segment_b"], "left") \
        .join(F.broadcast(devices), ["segment_a", "segment_b"], "left")
    return out.select(
        "segment_a", "segment_b",
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )


def shared_devices(members: DataFrame) -> DataFrame:
    """Devices listed in two or more distinct households, with how many."""
    counts = members.where(F.col("ifa").isNotNull()).groupBy("ifa") \
        .agg(F.count_distinct("household_id").alias("households"))
    return counts.where(F.col("households") >= 2)


def state_segment_counts(segments: DataFrame) -> DataFrame:
    """Distinct households per folded home state and segment."""
    rows = segments.select(fold_state("home_state").alias("state"), "segment", "household_id")
    return rows.groupBy("state", "segment").agg(F.count_distinct("household_id").alias("households"))


def carrier_reach_by_month(segments: DataFrame, connections: DataFrame) -> DataFrame:
    """Distinct segment devices per (segment, month, mobile carrier)."""
    carriers = entry_values(connections, "carrier", CELLULAR, extra=("month",))
    joined = segment_devices(segments).join(carriers, "ifa")
    return joined.groupBy("segment", "month", "carrier").agg(F.count(F.lit(1)).alias("devices"))


def device_release_cohorts(segments: DataFrame, telco: DataFrame) -> DataFrame:
    """Distinct segment devices per release year of their handset (null when unparseable)."""
    years = telco.select("ifa", release_year("device_year_released").alias("release_year")).distinct()
    joined = segment_devices(segments).join(years, "ifa")
    return joined.groupBy("segment", "release_year").agg(F.count(F.lit(1)).alias("devices"))


def segment_app_affinity(segments: DataFrame, apps: DataFrame) -> DataFrame:
    """Each segment's share of activity per app category relative to all segmented devices.

    brq counts each app row once per segment whose devices include its device; share divides by
    the segment's total over non-null categories; affinity divides the share by the same share
    over the union of all segments' devices.
    """
    per_device = device_app_totals(apps.where(F.col("app_l1_name").isNotNull()))
    devices = segment_devices(segments)
    by_segment = devices.join(per_device, "ifa").groupBy("segment", "app_l1_name").agg(F.sum("brq").alias("brq"))
    by_segment = by_segment.where(F.col("brq").isNotNull())
    everyone = devices.select("ifa").distinct().join(per_device, "ifa") \
        .groupBy("app_l1_name").agg(F.sum("brq").alias("all_brq"))
    # ``everyone`` holds one row per app category, so its grand total is a window over a
    # handful of already aggregated rows.
    everyone = everyone.withColumn("all_share", F.try_divide(F.col("all_brq"), F.sum("all_brq").over(Window.partitionBy())))
    seg_total = F.sum("brq").over(Window.partitionBy("segment"))
    shares = by_segment.withColumn("share", F.try_divide(F.col("brq").cast("double"), seg_total.cast("double")))
    out = shares.join(everyone, "app_l1_name", "left")
    return out.select(
        "segment", "app_l1_name", F.col("brq").cast("long").alias("brq"), "share",
        F.try_divide(F.col("share"), F.col("all_share")).alias("affinity"),
    )


def segment_scorecard(wifi_rows: DataFrame, dm_rows: DataFrame, dual_sim: DataFrame,
                      hot: DataFrame | None = None, buckets: int = 1) -> DataFrame:
    """One summary row per segment: reach, mean size, known states, Wi-Fi split, dual-SIM and
    decision-maker households."""
    hh = F.col("household_id")
    main = wifi_rows.groupBy("segment").agg(
        F.count_distinct(hh).alias("households"),
        F.count_distinct("ifa").alias("devices"),
        F.avg("household_size").alias("avg_size"),
        F.count_distinct(F.when(F.col("home_state") != F.lit("None"), hh)).alias("known_state_households"),
        F.count_distinct(F.when(F.col("has_wifi") == 1, hh)).alias("wifi_households"),
        F.count_distinct(F.when(F.col("has_wifi") == 0, hh)).alias("no_wifi_households"),
    )
    dual = dual_sim_households(wifi_rows, dual_sim, 1, hot, buckets) \
        .withColumnRenamed("households", "dual_sim_households")
    dms = dm_rows.where(F.col("role") == F.lit(DECISION_MAKER)).groupBy("segment") \
        .agg(F.count_distinct(hh).alias("decision_maker_households"))
    out = segment_list(wifi_rows).join(F.broadcast(main), "segment", "left") \
        .join(F.broadcast(dual), "segment", "left").join(F.broadcast(dms), "segment", "left")
    counts = ["households", "devices", "known_state_households", "wifi_households", "no_wifi_households",
              "dual_sim_households", "decision_maker_households"]
    out = out.fillna(0, subset=counts)
    return out.select("segment", "households", "devices", "avg_size", "known_state_households", "wifi_households",
                      "no_wifi_households", "dual_sim_households", "decision_maker_households")


def home_isp_households(segments: DataFrame, connections: DataFrame, k: int = 20, hot: DataFrame | None = None,
                        buckets: int = 1) -> DataFrame:
    """Distinct households per segment and home internet provider (the carrier of a ``WIFI``
    entry on any of the household's segmented devices), the ``k`` largest per segment."""
    providers = entry_values(connections, "carrier", WIFI)
    rows = segments.where(F.col("ifa").isNotNull()).select("segment", "household_id", "ifa").distinct()
    joined = salted_join(rows, providers, "ifa", "inner", hot, buckets)
    counts = joined.groupBy("segment", "carrier").agg(F.count_distinct("household_id").alias("households"))
    return top_per_segment(counts, "households", "carrier", k)


def segment_app_trend(segments: DataFrame, apps: DataFrame) -> DataFrame:
    """Monthly app activity per segment and category over (segment row, app row) pairs."""
    per_device = apps.groupBy("ifa", "month", "app_l1_name").agg(F.sum("brq_count").alias("brq"))
    joined = segment_device_rows(segments).join(per_device, "ifa")
    return joined.groupBy("segment", "month", "app_l1_name").agg(F.sum(F.col("n") * F.col("brq")).alias("sum_brq"))


def age_column_impact(members: DataFrame, ages: DataFrame, rules: Iterable[SegmentRule] = DEFAULT_RULES,
                      skew: SkewSettings | None = None) -> DataFrame:
    """Households and devices of each segment when bands are read from the label column, when they
    are read from the prediction column, and those that are in the segment either way.

    Both segmentations are made in one pass: a device's bands under either column reach its member
    rows in one join, and both sets of household rules share one window.
    """
    rules = validate_rules(rules)
    wanted = bands_of(rules)
    bands = ages.where(F.col("ifa").isNotNull()).groupBy("ifa").agg(*[
        F.collect_set(F.when(age_band(c).isin(wanted), age_band(c))).alias(f"{c}_bands") for c in (LABEL, PREDICTION)])
    hot = hot_keys(members, "ifa", skew.min_rows, skew.max_keys, skew.sample) if skew else None
    rows = salted_join(members.select("household_id", "household_size", "ifa"), bands, "ifa", "left", hot,
                       skew.buckets if skew else 1)
    for c in (LABEL, PREDICTION):
        rows = with_segment_names(rows, rules, f"{c}_bands", f"{c}_segments")
    # a household may owe its segment to one device under one column and to another under the other,
    # so both flags are gathered per household (and per device) before they are compared
    member_of = F.expr("explode(array_union(label_segments, prediction_segments))")
    tagged = rows.select("household_id", "ifa", "label_segments", "prediction_segments", member_of.alias("segment"))
    keyed = tagged.select("segment", *[F.array_contains(f"{c}_segments", F.col("segment")).alias(c) for c in (LABEL, PREDICTION)],
                          F.expr("inline(array(named_struct('kind', 'households', 'id', household_id), "
                                 "named_struct('kind', 'devices', 'id', ifa)))"))
    per_key = keyed.where(F.col("id").isNotNull()).groupBy("segment", "kind", "id").agg(
        F.bool_or(LABEL).alias(LABEL), F.bool_or(PREDICTION).alias(PREDICTION))
    ways = {LABEL: F.col(LABEL), PREDICTION: F.col(PREDICTION), "common": F.col(LABEL) & F.col(PREDICTION)}
    counts = per_key.groupBy("segment").agg(*[
        F.count_if((F.col("kind") == kind) & way).alias(f"{name}_{kind}") for kind in ("households", "devices")
        for name, way in ways.items()])
    return per_segment(members, counts, dict.fromkeys(counts.columns[1:], 0))


def feed_coverage(segments: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per segment and feed: its devices, those whose id occurs in the feed as it is written, and
    those that occur once surrounding spaces and letter case are ignored on both sides.

    Every id becomes one row with bits for its segments and for the feeds that hold it, so feeds
    are reduced before they meet; spellings of one id then share the feed bits in a window.
    """
    ids = segments.select("ifa", _segment_bit(F.col("segment")).alias("segments"), F.lit(0).alias("feeds"))
    for i, feed in enumerate(feeds.values()):
        ids = ids.unionByName(feed.select("ifa", F.lit(0).alias("segments"), F.lit(1 << i).alias("feeds")))
    per_id = ids.where(F.col("ifa").isNotNull()).groupBy("ifa").agg(
        F.bit_or("segments").alias("segments"), F.bit_or("feeds").alias("found"))
    spellings = Window.partitionBy(F.lower(F.trim("ifa")))
    masks = per_id.withColumn("folded", F.bit_or("found").over(spellings)).where(F.col("segments") != 0) \
        .groupBy("segments", "found", "folded").agg(F.count(F.lit(1)).alias("n"))

    def share(mask: str, entry: Column) -> Column:
        return F.sum(F.when(F.col(mask).bitwiseAND(entry) != 0, F.col("n")).otherwise(0))

    every = segments.sparkSession.createDataFrame(
        [(s, f, 1 << i, 1 << j) for i, s in enumerate(SEGMENTS) for j, f in enumerate(feeds)],
        "segment string, feed string, segment_bit int, feed_bit int")
    # one row per combination of masks, at most 2^7 x 2^4 x 2^4 of them, each with its feeds spelt out
    pairs = masks.withColumn("feed_bit", F.explode(F.array(*[F.lit(1 << j) for j in range(len(feeds))]))) \
        .withColumn("segment_bit", F.explode(F.array(*[F.lit(1 << i) for i in range(len(SEGMENTS))]))) \
        .where(F.col("segments").bitwiseAND(F.col("segment_bit")) != 0)
    counts = pairs.groupBy("segment_bit", "feed_bit").agg(
        F.sum("n").alias("devices"), share("found", F.col("feed_bit")).alias("found_devices"),
        share("folded", F.col("feed_bit")).alias("folded_devices"))
    out = every.join(F.broadcast(counts), ["segment_bit", "feed_bit"], "left").fillna(0)
    return out.select("segment", "feed", "devices", "found_devices", "folded_devices")


def inferred_home_states(households: DataFrame, latest: DataFrame, hot: DataFrame | None = None,
                         buckets: int = 1) -> DataFrame:
    """The state that most members' newest affluence records name, for households of eligible size
    that state none themselves in any version.

    Each distinct device has one vote; ties go to the first state by name. Households whose
    members have no known state get a null state and no votes.
    """
    eligible = households.where(F.col("household_id").isNotNull() & F.col("household_size").between(1, 9)
                                & (F.size("household_members") > 0))
    stated = F.max(fold_state("home_state").isNotNull()).over(Window.partitionBy("household_id"))
    unknown = eligible.withColumn("_stated", stated).where(~F.col("_stated"))
    members = unknown.select("household_id", F.explode("household_members").alias("ifa")).distinct()
    states = latest.select("ifa", fold_state("state_only").alias("state")).where(F.col("state").isNotNull())
    votes = salted_join(members, states, "ifa", "left", hot, buckets) \
        .groupBy("household_id", "state").agg(F.count(F.lit(1)).alias("votes"))
    known = F.col("state").isNotNull()
    first = F.min(F.when(known, F.struct((-F.col("votes")).alias("order"), "state", "votes")))
    return votes.groupBy("household_id").agg(
        first.alias("first"), F.coalesce(F.sum(F.when(known, F.col("votes"))), F.lit(0)).alias("voters")
    ).select("household_id", F.col("first.state").alias("inferred_state"),
             F.coalesce("first.votes", F.lit(0)).alias("votes"), "voters")
