"""Planning campaigns: audience sizes by every combination of traits, control groups, and the order in
which app categories add reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import fold_state
from hearthscope.operators.age_model import PLACEHOLDER_IFA
from hearthscope.operators.graph import household_device_clusters
from hearthscope.operators.reports import segment_devices

CUBE_DIMENSIONS = ("segment", "state", "final_affluence", "has_wifi")
CONTROL_PERCENT = 10


def audience_cube(enriched: DataFrame) -> DataFrame:
    """Distinct households and devices for every subset of segment, state, affluence and home Wi-Fi.

    ``grouped_by`` names the subset; the other dimensions are null. Each household (and device) first
    gathers the few combinations it occurs in, so it is sent once, not once per subset, and is
    counted once in each group however many of its rows fall there.
    """
    base = enriched.select("household_id", "ifa", fold_state("home_state").alias("state"), "segment", "final_affluence", "has_wifi")
    masks = range(1 << len(CUBE_DIMENSIONS))
    part = ", ".join(f"'{d}', IF(m & {1 << i} != 0, c.{d}, NULL)" for i, d in enumerate(CUBE_DIMENSIONS))
    groups = F.expr(f"explode(array_distinct(flatten(transform(array({', '.join(map(str, masks))}), "
                    f"m -> transform(combinations, c -> named_struct('mask', m, {part}))))))")

    def counts(key: str) -> DataFrame:
        known = base.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE_DIMENSIONS)).alias("combinations"))
        return known.select(groups.alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n"))

    both = counts("household_id").select("g", F.col("n").alias("households"), F.lit(0).alias("devices")) \
        .unionByName(counts("ifa").select("g", F.lit(0).alias("households"), F.col("n").alias("devices")))
    names = ", ".join(f"IF(g.mask & {1 << i} != 0, '{d}', NULL)" for i, d in enumerate(CUBE_DIMENSIONS))
    return both.groupBy("g").agg(F.sum("households").alias("households"), F.sum("devices").alias("devices")).select(
        F.expr(f"array_compact(array({names}))").alias("grouped_by"), *[F.col(f"g.{d}").alias(d) for d in CUBE_DIMENSIONS],
        "households", "devices")


def campaign_test_groups(segments: DataFrame, control_percent: int = CONTROL_PERCENT) -> DataFrame:
    """``household_id, test_group``: households that share a device, directly or through others, are
    together in ``campaign`` or in ``control``.

    The smallest household id among the linked ones decides, so a household stays in its group
    while others come and go. The placeholder device links nobody.
    """
    own_device = F.when(F.col("ifa") != F.lit(PLACEHOLDER_IFA), F.col("ifa"))
    clusters = household_device_clusters(segments.select("household_id", own_device.alias("ifa")))
    drawn = F.expr(f"pmod(xxhash64('test group', cluster_id), 100) < {int(control_percent)}")
    return clusters.select("household_id", F.when(drawn, "control").otherwise("campaign").alias("test_group"))


def app_media_plan(segments: DataFrame, apps: DataFrame) -> DataFrame:
    """Per segment the app categories in the order in which each adds most new devices: ``segment,
    step, category, new_devices, reached_devices``.

    Devices with the same categories count as one row with a number. A step is one pass over these
    rows; there are as many steps as categories, and the driver only sees each segment's choice.
    """
    spark = segments.sparkSession
    category = F.lower(F.trim("app_l1_name"))
    used = apps.where((F.col("ifa") != F.lit(PLACEHOLDER_IFA)) & (category != "")).select("ifa", category.alias("category")) \
        .groupBy("ifa").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    left = segment_devices(segments).join(used, "ifa").groupBy("segment", "categories") \
        .agg(F.count(F.lit(1)).alias("devices")).checkpoint()
    plan, reached = [], {}
    first = Window.partitionBy("segment").orderBy(F.desc("new_devices"), "category")
    while True:
        taken = spark.createDataFrame([(s, [c for g, _, c, _, _ in plan if g == s]) for s in reached], "segment string, taken array<string>")
        missed = left.join(F.broadcast(taken), "segment", "left").where("taken IS NULL OR NOT arrays_overlap(categories, taken)")
        gains = missed.select("segment", "devices", F.explode("categories").alias("category")) \
            .groupBy("segment", "category").agg(F.sum("devices").alias("new_devices"))
        best = gains.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").collect()
        if not best:
            break
        step = max((row[1] for row in plan), default=0) + 1
        for row in best:
            reached[row.segment] = reached.get(row.segment, 0) + row.new_devices
            plan.append((row.segment, step, row.category, row.new_devices, reached[row.segment]))
    return spark.createDataFrame(plan, "segment string, step int, category string, new_devices long, reached_devices long")
