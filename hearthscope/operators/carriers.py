"""Main mobile carriers of devices, month by month, the moves between them, and what to offer whom.

Carriers are compared without surrounding spaces and in lower case. A device's main carrier in a
month is the one with the most connection activity; activity is summed per device, month and
carrier before anything else, so a device with very many records is reduced where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.operators.age_model import PLACEHOLDER_IFA
from hearthscope.operators.enrichment import CELLULAR
from hearthscope.operators.reports import segment_devices


def main_carriers(telco: DataFrame) -> DataFrame:
    """``ifa, month, carrier, carriers``: the carrier with the largest activity (rounded to two decimals,
    a missing amount counts as none), ties by name, and how many carriers the device had that month.
    Months without a named carrier have no row."""
    entries = telco.select("ifa", "month", F.inline("status_quintuples")).where(F.col("carrier_con_type") == F.lit(CELLULAR))
    named = entries.select("ifa", "month", F.lower(F.trim("carrier")).alias("carrier"),
                           F.coalesce("connection_brq", F.lit(0.0)).alias("brq")) \
        .where(F.col("ifa").isNotNull() & (F.col("carrier") != F.lit("")))
    sums = named.groupBy("ifa", "month", "carrier").agg(F.round(F.sum("brq"), 2).alias("brq"))
    most = F.min(F.struct((-F.col("brq")).alias("order"), "carrier"))
    return sums.groupBy("ifa", "month").agg(most.alias("most"), F.count(F.lit(1)).alias("carriers")) \
        .select("ifa", "month", F.col("most.carrier").alias("carrier"), "carriers")


def carrier_moves(main: DataFrame) -> DataFrame:
    """Each month of a device with the main carrier of its last earlier month that has one, however
    long ago: ``ifa, month, from_carrier, to_carrier``, equal for devices that stayed."""
    earlier = F.lag("carrier").over(Window.partitionBy("ifa").orderBy("month"))
    return main.select("ifa", "month", earlier.alias("from_carrier"), F.col("carrier").alias("to_carrier")) \
        .where(F.col("from_carrier").isNotNull())


def carrier_switching(segments: DataFrame, telco: DataFrame) -> DataFrame:
    """Distinct segment devices per month and pair of earlier and later main carrier."""
    joined = segment_devices(segments).join(carrier_moves(main_carriers(telco)), "ifa")
    return joined.groupBy("segment", "month", "from_carrier", "to_carrier").agg(F.count(F.lit(1)).alias("devices"))


# More carriers in one month than this are as telling as this many.
MOST_CARRIERS = 5


def carrier_churn_scores(telco: DataFrame, as_of: str) -> DataFrame:
    """``ifa, carrier, score`` for devices with a main carrier in month ``as_of``: how likely each is to
    have another one next month.

    The score is the share of devices with as many carriers in a month that had changed their main
    carrier by their next one, over all months up to ``as_of``. One more device is added to each share
    as if all its carriers were equally likely next, which decides where there is no past to learn from.
    """
    main = main_carriers(telco.where(F.col("month") <= as_of)).where(F.col("ifa") != F.lit(PLACEHOLDER_IFA)) \
        .withColumn("carriers", F.least("carriers", F.lit(MOST_CARRIERS)))
    later = Window.partitionBy("ifa").orderBy("month")
    pairs = main.select("carriers", (F.lead("carrier").over(later) != F.col("carrier")).alias("changed"))
    past = pairs.where(F.col("changed").isNotNull()).groupBy("carriers") \
        .agg(F.count_if("changed").alias("changed"), F.count(F.lit(1)).alias("devices"))
    # one row per number of carriers, of which there are at most MOST_CARRIERS
    scored = main.where(F.col("month") == as_of).join(F.broadcast(past), "carriers", "left")
    chance = (F.coalesce("changed", F.lit(0)) + 1 - 1 / F.col("carriers")) / (F.coalesce("devices", F.lit(0)) + 1)
    return scored.select("ifa", "carrier", chance.alias("score"))


def family_plan_leads(members: DataFrame, telco: DataFrame) -> DataFrame:
    """Households whose devices are with several carriers: ``household_id, carrier, customers,
    prospects``, one row per carrier with the devices it has and those it could win over.

    A device counts with its newest main carrier. The placeholder device belongs to no household.
    """
    newest = main_carriers(telco).groupBy("ifa").agg(F.max_by("carrier", "month").alias("carrier"))
    devices = members.select("household_id", "ifa").where(F.col("ifa") != F.lit(PLACEHOLDER_IFA)).distinct()
    households = devices.join(newest, "ifa").groupBy("household_id") \
        .agg(F.collect_list(F.struct("carrier", "ifa")).alias("devices"), F.collect_set("carrier").alias("carriers"))
    return households.where(F.size("carriers") > 1).select("household_id", "devices", F.explode("carriers").alias("carrier")).select(
        "household_id", "carrier",
        F.expr("CAST(size(filter(devices, d -> d.carrier = carrier)) AS BIGINT)").alias("customers"),
        F.expr("sort_array(transform(filter(devices, d -> d.carrier != carrier), d -> d.ifa))").alias("prospects"))
