"""Devices outside every segment that behave like those of a chosen one.

Seeds are the segment's devices; everyone else is unlabelled rather than a known counterexample. A
logistic regression learns what sets the few seeds apart, both sides weighing the same in total,
and its probability ranks the devices to add to the audience. It sees only what the device feeds
say of a device (apps, handset, carriers, affluence), never its household or age band.

Each device is reduced to a list of terms, repeated as often as they weigh, which are hashed to a
vector of fixed size, so neither the model nor the driver grows with the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.columns import fold_state, release_year
from hearthscope.operators.age_model import PLACEHOLDER_IFA
from hearthscope.operators.enrichment import latest_affluence

VECTOR_SIZE = 1 << 12
REGULARIZATION = 0.5
ITERATIONS = 30
# Nothing is learnt from devices whose id ends in one of these, so the ranking can be measured.
HELD_OUT_ENDINGS = ("0", "1", "2", "3")


def _terms(**values: Column) -> Column:
    """One term per value, null for a missing one."""
    return F.array(*[F.concat(F.lit(f"{name}:"), value.cast("string")) for name, value in values.items()])


def device_terms(telco: DataFrame, affluence: DataFrame, apps: DataFrame) -> DataFrame:
    """``ifa, terms`` for every device of the three feeds except the placeholder id."""

    def own(feed: DataFrame) -> DataFrame:
        return feed.where(F.col("ifa").isNotNull() & (F.col("ifa") != F.lit(PLACEHOLDER_IFA)))

    activity = own(apps).groupBy("ifa", F.lower(F.trim("app_l1_name")).alias("app")) \
        .agg(F.sum(F.greatest("brq_count", F.lit(0))).alias("brq"))
    level = F.coalesce(F.log2(F.col("brq") + F.lit(1.0)), F.lit(0.0))
    used = activity.select("ifa", F.array_repeat(F.concat(F.lit("app:"), "app"), F.round(level).cast("int")).alias("terms"))
    carriers = F.expr("transform(status_quintuples, e -> concat(e.carrier_con_type, ':', lower(trim(e.carrier))))")
    handset = own(telco).select("ifa", F.concat(
        _terms(platform=F.col("platform"), vendor=F.col("device_vendor"), category=F.col("device_category"),
               released=release_year("device_year_released")),
        F.coalesce(carriers, F.array().cast("array<string>"))).alias("terms")) \
        .groupBy("ifa").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    standing = latest_affluence(own(affluence)).select("ifa", _terms(
        affluence=F.col("final_affluence"), score=F.round(F.col("final_score") * 10).cast("int"),
        state=fold_state("state_only")).alias("terms"))
    every = used.unionByName(handset).unionByName(standing)
    return every.groupBy("ifa").agg(F.array_compact(F.flatten(F.collect_list("terms"))).alias("terms"))


def lookalikes(segments: DataFrame, telco: DataFrame, affluence: DataFrame, apps: DataFrame,
               segment: str = "empty_nesters") -> DataFrame:
    """``ifa, held_out, is_seed, score`` for devices in no segment, and for held-out seeds.

    ``score`` is 0 to 1, higher for devices more like those of ``segment``. Without a seed to learn
    from, or with seeds alone, all score 0.
    """
    seeds = segments.where(F.col("ifa").isNotNull()).groupBy("ifa") \
        .agg(F.bool_or(F.col("segment") == F.lit(segment)).alias("is_seed"))
    held_out = F.substring("ifa", -1, 1).isin(list(HELD_OUT_ENDINGS))
    devices = device_terms(telco, affluence, apps).join(seeds, "ifa", "left") \
        .select("ifa", "terms", held_out.alias("held_out"), F.col("is_seed").isNotNull().alias("segmented"),
                F.coalesce("is_seed", F.lit(False)).alias("is_seed"))
    hashed = HashingTF(numFeatures=VECTOR_SIZE, inputCol="terms", outputCol="features")
    devices = hashed.transform(devices).drop("terms").checkpoint()
    wanted = devices.where("NOT segmented OR held_out AND is_seed")
    known = devices.where(~F.col("held_out"))
    count = known.agg(F.count_if("is_seed").alias("seeds"), F.count_if(~F.col("is_seed")).alias("others")).first()
    if not count.seeds or not count.others:
        return wanted.select("ifa", "held_out", "is_seed", F.lit(0.0).alias("score"))
    weight = F.when(F.col("is_seed"), count.others / count.seeds).otherwise(1.0)
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=REGULARIZATION, maxIter=ITERATIONS) \
        .fit(known.select("features", F.col("is_seed").cast("double").alias("label"), weight.alias("weight")))
    return model.transform(wanted).select("ifa", "held_out", "is_seed", vector_to_array("probability")[1].alias("score"))
