"""Age-band model: fill in bands for devices that have none from their device and app activity.

A multinomial naive Bayes classifier is trained and applied with plain DataFrame
aggregations and joins, so it scales with the device count and never gathers data on the
driver. Each device is described by weighted tokens:

* one token per app category, weighted by the log of its total activity (``log1p(brq)``);
* one token each for platform, vendor, device category and release year of its handset.

Training sums token weights per band (with additive smoothing); scoring sums
``weight x log P(token | band)`` plus the band prior and takes the best band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import AGE_BANDS, release_year
from hearthscope.session import stored

# The placeholder device id shared by unrelated devices; it carries no individual signal.
PLACEHOLDER_IFA = "00000000-0000-0000-0000-000000000000"
# Devices whose id ends in one of these characters are held out to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "8")
SMOOTHING = 1.0


def known_bands(devices: DataFrame) -> DataFrame:
    """Devices with exactly one distinct valid band, which becomes their ``band``."""
    return devices.where(F.size("labels") == 1).withColumn("band", F.get("labels", F.lit(0)))


def device_tokens(telco: DataFrame, apps: DataFrame) -> DataFrame:
    """Weighted feature tokens per device: ``ifa, token, weight``. A device of either feed that lacks
    some feature also has a row with a null token and no weight, so no device is missing."""
    activity = F.greatest(F.coalesce("brq_count", F.lit(0)), F.lit(0))
    app_tokens = apps.select("ifa", F.concat(F.lit("app:"), "app_l1_name").alias("token"), activity.alias("brq"))
    attrs = telco.select(
        "ifa",
        F.explode(F.array(
            F.concat(F.lit("platform:"), "platform"),
            F.concat(F.lit("vendor:"), "device_vendor"),
            F.concat(F.lit("category:"), "device_category"),
            F.concat(F.lit("year:"), release_year("device_year_released").cast("string")),
        )).alias("token"),
        F.lit(None).cast("long").alias("brq"),
    )
    # only app tokens have a sum; a handset feature weighs 1 however often it is reported
    summed = app_tokens.unionByName(attrs).groupBy("ifa", "token").agg(F.sum("brq").alias("brq"))
    weight = F.when(F.col("token").isNull(), F.lit(0.0)).when(F.col("brq").isNull(), F.lit(1.0)) \
        .otherwise(F.log1p(F.col("brq").cast("double")))
    return summed.select("ifa", "token", weight.alias("weight"))


def scope_devices(tokens: DataFrame, ages: DataFrame) -> DataFrame:
    """One row per non-null device with tokens, except the placeholder id: its weighted ``tokens`` and
    the distinct valid ``labels`` that ``ages`` gives it.

    Tokens and labels meet in one aggregation, which the model stores and reads from then on.
    """
    label = F.lit(None).cast("string")
    no_token = F.lit(None).cast("struct<token:string,weight:double>")
    described = tokens.select("ifa", F.struct("token", "weight").alias("t"), label.alias("label"))
    valid = ages.where(F.col("label").isin(list(AGE_BANDS))).select("ifa", no_token.alias("t"), "label")
    rows = described.unionByName(valid).where(F.col("ifa").isNotNull() & (F.col("ifa") != F.lit(PLACEHOLDER_IFA)))
    return rows.groupBy("ifa").agg(F.collect_list("t").alias("tokens"), F.collect_set("label").alias("labels")) \
        .where(F.size("tokens") > 0) \
        .withColumn("tokens", F.filter("tokens", lambda t: t["weight"] > 0))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token log-likelihoods per band, and per band its log-prior and the smoothed floor for
    tokens never seen with it (one row per band, at most four).

    Smoothing adds ``SMOOTHING`` to every token weight over the band's own vocabulary, so
    every quantity comes from per-band aggregates.
    """
    weighted = labelled.select("band", F.inline("tokens"))
    per_band_token = weighted.groupBy("band", "token").agg(F.sum("weight").alias("w"))
    totals = per_band_token.groupBy("band").agg(F.sum("w").alias("band_w"), F.count(F.lit(1)).alias("v"))
    denominator = F.log(F.col("band_w") + SMOOTHING * (F.col("v") + 1))
    likelihood = per_band_token.join(F.broadcast(totals), "band").select(
        "band", "token", (F.log(F.col("w") + SMOOTHING) - denominator).alias("loglik"))
    counts = labelled.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    # ``counts`` has one row per band, so this window spans at most four rows.
    prior = counts.select("band", (F.log("n") - F.log(F.sum("n").over(Window.partitionBy()))).alias("logprior"))
    bands = prior.join(totals.select("band", (F.log(F.lit(SMOOTHING)) - denominator).alias("unseen")), "band")
    return likelihood, bands


def predict(devices: DataFrame, likelihood: DataFrame, bands: DataFrame) -> DataFrame:
    """Best band per device: ``ifa, predicted_label``.

    A device's score for a band is its prior plus, per token, the weight times the token's
    log-likelihood (tokens never seen with that band get the smoothed floor).
    """
    # Every token first scores the band's floor; tokens the band has seen add
    # (loglik - floor), so tokens unseen by a band never need to be enumerated.
    # The vocabulary is app categories and handset features, so its table is small enough to broadcast.
    seen = likelihood.join(bands, "band").groupBy("token").agg(
        F.collect_list(F.struct("band", (F.col("loglik") - F.col("unseen")).alias("gain"))).alias("gains"))
    gains = devices.select("ifa", F.inline_outer("tokens")).join(F.broadcast(seen), "token", "left")

    def gain(band: str) -> Column:
        return F.coalesce(F.get(F.filter("gains", lambda g: g["band"] == band), F.lit(0))["gain"], F.lit(0.0))

    summed = gains.groupBy("ifa").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_w"),
        *[F.coalesce(F.sum(F.col("weight") * gain(b)), F.lit(0.0)).alias(b) for b in AGE_BANDS])
    each = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"`{b}`").alias("gain")) for b in AGE_BANDS])
    scored = summed.select("ifa", "total_w", F.inline(each)).join(F.broadcast(bands), "band")
    score = F.col("logprior") + F.col("total_w") * F.col("unseen") + F.col("gain")
    # the highest score wins, and of equal ones the first band
    return scored.groupBy("ifa").agg(F.min(F.struct((-score).alias("order"), "band")).alias("best")) \
        .select("ifa", F.col("best.band").alias("predicted_label"))


def age_band_model(ages: DataFrame, telco: DataFrame, apps: DataFrame) -> DataFrame:
    """Predicted bands for scope devices without a valid band and for held-out known devices.

    ``ifa, held_out, true_label, predicted_label``. Known devices whose id ends in 0 or 8 are
    held out of training so accuracy can be measured on them.
    """
    devices = stored(scope_devices(device_tokens(telco, apps), ages), "age-model")
    held = F.substring(F.col("ifa"), -1, 1).isin(list(HOLDOUT_SUFFIXES))
    known = known_bands(devices)
    likelihood, bands = train(known.where(~held))
    targets = known.where(held).select("ifa", "tokens", "band").unionByName(
        devices.where(F.size("labels") == 0).select("ifa", "tokens", F.lit(None).cast("string").alias("band")))
    predicted = predict(targets, likelihood, bands)
    return targets.join(predicted, "ifa").select(
        "ifa", F.col("band").isNotNull().alias("held_out"), F.col("band").alias("true_label"), "predicted_label")
