"""Life-stage segmentation of households and their member devices.

A household row lists its member devices (``ifa``). Each eligible member row (household size
1-9) is matched against the segment rules using the age bands of its device:

* household-scope rules (extended, nuclear and starting family) qualify a whole household when
  any of its rows matches; the qualifying rule with the lowest precedence wins, and every
  member row of the household is emitted with it, including members without a band;
* member-scope rules (empty nesters, housemates, couples, singles) emit only the matching rows.

The whole table is built with one join (household and device pairs to per-device band sets), one
shuffle of the member rows by ``household_id`` and one duplicate removal that reuses it, instead of
a join-and-distinct chain per segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.columns import AGE_BANDS, sql_string
from hearthscope.operators.skew import SkewSettings, hot_keys, with_device_columns

SEGMENT_COLUMNS = ("home_state", "household_id", "household_members", "household_size", "ifa", "segment")
MEMBER_COLUMNS = ("household_id", "household_size", "home_state", "household_members", "ifa")

# The seven life-stage segments, in report order.
SEGMENTS = (
    "starting_family",
    "nuclear_family",
    "extended_family",
    "singles",
    "couples",
    "empty_nesters",
    "housemates",
)
# Segments assigned to whole households; a household holds at most one of them.
FAMILY_SEGMENTS = ("extended_family", "nuclear_family", "starting_family")

HOUSEHOLD_SCOPE = "household"
MEMBER_SCOPE = "member"


@dataclass(frozen=True)
class SegmentRule:
    """One segment rule: a size range (inclusive) and the bands that qualify a member row."""

    rule_id: int
    segment: str
    scope: str
    min_size: int
    max_size: int
    bands: tuple[str, ...]
    precedence: int | None = None
    enabled: bool = True


# The default rules: id, segment, scope, size range, qualifying bands, precedence (household
# rules only; lower wins).
DEFAULT_RULES = (
    SegmentRule(1, "extended_family", HOUSEHOLD_SCOPE, 6, 9, ("35-49", "50+"), 1),
    SegmentRule(2, "nuclear_family", HOUSEHOLD_SCOPE, 3, 9, ("35-49",), 2),
    SegmentRule(3, "starting_family", HOUSEHOLD_SCOPE, 3, 9, ("25-34",), 3),
    SegmentRule(4, "empty_nesters", MEMBER_SCOPE, 1, 2, ("50+",)),
    SegmentRule(5, "housemates", MEMBER_SCOPE, 3, 5, ("18-24",)),
    SegmentRule(6, "couples", MEMBER_SCOPE, 2, 2, ("18-24", "25-34")),
    SegmentRule(7, "singles", MEMBER_SCOPE, 1, 1, ("18-24",)),
)

# Columns of the age feed that hold a band: its label, or the class index that its model predicted.
LABEL, PREDICTION = "label", "prediction"

# A rules table is configuration; more rows than this is treated as a mistake.
MAX_RULES = 1_000


def validate_rules(rules: Iterable[SegmentRule]) -> tuple[SegmentRule, ...]:
    """Check rules and keep the enabled ones; reject unknown scopes and inverted size ranges."""
    checked = []
    for r in rules:
        if r.scope not in (HOUSEHOLD_SCOPE, MEMBER_SCOPE):
            raise ValueError(f"rule {r.rule_id}: unknown scope {r.scope!r}")
        if r.min_size is None or r.max_size is None or r.min_size > r.max_size:
            raise ValueError(f"rule {r.rule_id}: min_size {r.min_size} above max_size {r.max_size}")
        if r.enabled:
            checked.append(r)
    return tuple(checked)


def rules_from_table(rules_df: DataFrame) -> tuple[SegmentRule, ...]:
    """Read segment rules from a rules table (a handful of configuration rows)."""
    rows = rules_df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rules table holds more than {MAX_RULES} rows")
    rules = [
        SegmentRule(
            rule_id=int(r["rule_id"]),
            segment=r["segment"],
            scope=r["scope"],
            min_size=r["min_size"],
            max_size=r["max_size"],
            bands=tuple(b for b in (r["bands"] or []) if b is not None),
            precedence=r["precedence"],
            enabled=bool(r["enabled"]),
        )
        for r in rows
    ]
    return validate_rules(rules)


def eligible_members(households: DataFrame, min_size: int = 1, max_size: int = 9) -> DataFrame:
    """One row per listed member device of households sized ``min_size``..``max_size``.

    The stated size is trusted, not recounted. Null or empty member lists give no row, a null
    element gives a row with a null ``ifa``, and repeated elements or rows repeat.
    """
    sized = households.where(F.col("household_size").between(min_size, max_size))
    return sized.select(
        "household_id", "household_size", "home_state", "household_members",
        F.explode("household_members").alias("ifa"),
    )


def age_band(column: str = LABEL) -> Column:
    """The age band that a row of the age feed states in ``column``.

    ``label`` holds the band itself; ``prediction`` the place of the band among
    :data:`~hearthscope.functions.columns.AGE_BANDS`, where any other number gives no band.
    """
    if column == LABEL:
        return F.col(LABEL)
    if column == PREDICTION:
        classes = " ".join(f"WHEN {i} THEN {sql_string(band)}" for i, band in enumerate(AGE_BANDS))
        return F.expr(f"CASE {PREDICTION} {classes} END")
    raise ValueError(f"no age bands in column {column!r}")


def device_bands(ages: DataFrame, bands: Sequence[str], column: str = LABEL) -> DataFrame:
    """The set of qualifying band labels of each device (exact text), one row per ``ifa``.

    Only labels in ``bands`` are kept, so each set holds at most ``len(bands)`` values.
    """
    return (
        ages.select("ifa", age_band(column).alias("band"))
        .where(F.col("ifa").isNotNull() & F.col("band").isin(list(bands)))
        .groupBy("ifa")
        .agg(F.collect_set("band").alias("bands"))
    )


def _household_priority(r: SegmentRule) -> tuple:
    return (r.precedence is None, r.precedence if r.precedence is not None else 0, r.rule_id)


def with_segment_names(rows: DataFrame, rules: Sequence[SegmentRule], bands: str = "bands",
                       names: str = "segments") -> DataFrame:
    """Add to member rows, of which column ``bands`` holds each device's age bands, an array of the
    segments each row belongs to. A null ``household_id`` never gets a household rule."""

    def matches(r: SegmentRule) -> str:
        wanted = ", ".join(sql_string(b) for b in r.bands)
        return (f"coalesce(household_size BETWEEN {int(r.min_size)} AND {int(r.max_size)} "
                f"AND arrays_overlap({bands}, array({wanted})), false)")

    # Each rule is one SQL expression, so the whole assignment is a handful of expressions.
    household_rules = sorted((r for r in rules if r.scope == HOUSEHOLD_SCOPE), key=_household_priority)
    member_rules = [r for r in rules if r.scope == MEMBER_SCOPE]
    candidates = [f"CASE WHEN {matches(r)} THEN {sql_string(r.segment)} END" for r in member_rules]
    if household_rules:
        branches = " ".join(
            f"WHEN max(CAST({matches(r)} AS INT)) OVER (PARTITION BY household_id) = 1 THEN {sql_string(r.segment)}"
            for r in household_rules
        )
        rows = rows.withColumn("_family", F.expr(f"CASE WHEN household_id IS NULL THEN NULL {branches} END"))
        candidates.insert(0, "_family")
    return rows.withColumn(names, F.expr(f"array_distinct(array_compact(array({', '.join(candidates)})))"))


def segment_members(members: DataFrame, ages: DataFrame, rules: Iterable[SegmentRule] = DEFAULT_RULES,
                    skew: SkewSettings | None = None, age_column: str = LABEL) -> DataFrame:
    """Assign eligible member rows to segments; returns the six segment-table columns.

    One row per distinct (member row, segment). A row may carry several segments.
    ``age_column`` names the column of ``ages`` that age bands are read from.
    """
    rules = validate_rules(rules)
    cols = [F.col(c) for c in MEMBER_COLUMNS]
    if not rules:
        return members.select(*cols, F.lit(None).cast("string").alias("segment")).where(F.lit(False)) \
            .select(*SEGMENT_COLUMNS)
    bands = device_bands(ages, bands_of(rules), age_column)
    hot = hot_keys(members, "ifa", skew.min_rows, skew.max_keys, skew.sample) if skew else None
    rows = with_device_columns(members.select(*cols), bands, hot, skew.buckets if skew else 1)
    tagged = with_segment_names(rows, rules).select(*MEMBER_COLUMNS, F.explode("segments").alias("segment"))
    return tagged.select(*SEGMENT_COLUMNS).distinct()


def bands_of(rules: Iterable[SegmentRule]) -> list[str]:
    """The age bands that some rule asks for."""
    return sorted({b for r in rules for b in r.bands})


def segment_households(households: DataFrame, ages: DataFrame, rules: Iterable[SegmentRule] = DEFAULT_RULES,
                       skew: SkewSettings | None = None, age_column: str = LABEL) -> DataFrame:
    """The segment table: households of size 1-9 flattened to members and segmented."""
    return segment_members(eligible_members(households), ages, rules, skew, age_column)


def rule_driven_segmentation(households: DataFrame, ages: DataFrame, rules_df: DataFrame,
                             skew: SkewSettings | None = None) -> DataFrame:
    """Segment households with the enabled rules of a rules table instead of the defaults."""
    return segment_households(households, ages, rules_from_table(rules_df), skew)


def filter_segment(segments: DataFrame, name: str) -> DataFrame:
    """Rows of one segment, with the six segment-table columns."""
    return segments.where(F.col("segment") == F.lit(name)).select(*SEGMENT_COLUMNS)


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Distinct non-null households and devices per segment that has rows."""
    return segments.groupBy("segment").agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("ifa").alias("devices"),
    )


def segment_totals(members: DataFrame, segments: DataFrame) -> DataFrame:
    """One row: eligible households, segment rows, segmented households and devices.

    Distinct counts treat null as one value. Both inputs are read in a single aggregation.
    """
    eligible = members.select(F.lit(True).alias("_eligible"), "household_id", F.lit(None).cast("string").alias("ifa"))
    segmented = segments.select(F.lit(False).alias("_eligible"), "household_id", "ifa")
    both = eligible.unionByName(segmented)
    seg = ~F.col("_eligible")
    return both.agg(
        F.count_distinct(F.when(F.col("_eligible"), F.struct("household_id"))).alias("eligible_households"),
        F.count_if(seg).alias("segment_rows"),
        F.count_distinct(F.when(seg, F.struct("household_id"))).alias("households"),
        F.count_distinct(F.when(seg, F.struct("ifa"))).alias("devices"),
    )
