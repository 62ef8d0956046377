"""Hand-built households covering size bounds, precedence, overlaps and shared devices."""

from __future__ import annotations

import pytest

from hearthscope.operators import segmentation as sg
from hearthscope.schemas import AGES, HOUSEHOLDS, SEGMENT_RULES

# Made-up households and age bands for the test (ids are short labels, not real device ids).
HOUSEHOLD_ROWS = [
    ("H01", 1, "A", ["a1"]),
    ("H02", 1, "A", ["b1"]),
    ("H03", 1, "A", ["c1"]),
    ("H04", 2, "B", ["d1", "d2"]),
    ("H05", 3, "B", ["e1", "e2", "e3"]),
    ("H06", 5, "C", ["f1", "f2", "f3", "f4", "f5"]),
    ("H07", 6, "C", ["g1", "g2", "g3", "g4", "g5", "g6"]),
    ("H08", 6, "None", ["h1", "h2", "h3", "h4", "h5", "h6"]),
    ("H09", 10, "D", [f"i{k}" for k in range(1, 11)]),
    ("H10", 0, "D", []),
    ("H11", 1, None, ["a1"]),
    ("H12", 3, "E", ["j1", "j2", "j3"]),
    ("H13", 2, "E", None),
    ("H14", None, "E", ["k1"]),
    ("H15", 2, "F", ["m1", None]),
    ("H15", 2, "F", ["m1", None]),
]
AGE_ROWS = [
    ("a1", "18-24"), ("b1", "50+"), ("c1", "35-49"), ("d1", "25-34"), ("d2", "50+"),
    ("e1", "35-49"), ("e2", "18-24"), ("f1", "50+"), ("f2", "25-34"),
    ("g1", "35-49"), ("g2", "25-34"), ("g3", "18-24"), ("h1", "25-34"), ("i1", "50+"),
    ("j1", "50+"), ("j2", "50+"), ("j3", "50+"), ("k1", "18-24"), ("m1", "25-34"), ("m1", "18 - 24"),
]

EXPECTED = {
    ("H01", "a1", "singles"),
    ("H02", "b1", "empty_nesters"),
    ("H04", "d1", "couples"),
    ("H04", "d2", "empty_nesters"),
    ("H05", "e1", "nuclear_family"), ("H05", "e2", "nuclear_family"), ("H05", "e3", "nuclear_family"),
    ("H05", "e2", "housemates"),
    *{("H06", f"f{k}", "starting_family") for k in range(1, 6)},
    *{("H07", f"g{k}", "extended_family") for k in range(1, 7)},
    *{("H08", f"h{k}", "starting_family") for k in range(1, 7)},
    ("H11", "a1", "singles"),
    ("H15", "m1", "couples"),
}


@pytest.fixture()
def inputs(spark):
    households = spark.createDataFrame(HOUSEHOLD_ROWS, HOUSEHOLDS)
    ages = spark.createDataFrame([(i, b, None, None) for i, b in AGE_ROWS], AGES)
    return households, ages


def _triples(df):
    return {(r["household_id"], r["ifa"], r["segment"]) for r in df.collect()}


def test_golden_segments(inputs):
    households, ages = inputs
    seg = sg.segment_households(households, ages)
    assert _triples(seg) == EXPECTED
    assert seg.count() == len(EXPECTED)
    assert seg.columns == list(sg.SEGMENT_COLUMNS)


def test_totals(inputs):
    households, ages = inputs
    members = sg.eligible_members(households)
    row = sg.segment_totals(members, sg.segment_households(households, ages)).first()
    # H01-H08, H11, H12 and H15 have a size of 1-9 and at least one listed member.
    assert row["eligible_households"] == 11
    assert row["segment_rows"] == len(EXPECTED)
    assert row["households"] == 9
    assert row["devices"] == len({(i) for _, i, _ in EXPECTED})


def test_eligible_members_keeps_null_elements_and_repeats(inputs):
    households, _ = inputs
    rows = [r for r in sg.eligible_members(households).collect() if r["household_id"] == "H15"]
    assert sorted((r["ifa"] is None) for r in rows) == [False, False, True, True]


def test_family_segments_never_share_a_household(inputs):
    households, ages = inputs
    seg = sg.segment_households(households, ages).where("segment in ('extended_family','nuclear_family','starting_family')")
    per_household = {}
    for r in seg.collect():
        per_household.setdefault(r["household_id"], set()).add(r["segment"])
    assert all(len(v) == 1 for v in per_household.values())


def test_same_result_under_repartitioning(inputs):
    households, ages = inputs
    a = _triples(sg.segment_households(households.repartition(7), ages.repartition(3)))
    assert a == EXPECTED


def test_rules_table_drives_segmentation(spark, inputs):
    households, ages = inputs
    rows = [
        (1, "extended_family", "household", 6, 9, ["35-49", "50+"], 1, True),
        (2, "nuclear_family", "household", 3, 9, ["35-49"], 2, True),
        (3, "starting_family", "household", 3, 9, ["25-34"], 3, True),
        (4, "empty_nesters", "member", 1, 2, ["50+"], None, True),
        (5, "housemates", "member", 3, 5, ["18-24"], None, True),
        (6, "couples", "member", 2, 2, ["18-24", "25-34"], None, True),
        (7, "singles", "member", 1, 1, ["18-24"], None, True),
    ]
    rules = spark.createDataFrame(rows, SEGMENT_RULES)
    assert _triples(sg.rule_driven_segmentation(households, ages, rules)) == EXPECTED
    # Disabling singles and giving starting families precedence over nuclear families.
    changed = [r if r[0] not in (3, 7) else (r[:6] + ((0,) if r[0] == 3 else (None,)) + ((r[0] != 7),)) for r in rows]
    got = _triples(sg.rule_driven_segmentation(households, ages, spark.createDataFrame(changed, SEGMENT_RULES)))
    assert not any(s == "singles" for _, _, s in got)
    assert ("H07", "g1", "starting_family") in got


@pytest.mark.parametrize("bad", [
    sg.SegmentRule(1, "x", "everyone", 1, 2, ("50+",)),
    sg.SegmentRule(2, "y", "member", 5, 2, ("50+",)),
])
def test_invalid_rules_are_rejected(bad):
    with pytest.raises(ValueError):
        sg.validate_rules([bad])


def test_rule_text_is_escaped(spark):
    # Made-up rule and band text with quotes and a backslash, to check they are matched literally.
    households = spark.createDataFrame([("Q1", 1, "S", ["q1"]), ("Q2", 1, "S", ["q2"])], HOUSEHOLDS)
    ages = spark.createDataFrame([("q1", "it's", None, None), ("q2", "a\\b", None, None)], AGES)
    rules = [sg.SegmentRule(1, "odd 'name'", "member", 1, 1, ("it's", "a\\b"))]
    got = {(r["ifa"], r["segment"]) for r in sg.segment_households(households, ages, rules).collect()}
    assert got == {("q1", "odd 'name'"), ("q2", "odd 'name'")}
