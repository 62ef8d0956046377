"""Segmentation equals a direct, row-by-row reading of the rules on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthscope.operators import segmentation as sg
from hearthscope.schemas import AGES, HOUSEHOLDS

# Generated ids are short made-up labels drawn from small pools, so households share devices
# and ids repeat.
DEVICES = ["d0", "d1", "d2", "d3", "d4", "d5", None]
LABELS = ["18-24", "25-34", "35-49", "50+", "65+", "", None]

households = st.lists(
    st.tuples(
        st.sampled_from(["H1", "H2", "H3", "H4"]),
        st.one_of(st.none(), st.integers(0, 10)),
        st.sampled_from(["S", "None", None]),
        st.one_of(st.none(), st.lists(st.sampled_from(DEVICES), max_size=6)),
    ),
    max_size=8,
)
ages = st.lists(st.tuples(st.sampled_from(DEVICES[:-1]), st.sampled_from(LABELS)), max_size=10)


def brute_force(hh_rows, age_rows):
    bands = {}
    for ifa, label in age_rows:
        bands.setdefault(ifa, set()).add(label)
    rows = [(hid, size, state, tuple(members), ifa)
            for hid, size, state, members in hh_rows
            if size is not None and 1 <= size <= 9 and members
            for ifa in members]

    def has(ifa, wanted):
        return ifa is not None and bool(bands.get(ifa, set()) & set(wanted))

    family_rules = (("extended_family", 6, 9, ("35-49", "50+")),
                    ("nuclear_family", 3, 9, ("35-49",)),
                    ("starting_family", 3, 9, ("25-34",)))
    chosen = {}
    for name, lo, hi, wanted in family_rules:  # in precedence order: the first rule wins
        for hid, size, _, _, ifa in rows:
            if hid is not None and lo <= size <= hi and has(ifa, wanted):
                chosen.setdefault(hid, name)
    out = set()
    for hid, size, state, members, ifa in rows:
        if hid in chosen:
            out.add((state, hid, members, size, ifa, chosen[hid]))
        for name, lo, hi, wanted in (("empty_nesters", 1, 2, ("50+",)), ("housemates", 3, 5, ("18-24",)),
                                     ("couples", 2, 2, ("18-24", "25-34")), ("singles", 1, 1, ("18-24",))):
            if lo <= size <= hi and has(ifa, wanted):
                out.add((state, hid, members, size, ifa, name))
    return out


@settings(max_examples=25, deadline=None, database=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hh_rows=households, age_rows=ages)
def test_segmentation_matches_brute_force(spark, hh_rows, age_rows):
    hh = spark.createDataFrame(hh_rows, HOUSEHOLDS)
    ag = spark.createDataFrame([(i, label, None, None) for i, label in age_rows], AGES)
    got = sg.segment_households(hh, ag).collect()
    as_set = {(r[0], r[1], tuple(r[2]), r[3], r[4], r[5]) for r in got}
    assert len(got) == len(as_set)
    assert as_set == brute_force(hh_rows, age_rows)
