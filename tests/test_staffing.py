"""Exchanges of duties and filled roster gaps: laws on whole tables, and small cases against trying everything."""

import itertools
import os
import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, duck
from wardline.plans.exchanges import exchange_duties, most_grants
from wardline.plans.roster import roster_coverage_gaps, roster_overlaps
from wardline.plans.staffing import fill_roster_gaps, staff_slots
from wardline.plans.workload import SHIFT_WORKLOAD_SQL, shift_workload
from wardline.sources.snapshots import read_snapshot_table
from wardline.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, sf_small, odd_dir):
    return Tables(spark, sf_small if request.param == "sf0.01" else odd_dir)


def test_no_choice_grants_more_wishes():
    rng = random.Random(5)
    for _ in range(150):
        wishes = [tuple(rng.sample(range(5), 2)) for _ in range(rng.randint(0, 10))]
        best = max(len(some) for n in range(len(wishes) + 1) for some in itertools.combinations(wishes, n)
                   if Counter(a for a, _ in some) == Counter(b for _, b in some))
        granted = +Counter(most_grants(Counter(wishes)))
        assert granted <= Counter(wishes) and granted.total() == best
        assert Counter(a for a, _ in granted.elements()) == Counter(b for _, b in granted.elements())


def _most_filled(people, gaps):
    """Gaps filled at most when every choice is tried; people: (slots on duty, room)."""
    if not gaps:
        return 0
    slot, *others = gaps
    tries = [_most_filled(people, others)]
    for i, (busy, room) in enumerate(people):
        if room and not busy >> slot & 1:
            tries.append(1 + _most_filled([*people[:i], (busy | 1 << slot, room - 1), *people[i + 1:]], others))
    return max(tries)


def test_no_choice_fills_more_gaps():
    rng = random.Random(6)
    for _ in range(150):
        people = [(rng.choice([0, 1, 3, 5, 6]), rng.randint(1, 2)) for _ in range(rng.randint(0, 4))]
        gaps = [rng.randrange(3) for _ in range(rng.randint(0, 6))]
        kinds = Counter(people)
        staffed = staff_slots(kinds, Counter(gaps))
        assert staffed.total() == _most_filled(people, gaps)
        for kind, n in kinds.items():
            own = {slot: k for (of, slot), k in staffed.items() if of == kind}
            assert sum(own.values()) <= n * kind[1] and all(k <= n and not kind[0] >> slot & 1 for slot, k in own.items())


def _exchange_by_hand(tables):
    roster = {r.roster_id: r for r in tables.roster.collect()}
    first = {}
    for r in sorted(set(tables.roster_request.where("op = 'UPDATE'").collect()), key=lambda r: r.request_id):
        if r.roster_id in roster:
            first.setdefault(roster[r.roster_id].resident_id, r)
    return roster, first


def test_exchanged_duties_stay_staffed(spark, tables, scratch):
    roster, first = _exchange_by_hand(tables)
    root = os.path.join(scratch, "exchange")
    rows = exchange_duties(tables.roster, tables.roster_request).stored(root).collect()
    assert {(r.request_id, r.resident_id, r.roster_id) for r in rows} == {(w.request_id, p, w.roster_id) for p, w in first.items()}
    held = {(r.resident_id, r.weekday, r.shift) for r in roster.values()}
    granted = [r for r in rows if r.granted]
    assert granted and all(r.granted == (r.new_roster_id is not None) for r in rows)
    assert Counter(r.roster_id for r in granted) == Counter(r.new_roster_id for r in granted)
    for r in granted:
        wish, new = first[r.resident_id], roster[r.new_roster_id]
        assert (new.weekday, new.shift) == (wish.weekday, wish.shift)
        assert (r.resident_id, wish.weekday, wish.shift) not in held
    taker = {r.new_roster_id: r.resident_id for r in granted}
    for r in read_snapshot_table(spark, root, "roster").collect():
        old = roster.pop(r.roster_id)
        assert r.resident_id == taker.get(r.roster_id, old.resident_id) and r.version == old.version + (r.roster_id in taker)
        assert (r.weekday, r.shift, r.unit_id, r.preceptor_id) == (old.weekday, old.shift, old.unit_id, old.preceptor_id)
    assert not roster


def test_three_way_exchange_is_whole_or_refused(spark):
    duties = [(1, "Mon", "Night", 10, 1, 7, 1), (2, "Tue", "Night", 11, 2, 7, 1), (3, "Wed", "Night", 12, 3, 7, 1)]
    roster = spark.createDataFrame(duties, "roster_id long, weekday string, shift string, unit_id long, resident_id long, preceptor_id long, version int")
    asked = [(1, "UPDATE", 1, "Tue", "Night"), (2, "UPDATE", 2, "Wed", "Night"), (3, "UPDATE", 3, "Mon", "Night")]
    columns = "request_id long, op string, roster_id long, weekday string, shift string"
    ring = exchange_duties(roster, spark.createDataFrame(asked, columns))
    assert sorted((r.resident_id, r.new_roster_id) for r in ring.report.collect()) == [(1, 2), (2, 3), (3, 1)]
    broken = exchange_duties(roster, spark.createDataFrame(asked[:2], columns))
    assert [r.granted for r in broken.report.collect()] == [False, False]
    assert exchange_duties(roster, spark.createDataFrame([], columns)).report.count() == 0


def test_filled_gaps_keep_the_rules(spark, tables, scratch):
    root = os.path.join(scratch, "gaps")
    rows = fill_roster_gaps(tables.care_unit, tables.roster, tables.resident, tables.preceptor).stored(root).collect()
    assert {tuple(r)[:3] for r in rows} == {tuple(r) for r in roster_coverage_gaps(tables.care_unit, tables.roster).collect()}
    given = tables.roster.collect()
    load, busy = Counter(r.resident_id for r in given), {(r.resident_id, r.weekday, r.shift) for r in given}
    residents, preceptors = ({r.professional_id for r in t.collect()} for t in (tables.resident, tables.preceptor))
    filled = [r for r in rows if r.resident_id is not None]
    assert filled
    for r in filled:
        assert r.resident_id in residents and r.preceptor_id in preceptors
        assert (r.resident_id, r.weekday, r.shift) not in busy
        busy.add((r.resident_id, r.weekday, r.shift))
    new = Counter(r.resident_id for r in filled)
    assert all(load[p] + n <= 6 for p, n in new.items())
    after = read_snapshot_table(spark, root, "roster")
    top = max(r.roster_id for r in given)
    assert sorted(r.roster_id for r in after.collect() if r.roster_id > top) == list(range(top + 1, top + 1 + len(filled)))
    assert roster_overlaps(after).count() == roster_overlaps(tables.roster).count()


def test_no_preceptor_leaves_gaps_open(spark, sf_small):
    t = Tables(spark, sf_small)
    rows = fill_roster_gaps(t.care_unit, t.roster, t.resident, t.preceptor.limit(0)).report
    assert rows.where("resident_id IS NOT NULL OR preceptor_id IS NOT NULL").count() == 0 < rows.count()


def test_workload_matches_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        t = Tables(spark, folder)
        assert_same_rows(shift_workload(t.care_unit, t.shift_hours, t.encounter, t.roster), duck(folder), SHIFT_WORKLOAD_SQL)
