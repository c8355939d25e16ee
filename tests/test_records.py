"""Merged person records, research extracts and display lists."""

import datetime as dt
import hashlib
import hmac
import re
from collections import defaultdict

from wardline.plans.lists import display_lists, read_list
from wardline.plans.persons import unify_person_records
from wardline.plans.research import research_extract
from wardline.sources.tables import Tables

SECRET = "made up for the test"


def unified(t):
    return unify_person_records(t.person, t.patient, t.professional, t.preceptor, t.resident, t.encounter, t.roster)


def test_persons_with_one_national_id_become_one(spark, sf_small):
    t = Tables(spark, sf_small)
    result = unified(t)
    rows = {r.person_id: r for r in result.report.collect()}
    groups, people = defaultdict(list), {r.person_id: r for r in t.person.collect()}
    for r in people.values():
        groups[re.sub(r"[.\-\s]", "", r.national_id) or r.person_id].append(r.person_id)
    assert {k: r.merged_ids for k, r in rows.items()} == {min(g): sorted(g)[1:] for g in groups.values()}
    assert any(r.merged_ids for r in rows.values())
    patients = {r.person_id: r for r in t.patient.collect()}
    seen = defaultdict(int)
    for r in t.encounter.select("patient_id").collect():
        seen[r.patient_id] += 1
    for r in rows.values():
        ids = [r.person_id, *r.merged_ids]
        assert r.name == people[r.person_id].name and r.n_encounters == sum(seen[i] for i in ids)
        assert r.phone == next((people[i].phone for i in ids if (people[i].phone or "").strip()), None)
        for c in ("insurer_no", "allergies", "blood_type"):
            assert r[c] == next((patients[i][c] for i in ids if i in patients and (patients[i][c] or "").strip()), None)
    assert result.tables["encounter"].count() == t.encounter.count()
    again = unified(Tables.of(spark, result.tables))
    assert again.report.where("size(merged_ids) > 0").count() == 0 and again.report.count() == len(rows)


def test_research_extract(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    result = research_extract(t.encounter, t.person, t.care_unit, t.encounter_procedure, t.med_procedure, SECRET)
    birth = {r.person_id: r.birth_date for r in t.person.collect()}
    kind = {r.unit_id: r.kind for r in t.care_unit.collect()}
    encounters, first, groups = t.encounter.collect(), {}, defaultdict(list)
    for r in encounters:
        first[r.patient_id] = min(first.get(r.patient_id, dt.date.max), r.arrived_at.date())
    for r in encounters:
        day, born = r.arrived_at.date(), birth.get(r.patient_id)
        if born and r.unit_id in kind and day >= born:
            age = day.year - born.year - ((day.month, day.day) < (born.month, born.day))
            code = hmac.new(SECRET.encode(), str(r.patient_id).encode(), hashlib.sha256).hexdigest()
            groups[min(age // 10 * 10, 90), kind[r.unit_id], day.year].append((code, (day - first[r.patient_id]).days, r.duration_min))
    large = {g: rows for g, rows in groups.items() if len({r[0] for r in rows}) >= 5}
    want = sorted(((c, *g, d, m) for g, rows in large.items() for c, d, m in rows), key=repr)
    got = result.report.select("patient_code", "age_band", "unit_kind", "year", "day_no", "duration_min").collect()
    assert sorted(map(tuple, got), key=repr) == want
    assert result.tables["research_withheld"].first()[0] == sum(map(len, groups.values())) - len(want)


def test_display_lists_read_in_display_order(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    result = display_lists(t)
    lists = defaultdict(list)
    for r in result.report.collect():
        lists[r.list_name].append(r)
    assert len(lists) == 7 and len(lists["units"]) == t.care_unit.count()
    for name, rows in lists.items():
        rows.sort(key=lambda r: (r.name.encode(), r.item_id))
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)), name
    arrived = {r.encounter_id: r.arrived_at for r in t.encounter.collect()}
    assert all(r.time_text == arrived[r.item_id].strftime("%d/%m/%Y %H:%M") for r in lists["last_encounters"])
    assert {r.time_text for r in lists["units"]} == {"-"}


def test_stored_lists_read_in_order(spark, sf_tiny, scratch):
    result = display_lists(Tables(spark, sf_tiny))
    result.write(spark, scratch + "/lists")
    for name in ("patients", "units"):
        got = [r.position for r in read_list(spark, scratch + "/lists", name).collect()]
        assert got == list(range(1, len(got) + 1)) and got


def test_plans_do_not_show_the_secret(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    extract = research_extract(t.encounter, t.person, t.care_unit, t.encounter_procedure, t.med_procedure, SECRET).report
    plan = extract._jdf.queryExecution().toString().lower()
    padded = SECRET.encode().ljust(64, b"\0")
    assert "code(" in plan
    for form in (padded, bytes(b ^ 0x36 for b in padded), bytes(b ^ 0x5C for b in padded)):
        assert form[:len(SECRET)].hex() not in plan and form[:len(SECRET)].decode("latin-1").lower() not in plan
