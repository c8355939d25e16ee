"""Roster requests against a plain walk over them, and small cases with known answers (rows made up for the tests)."""

from wardline.plans.roster import SHIFTS, WEEKDAYS
from wardline.plans.roster_requests import apply_roster_requests
from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import Tables


def walk(t):
    """Outcome per request and the roster afterwards, one request after the other."""
    rows = {r.roster_id: r.asDict() for r in t.roster.collect()}
    units = {r[0] for r in t.care_unit.select("unit_id").collect()}
    residents = {r[0] for r in t.resident.select("professional_id").collect()}
    preceptors = {r[0] for r in t.preceptor.select("professional_id").collect()}
    given, new_id, out = set(rows), max(rows, default=0), {}
    for q in sorted({r.request_id: r for r in t.roster_request.collect()}.values(), key=lambda r: r.request_id):
        own = rows.get(q.roster_id) if q.op == "UPDATE" and q.roster_id in given else None
        if q.op == "UPDATE" and (own is None or own["version"] != q.expected_version):
            out[q.request_id] = ("stale", None, None, None)
            continue
        who = own["resident_id"] if own else q.resident_id
        there = [r["unit_id"] for r in rows.values() if r is not own and who is not None and r["resident_id"] == who
                 and (r["weekday"], r["shift"]) == (q.weekday, q.shift)]
        others = sorted({u for u in there if u != q.unit_id})
        if others:
            out[q.request_id] = ("overlap", None, None, others)
        elif q.weekday not in WEEKDAYS or q.shift not in SHIFTS:
            out[q.request_id] = ("bad_slot", None, None, None)
        elif there:
            out[q.request_id] = ("repeat", None, None, None)
        elif q.unit_id not in units or q.preceptor_id not in preceptors or (own is None and who not in residents):
            out[q.request_id] = ("unknown_id", None, None, None)
        else:
            if own is None:
                new_id += 1
                own = rows[new_id] = {"roster_id": new_id, "resident_id": who, "version": 0}
            own |= {"weekday": q.weekday, "shift": q.shift, "unit_id": q.unit_id, "preceptor_id": q.preceptor_id,
                    "version": own["version"] + 1}
            out[q.request_id] = ("applied", own["roster_id"], own["version"], None)
    return out, rows


def check(t):
    result = apply_roster_requests(t.roster, t.roster_request, t.care_unit, t.resident, t.preceptor)
    outcomes, rows = walk(t)
    assert {r.request_id: (r.outcome, r.roster_id, r.version, r.other_units) for r in result.report.collect()} == outcomes
    assert sorted((r.asDict() for r in result.tables["roster"].collect()), key=lambda r: r["roster_id"]) == [
        rows[k] for k in sorted(rows)]
    return outcomes, result


def test_generated_requests(spark, sf_tiny):
    outcomes, _ = check(Tables(spark, sf_tiny))
    assert {o[0] for o in outcomes.values()} >= {"applied", "stale", "overlap"}


def test_each_request_sees_the_roster_that_earlier_ones_left(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    t = Tables.of(spark, {
        "care_unit": table("care_unit", [(1, "Ward", "Ward", 1), (2, "ICU", "ICU", 1)]),
        "resident": table("resident", [(11, "R1"), (12, "R1")]), "preceptor": table("preceptor", [(6, "Doctor")]),
        "roster": table("roster", [(5, "Mon", "Night", 1, 11, 6, 3)]),
        "roster_request": table("roster_request", [
            (1, None, "INSERT", None, None, "Mon", "Night", 2, 11, 6),      # the resident is in unit 1
            (2, None, "UPDATE", 5, 3, "Tue", "Night", 1, None, 6),
            (2, None, "UPDATE", 5, 3, "Tue", "Night", 1, None, 6),          # delivered twice
            (3, None, "INSERT", None, None, "Mon", "Night", 2, 11, 6),      # free now
            (4, None, "UPDATE", 5, 3, "Wed", "Night", 1, None, 6),          # read an old version
            (5, None, "INSERT", None, None, "Mon", "Night", 2, 11, 6),
            (6, None, "INSERT", None, None, "Mon", "Night", 2, None, 6),
            (7, None, "UPDATE", 99, 1, "Mon", "Night", 2, None, 6),
            (8, None, "INSERT", None, None, "monday", "Night", 2, 12, 6)])})
    outcomes, result = check(t)
    assert [outcomes[k][0] for k in sorted(outcomes)] == [
        "overlap", "applied", "applied", "stale", "repeat", "unknown_id", "stale", "bad_slot"]
    assert outcomes[3][1:3] == (6, 1)
    assert {r.request_id: r.detail for r in result.tables["roster_refusals"].collect()}[1] == "Ward"


def test_no_requests(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    result = apply_roster_requests(t.roster, t.roster_request.limit(0), t.care_unit, t.resident, t.preceptor)
    assert result.report.count() == 0 and result.tables["roster"].count() == t.roster.count()
