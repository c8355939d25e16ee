"""Roster moves, constraints, change-feed checks and teams against brute force."""

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardline.plans import changes, constraints, roster, teams
from wardline.sources.tables import Tables
from tests import brute


def moves_for_all(resident, src, dst):
    """Test requests: every resident moves from ``src`` to ``dst``."""
    return resident.select(F.col("professional_id").alias("resident_id"),
                           F.lit(src[0]).alias("from_weekday"), F.lit(src[1]).alias("from_shift"),
                           F.lit(dst[0]).alias("to_weekday"), F.lit(dst[1]).alias("to_shift"))


def _roster_rows(spark, data_dir):
    return [r.asDict() for r in Tables(spark, data_dir).roster.collect()]


def _move(rows, resident, src, dst):
    mine = [r for r in rows if r["resident_id"] == resident]
    moved = [r for r in mine if (r["weekday"], r["shift"]) == src]
    from_units = {r["unit_id"] for r in moved}
    dest_units = {r["unit_id"] for r in mine if (r["weekday"], r["shift"]) == dst}
    if not moved:
        return "nothing_to_move", 0, rows
    if from_units & dest_units:
        return "conflict", 0, rows
    if len(from_units | dest_units) > 1:
        return "overlap", 0, rows
    ids = {r["roster_id"] for r in moved}
    new = [dict(r, weekday=dst[0], shift=dst[1]) if r["roster_id"] in ids else r for r in rows]
    return "moved", len(moved), new


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_large"])
def test_reassign_roster_brute(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    rows = _roster_rows(spark, data_dir)
    residents = [r[0] for r in t.resident.select("professional_id").collect()]
    res = roster.reassign_roster(t.roster, t.resident, moves_for_all(t.resident, ("Mon", "Morning"), ("Tue", "Morning")),
                                 care_unit=t.care_unit)
    got = {r["resident_id"]: (r["outcome"], r["rows_moved"]) for r in res.report.collect()}
    want, state = {}, rows
    for rid in residents:
        o, n, _ = _move(rows, rid, ("Mon", "Morning"), ("Tue", "Morning"))
        want[rid] = (o, n)
        if o == "moved":
            _, _, state = _move(state, rid, ("Mon", "Morning"), ("Tue", "Morning"))
    assert got == want
    new = {r["roster_id"]: (r["weekday"], r["shift"], r["version"]) for r in res.tables["roster"].collect()}
    assert new == {r["roster_id"]: (r["weekday"], r["shift"], r["version"]) for r in state}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_large"])
def test_reassign_sequence_brute(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    rows = _roster_rows(spark, data_dir)
    moves = (moves_for_all(t.resident, ("Mon", "Morning"), ("Tue", "Morning")).withColumn("step", F.lit(1))
             .unionByName(moves_for_all(t.resident, ("Tue", "Morning"), ("Wed", "Morning")).withColumn("step", F.lit(2))))
    res = roster.reassign_roster_sequence(t.roster, t.resident, moves)
    got = {(r["resident_id"], r["step"]): (r["outcome"], r["rows_moved"]) for r in res.report.collect()}
    want = {}
    state = rows
    for rid in [r[0] for r in t.resident.select("professional_id").collect()]:
        for step, (src, dst) in enumerate([(("Mon", "Morning"), ("Tue", "Morning")),
                                           (("Tue", "Morning"), ("Wed", "Morning"))], start=1):
            o, n, state = _move(state, rid, src, dst)
            want[(rid, step)] = (o, n)
    assert got == want
    final = {r["roster_id"]: (r["weekday"], r["shift"]) for r in res.tables["roster"].collect()}
    assert final == {r["roster_id"]: (r["weekday"], r["shift"]) for r in state}


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _brute_violations(data_dir):
    out = set()
    data = {n: _table(data_dir, n) for n in constraints.LOAD_ORDER}
    for name in constraints.LOAD_ORDER:
        rules = constraints.RULES[name]
        rows = list({tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in data[name]}.values())

        def key(r, cols):
            return "/".join("" if r[c] is None else str(r[c]) for c in cols) if len(cols) > 1 else \
                (None if r[cols[0]] is None else str(r[cols[0]]))
        for r in rows:
            k = key(r, rules.key)
            for c in rules.not_null:
                if r[c] is None:
                    out.add((name, "not_null", c, k))
            for c, values in rules.lists.items():
                if r[c] is not None and r[c] not in values:
                    out.add((name, "list", c, k))
            for c, (op, bound) in rules.ranges.items():
                if r[c] is not None and not (r[c] > bound if op == ">" else r[c] >= bound):
                    out.add((name, "range", c, k))
            for c, parent, pc in rules.fks:
                parents = {p[pc] for p in data[parent]}
                if r[c] is not None and r[c] not in parents:
                    out.add((name, "fk", c, k))
        for label, sets in (("pk_repeat", [rules.key]), ("unique_repeat", rules.unique)):
            for cols in sets:
                cnt = collections.Counter(tuple(r[c] for c in cols) for r in rows
                                          if all(r[c] is not None for c in cols))
                for v, n in cnt.items():
                    if n > 1:
                        out.add((name, label, "/".join(cols), "/".join(str(x) for x in v)))
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_check_constraints_brute(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {tuple(r) for r in constraints.check_constraints(Tables(spark, data_dir)).collect()}
    assert got == _brute_violations(data_dir)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_ingest_law_and_quarantine(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    res = constraints.ingest_clinical_snapshot(Tables(spark, data_dir))
    tally = {r["table_name"]: r for r in res.report.collect()}
    assert set(tally) == set(constraints.LOAD_ORDER)
    for name, r in tally.items():
        assert r["rows_read"] == r["rows_kept"] + r["rows_quarantined"] + r["repeats_dropped"]
        assert r["rows_read"] == pq.read_metadata(f"{data_dir}/{name}.parquet").num_rows
    # kept tables satisfy every rule on their own
    clean = Tables.of(spark, {n: res.tables[n] for n in constraints.LOAD_ORDER})
    assert constraints.check_constraints(clean).count() == 0
    version = res.write(spark, scratch + "/snap")
    from wardline.sources.snapshots import read_snapshot_table
    assert read_snapshot_table(spark, scratch + "/snap", "encounter").count() == tally["encounter"]["rows_kept"]
    assert version.startswith("v00000001")


def _iso(v):
    if v is None:
        return None
    s = v.strftime("%Y-%m-%dT%H:%M:%S")
    return s + (f".{v.microsecond:06d}" if v.microsecond else "")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_encounter_audit_json(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ch = Tables(spark, data_dir).encounter_change
    got = {r["audit_id"]: r for r in changes.encounter_audit(ch).report.collect()}
    src = {}
    for r in ch.collect():
        src.setdefault(r["change_id"], r)
    assert set(got) == set(src)
    for cid, r in src.items():
        g = got[cid]
        assert (g["encounter_id"], g["op"], g["actor"], g["at"]) == (r["encounter_id"], r["op"], r["actor"], r["changed_at"])
        for side in ("before", "after"):
            img = r[side]
            want = None if img is None else {k: (_iso(v) if k in ("arrived_at", "admitted_at", "discharged_at") else v)
                                             for k, v in img.asDict().items()}
            have = None if g[f"{side}_json"] is None else json.loads(g[f"{side}_json"])
            assert have == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_audit_consistency_brute(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    snap = {r["encounter_id"]: r.asDict() for r in t.encounter.collect()}
    by_enc = collections.defaultdict(dict)
    for r in t.encounter_change.collect():
        by_enc[r["encounter_id"]][r["change_id"]] = r
    want = {}
    for eid, chs in by_enc.items():
        prev = snap.get(eid)
        for cid in sorted(chs):
            c = chs[cid]
            before = None if c["before"] is None else c["before"].asDict()
            if (c["op"] == "INSERT" and before is not None) or (c["op"] in ("UPDATE", "DELETE") and before is None):
                want[cid] = "op_mismatch"
            elif before != prev:
                want[cid] = "before_mismatch"
            prev = None if c["after"] is None else c["after"].asDict()
    got = {r["change_id"]: r["problem"] for r in changes.audit_consistency(t.encounter, t.encounter_change).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_snapshot_diff_and_merge_rerun(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    merged = changes.merge_encounter_changes(t.encounter, t.encounter_change)
    again = changes.merge_encounter_changes(merged, t.encounter_change)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))
    old = {r["encounter_id"]: r.asDict() for r in t.encounter.collect()}
    new = {r["encounter_id"]: r.asDict() for r in merged.collect()}
    want = {}
    for k in set(old) | set(new):
        if k not in old:
            want[k] = ("INSERT", ())
        elif k not in new:
            want[k] = ("DELETE", ())
        else:
            diff = tuple(sorted(c for c in old[k] if c != "encounter_id" and old[k][c] != new[k][c]))
            if diff:
                want[k] = ("UPDATE", diff)
    got = {r["encounter_id"]: (r["op"], tuple(r["changed_columns"]))
           for r in changes.snapshot_diff_audit(t.encounter, merged).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_supervision_teams_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    edges = [(r[0], r[1]) for df in (t.encounter, t.roster)
             for r in df.select("resident_id", "preceptor_id").collect() if r[0] is not None and r[1] is not None]
    comp = brute.components(edges)
    sizes = collections.Counter(comp.values())
    got = {r["person_id"]: (r["team_id"], r["team_size"]) for r in teams.supervision_teams(t.encounter, t.roster).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_supervision_mismatch_brute(spark, request, which):
    import datetime as dt
    t = Tables(spark, request.getfixturevalue(which))
    slots = collections.defaultdict(set)
    for r in t.roster.collect():
        slots[(r["resident_id"], r["unit_id"], r["weekday"], r["shift"])].add(r["preceptor_id"])
    want = {}
    for e in t.encounter.collect():
        ts = e["arrived_at"]
        h = ts.hour
        shift = "Morning" if 7 <= h < 13 else "Afternoon" if 13 <= h < 19 else "Night"
        day = (ts - dt.timedelta(days=1)) if h < 7 else ts
        key = (e["resident_id"], e["unit_id"], day.strftime("%a"), shift)
        if key not in slots:
            want[e["encounter_id"]] = "resident_not_rostered"
        elif e["preceptor_id"] not in slots[key]:
            want[e["encounter_id"]] = "preceptor_not_rostered"
    got = {r["encounter_id"]: r["reason"] for r in roster.supervision_mismatch(t.encounter, t.roster).collect()}
    assert got == want


@pytest.mark.parametrize("bucket_size", [1, 7, 1 << 20])
def test_audit_consistency_any_bucket_size(spark, odd_dir, bucket_size):
    t = Tables(spark, odd_dir)
    base = {r["change_id"]: r["problem"] for r in changes.audit_consistency(t.encounter, t.encounter_change).collect()}
    got = {r["change_id"]: r["problem"]
           for r in changes.audit_consistency(t.encounter, t.encounter_change, bucket_size).collect()}
    assert got == base
