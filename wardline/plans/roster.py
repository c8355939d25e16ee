"""Weekly duty roster: slot moves, overlap detection, coverage gaps,
optimistic-version updates and roster-vs-encounter supervision checks.

Per-resident and per-slot facts are computed with grouped aggregates whose
collected sets hold unit ids only, so they are bounded by the number of care
units however many rows a resident or slot has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import ratio_half_away
from wardline.operators.blocks import union_all, with_flag
from wardline.plans.results import WriteResult

# The closed lists of roster slot text, in calendar order.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
SHIFTS = ["Morning", "Afternoon", "Night"]


def _assess_moves(roster: DataFrame, moves: DataFrame, resident: DataFrame | None = None) -> DataFrame:
    """Outcome per move request (resident_id, from_weekday, from_shift,
    to_weekday, to_shift) assessed against ``roster``; slot text is exact.

    Checks in order: unknown_resident (when ``resident`` is given),
    bad_weekday, bad_shift, same_slot, nothing_to_move, conflict, overlap;
    otherwise moved.
    """
    if resident is not None:
        moves = with_flag(moves, resident.select("professional_id"), {"resident_id": "professional_id"}, "__known")
    else:
        moves = moves.withColumn("__known", F.lit(True))
    r = roster.select("resident_id", "unit_id", "weekday", "shift")
    j = r.join(moves, "resident_id")
    at_origin = (F.col("weekday") == F.col("from_weekday")) & (F.col("shift") == F.col("from_shift"))
    at_dest = (F.col("weekday") == F.col("to_weekday")) & (F.col("shift") == F.col("to_shift"))
    per_res = j.groupBy("resident_id").agg(
        F.count_if(at_origin).alias("__moved"),
        F.collect_set(F.when(at_origin, F.col("unit_id"))).alias("__from_units"),
        F.collect_set(F.when(at_dest, F.col("unit_id"))).alias("__dest_units"))
    m = moves.join(per_res, "resident_id", "left")
    moved = F.coalesce(F.col("__moved"), F.lit(0))
    from_units = F.coalesce(F.col("__from_units"), F.array().cast("array<bigint>"))
    dest_units = F.coalesce(F.col("__dest_units"), F.array().cast("array<bigint>"))
    conflict = F.size(F.array_intersect(from_units, dest_units)) > 0
    overlap = F.size(F.array_union(from_units, dest_units)) > 1
    bad_day = ~F.coalesce(F.col("from_weekday").isin(WEEKDAYS) & F.col("to_weekday").isin(WEEKDAYS), F.lit(False))
    bad_shift = ~F.coalesce(F.col("from_shift").isin(SHIFTS) & F.col("to_shift").isin(SHIFTS), F.lit(False))
    same = (F.col("from_weekday") == F.col("to_weekday")) & (F.col("from_shift") == F.col("to_shift"))
    outcome = (F.when(~F.col("__known"), F.lit("unknown_resident"))
               .when(bad_day, F.lit("bad_weekday"))
               .when(bad_shift, F.lit("bad_shift"))
               .when(same, F.lit("same_slot"))
               .when(moved == 0, F.lit("nothing_to_move"))
               .when(conflict, F.lit("conflict"))
               .when(overlap, F.lit("overlap"))
               .otherwise(F.lit("moved")))
    return m.select("*", outcome.alias("outcome"),
                    F.when(outcome == "moved", moved).otherwise(F.lit(0)).cast("int").alias("rows_moved"),
                    F.array_sort(F.when(outcome == "overlap", F.array_union(from_units, dest_units))
                                 .otherwise(F.array_intersect(from_units, dest_units))).alias("conflict_units"))


def _apply_moves(roster: DataFrame, assessed: DataFrame) -> DataFrame:
    """Roster with weekday and shift changed for rows of accepted moves only;
    the version is not raised."""
    ok = assessed.where(F.col("outcome") == "moved").select(
        "resident_id", "from_weekday", "from_shift", "to_weekday", "to_shift")
    j = roster.join(ok, "resident_id", "left")
    hit = (F.col("from_weekday").isNotNull() & (F.col("weekday") == F.col("from_weekday"))
           & (F.col("shift") == F.col("from_shift")))
    return j.select("roster_id", F.when(hit, F.col("to_weekday")).otherwise(F.col("weekday")).alias("weekday"),
                    F.when(hit, F.col("to_shift")).otherwise(F.col("shift")).alias("shift"),
                    "unit_id", "resident_id", "preceptor_id", "version")


def _unit_names(care_unit: DataFrame | None, assessed: DataFrame) -> DataFrame:
    if care_unit is None:
        return assessed.withColumn("detail", F.array_join(F.transform("conflict_units", lambda u: u.cast("string")), ", "))
    names = care_unit.select(F.col("unit_id").alias("__u"), F.col("name").alias("__n"))
    ex = assessed.select("resident_id", F.explode("conflict_units").alias("__u")).join(names, "__u", "left")
    agg = ex.groupBy("resident_id").agg(F.array_join(F.array_sort(F.collect_list(
        F.coalesce("__n", F.col("__u").cast("string")))), ", ").alias("detail"))
    return assessed.join(agg, "resident_id", "left")


def reassign_roster(roster: DataFrame, resident: DataFrame, moves: DataFrame,
                    care_unit: DataFrame | None = None) -> WriteResult:
    """Move all roster rows of each resident from one slot to another, all or nothing.

    ``moves``: one request per resident (resident_id, from_weekday,
    from_shift, to_weekday, to_shift), all assessed against the given roster.
    Outcome, first that applies: unknown_resident, bad_weekday, bad_shift,
    same_slot (request validation), nothing_to_move, conflict (the resident
    already holds the destination slot in a unit being moved), overlap (after the
    move the destination slot spans more than one unit), moved.
    Returns the roster with weekday and shift changed for moved rows only (the
    version is not raised) and the refusals with the conflicting unit names.
    """
    assessed = _assess_moves(roster, moves, resident)
    report = assessed.select("resident_id", "outcome", "rows_moved")
    refusals = (_unit_names(care_unit, assessed.where(F.col("outcome").isin("conflict", "overlap")))
                .select("resident_id", "outcome", "detail"))
    return WriteResult(report, {"roster": _apply_moves(roster, assessed), "roster_refusals": refusals})


def reassign_roster_sequence(roster: DataFrame, resident: DataFrame, moves: DataFrame) -> WriteResult:
    """Apply a sequence of moves per resident, each assessed on the roster left
    by the previous step (a refused step changes nothing).

    ``moves``: (resident_id, step, from_weekday, from_shift, to_weekday,
    to_shift), at most one move per resident and step. Residents never affect
    each other, so every step is one set-based pass over all residents; the
    distinct step numbers (a short list) drive the loop, and the state between
    steps is checkpointed to keep the plan short.
    """
    steps = [r[0] for r in moves.select("step").distinct().orderBy("step").collect()]
    state = roster
    reports = []
    for i, step in enumerate(steps):
        assessed = _assess_moves(state, moves.where(F.col("step") == F.lit(step)).drop("step"), resident)
        reports.append(assessed.select("resident_id", F.lit(step).cast("int").alias("step"), "outcome", "rows_moved"))
        state = _apply_moves(state, assessed)
        if i < len(steps) - 1:
            state = state.checkpoint(eager=True)
    return WriteResult(union_all(reports), {"roster": state})


def roster_overlaps(roster: DataFrame) -> DataFrame:
    """Rows that put a resident in two or more units at one weekday and shift.

    Distinct units per (resident, weekday, shift) are a grouped aggregate with
    partial aggregation; rows of overlapping slots are joined back on the slot
    key (AQE splits a hot slot on the row side).
    """
    key = ["resident_id", "weekday", "shift"]
    slots = (roster.groupBy(*key).agg(F.collect_set("unit_id").alias("__units"))
             .where(F.size("__units") > 1))
    return (roster.join(slots, key)
            .select("roster_id", "resident_id", "weekday", "shift", "unit_id",
                    F.array_sort(F.array_except("__units", F.array(F.col("unit_id")))).alias("other_units")))


ROSTER_OVERLAPS_SQL = """
WITH g AS (SELECT resident_id, weekday, shift FROM roster GROUP BY 1, 2, 3 HAVING count(DISTINCT unit_id) > 1)
SELECT r.roster_id, r.resident_id, r.weekday, r.shift, r.unit_id,
  (SELECT list(DISTINCT x.unit_id ORDER BY x.unit_id) FROM roster x WHERE x.resident_id = r.resident_id
     AND x.weekday = r.weekday AND x.shift = r.shift AND x.unit_id <> r.unit_id) AS other_units
FROM roster r JOIN g USING (resident_id, weekday, shift)
"""


def roster_coverage_gaps(care_unit: DataFrame, roster: DataFrame) -> DataFrame:
    """Weekly slots (21 weekday x shift pairs) of each unit with no roster row.

    Each unit row expands to its 21 slots with a literal array (no join), then
    an anti join on (unit, weekday, shift) removes covered slots.
    """
    slots = F.array(*[F.struct(F.lit(d).alias("weekday"), F.lit(s).alias("shift"))
                      for d in WEEKDAYS for s in SHIFTS])
    grid = care_unit.select("unit_id", F.explode(slots).alias("__s")).select("unit_id", "__s.weekday", "__s.shift")
    covered = roster.select("unit_id", "weekday", "shift").distinct()
    return grid.join(covered, ["unit_id", "weekday", "shift"], "left_anti")


ROSTER_COVERAGE_GAPS_SQL = """
WITH d(weekday) AS (VALUES ('Mon'), ('Tue'), ('Wed'), ('Thu'), ('Fri'), ('Sat'), ('Sun')),
s(shift) AS (VALUES ('Morning'), ('Afternoon'), ('Night'))
SELECT u.unit_id, d.weekday, s.shift FROM care_unit u, d, s
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.unit_id = u.unit_id AND r.weekday = d.weekday AND r.shift = s.shift)
"""


def apply_versioned(roster: DataFrame, updates: DataFrame) -> WriteResult:
    """Apply roster updates carrying the version they read (optimistic check).

    ``updates`` (request_id, roster_id, expected_version). Per roster row only
    the lowest request_id is assessed: applied when its expected version equals
    the current one, else stale; every other request for the row is stale.
    Applied rows get version + 1; requests for unknown rows are not_found.
    """
    first = updates.groupBy("roster_id").agg(F.min("request_id").alias("__first"))
    cur = roster.select("roster_id", F.col("version").alias("__cur"))
    j = updates.join(first, "roster_id").join(cur, "roster_id", "left")
    applied = (F.col("request_id") == F.col("__first")) & (F.col("expected_version") == F.col("__cur"))
    report = j.select("request_id", "roster_id",
                      F.when(F.col("__cur").isNull(), F.lit("not_found"))
                      .when(applied, F.lit("applied")).otherwise(F.lit("stale")).alias("outcome"),
                      F.when(applied, F.col("__cur") + 1).otherwise(F.col("__cur")).cast("int").alias("new_version"))
    raised = report.where(F.col("outcome") == "applied").select("roster_id", F.col("new_version").alias("__nv"))
    new_roster = (roster.join(raised, "roster_id", "left")
                  .withColumn("version", F.coalesce("__nv", "version")).select(*roster.columns))
    stale = report.where(F.col("outcome") != "applied")
    return WriteResult(report, {"roster": new_roster, "roster_stale_requests": stale})


# Shift of an arrival by its hour of day: Morning 07:00-12:59, Afternoon
# 13:00-18:59, Night 19:00-06:59 (a night after midnight belongs to the
# previous day's roster weekday).
SHIFT_STARTS = {"Morning": 7, "Afternoon": 13, "Night": 19}


def arrival_slot(ts: Column, shift_starts: dict[str, int] | None = None) -> tuple[Column, Column]:
    """(weekday text, shift text) of the roster slot covering timestamp ``ts``.

    ``shift_starts`` gives the starting hour of Morning, Afternoon and Night
    (in that order through the day); hours before the Morning start belong to
    the previous day's Night.
    """
    starts = shift_starts or SHIFT_STARTS
    m, a, n = starts["Morning"], starts["Afternoon"], starts["Night"]
    hour = F.hour(ts)
    shift = (F.when((hour >= m) & (hour < a), F.lit("Morning"))
             .when((hour >= a) & (hour < n), F.lit("Afternoon")).otherwise(F.lit("Night")))
    day = F.when(hour < m, F.date_sub(F.to_date(ts), 1)).otherwise(F.to_date(ts))
    return F.date_format(day, "EEE"), shift


def supervision_mismatch(encounter: DataFrame, roster: DataFrame,
                         shift_starts: dict[str, int] | None = None) -> DataFrame:
    """Encounters whose preceptor is not rostered with the resident in that
    unit at the weekday and shift of arrival.

    reason: 'resident_not_rostered' when the resident has no roster row for
    that unit and slot, else 'preceptor_not_rostered'. Both tests are key
    lookups against distinct roster keys (no per-slot lists are collected).
    Roster text is matched exactly as stored.
    """
    weekday, shift = arrival_slot(F.col("arrived_at"), shift_starts)
    enc = encounter.select("encounter_id", "arrived_at", "unit_id", "resident_id", "preceptor_id",
                           weekday.alias("weekday"), shift.alias("shift"))
    slot = ["resident_id", "unit_id", "weekday", "shift"]
    flagged = with_flag(enc, roster.select(*slot), slot, "__slot")
    flagged = with_flag(flagged, roster.select(*slot, "preceptor_id"), slot + ["preceptor_id"], "__pair")
    reason = (F.when(~F.col("__slot"), F.lit("resident_not_rostered"))
              .when(~F.col("__pair"), F.lit("preceptor_not_rostered")))
    return (flagged.select("encounter_id", "arrived_at", "unit_id", "resident_id", "preceptor_id", "weekday",
                           "shift", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def resident_night_load(encounter: DataFrame, roster: DataFrame, resident: DataFrame, person: DataFrame,
                        shift_starts: dict[str, int] | None = None) -> DataFrame:
    """Per resident (with a person row): rostered Night slots (exact text),
    encounters, encounters arriving in Night hours and their percent share
    (1 decimal, half away from zero; NULL without encounters). For duty-hour
    reviews; both counts are partial aggregates joined on the resident id."""
    _, shift = arrival_slot(F.col("arrived_at"), shift_starts)
    enc = encounter.groupBy("resident_id").agg(F.count(F.lit(1)).alias("encounters"),
                                               F.count_if(shift == "Night").alias("night_encounters"))
    slots = roster.groupBy("resident_id").agg(F.count_if(F.col("shift") == "Night").alias("night_slots"))
    names = (resident.join(person, resident.professional_id == person.person_id)
             .select(F.col("professional_id").alias("resident_id"), "name"))
    j = names.join(slots, "resident_id", "left").join(enc, "resident_id", "left")
    n = F.coalesce("encounters", F.lit(0))
    night = F.coalesce("night_encounters", F.lit(0))
    return j.select("resident_id", "name", F.coalesce("night_slots", F.lit(0)).alias("night_slots"),
                    n.alias("encounters"), night.alias("night_encounters"),
                    F.when(n > 0, ratio_half_away(night * F.lit(100), n, 1)).alias("night_pct"))


RESIDENT_NIGHT_LOAD_SQL = """
WITH e AS (SELECT resident_id, count(*) AS n,
             count(*) FILTER (WHERE hour(arrived_at) >= 19 OR hour(arrived_at) < 7) AS night FROM encounter GROUP BY 1),
s AS (SELECT resident_id, count(*) FILTER (WHERE shift = 'Night') AS night_slots FROM roster GROUP BY 1)
SELECT r.professional_id AS resident_id, p.name, coalesce(s.night_slots, 0) AS night_slots, coalesce(e.n, 0) AS encounters,
  coalesce(e.night, 0) AS night_encounters,
  CASE WHEN coalesce(e.n, 0) > 0 THEN floor((e.night * 2000 + e.n) / (2 * e.n)) / 10 END AS night_pct
FROM resident r JOIN person p ON p.person_id = r.professional_id
LEFT JOIN s ON s.resident_id = r.professional_id LEFT JOIN e ON e.resident_id = r.professional_id
"""
