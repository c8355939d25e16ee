"""Filling the weekly slots in which a unit has no resident.

Residents who are on duty at the same slots and have the same room for more are
alike for this purpose. Spark counts the residents of each kind and the gaps of
each slot; how many of a kind staff a slot is settled on these counts, and Spark
then gives the single gaps to single residents.
"""

from __future__ import annotations

from collections import Counter, deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.keys import dense_rank_keys, place_within
from wardline.plans.results import WriteResult
from wardline.plans.roster import SHIFTS, WEEKDAYS, roster_coverage_gaps

_SLOTS = [f"{d} {s}" for d in WEEKDAYS for s in SHIFTS]


def staff_slots(kinds: dict[tuple[int, int], int], gaps: dict[int, int]) -> Counter:
    """How many residents of each kind staff each slot: counts by (kind, slot), with as many gaps filled as possible.

    ``kinds``: residents by (slots on duty as bits, room for new slots);
    ``gaps``: gaps by slot. A slot that finds no resident with room left takes
    one over from another slot, which then looks on, along shortest chains.
    """
    staffed, room = Counter(), {kind: kind[1] * n for kind, n in kinds.items()}

    def more(kind: tuple[int, int], slot: int) -> int:
        """Residents of a kind that could still be added to a slot, if they had room."""
        return 0 if kind[0] >> slot & 1 else kinds[kind] - staffed[kind, slot]

    for first, missing in gaps.items():
        for kind in kinds:  # those with room left
            n = min(missing, room[kind], more(kind, first))
            staffed[kind, first] += n
            room[kind] -= n
            missing -= n
        while missing:
            came, queue, free = {first: None}, deque([first]), None
            while queue and free is None:
                at = queue.popleft()
                able = [kind for kind in kinds if more(kind, at)]
                free = next((kind for kind in able if room[kind]), None)
                for slot in gaps if free is None else ():
                    giver = None if slot in came else next((kind for kind in able if staffed[kind, slot]), None)
                    if giver:
                        came[slot] = at, giver
                        queue.append(slot)
            if free is None:
                break
            chain, end = [], at
            while came[at]:
                chain.append((at, *came[at]))
                at = came[at][0]
            n = min(missing, room[free], more(free, end), *[min(staffed[k, a], more(k, b)) for a, b, k in chain])
            staffed[free, end] += n
            room[free] -= n
            for giving, taking, kind in chain:
                staffed[kind, giving] -= n
                staffed[kind, taking] += n
            missing -= n
    return +staffed


def fill_roster_gaps(care_unit: DataFrame, roster: DataFrame, resident: DataFrame, preceptor: DataFrame,
                     most_slots: int = 6) -> WriteResult:
    """Give each gap of ``roster_coverage_gaps`` a resident, and fill as many gaps as the rules allow.

    Nobody serves two units at one slot, and nobody gets a new slot beyond
    ``most_slots`` roster rows. Preceptors are dealt out evenly. The new roster
    has a row more for each filled gap. Gaps that nobody can take stay open.

    The driver sees counts by kind of resident. As someone with room for more
    has fewer than ``most_slots`` rows, there are at most some 30,000 sets of
    slots on duty, however many residents there are.
    """
    spark = roster.sparkSession
    number = F.array_position(F.array(*map(F.lit, _SLOTS)), F.concat_ws(" ", "weekday", "shift")).cast("int") - 1
    duties = roster.withColumn("slot", number).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(F.when(F.col("slot") >= 0, F.expr("shiftleft(1, slot)")).otherwise(0)).alias("busy"))
    people = (resident.select(F.col("professional_id").alias("resident_id")).distinct().join(duties, "resident_id", "left")
              .select("resident_id", F.struct(F.coalesce("busy", F.lit(0)).alias("busy"),
                                              (F.lit(most_slots) - F.coalesce("rows", F.lit(0))).cast("int").alias("room")).alias("kind"))
              .where("kind.room > 0"))
    gaps = place_within(roster_coverage_gaps(care_unit, roster).withColumn("slot", number), "slot", "unit_id", "place")

    n_preceptors = preceptor.count()
    kinds = {tuple(r.kind): r["count"] for r in people.groupBy("kind").count().collect()} if n_preceptors else {}
    staffed = staff_slots(kinds, {r.slot: r["count"] for r in gaps.groupBy("slot").count().collect()})
    dealt, filled, plan = Counter(), Counter(), []
    for (kind, slot), n in sorted(staffed.items()):
        plan.append((kind, kinds[kind], slot, n, dealt[kind], filled[slot]))
        dealt[kind] += n
        filled[slot] += n
    plan = spark.createDataFrame(plan, "kind struct<busy: int, room: int>, size long, slot int, n long, dealt long, filled long")

    # a kind's slots are dealt to its residents in turn: none gets one slot twice or more slots than there is room for
    turn = F.expr("pmod(place - dealt, size)")
    takers = (place_within(people, "kind", "resident_id", "place").join(plan, "kind").where(turn < F.col("n"))
              .select("slot", (F.col("filled") + turn).alias("place"), "resident_id"))
    preceptors = dense_rank_keys(preceptor.select(F.col("professional_id").alias("preceptor_id")), "preceptor_id", "nth")
    found = (gaps.join(takers, ["slot", "place"]).withColumn("nth", F.pmod(F.col("place") * len(_SLOTS) + F.col("slot"), F.lit(max(n_preceptors, 1))) + 1)
             .join(preceptors, "nth").select("unit_id", "weekday", "shift", "resident_id", "preceptor_id").checkpoint())

    report = gaps.select("unit_id", "weekday", "shift").join(found, ["unit_id", "weekday", "shift"], "left")
    rows = dense_rank_keys(found.withColumn("slot", F.struct("unit_id", "weekday", "shift")), "slot", "roster_id",
                           base=roster.agg(F.max("roster_id").alias("base"))).withColumn("version", F.lit(1))
    return WriteResult(report, {"roster": roster.unionByName(rows.select(*roster.columns))})
