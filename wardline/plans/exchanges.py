"""Exchanges of duties that are only possible together.

A resident who wants another slot gets it when somebody leaves it, who in turn
needs a slot that a third one leaves, and so on until the ring closes. Spark
counts the wishes for each pair of slots; how many of each pair to grant is
settled on these counts, and Spark then picks the wishes and hands over the rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.keys import place_within
from wardline.plans.results import WriteResult

_GRANTS = ("offered struct<weekday: string, shift: string>, wanted struct<weekday: string, shift: string>, n long")


def most_grants(wishes: dict[tuple, int]) -> dict[tuple, int]:
    """How many wishes of each (offered slot, wanted slot) to grant.

    Every slot is taken as often as it is left, and no other choice grants
    more. All wishes are granted at first; then the fewest are withdrawn that
    even out the slots, along cheapest paths from slots that too many take to
    slots that too many leave.
    """
    granted, surplus, beside = dict(wishes), Counter(), defaultdict(set)
    for (offered, wanted), n in wishes.items():
        surplus[wanted] += n
        surplus[offered] -= n
        beside[offered].add(wanted)
        beside[wanted].add(offered)
    while any(n > 0 for n in surplus.values()):
        cost = {slot: 0 for slot, n in surplus.items() if n > 0}
        came, queue = {}, deque(cost)
        while queue:
            at = queue.popleft()
            for to in beside[at]:
                again, less = (at, to), (to, at)
                if wishes.get(again, 0) > granted.get(again, 0):  # grant one that was withdrawn
                    step = cost[at] - 1, again, 1
                elif granted.get(less, 0):
                    step = cost[at] + 1, less, -1
                else:
                    continue
                if to not in cost or step[0] < cost[to]:
                    cost[to], came[to] = step[0], (at, *step[1:])
                    queue.append(to)
        end = min((slot for slot in cost if surplus[slot] < 0), key=cost.get)
        path, at = [], end
        while at in came:
            at, pair, sign = came[at]
            path.append((pair, sign))
        n = min(surplus[at], -surplus[end], *[wishes[p] - granted[p] if sign > 0 else granted[p] for p, sign in path])
        for pair, sign in path:
            granted[pair] += sign * n
        surplus[at] -= n
        surplus[end] += n
    return granted


def exchange_duties(roster: DataFrame, requests: DataFrame) -> WriteResult:
    """Grant as many wishes for another slot as possible while every duty stays staffed.

    A wish is a resident's first UPDATE request for a roster row: the row is
    offered, a duty at the requested weekday and shift is wanted, in any unit.
    Wishes for a slot at which the resident is on duty already are void. Each
    granted wish takes over one row that another granted wish offers; the new
    roster holds these rows with their new resident and the version raised.

    Only counts for pairs of slots reach the driver. Their number follows the
    spellings of weekdays and shifts, not the requests.
    """
    spark = roster.sparkSession
    slot = F.struct("weekday", "shift")
    held = roster.select("roster_id", "resident_id", slot.alias("offered"))
    wishes = (requests.where("op = 'UPDATE'").select("request_id", "roster_id", slot.alias("wanted")).join(held, "roster_id")
              .groupBy("resident_id").agg(F.min(F.struct("request_id", "roster_id", "offered", "wanted")).alias("wish"))
              .select("resident_id", "wish.*").checkpoint())
    named = " AND ".join(f"{side}.{part} IS NOT NULL" for side in ("offered", "wanted") for part in ("weekday", "shift"))
    on_duty = held.select("resident_id", F.col("offered").alias("wanted"))
    valid = wishes.where(named).join(on_duty, ["resident_id", "wanted"], "left_anti").withColumn("pair", F.struct("offered", "wanted"))

    counts = {((r.offered.weekday, r.offered.shift), (r.wanted.weekday, r.wanted.shift)): r["count"]
              for r in valid.groupBy("offered", "wanted").count().collect()}
    grants = spark.createDataFrame([(*pair, n) for pair, n in most_grants(counts).items() if n], _GRANTS)
    granted = (place_within(valid, "pair", "request_id", "place").join(grants, ["offered", "wanted"]).where("place < n")
               .select("request_id", "resident_id", "roster_id", "offered", "wanted"))
    leaving = place_within(granted, "offered", "request_id", "place").select(
        F.col("offered").alias("wanted"), "place", F.col("roster_id").alias("new_roster_id"))
    taken = (place_within(granted, "wanted", "request_id", "place").join(leaving, ["wanted", "place"])
             .select("request_id", "resident_id", "new_roster_id").checkpoint())

    report = wishes.join(taken.drop("resident_id"), "request_id", "left").select(
        "request_id", "resident_id", "roster_id", F.col("new_roster_id").isNotNull().alias("granted"), "new_roster_id")
    takers = taken.select(F.col("new_roster_id").alias("roster_id"), F.col("resident_id").alias("taker"))
    changed = {"resident_id": F.coalesce("taker", "resident_id"),
               "version": (F.col("version") + F.col("taker").isNotNull().cast("int")).cast("int")}
    after = roster.join(takers, "roster_id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in roster.columns])
    return WriteResult(report, {"roster": after, "duty_exchanges": report})
