"""Applying requested roster rows and versioned roster updates in order."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.blocks import key_flags
from wardline.operators.keys import dense_rank_keys
from wardline.plans.results import WriteResult
from wardline.plans.roster import SHIFTS, WEEKDAYS
from wardline.session import scratch_root

_JUDGED = pa.schema([
    ("request_id", pa.int64()), ("op", pa.string()), ("roster_id", pa.int64()), ("weekday", pa.string()),
    ("shift", pa.string()), ("unit_id", pa.int64()), ("resident_id", pa.int64()), ("preceptor_id", pa.int64()),
    ("version", pa.int32()), ("outcome", pa.string()), ("other_units", pa.list_(pa.int64()))])
JUDGED_DDL = ("request_id long, op string, roster_id long, weekday string, shift string, unit_id long, resident_id long,"
               " preceptor_id long, version int, outcome string, other_units array<long>")


class Slots:
    """The roster rows of one resident while requests are applied."""

    def __init__(self):
        self.rows = {}  # roster_id -> [slot, unit, version]
        self.units = defaultdict(Counter)  # slot -> rows by unit

    def hold(self, roster_id: int, weekday: str, shift: str, unit_id: int, version: int) -> None:
        """Take in a row of the given roster."""
        self.rows[roster_id] = [(weekday, shift), unit_id, version]
        self.units[weekday, shift][unit_id] += 1

    def judge(self, r: dict) -> tuple[str, int | None, list[int] | None]:
        """(outcome, version, other units) of one request, applied if nothing speaks against it."""
        slot, unit, version, own = (r["weekday"], r["shift"]), r["unit_id"], 1, None
        if r["op"] == "UPDATE":
            own = self.rows.get(r["roster_id"])
            if own is None or own[2] != r["version"]:
                return "stale", None, None
            version = own[2] + 1
        held = Counter(self.units[slot])
        if own and own[0] == slot:
            held[own[1]] -= 1
        taken = {u for u, n in held.items() if n > 0}
        if taken - {unit}:
            return "overlap", None, sorted(taken - {unit})
        if slot[0] not in WEEKDAYS or slot[1] not in SHIFTS:
            return "bad_slot", None, None
        if unit in taken:
            return "repeat", None, None
        if not r["known"]:
            return "unknown_id", None, None
        if own:
            self.units[own[0]][own[1]] -= 1
            own[:] = slot, unit, version
        self.units[slot][unit] += 1
        return "applied", version, None


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of requests that come sorted by resident, after the resident's roster rows."""
    resident = slots = None
    for batch in batches:
        judged = []
        for r in batch.to_pylist():
            if slots is None or (r["resident_id"], r["apart"]) != resident:
                resident, slots = (r["resident_id"], r["apart"]), Slots()
            if r["request_id"] is None:
                slots.hold(r["roster_id"], r["weekday"], r["shift"], r["unit_id"], r["version"])
                continue
            r["outcome"], r["version"], r["other_units"] = slots.judge(r)
            judged.append({name: r[name] for name in _JUDGED.names})
        yield pa.RecordBatch.from_pylist(judged, schema=_JUDGED)


def apply_roster_requests(roster: DataFrame, requests: DataFrame, care_unit: DataFrame, resident: DataFrame,
                          preceptor: DataFrame) -> WriteResult:
    """Apply INSERT and UPDATE requests by request_id, each on the roster that earlier ones left.

    Outcome, first that applies: stale (row unknown or not at the expected
    version), overlap (another unit at that slot), bad_slot, repeat (another row at
    that slot and unit), unknown_id, applied. An UPDATE sets weekday, shift, unit and
    preceptor and raises the version; new rows get the ids after the greatest.

    Residents never affect each other, so requests and roster rows are sorted by
    resident and pass through each task as a stream that holds one resident's
    roster rows at a time.
    """
    scratch_root(roster.sparkSession)
    requests = requests.dropDuplicates(["request_id"])
    known = key_flags(requests.drop("requested_at"), "request_id", {
        "unit_known": ("unit_id", care_unit, "unit_id"), "preceptor_known": ("preceptor_id", preceptor, "professional_id"),
        "resident_known": ("resident_id", resident, "professional_id")})
    asked = with_owner(known, roster)
    given = roster.join(asked.select("resident_id"), "resident_id", "left_semi").select(
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("op"), "roster_id", "weekday", "shift",
        "unit_id", "resident_id", "preceptor_id", "version", F.lit(True).alias("known"))
    # requests that belong to no resident are judged each on its own
    apart = F.when(F.col("resident_id").isNull(), F.col("request_id"))
    judged = (asked.unionByName(given).withColumn("apart", apart).repartition("resident_id", "apart")
              .sortWithinPartitions("resident_id", "apart", "request_id").mapInArrow(_judge, JUDGED_DDL).checkpoint())

    applied = judged.where("outcome = 'applied'")
    new = dense_rank_keys(applied.where("op <> 'UPDATE'").drop("roster_id"), "request_id", "roster_id",
                          base=roster.agg(F.max("roster_id").alias("base"))).select(*roster.columns, "request_id")
    return settled(roster, care_unit, judged, new)


def with_owner(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Requests with the resident whose roster rows they touch, and whether all ids that they name are known."""
    update = F.col("op") == "UPDATE"
    owners = roster.select("roster_id", F.col("resident_id").alias("owner"))
    return requests.join(owners, "roster_id", "left").select(
        "request_id", "op", "roster_id", "weekday", "shift", "unit_id", F.when(update, F.col("owner")).otherwise(F.col("resident_id")).alias("resident_id"),
        "preceptor_id", F.col("expected_version").alias("version"),
        (F.col("unit_known") & F.col("preceptor_known") & (update | F.col("resident_known"))).alias("known"))


def settled(roster: DataFrame, care_unit: DataFrame, judged: DataFrame, new: DataFrame) -> WriteResult:
    """Report, roster and refusals of judged requests; ``new``: the roster rows of applied INSERTs with their request_id."""
    report = judged.join(new.select("request_id", F.col("roster_id").alias("new_id")), "request_id", "left").select(
        "request_id", "outcome", F.when(F.col("outcome") == "applied", F.coalesce("new_id", "roster_id")).alias("roster_id"),
        "version", "other_units")

    changed = ["weekday", "shift", "unit_id", "preceptor_id", "version"]
    last = judged.where("outcome = 'applied' AND op = 'UPDATE'").groupBy("roster_id").agg(F.max_by(F.struct(*changed), "request_id").alias("last"))
    updated = roster.join(last, "roster_id", "left").select(*[
        F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in roster.columns])

    names = (judged.select("request_id", F.explode("other_units").alias("unit_id")).join(care_unit, "unit_id", "left")
             .groupBy("request_id").agg(F.array_join(F.array_sort(F.collect_list(F.coalesce("name", F.col("unit_id").cast("string")))), ", ").alias("detail")))
    refused = judged.where("outcome <> 'applied'").select("request_id", "outcome").join(names, "request_id", "left")
    return WriteResult(report, {"roster": updated.unionByName(new.select(*roster.columns)), "roster_refusals": refused})
