"""Roster requests applied as they arrive, with the rules of the batch job.

Requests are judged by request_id, so one that arrives late takes its place and
may change what becomes of later ones. The state keeps each resident's given
roster rows and requests; the outcomes that a batch changes are logged, and the
newest outcome of a request counts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from wardline.operators.blocks import with_flag
from wardline.plans.results import WriteResult
from wardline.plans.roster_requests import JUDGED_DDL, Slots, settled, with_owner
from wardline.session import DEFAULT_CONF
from wardline.streaming.batch_log import read_batches, write_batch
from wardline.streaming.streams import _start, file_stream

_ASKED = ["op", "roster_id", "weekday", "shift", "unit_id", "resident_id", "preceptor_id", "version", "known"]
_ASKED_DDL = ("op string, roster_id long, weekday string, shift string, unit_id long, resident_id long, preceptor_id long,"
              " version int, known boolean")
_STORE = "spark.sql.streaming.stateStore.providerClass"


def _outcomes(given: list[tuple], requests: dict[int, tuple]) -> dict[int, tuple]:
    """Outcome of each of a resident's requests, judged by request_id on the given roster rows."""
    slots = Slots()
    for row in given:
        slots.hold(*row)
    return {request: slots.judge(dict(zip(_ASKED, requests[request]))) for request in sorted(requests)}


class ResidentRequests(StatefulProcessor):
    """One resident's requests: all are judged again, in order, when new ones arrive.

    Outcomes follow from the given rows and the requests, so they are not stored: judging
    the earlier requests again costs far less than a call to the state for each of them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.given = handle.getMapState("given", "roster_id long", "weekday string, shift string, unit_id long, version int")
        self.asked = handle.getMapState("asked", "request_id long", _ASKED_DDL)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        r = initialState
        self.given.updateValue((r.roster_id,), (r.weekday, r.shift, r.unit_id, r.version))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        given = [(roster_id, *row) for (roster_id,), row in self.given.iterator()]
        earlier = {request: tuple(asked) for (request,), asked in self.asked.iterator()}
        before, requests = _outcomes(given, earlier), dict(earlier)
        for r in rows:
            requests[r.request_id] = tuple(r[name] for name in _ASKED)
        for request, asked in requests.items():
            if earlier.get(request) != asked:
                self.asked.updateValue((request,), asked)
        for request, outcome in _outcomes(given, requests).items():
            if before.get(request) != outcome:
                r = dict(zip(_ASKED, requests[request]))
                r["outcome"], r["version"], r["other_units"] = outcome
                yield Row(request_id=request, **{name: r[name] for name in (*_ASKED[:-1], "outcome", "other_units")})

    def close(self) -> None:
        pass


def run_roster_requests(spark: SparkSession, source: str, sink: str, checkpoint: str, tables, max_files: int | None = None,
                        trigger: dict | None = None):
    """Judge arriving requests and log every outcome that is new or has changed.

    The given roster enters the state with the first batch. A request that is
    delivered twice is the same entry of the state; none is too late.
    """
    known = file_stream(spark, source, "roster_request", max_files).drop("requested_at")
    for column, keys, key in (("unit_id", tables.care_unit, "unit_id"), ("preceptor_id", tables.preceptor, "professional_id"),
                              ("resident_id", tables.resident, "professional_id")):
        known = with_flag(known, keys, {column: key}, column.replace("_id", "_known"))
    # requests that belong to no resident are judged each on its own
    owner = F.coalesce(F.col("resident_id").cast("string"), F.concat(F.lit("request "), "request_id")).alias("owner")
    given = tables.roster.select(F.col("resident_id").cast("string").alias("owner"), "roster_id", "weekday", "shift", "unit_id", "version")
    judged = with_owner(known, tables.roster).select(owner, "*").groupBy("owner").transformWithState(
        ResidentRequests(), StructType.fromDDL(JUDGED_DDL), "Update", "None", given.groupBy("owner"))

    store = spark.conf.get(_STORE)
    spark.conf.set(_STORE, DEFAULT_CONF[_STORE])  # keyed state of this kind needs RocksDB; a query keeps what it started with
    try:
        return _start(judged.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, sink, bid)), checkpoint, trigger)
    finally:
        spark.conf.set(_STORE, store)


def read_roster_requests(spark: SparkSession, sink: str, roster: DataFrame, care_unit: DataFrame) -> WriteResult:
    """Outcome of each request so far and the roster that they leave.

    The row of an applied INSERT gets the greatest given roster_id plus its
    request_id (positive), so that it keeps its id when more requests arrive.
    """
    schema = StructType.fromDDL(JUDGED_DDL)
    judged = (read_batches(spark, sink, schema).groupBy("request_id")
              .agg(F.max_by(F.struct(*schema.names[1:]), "batch_id").alias("last")).select("request_id", "last.*"))
    top = roster.agg(F.coalesce(F.max("roster_id"), F.lit(0)).alias("top"))
    new = (judged.where("outcome = 'applied' AND op <> 'UPDATE'").join(F.broadcast(top))  # one row
           .withColumn("roster_id", F.col("top") + F.col("request_id")).select(*roster.columns, "request_id"))
    return settled(roster, care_unit, judged, new)
