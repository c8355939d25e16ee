"""Residents recorded in two units at once, from the times of their encounters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import MICROS_PER_MINUTE, micros_between, ntz_literal

#: Minutes of the narrowest time slots; each further level has slots STEP times as wide.
SLOT, STEP = 480, 32


def resident_double_booking(encounter: DataFrame) -> DataFrame:
    """Pairs of a resident's encounters in different units that are under way at a common moment.

    An encounter lasts from its arrival for duration_min minutes, its end excluded; one
    without a positive duration doesn't count. Each pair is given once, the earlier
    arrival first (the smaller id, if both arrive together).

    An encounter that another arrives in is looked up by resident and time slot. It
    stands in two slots at most, as long encounters use wider slots, and the later one
    stands in the slot of its arrival on each level in use. So a resident with very many
    encounters spreads over many keys, and only those near in time meet.
    """
    rows = encounter.where("duration_min > 0").select(
        "encounter_id", "resident_id", "unit_id", "arrived_at", (micros_between(ntz_literal(dt.datetime(1970, 1, 1)), "arrived_at")).alias("start"),
        F.col("duration_min").cast("long").alias("minutes"))
    rows = rows.withColumn("end", F.col("start") + F.col("minutes") * MICROS_PER_MINUTE)
    longest = rows.agg(F.max("minutes")).first()[0] or 0
    widths = [SLOT]
    while widths[-1] < longest:
        widths.append(widths[-1] * STEP)

    def slot(moment: str, width: int):
        return F.floor(F.col(moment) / F.lit(width * MICROS_PER_MINUTE)).cast("long")

    level, both = F.lit(None), F.lit(None)
    for k, width in reversed(list(enumerate(widths))):
        fits = F.col("minutes") <= width
        level = F.when(fits, k).otherwise(level)
        both = F.when(fits, F.sequence(slot("start", width), slot("end", width))).otherwise(both)
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns], level.cast("int").alias("level"), F.explode(both).alias("slot"))
    b = rows.select("*", F.posexplode(F.array(*[slot("start", w) for w in widths])).alias("level", "slot"))
    later = (F.col("start") > F.col("a_start")) | (F.col("start") == F.col("a_start")) & (F.col("encounter_id") > F.col("a_encounter_id"))
    met = b.join(a, (b["level"] == a["level"]) & (b["slot"] == a["slot"]) & (F.col("resident_id") == F.col("a_resident_id"))
                 & later & (F.col("start") < F.col("a_end")) & (F.col("unit_id") != F.col("a_unit_id")))
    return met.select(
        F.col("a_encounter_id").alias("encounter_id"), F.col("encounter_id").alias("other_encounter_id"), "resident_id",
        F.col("a_unit_id").alias("unit_id"), F.col("unit_id").alias("other_unit_id"), F.col("arrived_at").alias("overlap_from"),
        ((F.least("end", "a_end") - F.col("start")) / F.lit(float(MICROS_PER_MINUTE))).alias("overlap_min"))


RESIDENT_DOUBLE_BOOKING_SQL = """
WITH e AS (SELECT *, epoch_us(arrived_at) AS s, epoch_us(arrived_at) + duration_min::BIGINT * 60000000 AS t FROM encounter WHERE duration_min > 0)
SELECT a.encounter_id, b.encounter_id AS other_encounter_id, a.resident_id, a.unit_id, b.unit_id AS other_unit_id,
  b.arrived_at AS overlap_from, (least(a.t, b.t) - b.s) / 60e6 AS overlap_min
FROM e a JOIN e b ON a.resident_id = b.resident_id AND a.unit_id <> b.unit_id AND b.s < a.t
  AND (b.s > a.s OR b.s = a.s AND b.encounter_id > a.encounter_id)
"""
