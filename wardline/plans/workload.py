"""Arrivals against rostered residents, to find shifts that are short of residents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.plans.roster import WEEKDAYS


def shift_workload(care_unit: DataFrame, shift_hours: DataFrame, encounter: DataFrame, roster: DataFrame) -> DataFrame:
    """Encounters, residents and their ratio for each unit, weekday and shift, also where nothing happens.

    A shift that runs past midnight belongs to the weekday on which it began.
    Each shift is spelt out as its minutes of the day, so arrivals, counted by
    minute first, find theirs by an equal key.
    """
    slot = ["unit_id", "weekday", "shift"]
    length = F.pmod(F.col("ends_min") - F.col("starts_min") - 1, F.lit(1440))
    minutes = (shift_hours.select("shift", "starts_min", F.explode(F.sequence(F.lit(0), length)).alias("k"))
               .select("shift", ((F.col("starts_min") + F.col("k")) % 1440).alias("minute"),
                       F.floor((F.col("starts_min") + F.col("k")) / 1440).cast("int").alias("days_on")))
    arrived = (encounter.groupBy("unit_id", F.to_date("arrived_at").alias("day"),
                                 (F.hour("arrived_at") * 60 + F.minute("arrived_at")).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
               .join(minutes, "minute").groupBy("unit_id", F.date_format(F.expr("date_sub(day, days_on)"), "EEE").alias("weekday"), "shift")
               .agg(F.sum("n").alias("encounters")))
    on_duty = roster.groupBy(*slot).agg(F.count_distinct("resident_id").alias("residents"))
    shifts = shift_hours.agg(F.collect_set("shift")).scalar()  # one value, so that no join has to pair all with all
    grid = (care_unit.select("unit_id", F.explode(F.array(*map(F.lit, WEEKDAYS))).alias("weekday"))
            .select("unit_id", "weekday", F.explode(shifts).alias("shift")))
    return (grid.join(arrived, slot, "left").join(on_duty, slot, "left").na.fill(0, ["encounters", "residents"])
            .withColumn("encounters_per_resident", F.when(F.col("residents") > 0, F.col("encounters") / F.col("residents"))))


SHIFT_WORKLOAD_SQL = """
WITH a AS (
  SELECT e.unit_id, s.shift, strftime(e.arrived_at - to_minutes(CASE WHEN s.ends_min <= s.starts_min THEN s.ends_min ELSE 0 END), '%a') AS weekday
  FROM (SELECT *, hour(arrived_at) * 60 + minute(arrived_at) AS m FROM encounter) e JOIN shift_hours s
    ON CASE WHEN s.starts_min < s.ends_min THEN e.m >= s.starts_min AND e.m < s.ends_min ELSE e.m >= s.starts_min OR e.m < s.ends_min END),
d(weekday) AS (VALUES ('Mon'), ('Tue'), ('Wed'), ('Thu'), ('Fri'), ('Sat'), ('Sun')),
g AS (SELECT u.unit_id, d.weekday, s.shift,
        (SELECT count(*) FROM a WHERE a.unit_id = u.unit_id AND a.weekday = d.weekday AND a.shift = s.shift) AS encounters,
        (SELECT count(DISTINCT r.resident_id) FROM roster r
         WHERE r.unit_id = u.unit_id AND r.weekday = d.weekday AND r.shift = s.shift) AS residents
      FROM care_unit u, d, shift_hours s)
SELECT *, CASE WHEN residents > 0 THEN encounters / residents END AS encounters_per_resident FROM g
"""
