"""Written outputs: committed snapshot versions, the month-partitioned fact
table, SQL views and the procedure-list JSON round trip."""

import os

from wardline.functions.procedure_json import procedure_list_json
from wardline.plans import changes, registration
from wardline.plans.views import register_views
from wardline.sources.snapshots import latest_version, read_snapshot_table
from wardline.sources.tables import Tables


def test_unfinished_version_is_invisible(spark, sf_tiny, scratch):
    t = Tables(spark, sf_tiny)
    root = os.path.join(scratch, "snap")
    v1 = changes.commit_merged_snapshot(spark, root, t.encounter, t.encounter_change)
    # a run that stopped after writing its table but before its commit record
    t.encounter.write.parquet(os.path.join(root, "v00000002-stopped", "encounter"))
    assert latest_version(spark, root) == v1
    merged = changes.merge_encounter_changes(t.encounter, t.encounter_change)
    assert read_snapshot_table(spark, root, "encounter").count() == merged.count()
    again = Tables.of(spark, {"encounter": read_snapshot_table(spark, root, "encounter")})
    v2 = changes.commit_merged_snapshot(spark, root, again.encounter, t.encounter_change)
    assert v2 != v1 and latest_version(spark, root) == v2
    assert read_snapshot_table(spark, root, "encounter").count() == merged.count()


def test_sql_views(spark, sf_tiny):
    names = register_views(spark, Tables(spark, sf_tiny))
    assert {"encounter", "current_inpatients", "monthly_unit_stats"} <= set(names)
    n = spark.sql("SELECT count(*) FROM current_inpatients").collect()[0][0]
    assert n == spark.sql("SELECT * FROM current_inpatients").count()


def test_procedure_json_round_trip(spark, sf_small):
    intake = Tables(spark, sf_small).encounter_intake
    lines = registration.intake_procedure_lines(intake)
    good = lines.join(lines.where("NOT element_ok").select("request_id"), "request_id", "left_anti")
    rebuilt = procedure_list_json(good).withColumnRenamed("procedures_json", "j")
    back = registration.intake_procedure_lines(
        intake.dropDuplicates(["request_id"]).join(rebuilt, "request_id").drop("procedures_json")
        .withColumnRenamed("j", "procedures_json"))
    cols = ["request_id", "position", "procedure_id", "quantity", "actual_min", "started_at", "note", "billed"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, good.select(*cols).collect()))
