"""Results must not depend on the session time zone: all clinical times are
zone-free local times."""

from wardline import jobs
from tests.helpers import rows_of_spark

NAMES = ["busy_preceptors", "retention_purge", "intake_procedure_lines", "monthly_unit_stats", "encounter_episodes",
         "readmissions_30d", "unit_daily_census", "encounter_audit", "register_encounters"]


def test_same_answers_in_another_zone(spark, odd_dir):
    base = {n: rows_of_spark(getattr(jobs, n)(spark, odd_dir)) for n in NAMES}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        for n in NAMES:
            assert rows_of_spark(getattr(jobs, n)(spark, odd_dir)) == base[n], n
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        for n in NAMES:
            assert rows_of_spark(getattr(jobs, n)(spark, odd_dir)) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
