"""Reports against the DuckDB SQL beside them, on generated tables and odd rows."""

import pytest

from wardline.plans import reports
from wardline.sources.tables import Tables
from tests.helpers import assert_same_rows, duck

CASES = [
    ("resident_ranking", reports.RESIDENT_RANKING_SQL),
    ("resident_mean_duration", reports.RESIDENT_MEAN_DURATION_SQL),
    ("busy_preceptors", reports.BUSY_PRECEPTORS_SQL),
    ("roster_load", reports.ROSTER_LOAD_SQL),
    ("residents_without_doctor", reports.RESIDENTS_WITHOUT_DOCTOR_SQL),
    ("preceptors_of_fans", reports.PRECEPTORS_OF_FANS_SQL),
    ("high_risk_share", reports.HIGH_RISK_SHARE_SQL),
    ("directory_residents", reports.DIRECTORY_RESIDENTS_SQL),
    ("directory_preceptors", reports.DIRECTORY_PRECEPTORS_SQL),
    ("directory_units", reports.DIRECTORY_UNITS_SQL),
    ("directory_procedures", reports.DIRECTORY_PROCEDURES_SQL),
    ("roster_listing", reports.ROSTER_LISTING_SQL),
    ("patients_without_high_risk", reports.PATIENTS_WITHOUT_HIGH_RISK_SQL),
    ("current_inpatients", reports.CURRENT_INPATIENTS_SQL),
    ("last_encounter", reports.LAST_ENCOUNTER_SQL),
    ("patient_history", reports.PATIENT_HISTORY_SQL),
    ("patient_search", reports.PATIENT_SEARCH_SQL),
    ("patient_card", reports.PATIENT_CARD_SQL),
    ("encounter_procedures", reports.ENCOUNTER_PROCEDURES_SQL),
    ("encounter_procedure_count", reports.ENCOUNTER_PROCEDURE_COUNT_SQL),
    ("encounter_wait_detail", reports.ENCOUNTER_WAIT_DETAIL_SQL),
    ("unit_mean_wait", reports.UNIT_MEAN_WAIT_SQL),
    ("monthly_unit_stats", reports.MONTHLY_UNIT_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(Tables(spark, data_dir))
    assert_same_rows(df, duck(data_dir), sql)


def test_wait_detail_reaggregates_to_unit_mean(spark, sf_small):
    t = Tables(spark, sf_small)
    detail = reports.encounter_wait_detail(t).where("wait_min >= 0")
    per_unit = {r[0]: r[1] for r in detail.groupBy("unit_id").count().collect()}
    for r in reports.unit_mean_wait(t).collect():
        assert per_unit.get(r["unit_id"], 0) == r["n"]
