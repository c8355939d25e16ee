"""Session defaults and the scratch folder rule."""

from wardline.session import DEFAULT_CONF, scratch_path, scratch_root


def test_scratch_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert scratch_root(spark) == root.rstrip("/")
    a, b = scratch_path(spark, "run"), scratch_path(spark, "run")
    assert a != b and a.startswith(root.rstrip("/") + "/run-")


def test_defaults_turn_on_adaptive_execution():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"


def test_tables_of_names_missing_tables(spark):
    import pytest
    from wardline.sources.tables import Tables
    t = Tables.of(spark, {"roster": spark.range(1)})
    assert t.roster.count() == 1
    with pytest.raises(KeyError):
        t.encounter
