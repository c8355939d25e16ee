"""Streams that put late and early rows in their place: fed out of order, with copies, and stopped half-way."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.helpers import rows_of_spark
from wardline.plans.roster_requests import apply_roster_requests
from wardline.sources.tables import Tables
from wardline.streaming import roster_requests


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, sf_tiny, odd_dir):
    return sf_tiny if request.param == "sf0.001" else odd_dir


def _part(data_dir, table, part, of, folder):
    """Add one of several parts of a table to a folder that a stream watches."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    lo, hi = rows.num_rows * part // of, rows.num_rows * (part + 1) // of
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows.slice(lo, hi - lo), os.path.join(folder, f"{len(os.listdir(folder))}-{part}.parquet"))


def test_late_requests_take_their_place(spark, data_dir, scratch):
    t = Tables(spark, data_dir)
    source, sink, checkpoint = (os.path.join(scratch, name) for name in ("source", "sink", "checkpoint"))
    for parts in ([2, 0], [1, 0]):  # the last part comes first, the first one twice
        for part in parts:
            _part(data_dir, "roster_request", part, 3, source)
        roster_requests.run_roster_requests(spark, source, sink, checkpoint, t, max_files=1)
    got = roster_requests.read_roster_requests(spark, sink, t.roster, t.care_unit)
    want = apply_roster_requests(t.roster, t.roster_request, t.care_unit, t.resident, t.preceptor)

    columns = ["request_id", "outcome", "version", "other_units"]
    assert rows_of_spark(got.report.select(*columns)) == rows_of_spark(want.report.select(*columns))
    top = max(r.roster_id for r in t.roster.collect())
    written = [r.roster_id for r in got.report.where("outcome = 'applied'").collect() if r.roster_id > top]
    assert written and len(set(written)) == len(written)
    rows = [c for c in t.roster.columns if c != "roster_id"]
    assert rows_of_spark(got.tables["roster"].select(*rows)) == rows_of_spark(want.tables["roster"].select(*rows))


class _State(dict):
    """Stands in for a map state and counts what is written."""
    written = 0

    def updateValue(self, key, value):
        self[key], self.written = value, self.written + 1

    def iterator(self):
        return iter(list(self.items()))


def test_each_new_request_is_written_to_the_state_once():
    """Late ones correct the outcome of later ones, copies change nothing; the requests are made up."""
    states = {}
    processor = roster_requests.ResidentRequests()
    processor.init(SimpleNamespace(getMapState=lambda name, *_: states.setdefault(name, _State())))
    processor.handleInitialState(("1",), Row(roster_id=7, weekday="Mon", shift="Night", unit_id=1, version=1), None)

    def ask(*requests):
        rows = [Row(request_id=i, op="INSERT", roster_id=None, weekday="Tue", shift="Night", unit_id=unit, resident_id=1, preceptor_id=2,
                    version=None, known=True) for i, unit in requests]
        return [(r.request_id, r.outcome, r.version, r.other_units) for r in processor.handleInputRows(("1",), iter(rows), None)]

    assert ask((5, 3), (6, 3)) == [(5, "applied", 1, None), (6, "repeat", None, None)]
    assert ask((5, 3), (5, 3)) == []
    assert ask((4, 2)) == [(4, "applied", 1, None), (5, "overlap", None, [2]), (6, "overlap", None, [2])]
    assert sum(state.written for state in states.values()) == 1 + 3
