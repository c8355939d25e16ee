"""Plain-Python re-statements of the rules, used as independent checks."""

from __future__ import annotations

import datetime as dt
import json
import re

_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_TRUE = {"t", "true", "y", "yes", "1"}
_FALSE = {"f", "false", "n", "no", "0"}


def as_text(v):
    """A JSON value as the text Spark's parser gives for a string field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else repr(v) if isinstance(v, float) else str(v)


def to_int(text):
    return int(text) if text is not None and _INT.match(text) else None


def to_bool(text):
    if text is None:
        return None
    t = text.strip().lower()
    return True if t in _TRUE else False if t in _FALSE else None


def to_ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def parse_list(text):
    """List of elements, or None when the text is not a JSON array."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def line(e):
    """(id_ok, pid, qty, actual, started, note, billed, converted) of one element."""
    if not isinstance(e, dict):
        return (False, None, None, None, None, None, None, False)
    pid = to_int(as_text(e.get("procedure_id")))
    q_t, a_t, s_t, b_t = (as_text(e.get(k)) for k in ("quantity", "actual_min", "started_at", "billed"))
    q, a, s, b = to_int(q_t), to_int(a_t), to_ts(s_t), to_bool(b_t)
    converted = all(t is None or v is not None for t, v in ((q_t, q), (a_t, a), (s_t, s), (b_t, b)))
    return (pid is not None, pid, q if q_t is not None else 1, a, s, as_text(e.get("note")),
            b if b_t is not None else False, converted)


def assess(req, patients, residents, preceptors, units, catalog):
    """First failing reason of one request, or None when it is accepted."""
    if req["arrived_at"] is None:
        return "arrival_null"
    if req["duration_min"] is not None and req["duration_min"] <= 0:
        return "bad_duration"
    for col, known, reason in (("patient_id", patients, "unknown_patient"), ("resident_id", residents, "unknown_resident"),
                               ("preceptor_id", preceptors, "unknown_preceptor"), ("unit_id", units, "unknown_unit")):
        if req[col] is None or req[col] not in known:
            return reason
    items = parse_list(req["procedures_json"])
    if items is None:
        return "not_array"
    if not items:
        return "empty_list"
    lines = [line(e) for e in items]
    if any(not x[0] for x in lines):
        return "bad_element"
    pids = [x[1] for x in lines]
    if any(p not in catalog for p in pids):
        return "unknown_procedure"
    if len(set(pids)) < len(pids):
        return "duplicate_procedure"
    if any(x[4] is not None and x[4] < req["arrived_at"] for x in lines):
        return "started_before_arrival"
    if any(x[2] is not None and x[2] <= 0 for x in lines):
        return "bad_quantity"
    if any(not x[7] for x in lines):
        return "bad_value"
    return None


def components(edges):
    """Smallest id of each node's connected component (union-find)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}
