"""The validation and silver rules written in plain Python, row by row.

Used to check the Spark implementation on whole tables.
"""

import json
import math
import re
from datetime import datetime, timedelta

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
NUM = re.compile(r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*$")
MISSING = object()
SPECS = {
    "stock": ("symbol", "price", lambda x: 0 < x <= 5000, ["volume", "injected_anomaly", "injected_anomaly_type"]),
    "social": ("topic", "mentions", lambda x: 0 <= x <= 100000,
               ["sentiment", "engagement", "injected_anomaly", "injected_anomaly_type"]),
}


class Rejected(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise Rejected()
    return dict(pairs)


def _constant(_):
    raise Rejected()


def falsy(v):
    if v is MISSING or v is None or v == "" or v == [] or v == {}:
        return True
    if isinstance(v, bool):
        return v is False
    return isinstance(v, (int, float)) and v == 0


def parse_ts(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        base = datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    m = re.match(r"^(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", v[19:])
    if m.group(1):
        base = base.replace(microsecond=int((m.group(1)[1:] + "000000")[:6]))
    off = m.group(2)
    if off and off != "Z":
        h, mi = int(off[1:3]), int(off[4:6])
        if h > 23 or mi > 59:
            return None
        sign = 1 if off[0] == "+" else -1
        base = base - sign * timedelta(hours=h, minutes=mi)
    return base


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        return float(v.strip())
    return None


def validate(value):
    """(reason or None, parsed payload or None)."""
    if value is None:
        return "invalid_json", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        e = json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, Rejected):
        return "invalid_json", None
    if not isinstance(e, dict):
        return "invalid_json", None

    def g(k):
        return e.get(k, MISSING)

    for f in ("event_id", "source", "event_ts"):
        if falsy(g(f)):
            return f"missing_{f}", e
    if parse_ts(g("event_ts")) is None:
        return "invalid_event_ts", e
    src = g("source")
    if src in SPECS:
        kf, vf, ok, _ = SPECS[src]
        if falsy(g(kf)):
            return f"missing_{kf}", e
        if g(vf) is MISSING or g(vf) is None:
            return f"missing_{vf}", e
        x = number(g(vf))
        if x is None or math.isnan(x):
            return "invalid_value", e
        if not ok(x):
            return f"{vf}_out_of_range", e
        return None, e
    return "unknown_source", e


def silver_rows(messages):
    """First valid message per event id in arrival order (timestamp, partition, offset)."""
    best = {}
    for m in messages:
        reason, e = validate(m["value"])
        if reason is not None:
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        eid = str(e["event_id"])
        if eid in best and best[eid][0] <= order:
            continue
        kf, vf, _, attrs = SPECS[e["source"]]
        attributes = {a: e.get(a, False if a == "injected_anomaly" else None) for a in attrs}
        best[eid] = (order, {"event_id": eid, "source": e["source"], "event_ts": parse_ts(e["event_ts"]),
                             "key": str(e[kf]), "value": number(e[vf]), "attributes": attributes,
                             "ingest_ts": m["timestamp"]})
    return [row for _, row in best.values()]
