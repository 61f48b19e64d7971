"""A plain-Python restatement of the message rules, for brute-force comparison."""

import json
import math
import re
from datetime import datetime, timezone

from scorelane.operators import messages as msg


def _num(text):
    return ("num", text)


def parse_value(value: bytes | None, spec: msg.TopicSpec) -> dict:
    fields = spec.schema.fieldNames()
    empty = {f: None for f in fields}
    if value is None:
        return empty
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_float=_num, parse_int=_num, parse_constant=_num)
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in spec.schema.fields:
        v = obj.get(f.name)
        if f.dataType.typeName() == "double":
            out[f.name] = float(v[1]) if isinstance(v, tuple) else None
        else:
            out[f.name] = v if isinstance(v, str) else (v[1] if isinstance(v, tuple) else None)
    if spec is msg.TRIPS:
        out["dt"] = trip_time(out["dt"])
    return out


def trip_time(text):
    if text is None:
        return None
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "%Y-%m-%dT%H:%M:%SZ"),
                         (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S")):
        if re.match(pattern, text, flags=re.ASCII):
            try:
                return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    return None


def status(parsed: dict, spec: msg.TopicSpec):
    bad = [f for f in spec.required if parsed[f] is None or (isinstance(parsed[f], float) and math.isnan(parsed[f]))]
    if not bad:
        return True, None
    if all(v is None for v in parsed.values()):
        return False, "no_fields"
    return False, "bad_field"


SPECS = {s.topic: s for s in msg.ALL_TOPICS}
