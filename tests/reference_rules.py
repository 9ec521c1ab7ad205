"""Plain-Python statements of the lake rules, used as brute-force oracles."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DATE_PREFIX = re.compile(r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})")
INT64 = (-(1 << 63), (1 << 63) - 1)


def scanned(path: str) -> bool:
    parts = path.split("/")
    return len(parts) == 3 and all(parts) and parts[2].endswith(".json")


def parse_object(content: str):
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_int64(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if INT64[0] <= value <= INT64[1] else None
    if isinstance(value, str) and INT_TEXT.match(value):
        v = int(value.strip())
        return v if INT64[0] <= v <= INT64[1] else None
    return None


def resolve_id(doc: dict):
    cand = doc.get("id") if doc.get("id") else (doc.get("message_id") if doc.get("message_id") else None)
    return as_int64(cand)


def resolve_ts(doc: dict, run_ts: datetime):
    value = doc.get("date")
    if isinstance(value, str) and DATE_PREFIX.match(value):
        rest = value[10:] if value[4:5] == "-" else value[8:]
        if rest == "" or rest[0] in "T ":
            try:
                ts = datetime.fromisoformat(value)
            except ValueError:
                ts = None
            if ts is not None and "W" not in value:
                if ts.tzinfo is None:
                    ts = ts.replace(tzinfo=timezone.utc)
                return ts.astimezone(timezone.utc), False
    return run_ts, True
