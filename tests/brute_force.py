"""Plain-Python sequential versions of the change-feed jobs, used to check the Spark results."""

from __future__ import annotations

import json


def _read_member(value, dtype):
    if dtype == "string":
        return value if isinstance(value, str) else json.dumps(value) if not isinstance(value, (int, float)) else str(value)
    if isinstance(value, bool):
        return None
    try:
        if dtype == "int":
            if isinstance(value, str):
                value = value.strip()
                return int(value) if value.lstrip("-").isdigit() else None
            return int(value) if float(value).is_integer() else None
        return float(value)
    except (TypeError, ValueError):
        return None


def classify_change(row: dict, fields: dict):
    """(reason, parsed members) of one change, following the feed's validity rules."""
    op = row["operation"].strip().lower() if row["operation"] is not None else None
    if row["participant_id"] is None:
        return "missing_participant", op, {}
    if op not in ("insert", "update", "delete"):
        return "bad_operation", op, {}
    if op == "delete":
        return None, op, {}
    try:
        doc = json.loads(row["payload"]) if row["payload"] is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_payload", op, {}
    members = {}
    for name, dtype in fields.items():
        if name in doc:
            if doc[name] is None:
                members[name] = None
            else:
                v = _read_member(doc[name], dtype)
                if v is None:
                    return "bad_payload", op, {}
                members[name] = v
    return None, op, members


def replay(base_rows: list[dict], changes: list[dict], fields: dict, key: str = "participant_id"):
    """Fold valid changes per key in (changed_at, change_id) order.

    Returns (final rows by key, events) where events hold applied flags and
    before/after images.
    """
    table = {r[key]: dict(r) for r in base_rows}
    columns = list(base_rows[0].keys()) if base_rows else []
    seen = set()
    valid = []
    for c in changes:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        reason, op, members = classify_change(c, fields)
        if reason is None:
            valid.append((c["changed_at"], c["change_id"], c[key], op, members))
    valid.sort(key=lambda t: (t[0], t[1]))
    events = []
    for changed_at, change_id, k, op, members in valid:
        before = table.get(k)
        if op == "insert":
            applied = before is None
            if applied:
                row = {c: None for c in columns}
                row[key] = k
                row.update(members)
                table[k] = row
        elif op == "update":
            applied = before is not None
            if applied:
                row = dict(before)
                row.update(members)
                table[k] = row
        else:
            applied = before is not None
            if applied:
                del table[k]
        events.append({"change_id": change_id, key: k, "op": op, "changed_at": changed_at, "applied": applied,
                       "old": None if op == "insert" else before, "new": table.get(k) if op != "delete" else None})
    return table, events
