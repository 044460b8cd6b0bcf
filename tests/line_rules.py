"""Plain-Python statement of the line ingest rules, used as a brute-force check."""

from __future__ import annotations

import json
import math

UNTRADABLE = {"QUADRATIC_FUNDING", "BOUNTIED_QUESTION", "POLL"}


def _long(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return int(math.trunc(v))
    try:
        return int(math.trunc(float(v)))
    except (TypeError, ValueError):
        return None


def _str(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _shares(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def apply_rule(kind: str, text: str):
    """('accepted', row) | ('skipped', None) | ('rejected', reason)."""
    try:
        obj = json.loads(text)
    except ValueError:
        return "rejected", "malformed"
    if not isinstance(obj, dict):
        return "rejected", "malformed"
    if kind == "bets":
        req = ["userId", "contractId", "amount", "outcome", "shares", "createdTime"]
        if any(k not in obj for k in req):
            return "rejected", "missing_key"
        shares = _shares(obj["shares"])
        if shares is None:
            return "rejected", "bad_value"
        return "accepted", (_str(obj["userId"]), _str(obj["contractId"]), _long(obj["amount"]),
                            _str(obj["outcome"]), shares, _long(obj["createdTime"]))
    if kind == "comments":
        if any(k not in obj for k in ["id", "userId", "createdTime"]):
            return "rejected", "missing_key"
        return "accepted", (_str(obj["id"]), _str(obj["userId"]), _str(obj.get("contractId", "")),
                            _long(obj["likes"]) if "likes" in obj else 0, _long(obj["createdTime"]))
    if "totalLiquidity" not in obj and obj.get("outcomeType") in UNTRADABLE:
        return "skipped", None
    req = ["id", "creatorId", "totalLiquidity", "outcomeType", "isResolved", "createdTime"]
    if any(k not in obj for k in req):
        return "rejected", "missing_key"
    slugs = obj.get("groupSlugs")
    slugs = [_str(s) for s in slugs] if isinstance(slugs, list) else []
    return "accepted", (_str(obj["id"]), _str(obj["creatorId"]), _long(obj["totalLiquidity"]),
                        _long(obj["volume"]) if "volume" in obj else -1, _str(obj["outcomeType"]),
                        slugs, obj["isResolved"], _str(obj.get("resolution", "")),
                        _long(obj["createdTime"]), _long(obj.get("resolutionTime")),
                        _long(obj.get("closeTime")))
