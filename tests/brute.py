"""Plain-Python versions of the message decoding, used to check the Spark
operators row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STRING_FIELDS = ["order_id", "user_id", "product_id", "product_name", "category", "status", "city", "payment_method"]
FIELDS = ["order_id", "user_id", "product_id", "product_name", "category", "quantity", "unit_price", "amount",
          "status", "city", "payment_method", "event_ts"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?$")


def _money(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and not math.isfinite(v):
        return None
    try:
        d = Decimal(repr(v) if isinstance(v, float) else v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def _ts(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    text = v.replace("Z", "+00:00")
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def decode(value: bytes | None) -> dict:
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return out
    if not isinstance(obj, dict):
        return out
    for f in STRING_FIELDS:
        v = obj.get(f)
        out[f] = v if isinstance(v, str) else None
    q = obj.get("quantity")
    out["quantity"] = q if isinstance(q, int) and not isinstance(q, bool) and -2**31 <= q < 2**31 else None
    out["unit_price"] = _money(obj.get("unit_price"))
    out["amount"] = _money(obj.get("amount"))
    out["event_ts"] = _ts(obj.get("event_ts"))
    return out
