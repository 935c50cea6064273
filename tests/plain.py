"""Silver's rules in plain Python, to check reports without Spark or SQL."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal


def money(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", text):
        return None
    value = Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**16 else None


def instant(text):
    if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        text += "T00:00:00Z"
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text):
        return None
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def documents(frame):
    return [row.asDict(recursive=True) for row in frame.collect()]


def silver(docs):
    """(document, unit, amount, creation) of every row that silver keeps."""
    for doc in docs:
        for unit in doc["purchase_units"] or []:
            amount = money(((unit or {}).get("amount") or {}).get("value"))
            if doc["id"] is not None and amount is not None:
                yield doc, unit, amount, instant(doc["create_time"])


def payer_id(doc):
    return (doc["payer"] or {}).get("payer_id")


def latest(docs):
    """The newest version of each order, ties to the larger payer id: (order id, version, payer id, amount)."""
    low = lambda value: (value is not None, value) if value is not None else (False,)
    found = {}
    for doc in docs:
        if doc["id"]:
            amounts = [a for u in doc["purchase_units"] or [] if (a := money(((u or {}).get("amount") or {}).get("value"))) is not None]
            total = sum(amounts) if amounts else None
            key = tuple(map(low, (instant(doc["update_time"]), doc["landed_at"], doc["status"], instant(doc["create_time"]),
                                  doc["source_file"], len(doc["purchase_units"] or []), total, payer_id(doc))))
            if doc["id"] not in found or key > found[doc["id"]][0]:
                found[doc["id"]] = key, doc, total
    return {order: (doc, total) for order, (_, doc, total) in found.items()}
