"""A plain-Python model of the message clean-up rules, used to check the Spark jobs row by row.

It is written independently of the library, from the rules alone, and runs on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WIRE = [("User", "user_id", "int"), ("Card", "card", "int"), ("Year", "year", "int"),
        ("Month", "month", "int"), ("Day", "day", "int"), ("Time", "time", "str"),
        ("Amount", "amount", "str"), ("Use Chip", "use_chip", "str"),
        ("Merchant Name", "merchant_name", "str"), ("Merchant City", "merchant_city", "str"),
        ("Merchant State", "merchant_state", "str"), ("Zip", "zip", "num"), ("MCC", "mcc", "int"),
        ("Errors?", "errors", "str"), ("Is Fraud?", "is_fraud", "str")]
NAN_TEXTS = {"NaN", '"NaN"', '\\NaN""', '\\NaN\\""'}
FALLBACK = Decimal("23000")


class _Bad(Exception):
    pass


def parse(value: bytes | None):
    """(reason, fields) for one payload."""
    if value is None:
        return "encoding", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    if text.strip() == "null":
        return None, {n: None for _, n, _ in WIRE}
    try:
        doc = json.loads(text)
    except ValueError:
        return "syntax", None
    if not isinstance(doc, dict):
        return "syntax", None
    out = {}
    try:
        for key, name, kind in WIRE:
            v = doc.get(key)
            if v is None:
                out[name] = None
            elif kind == "int":
                if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                    raise _Bad
                out[name] = v
            elif kind == "num":
                if isinstance(v, bool) or not isinstance(v, (int, float)):
                    raise _Bad
                out[name] = float(v)
            else:
                if isinstance(v, str):
                    out[name] = v
                elif isinstance(v, float) and math.isnan(v):
                    out[name] = None
                elif isinstance(v, int) and not isinstance(v, bool):
                    out[name] = str(v)
                elif isinstance(v, float):
                    out[name] = repr(v)
                else:
                    raise _Bad
    except _Bad:
        return "type", None
    return None, out


def usd(amount):
    if amount is None:
        return None
    s = amount.replace("$", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})", s):
        return None
    d = Decimal(s).quantize(Decimal("0.01"))
    return d if abs(d) < Decimal("1e10") else None


def vnd(amount, amount_usd, rate):
    if amount is not None and amount.startswith("$"):
        if amount_usd is None:
            return None
        return (amount_usd * rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return Decimal("0.00")


def txn_date(y, m, d):
    if y is None or m is None or d is None:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def txn_time(t):
    if t is None or not re.fullmatch(r"([01]?\d|2[0-3]):[0-5]\d", t):
        return None
    h, mm = t.split(":")
    return f"{int(h):02d}:{mm}:00"


def scrub(v):
    return None if v in NAN_TEXTS else v


def ingest_day(ts) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def clean(fields, rate):
    """The landing row of a well-formed message (fraud flag not checked)."""
    f = dict(fields)
    a_usd = usd(f["amount"])
    zip_value = f["zip"]
    state = scrub(f["merchant_state"])
    errors = scrub(f["errors"])
    return {
        "user_id": f["user_id"], "card": f["card"], "year": f["year"], "month": f["month"],
        "day": f["day"], "txn_date": txn_date(f["year"], f["month"], f["day"]),
        "txn_time": txn_time(f["time"]), "amount": f["amount"], "amount_usd": a_usd,
        "amount_vnd": vnd(f["amount"], a_usd, rate), "use_chip": f["use_chip"],
        "merchant_name": f["merchant_name"], "merchant_city": f["merchant_city"],
        "merchant_state": "" if state is None else state,
        "zip_code": 0.0 if zip_value is None or math.isnan(zip_value) else zip_value,
        "mcc": f["mcc"], "errors": "No" if errors is None else errors, "is_fraud": f["is_fraud"],
    }


NOT_NULL = ["user_id", "card", "year", "month", "day", "txn_date", "txn_time", "amount_usd",
            "amount_vnd", "use_chip", "merchant_name", "merchant_city", "merchant_state", "is_fraud"]
LIMITS = [("use_chip", 50), ("merchant_name", 255), ("merchant_city", 255),
          ("merchant_state", 50), ("errors", 255), ("is_fraud", 50)]


def reasons(row):
    out = [f"null_{c}" for c in NOT_NULL if row[c] is None]
    out += [f"long_{c}" for c, n in LIMITS if row[c] is not None and len(row[c]) > n]
    return out


def rate_of_doc(doc):
    try:
        d = json.loads(doc, parse_float=Decimal, parse_int=Decimal)
    except (ValueError, TypeError, InvalidOperation):
        return None
    if not isinstance(d, dict) or not isinstance(d.get("conversion_rates"), dict):
        return None
    v = d["conversion_rates"].get("VND")
    if not isinstance(v, Decimal) or v.is_nan():
        return None
    return v.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def daily_rates(rate_rows, first_day, last_day):
    """{date: (rate, source)} for the span and every date with a document."""
    best = {}
    dates = set()
    for r in rate_rows:
        dates.add(r["rate_date"])
        v = rate_of_doc(r["doc"])
        if v is None:
            continue
        key = (r["fetched_at"], v)
        if r["rate_date"] not in best or key > best[r["rate_date"]]:
            best[r["rate_date"]] = key
    d = first_day
    while d <= last_day:
        dates.add(d)
        d += dt.timedelta(days=1)
    return {d: ((best[d][1], "document") if d in best else (FALLBACK, "fallback")) for d in dates}


def outcomes(messages, rates):
    """Per message: dict with lineage, outcome, reason, rate_source and the landing row."""
    out = []
    for m in messages:
        day = ingest_day(m["timestamp"])
        rate, source = rates.get(day, (FALLBACK, "fallback"))
        reason, fields = parse(m["value"])
        rec = {"src_partition": m["partition"], "src_offset": m["offset"], "ingest_date": day,
               "reason": reason, "rate_source": source, "row": None}
        if reason is not None:
            rec["outcome"] = "malformed"
        elif fields["is_fraud"] != "No":
            rec["outcome"] = "filtered"
            rec["row"] = clean(fields, rate)
        else:
            row = clean(fields, rate)
            rec["row"] = row
            rec["reasons"] = reasons(row)
            rec["outcome"] = "rejected" if rec["reasons"] else "accepted"
        out.append(rec)
    return out
