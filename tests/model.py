"""A plain-Python model of the payload and delivery rules, row by row.

Used as the brute-force expectation for the Spark jobs on small inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def load(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def hour_value(h):
    if isinstance(h, bool):
        return None
    if isinstance(h, int):
        v = h
    elif isinstance(h, str) and INT_RE.match(h.strip()):
        v = int(h.strip())
    else:
        return None
    return v if -32768 <= v <= 32767 else None


def date_value(s):
    if not isinstance(s, str) or not DATE_RE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reason(status, body):
    if status is None or status != 200:
        return "status"
    d = load(body)
    if d is None:
        return "json"
    fc = d.get("forecasts")
    if not isinstance(fc, list):
        return "forecasts"
    if any(not isinstance(day, dict) or not isinstance(day.get("hours"), list) for day in fc):
        return "hours"
    if any(day["hours"] and date_value(day.get("date")) is None for day in fc):
        return "date"
    hours = [h for day in fc for h in day["hours"]]
    if any(not isinstance(h, dict) or hour_value(h.get("hour")) is None for h in hours):
        return "hour"
    for h in hours:
        p = h.get("prec_strength")
        if not is_number(p) or math.isnan(p):
            return "prec_strength"
    if hours and city_of(d) is None:
        return "locality"
    return None


def city_of(d):
    g = d.get("geo_object")
    loc = g.get("locality") if isinstance(g, dict) else None
    return loc.get("name") if isinstance(loc, dict) else None


def measure(v):
    return float(v) if is_number(v) else None


def hourly(body):
    """(day_pos, hour_pos, city, dt, hour, temperature_c, pressure, is_rainy) of a valid body."""
    d = load(body)
    out = []
    for i, day in enumerate(d["forecasts"]):
        for j, h in enumerate(day["hours"]):
            out.append((i, j, city_of(d), date_value(day["date"]), hour_value(h["hour"]),
                        measure(h.get("temp")), measure(h.get("pressure_mm")),
                        int(float(h["prec_strength"]) + 0.75)))
    return out


def parse_report(body):
    d = load(body)
    if d is None or not isinstance(d.get("forecasts"), list):
        return (False, None, None, None)
    fc = d["forecasts"]
    n_hours = sum(len(day["hours"]) for day in fc if isinstance(day, dict) and isinstance(day.get("hours"), list))
    return (True, city_of(d), len(fc), n_hours)


# Delivered files -----------------------------------------------------------

TARGETS = ["city", "dt", "hour", "temperature_c", "pressure", "is_rainy"]


def split(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader(io.StringIO(line)))  if line else [""]


def convert(target, text):
    if text is None or text == "":
        return None, False
    if target == "city":
        return text, False
    if target == "dt":
        v = date_value(text)
    elif target in ("hour", "is_rainy"):
        v = int(text) if INT_RE.match(text) else None
        lo, hi = (-32768, 32767) if target == "hour" else (-(2**31), 2**31 - 1)
        v = v if v is not None and lo <= v <= hi else None
    else:
        v = float(text) if DEC_RE.match(text) else None
    return v, v is None


def file_verdict(lines):
    """(data_lines, reason, rows) for one file given [(line_no, line)]."""
    lines = sorted(lines)
    header = split(lines[0][1]) if lines and lines[0][0] == 1 else []
    data = [l for n, l in lines if n > 1]
    names = [c.lower() for c in header]
    index = bool(names) and names[0] in ("", "row_index")
    src = {}
    unknown = False
    for i, n in enumerate(names):
        if i == 0 and index:
            continue
        t = "dt" if n == "date" else n
        if t in TARGETS:
            src.setdefault(t, i)
        else:
            unknown = True
    if not data:
        return 0, "no_rows", []
    if unknown:
        return len(data), "unknown_column", []
    rows, bad_width, bad_value = [], False, False
    for l in data:
        f = split(l)
        if len(f) != len(header):
            bad_width = True
            continue
        row = []
        for t in TARGETS:
            v, bad = convert(t, f[src[t]] if t in src else None)
            bad_value |= bad
            row.append(v)
        rows.append(tuple(row))
    if bad_width:
        return len(data), "field_count", []
    if bad_value:
        return len(data), "bad_value", []
    return len(data), None, rows
