"""A plain-Python statement of request validation and scoring, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

from churnwise import spec

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
WS = " \t\n\r\f\x0b\xa0"


class Num(str):
    pass


def text(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return str.__str__(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def decode(body):
    if body is None or body == "":
        return spec.MSG_BODY_REQUIRED, None, None
    try:
        p = json.loads(body, parse_float=Num, parse_int=Num, parse_constant=Num)
    except json.JSONDecodeError:
        return "Malformed JSON:", None, None
    if isinstance(p, dict):
        return None, False, [{k: text(v) for k, v in p.items()}]
    if isinstance(p, list):
        return None, True, [{k: text(v) for k, v in x.items()} if isinstance(x, dict) else None for x in p]
    return spec.MSG_NOT_OBJECT, None, None


def first_error(rec):
    if rec is None:
        return ""
    for f in spec.FIELDS:
        if f not in rec:
            return f
        v = rec[f]
        if v is None:
            return f
        if f in spec.DOMAINS:
            if v not in spec.DOMAINS[f]:
                return f
        elif f in spec.INTEGER_FIELDS:
            if not INTEGER.match(v):
                return f
            iv = int(re.match(r"^([+-]?[0-9]+)", v).group(1))
            if iv < 0 or (f == "SeniorCitizen" and iv > 1):
                return f
        else:
            t = v.strip(WS)
            if t == "":
                continue
            if not DECIMAL.match(t) or not float(t) >= 0:
                return f
    for k in rec:
        if k not in spec.FIELDS:
            return k
    return None


def score(rec):
    def num(v):
        t = v.strip(WS)
        return 0.0 if t == "" else float(t)
    s = (1.2 * (rec["Contract"] == "Month-to-month") + 1.0 * (rec["PaymentMethod"] == "Electronic check")
         + 0.9 * int(re.match(r"^([+-]?[0-9]+)", rec["SeniorCitizen"]).group(1))
         + 0.8 * max(0.0, 72.0 - int(re.match(r"^([+-]?[0-9]+)", rec["tenure"]).group(1))) / 72.0
         + 0.7 * num(rec["MonthlyCharges"]) / 100.0 + 0.6 * (rec["OnlineSecurity"] == "No"))
    return 1.0 / (1.0 + math.exp(2.0 - s * (1 + 1e-5) ** -1.5))


def answer(body):
    """(accepted, error_field, error prefix, predictions) of one body."""
    err, is_array, recs = decode(body)
    if err is not None:
        return False, None, err, None
    for i, rec in enumerate(recs):
        f = first_error(rec)
        if f is not None:
            loc = (f"{i}.{f}" if f else str(i)) if is_array else f
            return False, loc, loc + ": ", None
    return True, None, None, ["Yes" if score(r) >= 0.5 else "No" for r in recs]
