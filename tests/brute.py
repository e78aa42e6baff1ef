"""Plain-Python statements of the inventory rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import base64
import binascii
import csv
import io
import json
import sys

csv.field_size_limit(sys.maxsize)

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
      "\u2028\u2029\u202f\u205f\u3000")

RAW = ["subscription_id", "resource_group", "resource_name", "location", "type", "kind", "sku", "id",
       "environment", "deployment_id", "owner", "role_purpose", "raptor_module", "raptor_team", "raptor_train",
       "raptor_domain", "client_id", "client_name", "tags"]


def strip(s):
    return s.strip(WS)


def _reject_constants(x):
    raise ValueError(x)


def strict_json(text):
    try:
        return True, json.loads(text, parse_constant=_reject_constants)
    except (ValueError, RecursionError):
        return False, None


def tag_verdict(tags):
    """(linked, rejected, reason) for a raw tags value."""
    ok, v = strict_json(strip(tags or ""))
    if not ok:
        return False, False, None
    if not isinstance(v, dict):
        return False, True, "tags_not_object"
    if "WebAppLinked" in v and not isinstance(v["WebAppLinked"], str):
        return False, True, "flag_not_string"
    flag = v.get("WebAppLinked")
    return isinstance(flag, str) and flag.lower() == "true", False, None


def route(row):
    """'dropped', ('dead', reason) or ('kept', cleaned row dict) for one raw row."""
    if any(row[c] in (None, "") for c in ("id", "subscription_id", "resource_group")):
        return "dropped", None
    for c, reason in (("resource_name", "no_resource_name"), ("location", "no_location"), ("type", "no_type")):
        if row[c] is None:
            return "dead", reason
    linked, rejected, reason = tag_verdict(row["tags"])
    if rejected:
        return "dead", reason
    out = {}
    for c in RAW:
        v = row[c]
        if c in ("subscription_id", "id"):
            out[c] = v
        elif c == "resource_group":
            out[c] = strip(v).upper()
        elif c in ("location", "type"):
            out[c] = strip(v).lower()
        elif c == "resource_name":
            out[c] = strip(v)
        else:
            out[c] = strip(v or "")
    out["webapp_linked"] = linked
    out["subscription_short"] = row["subscription_id"][:8]
    return "kept", out


def csv_records(content: bytes):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def validate(content: bytes, column="ResourceID"):
    """Verdict on one object, read line by line; the first line starts the header, and later blank lines are no records."""
    try:
        lines = content.decode("utf-8").splitlines()
    except UnicodeDecodeError:
        return "download_failed"
    header, *rows = [*csv.reader(lines)] or [[]]
    rows = [fields for fields in rows if fields]
    if not rows:
        return "empty_file"
    places = [i for i, name in enumerate(header) if name == column]
    if not places:
        return "missing_column"
    return "null_values" if min(map(len, rows)) <= places[-1] else "passed"


def load_verdict(content: bytes, required=(1, 2, 3, 4, 5, 8)):
    if len(content) == 0:
        return "empty_object", None
    recs = csv_records(content)
    if recs is None:
        return "not_utf8", None
    data = recs[1:]
    for reason, bad in (("field_count", lambda r: len(r) != 19),
                        ("quoted_line_break", lambda r: any("\n" in f or "\r" in f for f in r)),
                        ("required_empty", lambda r: any(r[p - 1] == "" for p in required if p <= len(r)))):
        if any(bad(r) for r in (recs if reason == "quoted_line_break" else data)):
            return reason, None
    return None, [[None if (f == "" and i + 1 not in required) else f for i, f in enumerate(r)] for r in data]


def decode_body(body: str):
    try:
        env = json.loads(body)
    except ValueError:
        return "no_message", None, None
    if not isinstance(env, dict) or "message" not in env:
        return "no_message", None, None
    msg = env["message"]
    if not isinstance(msg, dict) or not isinstance(msg.get("data"), str):
        return "invalid_payload", None, None
    try:
        payload = json.loads(base64.b64decode(msg["data"]).decode("utf-8"))
    except (ValueError, binascii.Error, UnicodeDecodeError):
        return "invalid_payload", None, None
    if not isinstance(payload, dict) or not isinstance(payload.get("name"), str):
        return "invalid_payload", None, None
    bucket = payload.get("bucket", "inv-landing-zone")
    return "decoded", bucket if isinstance(bucket, str) else None, payload["name"]


def pascal_to_snake(name):
    """Snake-case header name, found by walking over the characters twice."""
    def capital(c):
        return "A" <= c <= "Z"

    def small(c):
        return "a" <= c <= "z"

    # A word is a capital and the small letters after it; it gets an underscore unless nothing stands before it.
    words, i, taken = "", 0, 0  # taken: up to where a word has already been read
    while i < len(name):
        starts = capital(name[i]) and i + 1 < len(name) and small(name[i + 1])
        if starts and i > taken and name[i - 1] != "\n":
            end = i + 1
            while end < len(name) and small(name[end]):
                end += 1
            words += "_" + name[i:end]
            i = taken = end
        else:
            words += name[i]
            i += 1
    out = words[:1]
    for before, c in zip(words, words[1:]):
        out += ("_" if capital(c) and (small(before) or "0" <= before <= "9") else "") + c
    return out.lower()
