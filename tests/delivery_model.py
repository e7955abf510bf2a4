"""A plain-Python model of delivered-file parsing, used to check the Spark
parser line by line on small tables."""

from __future__ import annotations

import datetime as dt
import re

COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
    "product_category", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
    "review_headline", "review_body", "review_date",
]
INTEGERS = {"customer_id", "product_parent", "helpful_votes", "total_votes"}


def split_fields(text: str) -> tuple[list[str], bool]:
    """Fields of a line and whether a quote was left open."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if not closed:
                fields.append(text[i + 1:].replace('""', '"'))
                return fields, True
            k = text.find("\t", j)
            k = n if k == -1 else k
            fields.append("".join(buf) + text[j:k])
            i = k
        else:
            k = text.find("\t", i)
            k = n if k == -1 else k
            fields.append(text[i:k])
            i = k
        if i >= n:
            return fields, False
        i += 1
        if i == n:
            fields.append("")
            return fields, False


def parse_int(v):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    x = int(v)
    return x if -(2**31) <= x < 2**31 else None


def parse_date(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", v or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def int_rating(v):
    if v is None:
        return None
    if re.fullmatch(r"[0-9]+", v) and v.isascii():
        x = int(v)
        return x if x < 2**31 else -1
    return -1


def parse_line(line: str):
    """(kind-independent) typed values and reason of one data line."""
    text = line[:-1] if line.endswith("\r") else line
    raw, unclosed = split_fields(text)
    values = {}
    for pos, name in enumerate(COLUMNS):
        v = raw[pos] if pos < len(raw) else None
        v = None if v == "" else v
        values[name] = v
    typed = dict(values)
    bad_int = False
    for name in INTEGERS:
        typed[name] = parse_int(values[name])
        bad_int |= values[name] is not None and typed[name] is None
    typed["review_date"] = parse_date(values["review_date"])
    bad_date = values["review_date"] is not None and typed["review_date"] is None
    if unclosed:
        reason = "unclosed_quote"
    elif len(raw) != 15:
        reason = "field_count"
    elif bad_int:
        reason = "bad_integer"
    elif bad_date:
        reason = "bad_date"
    else:
        reason = None
    return text, typed, reason


def kind(line_no: int, line: str) -> str:
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header"
    return "empty" if text == "" else "data"
