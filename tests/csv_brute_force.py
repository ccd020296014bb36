"""A direct, single-machine reading of delivered feed lines, used only to
check the distributed reader on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict

from aerotally import schemas

INT_RE = re.compile(r"^-?[0-9]+$")
FLOAT_RE = re.compile(r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?$")
LIMITS = {"int": 2**31, "bigint": 2**63}


def split_record(text: str):
    """Fields with their quoted flag, or None when the quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append(("".join(buf), True))
            j += 1
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            piece = text[i:] if j < 0 else text[i:j]
            if '"' in piece:
                return None
            fields.append((piece, False))
            if j < 0:
                return fields
            i = j + 1


def number_ok(raw, quoted, kind):
    if raw == "" or kind == "string":
        return True
    if quoted:
        return False
    if kind in LIMITS:
        return bool(INT_RE.match(raw)) and -LIMITS[kind] <= int(raw) < LIMITS[kind]
    if kind == "float":
        return bool(FLOAT_RE.match(raw)) and abs(float(raw)) < 3.5e38
    return True


def convert(raw, kind):
    if raw == "":
        return None
    if kind in ("int", "bigint"):
        return int(raw)
    if kind == "float":
        import struct
        return struct.unpack("f", struct.pack("f", float(raw)))[0]
    return raw


def read_deliveries(rows):
    """rows: (file_name, feed, received_at, line_no, line).  Returns
    {delivery: dict(feed, header_ok, bad_records, records=[typed tuples])}."""
    lines = defaultdict(dict)
    feeds = {}
    for file_name, feed, received_at, line_no, line in rows:
        lines[(file_name, received_at)][line_no] = line
        feeds[(file_name, received_at)] = feed
    out = {}
    for key, by_no in lines.items():
        feed = feeds[key]
        cols = schemas.FEED_COLUMNS.get(feed, [])
        recs, current, start = [], None, None
        for no in sorted(by_no):
            text = by_no[no]
            if text.endswith("\r"):
                text = text[:-1]
            if no == 1 and text.startswith("﻿"):
                text = text[1:]
            if current is None:
                if text == "":
                    continue
                current, start = text, no
            else:
                current = current + "\n" + text
            if current.count('"') % 2 == 0:
                recs.append((start, current))
                current = None
        if current is not None:
            recs.append((start, current))
        header = [r for s, r in recs if s == 1]
        header_ok = False
        if header:
            parsed = split_record(header[0])
            header_ok = parsed is not None and [f for f, _ in parsed] == [c for c, _ in cols]
        bad, typed = 0, []
        for s, text in recs:
            if s == 1:
                continue
            parsed = split_record(text)
            if parsed is None or len(parsed) != len(cols) or not all(
                    number_ok(f, q, kind) for (f, q), (_, kind) in zip(parsed, cols)):
                bad += 1
                continue
            typed.append(tuple(convert(f, kind) for (f, _), (_, kind) in zip(parsed, cols)))
        out[key] = {"feed": feed, "header_ok": header_ok, "bad_records": bad, "records": typed}
    return out


def latest_loaded(deliveries, feed):
    newest = {}
    for (file_name, received_at) in deliveries:
        if file_name not in newest or received_at > newest[file_name]:
            newest[file_name] = received_at
    rows = []
    for (file_name, received_at), d in deliveries.items():
        if received_at == newest[file_name] and d["feed"] == feed and d["header_ok"] \
                and d["bad_records"] == 0:
            rows.extend(d["records"])
    return rows
