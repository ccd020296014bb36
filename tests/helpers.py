"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 3)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), "" if v is None else v)
                 for v in row)


def bag(rows) -> list[tuple]:
    return sorted(normalize(rows), key=sort_key)


def duckdb_rows(data_dir: str, sql: str, tables=("countries", "airports", "runways", "feed_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def pair_copies(rows, rank_positions: list[int]) -> list[tuple]:
    """Rows with exact copies' rank numbers re-paired in order.

    Copies of a row differ only in their rank columns and cannot be told
    apart, so each rank column is sorted independently within a copy group.
    """
    groups: dict[tuple, list[tuple]] = {}
    for row in normalize(rows):
        rest = tuple(v for i, v in enumerate(row) if i not in rank_positions)
        groups.setdefault(rest, []).append(row)
    out = []
    for members in groups.values():
        columns = {p: sorted(m[p] for m in members) for p in rank_positions}
        for k, member in enumerate(members):
            fixed = list(member)
            for p in rank_positions:
                fixed[p] = columns[p][k]
            out.append(tuple(fixed))
    return sorted(out, key=sort_key)
