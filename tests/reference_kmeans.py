"""Plain-Python statements of the vector-line rules and of seeded k-means, for tests."""

from __future__ import annotations

import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def parse_line(value: str):
    """('blank' | 'bad_number' | 'ok', values)."""
    if value.endswith("\r"):
        value = value[:-1]
    if re.fullmatch(" *", value):
        return "blank", None
    parts = value.split(",") if "," in value else re.split(" +", value)
    fields = [p.strip(" ") for p in parts]
    fields = [f for f in fields if f != ""]
    values = []
    for f in fields:
        if not NUMBER.fullmatch(f):
            return "bad_number", None
        v = float(f[:-1] if f[-1] in "dDfF" else f)
        if math.isnan(v) or math.isinf(v):
            return "bad_number", None
        values.append(v)
    return "ok", values


def seeds_of(seed_rows):
    """{dataset: {cluster_id: vector}} from (dataset, file_name, line_no, value) rows."""
    out: dict = {}
    for ds, fn, ln, value in sorted(seed_rows, key=lambda r: (r[0], r[1].encode(), r[2])):
        status, vec = parse_line(value)
        if status == "blank":
            continue
        assert status == "ok"
        cents = out.setdefault(ds, {})
        cents[len(cents) + 1] = vec
    return out


def dims_of(seed_rows):
    out = {}
    for ds, fn, ln, value in sorted(seed_rows, key=lambda r: (r[0], r[1].encode(), r[2])):
        status, vec = parse_line(value)
        if status != "blank" and ds not in out:
            v = value[:-1] if value.endswith("\r") else value
            parts = v.split(",") if "," in v else re.split(" +", v)
            out[ds] = len([p for p in (x.strip(" ") for x in parts) if p])
    return out


def points_of(point_rows, dims):
    """{point_id: (dataset, vector)} of valid points."""
    out = {}
    for pid, ds, value in point_rows:
        status, vec = parse_line(value)
        if status == "ok" and len(vec) == dims.get(ds, -1):
            out[pid] = (ds, vec)
    return out


def dist(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc += (x - y) * (x - y)
    return math.sqrt(acc)


def nearest(vec, cents):
    best = None
    for cid in sorted(cents):
        d = dist(vec, cents[cid])
        if best is None or d < best[1]:
            best = (cid, d)
    return best


def lloyd(points, cents, iterations):
    """History [(iteration, {cid: (vector, members)}, sse)] of seeded k-means."""
    history = []
    cur = dict(cents)
    for it in range(iterations):
        if not cur:
            break
        sums, counts, sse = {}, {}, 0.0
        for vec in points:
            cid, d = nearest(vec, cur)
            sse += d * d
            counts[cid] = counts.get(cid, 0) + 1
            acc = sums.setdefault(cid, [0.0] * len(vec))
            for i, x in enumerate(vec):
                acc[i] += x
        new = {cid: ([s / counts[cid] for s in sums[cid]], counts[cid]) for cid in sums}
        history.append((it, new, sse))
        cur = {cid: v for cid, (v, _) in new.items()}
    return history
