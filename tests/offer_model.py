"""A plain-Python model of the nested-format record rules, used to check the Spark jobs
row by row on small tables. It parses each line with the standard json module."""

from __future__ import annotations

import json
import re

WS = "".join(chr(c) for lo, hi in (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)) for c in range(lo, hi + 1))

BIGINT_MAX = 2**63 - 1


class Num(str):
    """A JSON number kept as its text."""


def _reject(c):
    raise ValueError(c)


def parse_object(line: str):
    s = line[1:] if line.startswith("﻿") else line
    try:
        v = json.loads(s, parse_int=Num, parse_float=Num, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def text_of(x):
    if isinstance(x, str):
        return str(x)
    return None


def number_text(x):
    """A JSON number's own text."""
    return str(x)


def field_text(o, k):
    if k not in o:
        return None
    x = o[k]
    if isinstance(x, Num):
        return number_text(x)
    if isinstance(x, str):
        return x
    return None


def cluster(o):
    x = o.get("cluster_id")
    if isinstance(x, Num):
        if re.fullmatch(r"-?[0-9]+", x) and abs(int(x)) <= BIGINT_MAX:
            return int(x)
        return None
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x) and int(x) <= BIGINT_MAX:
        return int(x)
    return None


def is_obj_list(x):
    return isinstance(x, list) and all(isinstance(m, dict) for m in x)


def as_maps(x):
    if not isinstance(x, list):
        return None
    out = []
    for m in x:
        if isinstance(m, dict):
            out.append({k: (None if v is None else (number_text(v) if isinstance(v, Num) else
                                                    (v if isinstance(v, str) else json.dumps(v))))
                        for k, v in m.items()})
        else:
            out.append(None)
    return out


def first_match(lst, key):
    for m in lst or []:
        if m is not None and key in m:
            return True, m[key]
    return False, None


def resolve(ids, props, label):
    key = "/" + label
    found, v = first_match(ids, key)
    if not found:
        found, v = first_match(props, key)
    return found, v


def unwrap(v):
    if v is not None and v.startswith("["):
        return v[1:-1].strip(WS) if len(v) >= 2 else ""
    return v


def problems(o, labels):
    out = []
    if not isinstance(o.get("url"), str) or isinstance(o.get("url"), Num):
        out.append("url_missing")
    if not isinstance(o.get("nodeID"), str) or isinstance(o.get("nodeID"), Num):
        out.append("node_missing")
    if cluster(o) is None:
        out.append("cluster_invalid")
    if not (is_obj_list(o.get("identifiers")) and is_obj_list(o.get("schema.org_properties"))):
        out.append("list_missing")
    ids, props = as_maps(o.get("identifiers")), as_maps(o.get("schema.org_properties"))
    if any(resolve(ids, props, lb) == (True, None) for lb in labels):
        out.append("null_property")
    return out


def records(lines, labels):
    """(line_no, url, node_id, cluster_id, ids, props) of each record."""
    for line_no, line in lines:
        o = parse_object(line)
        if o is None or problems(o, labels):
            continue
        yield (line_no, o["url"], o["nodeID"], cluster(o), as_maps(o["identifiers"]),
               as_maps(o["schema.org_properties"]))
