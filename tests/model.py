"""A plain-Python model of the loading rules, written independently of the Spark code,
used by the tests as a brute-force reference on small tables."""

from __future__ import annotations

import fnmatch
import json
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    """(True, value) when text is exactly one JSON value; numbers keep their text."""
    if text is None:
        return False, None
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_float=lambda s: ("num", s),
                           parse_int=lambda s: ("num", s))
    except ValueError:
        return False, None
    return True, value


def json_text(v):
    """Text of a JSON member as the loaders read it."""
    if v is None:
        return None
    if isinstance(v, tuple) and v and v[0] == "num":
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "num":
        return json.loads(v[1])
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def notice_path(body, prefix=""):
    ok, v = strict_json(body)
    if not ok or not isinstance(v, dict):
        return None
    ev = v.get("event")
    if not isinstance(ev, dict):
        return None
    b, n = ev.get("bucket"), ev.get("name")
    if b is None or n is None or isinstance(b, (dict, list)) or isinstance(n, (dict, list)):
        return None
    return prefix + json_text(b) + "/" + json_text(n)


def is_pattern(path):
    return any(c in path for c in "*?[")


def glob_match(pattern, path):
    ps, xs = pattern.split("/"), path.split("/")
    if len(ps) != len(xs):
        return False
    return all(fnmatch.fnmatchcase(x, p) for p, x in zip(ps, xs))


def split_java(line, delim):
    if line == "":
        return [""]
    parts = re.split(delim, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


_WS = " \t\n\r\x0b\x0c"


def convert(text, type_name):
    """(value, failed) for one bound text under a schema type name."""
    t = type_name.lower()
    if t == "string":
        return text, False
    if text is None:
        return None, False
    s = text.strip(_WS)
    if s == "":
        return None, False
    if t in ("integer", "int64"):
        if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63:
            return int(s), False
        return None, True
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", t)
    if t == "numeric" or m:
        p, sc = (38, 9) if t == "numeric" else (int(m.group(1)), int(m.group(2)))
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
            return None, True
        try:
            d = Decimal(s).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, True
        if len(d.as_tuple().digits) - sc > p - sc and abs(d) >= Decimal(10) ** (p - sc):
            return None, True
        return d, False
    if t in ("float", "float64"):
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) or re.fullmatch(r"(?i)nan|[+-]?inf(inity)?", s):
            return float(s), False
        return None, True
    if t in ("boolean", "bool"):
        low = s.lower()
        if low in ("true", "t", "yes", "y", "1"):
            return True, False
        if low in ("false", "f", "no", "n", "0"):
            return False, False
        return None, True
    if t == "date":
        m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?", s)
        if not m:
            return None, True
        try:
            return date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)), False
        except ValueError:
            return None, True
    if t in ("timestamp", "datetime"):
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?", s)
        if not m:
            return None, True
        frac = (m.group(5) or ".0")[1:7].ljust(6, "0")
        try:
            dt = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}:{m.group(3)}:{m.group(4) or '00'}.{frac}")
        except ValueError:
            return None, True
        zone = m.group(6)
        if t == "timestamp":
            if zone and zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                from datetime import timedelta
                dt = dt - sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            dt = dt.replace(tzinfo=timezone.utc)
        return dt, False
    raise ValueError(type_name)


class Landing:
    """The landing tables as pandas frames plus the parsed configuration."""

    def __init__(self, tables_dir):
        rd = lambda t: pd.read_parquet(f"{tables_dir}/{t}.parquet")
        self.notices = rd("file_notices")
        self.objects = rd("stored_objects")
        self.lines = rd("object_lines").sort_values(["object_path", "line_no"])
        cfg = rd("source_configs")
        docs = {r.schema_path: r.body for r in rd("schema_docs").itertuples()}
        self.sources = []
        for r in cfg.itertuples():
            inp = list(json.loads(docs[r.input_schema_path]).items())
            out = list(json.loads(docs[r.output_schema_path or r.input_schema_path]).items())
            self.sources.append(dict(key=r.source_key, matcher=r.pattern_matcher, delimiter=r.delimiter,
                                     fmt=r.file_format, input=inp, output=out, table=r.output_table))
        self.by_object = {p: g for p, g in self.lines.groupby("object_path")}
        self.meta = {r.object_path: r for r in self.objects.itertuples()}

    def object_lines_as_read(self, path):
        g = self.by_object.get(path)
        if g is None:
            return []
        rows = list(zip(g.line_no, g.line))
        meta = self.meta[path]
        if rows and meta.final_newline is False and rows[-1][1] == "":
            rows = rows[:-1]
        return rows

    def resolve(self, path):
        """[(object_path or None, status)] for a notice path."""
        if is_pattern(path):
            return [(p, "directory" if p.endswith("/") else "file") for p in self.meta if glob_match(path, p)]
        if path in self.meta:
            return [(path, "directory" if path.endswith("/") else "file")]
        return [(None, "missing")]

    def bind(self, source, line):
        """(values, reason) for one line under a source."""
        names = [n for n, _ in source["input"]]
        if source["fmt"] == "json":
            ok, v = strict_json(line)
            if not ok or not isinstance(v, dict):
                return None, "bad_json"
            vals = [json_text(v.get(n)) for n in names]
        else:
            fields = split_java(line, source["delimiter"])
            if len(fields) < len(names):
                return None, "short_row"
            vals = fields[:len(names)]
        types = dict(source["output"])
        for n, text in zip(names, vals):
            if convert(text, types[n])[1]:
                return vals, "bad_value"
        return vals, None

    def load(self, notices=None):
        """Rows (message_id, source_key, object_path, line_no, values, reason) and
        quarantine rows for missing files and bad notices."""
        notices = self.notices if notices is None else notices
        out, rejects = [], []
        for n in notices.itertuples():
            path = notice_path(n.body)
            if path is None:
                rejects.append((n.message_id, None, "bad_notification", None, n.body))
                continue
            for s in self.sources:
                if s["matcher"] not in path:
                    continue
                for obj, status in self.resolve(path):
                    if status == "missing":
                        rejects.append((n.message_id, s["key"], "missing_file", path, None))
                    if status != "file":
                        continue
                    for line_no, line in self.object_lines_as_read(obj):
                        vals, reason = self.bind(s, line)
                        out.append((n.message_id, s["key"], obj, line_no, line, vals, reason))
        return out, rejects
