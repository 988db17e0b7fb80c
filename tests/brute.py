"""Plain-Python versions of the topic jobs, written row by row from their rules.

They are slow and only meant for the small test tables; the tests compare
the Spark jobs with them.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
DATA = ("data_initial_data", "data_increment_data", "data_batch_data")
CONTROL = ("data_increment_heartbeat", "data_increment_termination", "data_batch_termination")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def distinct_positions(msgs: list[dict]) -> list[dict]:
    seen = {}
    for m in msgs:
        seen.setdefault((m["msg_topic"], m["msg_partition"], m["msg_offset"]), m)
    return list(seen.values())


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=lambda x: x, parse_int=lambda x: x)
    except ValueError:
        return None


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    return obj


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, dict | list) else str(v)


def lower(v):
    return v.lower() if isinstance(v, str) else None


def route(m: dict, body) -> tuple:
    """(protocol, namespace, salt) from the key, else from the body, lower-cased."""
    key = m["msg_key"]
    if key:
        main, _, salt = key.partition("...")
        protocol, dot, namespace = main.partition(".")
        return protocol.lower(), (namespace.lower() if dot else None), (salt if "..." in key else None)
    return lower(as_text(get(body, "protocol", "type"))), lower(as_text(get(body, "schema", "namespace"))), None


def fields(body):
    f = get(body, "schema", "fields")
    if not isinstance(f, list):
        return None, None
    return [lower(as_text(x.get("name"))) for x in f], [lower(as_text(x.get("type"))) for x in f]


def payload(body):
    p = get(body, "payload")
    return p if isinstance(p, list) else None


def tuple_cells(element):
    t = element.get("tuple") if isinstance(element, dict) else None
    return [as_text(c) for c in t] if isinstance(t, list) else None


# ------------------------------------------------------------------ typing

DASH = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
SLASH = re.compile(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def cut_ms(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def parse_dash(text, millis=True):
    if text is None or not DASH.match(text):
        return None
    base, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    t = t.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)
    return cut_ms(t) if millis else t


def parse_slash(text, fraction=True):
    if text is None or not SLASH.match(text):
        return None
    base, _, frac = text.partition(".")
    if frac and not fraction:
        return None
    try:
        t = dt.datetime.strptime(base, "%Y/%m/%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    return cut_ms(t.replace(microsecond=int((frac + "000000")[:6]) if frac else 0))


def parse_compact(text):
    if text is None or not re.fullmatch(r"\d{17}", text):
        return None
    try:
        t = dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    return t.replace(microsecond=int(text[14:]) * 1000)


def parse_event_time(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{17}", text):
        return parse_compact(text)
    if re.fullmatch(r"\d+", text):
        micros = int(text.ljust(16, "0")[:16])
        return cut_ms(dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros))
    return parse_dash(text) or parse_slash(text, fraction=False)


def strict_ok(kind, cell) -> bool:
    if cell is None:
        return True
    if kind in ("long", "int"):
        if not re.fullmatch(r"-?[0-9]+", cell):
            return False
        bits = 63 if kind == "long" else 31
        return -(2**bits) <= int(cell) < 2**bits
    if kind == "decimal":
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell)) and len(cell.lstrip("-").split(".")[0].lstrip("0")) <= 20
    if kind == "boolean":
        return cell in ("true", "false")
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", cell):
            return False
        try:
            dt.date.fromisoformat(cell)
            return True
        except ValueError:
            return False
    if kind == "datetime":
        return parse_dash(cell) is not None
    if kind == "binary":
        try:
            base64.b64decode(cell, validate=True)
            return True
        except ValueError:
            return False
    if kind in ("double", "float"):
        try:
            return math.isfinite(float(cell)) and bool(
                re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell))
        except ValueError:
            return False
    return True


def strict_value(kind, cell):
    if cell is None:
        return None
    if kind == "bigint":
        return int(cell)
    if kind == "decimal":
        return Decimal(cell).quantize(Decimal("1e-18"))
    if kind == "date":
        return dt.date.fromisoformat(cell)
    if kind == "timestamp":
        return parse_dash(cell)
    return cell


def lenient_value(kind, cell):
    if cell is None:
        return None
    c = cell.strip()
    if c in ("", "_NULL_"):
        return None
    if kind == "bigint":
        if re.fullmatch(r"[+-]?[0-9]+", c) and -(2**63) <= int(c) < 2**63:
            return int(c)
        return None
    if kind == "decimal":
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,18})?", c) and len(c.lstrip("+-").split(".")[0].lstrip("0")) <= 20:
            try:
                return Decimal(c).quantize(Decimal("1e-18"))
            except InvalidOperation:
                return None
        return None
    if kind == "timestamp":
        return parse_dash(c)
    if kind == "date":
        return dt.date.fromisoformat(c) if strict_ok("date", c) else None
    return c


# -------------------------------------------------------------- envelopes

def decoded(data_dir: str):
    """(message, body, protocol, namespace, salt) of distinct records."""
    for m in distinct_positions(rows(data_dir, "envelope_messages")):
        body = parse(m["msg_value"])
        protocol, namespace, salt = route(m, body)
        yield m, body, protocol, namespace, salt


def classify(data_dir: str) -> list[tuple]:
    out = []
    for m, body, protocol, namespace, _ in decoded(data_dir):
        readable = body is not None
        seven = namespace is not None and len(namespace.split(".")) == 7
        if readable and seven and protocol in DATA:
            kind = "data"
        elif readable and seven and protocol in CONTROL:
            kind = "control"
        else:
            kind = "invalid"
        out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], protocol, namespace, kind))
    return out


def decode(data_dir: str) -> list[tuple]:
    out = []
    for m, body, *_ in decoded(data_dir):
        p = payload(body) if body is not None else None
        if p is None:
            continue
        names, _types = fields(body)
        for pos, element in enumerate(p):
            cells = tuple_cells(element) or []
            n = min(len(names or []), len(cells))
            mapping = {names[i]: cells[i] for i in range(n)}
            out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], pos,
                        lower(as_text(get(body, "protocol", "type"))), lower(as_text(get(body, "schema", "namespace"))),
                        tuple(sorted(mapping.items()))))
    return out


ACCOUNT_TYPES = {"ums_id_": "bigint", "ums_ts_": "timestamp", "ums_op_": "string", "account_id": "bigint",
                 "owner_id": "bigint", "owner_name": "string", "branch_code": "string", "balance": "decimal",
                 "status": "string", "opened_on": "date"}


def strict_tuples(data_dir: str, table: str, key: str, types: dict):
    """(message, tuple_pos, values, reason, version) of one table's data tuples; unreadable give pos None."""
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if protocol not in ("data_initial_data", "data_increment_data"):
            continue
        if namespace is None or ".".join(namespace.split(".")[:4]) != table:
            continue
        if body is None:
            yield m, None, None, "unreadable", None
            continue
        p = payload(body)
        if p is None:
            continue
        names, kinds = fields(body)
        names, kinds = names or [], kinds or []
        version = namespace.split(".")[4] if len(namespace.split(".")) > 4 else None
        for pos, element in enumerate(p):
            cells = tuple_cells(element) or []
            if len(cells) < len(names):
                yield m, pos, None, "short_tuple", version
                continue
            if not all(strict_ok(k, c) for k, c in zip(kinds, cells)):
                yield m, pos, None, "bad_cell", version
                continue
            mapping = dict(zip(names, cells))
            values = {c: strict_value(t, mapping.get(c)) for c, t in types.items()}
            if values[key] is None:
                yield m, pos, values, "null_key", version
                continue
            yield m, pos, values, None, version


def reject_counts(data_dir: str) -> list[tuple]:
    counts = {}
    for _m, _pos, _values, reason, version in strict_tuples(data_dir, "mysql.core01.bank.account", "account_id", ACCOUNT_TYPES):
        if reason is not None:
            counts[(version, reason)] = counts.get((version, reason), 0) + 1
    return [(v, r, n) for (v, r), n in counts.items()]


def account_state(data_dir: str) -> list[tuple]:
    best = {}
    for _m, _pos, values, reason, _v in strict_tuples(data_dir, "mysql.core01.bank.account", "account_id", ACCOUNT_TYPES):
        if reason is not None or (values["ums_op_"] or "").lower() == "b":
            continue
        k = values["account_id"]
        if k not in best or (values["ums_id_"], values["ums_ts_"]) > (best[k]["ums_id_"], best[k]["ums_ts_"]):
            best[k] = values
    out = []
    for k, v in best.items():
        active = 0 if (v["ums_op_"] or "").lower() == "d" else 1
        out.append((k, v["owner_id"], v["owner_name"], v["branch_code"], v["balance"], v["status"], v["opened_on"],
                    v["ums_id_"], v["ums_ts_"], active))
    return out


def redriven_accounts(data_dir: str) -> list[tuple]:
    """Changes that strict typing rejects, typed leniently, where they are newer than the merged state."""
    table, best = "mysql.core01.bank.account", {}
    stored = {row[0]: row[7] for row in account_state(data_dir)}
    for m, pos, _values, reason, _v in strict_tuples(data_dir, table, "account_id", ACCOUNT_TYPES):
        if reason in (None, "unreadable"):
            continue
        body = parse(m["msg_value"])
        cells = tuple_cells(payload(body)[pos]) or []
        mapping = dict(zip(fields(body)[0] or [], cells))
        v = {c: lenient_value(t, mapping.get(c)) for c, t in ACCOUNT_TYPES.items()}
        if None in (v["account_id"], v["ums_id_"], v["ums_ts_"], v["ums_op_"]) or v["ums_op_"].lower() == "b":
            continue
        rank = (v["ums_id_"], v["ums_ts_"], m["msg_topic"], m["msg_partition"], m["msg_offset"], pos)
        if v["account_id"] not in best or rank > best[v["account_id"]][0]:
            best[v["account_id"]] = (rank, v)
    return [(k, v["owner_id"], v["owner_name"], v["branch_code"], v["balance"], v["status"], v["opened_on"], v["ums_id_"],
             v["ums_ts_"], 0 if v["ums_op_"].lower() == "d" else 1)
            for k, (_, v) in best.items() if k not in stored or stored[k] < v["ums_id_"]]


TXN_TYPES = {"ums_id_": "bigint", "ums_ts_": "timestamp", "ums_op_": "string", "txn_id": "bigint",
             "account_id": "bigint", "amount": "decimal", "currency": "string", "channel": "string",
             "memo": "string", "posted_at": "timestamp"}


def lenient_txns(data_dir: str) -> list[tuple]:
    out = []
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if body is None or protocol not in ("data_initial_data", "data_increment_data"):
            continue
        if namespace is None or ".".join(namespace.split(".")[:4]) != "mysql.core01.bank.account_txn":
            continue
        p = payload(body)
        if p is None:
            continue
        names, _ = fields(body)
        for pos, element in enumerate(p):
            cells = tuple_cells(element) or []
            mapping = {names[i]: cells[i] for i in range(min(len(names or []), len(cells)))}
            values = [lenient_value(t, mapping.get(c)) for c, t in TXN_TYPES.items()]
            out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], pos, *values))
    return out


def namespace_stats(data_dir: str) -> list[tuple]:
    acc = {}
    for _m, body, *_ in decoded(data_dir):
        if body is None:
            continue
        protocol = lower(as_text(get(body, "protocol", "type")))
        if protocol not in DATA:
            continue
        p = payload(body)
        if p is None:
            continue
        namespace = lower(as_text(get(body, "schema", "namespace")))
        names, _ = fields(body)
        for element in p:
            cells = tuple_cells(element) or []
            mapping = {names[i]: cells[i] for i in range(min(len(names or []), len(cells)))}
            ts = parse_dash(mapping.get("ums_ts_"))
            n, lo, hi = acc.get((protocol, namespace), (0, None, None))
            if ts is not None:
                lo = ts if lo is None else min(lo, ts)
                hi = ts if hi is None else max(hi, ts)
            acc[(protocol, namespace)] = (n + 1, lo, hi)
    return [(p, ns, n, lo, hi) for (p, ns), (n, lo, hi) in acc.items()]


def tuple_times(body, millis):
    names, _ = fields(body)
    p = payload(body)
    if p is None or not names or "ums_ts_" not in names:
        return []
    idx = names.index("ums_ts_")
    out = []
    for element in p:
        cells = tuple_cells(element) or []
        if idx < len(cells):
            t = parse_dash(cells[idx], millis)
            if t is not None:
                out.append(t)
    return out


def heartbeats(data_dir: str) -> list[tuple]:
    acc = {}
    for _m, body, protocol, namespace, _ in decoded(data_dir):
        if body is None or protocol not in ("data_increment_heartbeat", "data_increment_termination"):
            continue
        times = tuple_times(body, millis=False)
        n, lo, hi = acc.get((namespace, protocol), (0, None, None))
        for t in times:
            lo = t if lo is None else min(lo, t)
            hi = t if hi is None else max(hi, t)
        acc[(namespace, protocol)] = (n + 1, lo, hi)
    return [(ns, p, n, lo, hi) for (ns, p), (n, lo, hi) in acc.items()]


def manifest(data_dir: str) -> list[tuple]:
    acc = {}
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if protocol not in ("data_initial_data", "data_increment_data"):
            continue
        valid = body is not None and payload(body) is not None
        parts = namespace.split(".") if namespace else []
        unit = (".".join(parts[:4]) if namespace else None, parts[4] if len(parts) > 4 else None, protocol, valid,
                m["msg_ts"].astimezone(UTC).date())
        times = [cut_ms(t) for t in tuple_times(body, millis=False)] if valid else []
        n, lo, hi = acc.get(unit, (0, None, None))
        for t in times:
            lo = t if lo is None else min(lo, t)
            hi = t if hi is None else max(hi, t)
        acc[unit] = (n + 1, lo, hi)
    return [(*u, n, lo, hi) for u, (n, lo, hi) in acc.items()]


def glob_matches(namespace: str, pattern: str) -> bool:
    rx = "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"
    return re.match(rx, namespace, re.S) is not None


def namespace_globs(data_dir: str, patterns) -> list[tuple]:
    names = set()
    for m, body, _protocol, namespace, _ in decoded(data_dir):
        if (body is not None or m["msg_key"]) and namespace is not None:
            names.add(namespace)
    out = []
    for ns in names:
        hits = sum(glob_matches(ns, p) for p in patterns)
        out.append((ns, hits > 0, hits))
    return out


def datetime_cells(data_dir: str) -> list[tuple]:
    out = []
    for m, body, *_ in decoded(data_dir):
        if body is None or payload(body) is None:
            continue
        names, kinds = fields(body)
        names, kinds = names or [], kinds or []
        for pos, element in enumerate(payload(body)):
            cells = tuple_cells(element) or []
            for i in range(min(len(names), len(cells))):
                if kinds[i] == "datetime":
                    raw = cells[i]
                    parsed = parse_dash(raw) or parse_slash(raw) or parse_compact(raw) if raw is not None else None
                    out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], pos, names[i], raw, parsed))
    return out


def routes(data_dir: str) -> list[tuple]:
    table = rows(data_dir, "routes")
    out = []
    for m, body, protocol, namespace, salt in decoded(data_dir):
        if body is None or namespace is None:
            continue
        prefix = ".".join(namespace.split(".")[:4])
        for r in table:
            if glob_matches(prefix, r["source_namespace"].lower()):
                key = f"{protocol}.{r['target_namespace']}" + (f"...{salt}" if salt is not None else "")
                out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], r["route_id"], r["target_topic"], key))
    return out


# ------------------------------------------------------------ custom JSON

def users_decoded(data_dir: str):
    for m in distinct_positions(rows(data_dir, "custom_messages")):
        yield m, parse(m["msg_value"])


def as_int(v):
    try:
        return int(v) if v is not None and not isinstance(v, bool) else None
    except (TypeError, ValueError):
        return None


def phones(data_dir: str) -> list[tuple]:
    out = []
    for m, body in users_decoded(data_dir):
        if body is None:
            continue
        pos = (m["msg_topic"], m["msg_partition"], m["msg_offset"])
        phone = get(body, "phone")
        uid, name = as_int(get(body, "id")), as_text(get(body, "name"))
        if phone is None or not isinstance(phone, list):
            out.append((*pos, None, uid, name, None))
            continue
        for i, p in enumerate(phone):
            out.append((*pos, i, uid, name, as_text(p)))
    return out


def contacts_filter(data_dir: str) -> list[tuple]:
    out = []
    for m, body in users_decoded(data_dir):
        contacts = get(body, "contacts") if body is not None else None
        if not isinstance(contacts, list):
            continue
        if not any(isinstance(c, dict) and isinstance(c.get("phone"), list) and len(c["phone"]) >= 2 for c in contacts):
            continue
        for i, c in enumerate(contacts):
            phone = c.get("phone") if isinstance(c, dict) else None
            out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], i, as_int(get(body, "id")),
                        as_text(c.get("name")) if isinstance(c, dict) else None,
                        len(phone) if isinstance(phone, list) else 0))
    return out


def event_times(data_dir: str) -> list[tuple]:
    out = []
    for m, body in users_decoded(data_dir):
        if body is None:
            continue
        raw = as_text(get(body, "time"))
        out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], raw, parse_event_time(raw)))
    return out


OPS = {"INS": "i", "UPD": "u", "DEL": "d"}


def user_state(data_dir: str) -> list[tuple]:
    best = {}
    for _m, body in users_decoded(data_dir):
        if body is None or get(body, "address") is None:
            continue
        message = as_text(get(body, "message"))
        if message is not None and "|" not in message:
            continue
        op = OPS.get(as_text(get(body, "op")))
        if op is None:
            continue
        parts = message.split("|") if message is not None else [None, None]
        row = {
            "user_id": as_int(get(body, "id")), "name": as_text(get(body, "name")),
            "province": as_text(get(body, "address", "province")), "city": as_text(get(body, "address", "city")),
            "log_time": parts[0], "log_level": parts[1], "ums_id_": as_int(get(body, "seq")),
            "ums_ts_": parse_event_time(as_text(get(body, "time"))), "op": op,
        }
        k = row["user_id"]
        if k is None:
            continue
        if k not in best or row["ums_id_"] > best[k]["ums_id_"]:
            best[k] = row
    return [(r["user_id"], r["name"], r["province"], r["city"], r["log_time"], r["log_level"], r["ums_id_"],
             r["ums_ts_"], 0 if r["op"] == "d" else 1) for r in best.values()]


def _leaf(v, raw_numbers):
    if isinstance(v, bool):
        return "boolean"
    if id(v) in raw_numbers:
        return "long" if re.fullmatch(r"-?\d+", v) else "double"
    return "string"


def _combine(types: set, empty: str = "string") -> str:
    if any(t.endswith("array") and t != "emptyarray" for t in types):
        types = types - {"emptyarray"}
    else:
        types = {"stringarray" if t == "emptyarray" else t for t in types}
    if not types:
        return empty
    if len(types) == 1:
        return next(iter(types))
    if types <= {"long", "double"}:
        return "double"
    if all(t.endswith("array") and t != "jsonarray" for t in types):
        elems = {t[: -len("array")] for t in types}
        return "doublearray" if elems <= {"long", "double"} else "stringarray"
    return "string"


def inferred_mapping(data_dir: str) -> list[tuple]:
    """Leaf paths and types of all readable custom messages."""
    seen: dict[str, set] = {}
    counts: dict[str, set] = {}

    for m in distinct_positions(rows(data_dir, "custom_messages")):
        raw_numbers: set = set()

        def keep(x):
            raw_numbers.add(id(x))
            return x

        try:
            body = json.loads(m["msg_value"], parse_float=keep, parse_int=keep) if m["msg_value"] else None
        except ValueError:
            body = None
        if body is None:
            continue
        pos = (m["msg_topic"], m["msg_partition"], m["msg_offset"])

        def add(path, kind):
            seen.setdefault(path, set()).add(kind)
            counts.setdefault(path, set()).add(pos)

        def walk(obj, prefix):
            for key, value in obj.items():
                path = f"{prefix}.{key}" if prefix else key
                if value is None:
                    continue
                if isinstance(value, dict):
                    add(path, "jsonobject")
                    walk(value, path)
                elif isinstance(value, list):
                    items = [x for x in value if x is not None]
                    objects = [x for x in items if isinstance(x, dict)]
                    if objects:
                        add(path, "jsonarray")
                        for o in objects:
                            walk(o, path + "[]")
                    else:
                        add(path, _combine({_leaf(x, raw_numbers) for x in items}, "empty") + "array")
                else:
                    add(path, _leaf(value, raw_numbers))

        if isinstance(body, dict):
            walk(body, "")
    return [(p, _combine(t), len(counts[p])) for p, t in seen.items()]


def _latest(rows_by_key: dict, key, row, order):
    if key not in rows_by_key or order(row) > order(rows_by_key[key]):
        rows_by_key[key] = row


def replay_snapshot(data_dir: str, start: dt.datetime, end: dt.datetime) -> list[tuple]:
    """Latest live account per key from valid messages of the highest version, within a window."""
    versions = set()
    for _m, body, protocol, namespace, _ in decoded(data_dir):
        if body is None or payload(body) is None or protocol not in ("data_initial_data", "data_increment_data"):
            continue
        parts = (namespace or "").split(".")
        if ".".join(parts[:4]) == "mysql.core01.bank.account" and len(parts) > 4 and parts[4].isdigit():
            versions.add(int(parts[4]))
    top = str(max(versions))
    best = {}
    for _m, _pos, values, reason, version in strict_tuples(data_dir, "mysql.core01.bank.account", "account_id",
                                                          ACCOUNT_TYPES):
        if reason is not None or version != top or (values["ums_op_"] or "").lower() == "b":
            continue
        if values["ums_ts_"] is None or not (start <= values["ums_ts_"] <= end):
            continue
        _latest(best, values["account_id"], values, lambda v: (v["ums_id_"], v["ums_ts_"]))
    return [(v["account_id"], v["owner_id"], v["owner_name"], v["branch_code"], v["balance"], v["status"],
             v["opened_on"], v["ums_id_"], v["ums_ts_"], v["ums_op_"])
            for v in best.values() if (v["ums_op_"] or "").lower() != "d"]


def txn_totals(data_dir: str) -> list[tuple]:
    best = {}
    names = list(TXN_TYPES)
    for row in lenient_txns(data_dir):
        v = dict(zip(names, row[4:]))
        if (v["ums_op_"] or "").lower() == "b" or v["txn_id"] is None or v["ums_id_"] is None:
            continue
        _latest(best, v["txn_id"], v, lambda x: (x["ums_id_"], x["ums_ts_"] or dt.datetime.min.replace(tzinfo=UTC)))
    groups = {}
    for v in best.values():
        if (v["ums_op_"] or "").lower() == "d":
            continue
        day = v["posted_at"].date() if v["posted_at"] is not None else None
        n, total = groups.get((day, v["currency"]), (0, None))
        if v["amount"] is not None:
            total = v["amount"] if total is None else total + v["amount"]
        groups[(day, v["currency"])] = (n + 1, total)
    return [(d, c, n, t) for (d, c), (n, t) in groups.items()]


def late_events(data_dir: str, late_after: int = 3600) -> list[tuple]:
    groups = {}
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if body is None or protocol not in DATA or payload(body) is None:
            continue
        names, _ = fields(body)
        idx = names.index("ums_ts_") if names and "ums_ts_" in names else None
        table = ".".join(namespace.split(".")[:4]) if namespace else None
        day = m["msg_ts"].astimezone(UTC).date()
        for element in payload(body):
            cells = tuple_cells(element) or []
            ts = parse_dash(cells[idx], millis=False) if idx is not None and idx < len(cells) else None
            n, late, worst = groups.get((table, day), (0, 0, None))
            if ts is not None:
                lateness = (m["msg_ts"] - ts).total_seconds()
                late += lateness > late_after
                worst = lateness if worst is None else max(worst, lateness)
            groups[(table, day)] = (n + 1, late, worst)
    return [(t, d, n, late, worst) for (t, d), (n, late, worst) in groups.items()]


def schemas(data_dir: str) -> list[tuple]:
    counts = {}
    for _m, body, *_ in decoded(data_dir):
        if body is None:
            continue
        names, kinds = fields(body)
        key = (lower(as_text(get(body, "protocol", "type"))), lower(as_text(get(body, "schema", "namespace"))),
               tuple(names) if names is not None else None,
               tuple(f["type"] for f in body["schema"]["fields"]) if kinds is not None else None)
        counts[key] = counts.get(key, 0) + 1
    return [(*k, n) for k, n in counts.items()]


def users_by_province(data_dir: str) -> list[tuple]:
    groups = {}
    for r in user_state(data_dir):
        if r[8] != 1:
            continue
        n, latest = groups.get((r[2], r[5]), (0, None))
        ts = r[7]
        latest = ts if latest is None else (max(latest, ts) if ts is not None else latest)
        groups[(r[2], r[5])] = (n + 1, latest)
    return [(p, lvl, n, t) for (p, lvl), (n, t) in groups.items()]


def contact_appends(data_dir: str) -> list[tuple]:
    out = []
    for m, body in users_decoded(data_dir):
        if body is None:
            continue
        contacts = get(body, "contacts")
        op = OPS.get(as_text(get(body, "op")))
        if not isinstance(contacts, list) or op is None:
            continue
        for i, c in enumerate(contacts):
            phone = c.get("phone") if isinstance(c, dict) else None
            out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], i, as_int(get(body, "id")),
                        as_text(c.get("name")) if isinstance(c, dict) else None,
                        tuple(as_text(p) for p in phone) if isinstance(phone, list) else None,
                        as_int(get(body, "seq")), parse_event_time(as_text(get(body, "time"))), op))
    return out


def archived(data_dir: str) -> list[tuple]:
    out = []
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if protocol not in ("data_initial_data", "data_increment_data"):
            continue
        valid = body is not None and payload(body) is not None
        parts = namespace.split(".") if namespace else []
        times = tuple_times(body, millis=False) if valid else []
        out.append((".".join(parts[:4]) if namespace else None, parts[4] if len(parts) > 4 else None, protocol,
                    valid, m["msg_ts"].astimezone(UTC).date(), m["msg_topic"], m["msg_partition"], m["msg_offset"],
                    m["msg_key"], m["msg_value"], min(times) if times else None, max(times) if times else None))
    return out


def txn_replay(data_dir: str, start: dt.datetime, end: dt.datetime) -> list[tuple]:
    best = {}
    for _m, _pos, values, reason, _v in strict_tuples(data_dir, "mysql.core01.bank.account", "account_id",
                                                      ACCOUNT_TYPES):
        if reason is not None or (values["ums_op_"] or "").lower() == "b":
            continue
        if values["ums_ts_"] is None or values["ums_ts_"] > end:
            continue
        _latest(best, values["account_id"], values, lambda v: (v["ums_id_"], v["ums_ts_"]))
    live = {k: v for k, v in best.items() if (v["ums_op_"] or "").lower() != "d"}
    out = []
    names = list(TXN_TYPES)
    for row in lenient_txns(data_dir):
        v = dict(zip(names, row[4:]))
        if (v["ums_op_"] or "").lower() == "b" or v["ums_ts_"] is None or not (start <= v["ums_ts_"] <= end):
            continue
        acct = live.get(v["account_id"]) if v["account_id"] is not None else None
        out.append((*row[:4], v["txn_id"], v["account_id"], v["amount"],
                    acct["owner_name"] if acct else None, acct["branch_code"] if acct else None,
                    acct["status"] if acct else None))
    return out


def quality(data_dir: str) -> list[tuple]:
    acc = {}
    for _m, body, protocol, namespace, _ in decoded(data_dir):
        if protocol not in DATA:
            continue
        t, s, b, u = acc.get((protocol, namespace), (0, 0, 0, 0))
        if body is None:
            acc[(protocol, namespace)] = (t, s, b, u + 1)
            continue
        p = payload(body)
        names, kinds = fields(body)
        names, kinds = names or [], kinds or []
        for element in p or []:
            cells = tuple_cells(element) or []
            t += 1
            if len(cells) < len(names):
                s += 1
            elif not all(strict_ok(k, c) for k, c in zip(kinds, cells)):
                b += 1
        acc[(protocol, namespace)] = (t, s, b, u)
    return [(p, ns, *v) for (p, ns), v in acc.items()]


def schema_history(data_dir: str) -> list[tuple]:
    acc = {}
    for m, body, protocol, namespace, _ in decoded(data_dir):
        if body is None or protocol not in DATA:
            continue
        parts = namespace.split(".") if namespace else []
        names, kinds = fields(body)
        key = (".".join(parts[:4]) if namespace else None, parts[4] if len(parts) > 4 else None,
               tuple(names) if names is not None else None, tuple(kinds) if kinds is not None else None)
        n, lo, hi = acc.get(key, (0, None, None))
        ts = m["msg_ts"]
        acc[key] = (n + 1, ts if lo is None else min(lo, ts), ts if hi is None else max(hi, ts))
    return [(*k, n, lo, hi) for k, (n, lo, hi) in acc.items()]


# ------------------------------------------------------------ shaped rows

def _wire_ts(t):
    return None if t is None else t.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"


def _num(d):
    return None if d is None else float(d)


def nested_documents(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "account_state"):
        doc = {"id": r["account_id"], "owner": {"id": r["owner_id"], "name": r["owner_name"]},
               "money": {"balance": _num(r["balance"]), "branch": r["branch_code"]},
               "active": r["ums_active_"] == 1, "version": r["ums_id_"]}
        out.append((r["account_id"], json.dumps(doc, sort_keys=True)))
    return out


def flat_json(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "account_changes"):
        if (r["ums_op_"] or "").lower() == "b":
            continue
        value = dict(r)
        for k in ("ums_ts_", "updated_at"):
            value[k] = _wire_ts(value[k])
        value["opened_on"] = None if value["opened_on"] is None else value["opened_on"].isoformat()
        value["balance"] = _num(value["balance"])
        value["namespace"] = "mysql.dw05.mart.account_flat.1.0.0"
        value["protocol"] = "data_increment_data"
        out.append((f"data_increment_data.mysql.dw05.mart.account_flat.1.0.0...{r['ums_id_']}",
                    json.dumps(value, sort_keys=True)))
    return out


def search_actions(data_dir: str) -> list[tuple]:
    best = {}
    for r in rows(data_dir, "account_changes"):
        if (r["ums_op_"] or "").lower() == "b" or r["account_id"] is None:
            continue
        _latest(best, r["account_id"], r, lambda v: (v["ums_id_"], v["ums_ts_"]))
    out = []
    for k, r in best.items():
        source = {"owner_id": r["owner_id"], "owner_name": r["owner_name"], "branch_code": r["branch_code"],
                  "balance": _num(r["balance"]), "status": r["status"], "ums_ts_": _wire_ts(r["ums_ts_"])}
        out.append(("accounts_" + r["ums_ts_"].astimezone(UTC).strftime("%Y%m%d"), str(k), r["ums_id_"],
                    "delete" if r["ums_op_"].lower() == "d" else "index", json.dumps(source, sort_keys=True)))
    return out


def scala_string_hash(text: str) -> int:
    """32-bit Murmur3 string hash with the Scala seed, written plainly for checking."""
    def mul(a, b):
        return (a * b) & 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    def mix_last(h, k):
        return h ^ mul(rotl(mul(k, 0xCC9E2D51), 15), 0x1B873593)

    units = list(text.encode("utf-16-be"))
    units = [(units[i] << 8) | units[i + 1] for i in range(0, len(units), 2)]
    h = 0xF7CA7FD2
    i = 0
    while i + 1 < len(units):
        h = mix_last(h, ((units[i] << 16) + units[i + 1]) & 0xFFFFFFFF)
        h = (mul(rotl(h, 13), 5) + 0xE6546B64) & 0xFFFFFFFF
        i += 2
    if i < len(units):
        h = mix_last(h, units[i])
    h ^= len(units)
    h ^= h >> 16
    h = mul(h, 0x85EBCA6B)
    h ^= h >> 13
    h = mul(h, 0xC2B2AE35)
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _int32_abs_mod(h: int, n: int) -> int:
    """abs then mod with 32-bit ints: abs of the smallest int stays negative; mod keeps the sign."""
    a = h if h == -(2**31) else abs(h)
    m = abs(a) % n
    return -m if a < 0 else m


def owner_hashes(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "account_owners"):
        h = scala_string_hash(r["owner_name"])
        bucket = _int32_abs_mod(h, 64)
        out.append((r["owner_id"], r["owner_name"], h, f"{bucket:02d}"))
    return out


def row_keys(data_dir: str) -> list[tuple]:
    import hashlib

    out = []
    for r in rows(data_dir, "account_state"):
        text = str(r["account_id"])
        key_md5 = hashlib.md5(text.encode()).hexdigest()[:4] + "_" + text
        if r["owner_name"] is None:
            key_hash = None
        else:
            key_hash = f"{_int32_abs_mod(scala_string_hash(r['owner_name']), 16)}_{text[::-1]}"
        out.append((r["account_id"], key_md5, key_hash))
    return out


CARD_TYPES = {"ums_id_": "bigint", "ums_ts_": "timestamp", "ums_op_": "string", "card_id": "bigint",
              "account_id": "bigint", "card_type": "string", "active": "string", "expires_on": "date"}


def fanout_stats(data_dir: str) -> list[tuple]:
    """Accepted tuples and their time range per flow, protocol and namespace."""
    flows = [("account", "mysql.core01.bank.account", "account_id", ACCOUNT_TYPES),
             ("card", "mysql.core01.bank.card", "card_id", CARD_TYPES),
             ("account_txn", "mysql.core01.bank.account_txn", "txn_id", TXN_TYPES)]
    out = []
    for flow, table, key, types in flows:
        acc = {}
        for m, _pos, values, reason, _v in strict_tuples(data_dir, table, key, types):
            if reason is not None:
                continue
            protocol, namespace, _ = route(m, parse(m["msg_value"]))
            n, lo, hi = acc.get((protocol, namespace), (0, None, None))
            ts = values["ums_ts_"]
            if ts is not None:
                lo = ts if lo is None else min(lo, ts)
                hi = ts if hi is None else max(hi, ts)
            acc[(protocol, namespace)] = (n + 1, lo, hi)
        out += [(flow, 0, p, ns, n, lo, hi) for (p, ns), (n, lo, hi) in acc.items()]
    return out
