"""Straightforward single-process versions of the jobs, used to check the Spark results.

They read the same Parquet tables with pyarrow and compute each answer row by
row in plain Python, the slow and obvious way.
"""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import math
import os
import zoneinfo

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def decode_utf8(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def decode_charset(b: bytes | None, charset: str) -> str | None:
    if b is None:
        return None
    b = bytes(b)
    if charset == "ISO-8859-1":
        return b.decode("latin-1")
    if charset == "US-ASCII":
        return "".join(chr(x) if x < 0x80 else "�" for x in b)
    return b.decode("utf-8", errors="replace")


def canonical(charset: str | None) -> str:
    up = (charset or "").upper()
    return up if up in ("UTF-8", "ISO-8859-1", "US-ASCII") else "UTF-8"


def archivable(m: dict) -> bool:
    return m["value"] is not None and m["topic"] is not None and m["arrival_ts"] is not None


def reason(m: dict) -> str | None:
    if m["value"] is None:
        return "null_payload"
    if m["topic"] is None:
        return "null_topic"
    if m["arrival_ts"] is None:
        return "null_clock"
    return None


def label(d: dt.date) -> str:
    return d.strftime("%d-%m-%y")


def name(d: dt.date, topic: str) -> str:
    return f"{label(d)}_{topic}"


def local_day(ts: dt.datetime, zone: str) -> dt.date:
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(zone)).date()


def archive_rows(msgs: list[dict]) -> collections.Counter:
    """(day, topic, archive_name, content) of the archiver."""
    out = collections.Counter()
    for m in msgs:
        if archivable(m):
            d = m["arrival_ts"].date()
            out[(d, m["topic"], name(d, m["topic"]), decode_utf8(m["value"]))] += 1
    return out


def archive_lines(msgs: list[dict]) -> collections.Counter:
    out = collections.Counter()
    for m in msgs:
        if archivable(m):
            for line in decode_utf8(m["value"]).split("\n"):
                out[line] += 1
    return out


def ordered_export(msgs: list[dict]) -> dict[str, tuple[int, str]]:
    files = collections.defaultdict(list)
    for m in msgs:
        if archivable(m):
            d = m["arrival_ts"].date()
            files[name(d, m["topic"])].append((m["msg_partition"], m["msg_offset"], decode_utf8(m["value"])))
    out = {}
    for n, rows in files.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        data = "".join(r[2] + "\n" for r in rows).encode("utf-8")
        out[n] = (len(rows), hashlib.md5(data).hexdigest())
    return out


def file_stats(msgs: list[dict]) -> collections.Counter:
    acc = collections.defaultdict(lambda: [0, 0, 0])
    for m in msgs:
        if archivable(m):
            c = decode_utf8(m["value"])
            a = acc[name(m["arrival_ts"].date(), m["topic"])]
            a[0] += 1
            a[1] += 1 + c.count("\n")
            a[2] += len(c.encode("utf-8")) + 1
    return collections.Counter({(k, *v): 1 for k, v in acc.items()})


def framing(msgs: list[dict]) -> collections.Counter:
    acc = collections.defaultdict(lambda: [0] * 7)
    for m in msgs:
        v = m["value"]
        a = acc[m["topic"]]
        a[0] += 1
        if v is None:
            a[1] += 1
            continue
        v = bytes(v)
        a[2] += len(v) == 0
        a[3] += b"\n" in v
        a[4] += b"\r" in v
        a[5] += v.startswith(b"\xef\xbb\xbf")
        try:
            v.decode("utf-8")
        except UnicodeDecodeError:
            a[6] += 1
    return collections.Counter({(k, *v): 1 for k, v in acc.items()})


def decode_by_charset(msgs: list[dict], topics: list[dict]) -> collections.Counter:
    cs = {t["topic"]: canonical(t["charset"]) for t in topics}
    out = collections.Counter()
    for m in msgs:
        c = cs.get(m["topic"], "UTF-8") if m["topic"] is not None else "UTF-8"
        out[(m["topic"], m["msg_partition"], m["msg_offset"], c, decode_charset(m["value"], c))] += 1
    return out


def grep(msgs: list[dict], topic: str, term: str) -> collections.Counter:
    out = collections.Counter()
    for m in msgs:
        if archivable(m) and m["topic"] == topic:
            c = decode_utf8(m["value"])
            if term.casefold() in c.casefold():
                out[(m["arrival_ts"].date(), m["msg_partition"], m["msg_offset"], c)] += 1
    return out


def rejects(msgs: list[dict]) -> collections.Counter:
    return collections.Counter(
        (m["topic"], m["msg_partition"], m["msg_offset"], reason(m)) for m in msgs if reason(m) is not None
    )


def reconcile(msgs: list[dict]) -> collections.Counter:
    acc = collections.defaultdict(lambda: [0, 0, 0, set()])
    for m in msgs:
        a = acc[(m["topic"], m["msg_partition"])]
        a[0] += 1
        if reason(m) is None:
            a[1] += 1
        else:
            a[2] += 1
        a[3].add(m["msg_offset"])
    return collections.Counter({(k[0], k[1], a[0], a[1], a[2], a[0] - len(a[3])): 1 for k, a in acc.items()})


def content_check(stored: list[dict], msgs: list[dict], topics: list[dict]) -> collections.Counter:
    cs = {t["topic"]: canonical(t["charset"]) for t in topics}
    expected = {}
    for m in msgs:
        if m["value"] is not None:
            k = (m["topic"], m["msg_partition"], m["msg_offset"])
            expected[k] = decode_charset(m["value"], cs.get(m["topic"], "UTF-8"))
    keys, bad = collections.defaultdict(set), collections.defaultdict(set)
    for r in stored:
        k = (r["topic"], r["msg_partition"], r["msg_offset"])
        if k in expected:
            keys[r["topic"]].add(k)
            if r["content"] != expected[k]:
                bad[r["topic"]].add(k)
    return collections.Counter({(t, len(ks), len(bad[t])): 1 for t, ks in keys.items()})


def merge(stored: list[dict], msgs: list[dict]) -> collections.Counter:
    out = {}
    for r in sorted(stored, key=lambda r: r["archived_ts"]):
        k = (r["topic"], r["msg_partition"], r["msg_offset"])
        out.setdefault(k, (r["day"], r["content"], "existing"))
    for m in msgs:
        if archivable(m):
            k = (m["topic"], m["msg_partition"], m["msg_offset"])
            out.setdefault(k, (m["arrival_ts"].date(), decode_utf8(m["value"]), "new"))
    return collections.Counter({(*k, *v): 1 for k, v in out.items()})


def day_rewrite(stored: list[dict], msgs: list[dict], day: dt.date) -> collections.Counter:
    out = collections.Counter()
    for r in stored:
        if r["day"] != day:
            out[(r["day"], r["topic"], r["msg_partition"], r["msg_offset"], r["content"])] += 1
    for m in msgs:
        if m["value"] is not None and m["topic"] is not None and m["arrival_ts"] is not None:
            if m["arrival_ts"].date() == day:
                out[(day, m["topic"], m["msg_partition"], m["msg_offset"], decode_utf8(m["value"]))] += 1
    return out


def dedup_stream(msgs: list[dict]) -> collections.Counter:
    seen = {}
    for m in msgs:
        if archivable(m):
            k = (m["topic"], m["msg_partition"], m["msg_offset"])
            seen.setdefault(k, (m["arrival_ts"].date(), decode_utf8(m["value"])))
    return collections.Counter({(v[0], k[0], k[1], k[2], v[1]): 1 for k, v in seen.items()})


def counts_per_day(msgs: list[dict]) -> collections.Counter:
    acc = collections.defaultdict(lambda: [0, 0])
    for m in msgs:
        if archivable(m):
            a = acc[(m["arrival_ts"].date(), m["topic"])]
            a[0] += 1
            a[1] += len(decode_utf8(m["value"]).encode("utf-8"))
    return collections.Counter({(*k, *v): 1 for k, v in acc.items()})


def topic_rate(msgs: list[dict]) -> collections.Counter:
    acc = collections.Counter()
    for m in msgs:
        if m["topic"] is not None and m["arrival_ts"] is not None:
            start = m["arrival_ts"].replace(second=0, microsecond=0)
            acc[(m["topic"], start, start + dt.timedelta(minutes=1))] += 1
    return collections.Counter({(*k, n): 1 for k, n in acc.items()})


def migrate(lines: list[dict]) -> collections.Counter:
    import re

    pat = re.compile(r"(\d{2})-(\d{2})-(\d{2})_(.+)", re.S | re.A)
    acc = collections.defaultdict(lambda: [0, set()])
    for r in lines:
        mm = pat.fullmatch(r["file_name"])
        if not mm:
            continue
        try:
            d = dt.date(2000 + int(mm.group(3)), int(mm.group(2)), int(mm.group(1)))
        except ValueError:
            continue
        a = acc[(d, mm.group(4))]
        a[0] += 1
        a[1].add(r["host"])
    return collections.Counter({(k[0], k[1], a[0], len(a[1])): 1 for k, a in acc.items()})


def distinct_keys(msgs: list[dict]) -> dict:
    acc = collections.defaultdict(lambda: [0, set()])
    for m in msgs:
        if archivable(m):
            a = acc[(m["topic"], m["arrival_ts"].date())]
            a[0] += 1
            if m["key"] is not None:
                a[1].add(bytes(m["key"]))
    return {k: (a[0], len(a[1])) for k, a in acc.items()}


def sizes(msgs: list[dict]) -> dict:
    acc = collections.defaultdict(list)
    for m in msgs:
        if m["topic"] is not None and m["value"] is not None:
            acc[m["topic"]].append(len(bytes(m["value"])))
    return {k: sorted(v) for k, v in acc.items()}


def key_shares(msgs: list[dict]) -> dict:
    totals, per = collections.Counter(), collections.Counter()
    for m in msgs:
        if m["topic"] is not None:
            totals[m["topic"]] += 1
            if m["key"] is not None:
                per[(m["topic"], bytes(m["key"]))] += 1
    return {k: n / totals[k[0]] for k, n in per.items()}


def close(a: float, b: float, tol: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
