"""A plain-Python, one-file-at-a-time reading of the upload rules, used to check the
Spark jobs row for row on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

import pandas as pd

NA = {"", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
      "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
ALIASES = {
    "sale_day_manual": "sale_day_manual", "sale_date": "sale_day_manual",
    "order_date": "sale_day_manual", "date": "sale_day_manual",
    "item_name": "item_name", "name": "item_name", "item": "item_name",
    "item_variation_name": "item_variation_name", "item_variation": "item_variation_name",
    "variation_name": "item_variation_name", "variation": "item_variation_name",
    "category_name": "category_name", "category": "category_name", "cat_name": "category_name",
    "variation_id": "variation_id", "item_variation_id": "variation_id", "sku": "variation_id",
    "quantity": "quantity", "qty": "quantity", "created_at": "created_at",
}
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
SYDNEY = ZoneInfo("Australia/Sydney")


def split(line: str, d: str) -> list[str]:
    """Raw fields; a field is quoted only when its closing quote ends it."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == d):
                out.append(line[i:j + 1])
                i = j + 1
                if i == n:
                    return out
                i += 1
                continue
        k = line.find(d, i)
        if k < 0:
            out.append(line[i:])
            return out
        out.append(line[i:k])
        i = k + 1


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"' and '"' not in f[1:-1].replace('""', ""):
        return f[1:-1].replace('""', '"')
    return f


def cell(f):
    if f is None:
        return None
    v = unquote(f)
    return None if v in NA else v


def delimiter(header: str) -> str:
    bare = re.sub('"[^"]*"', "", header)
    counts = [(bare.count(c), -k, c) for k, c in enumerate([",", "\t", ";", "|"])]
    best = max(counts)
    return "," if best[0] == 0 else best[2]


def ustrip(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s, flags=re.UNICODE)


def full_year(y: str) -> int:
    n = int(y)
    return n if len(y) == 4 else (2000 + n if n <= 68 else 1900 + n)


def make(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def sale_day(raw):
    if raw is None:
        return None
    s = re.sub(r"[ T]\d{1,2}:\d{2}(?::\d{2})?$", "", ustrip(raw))
    s = re.sub(" +", " ", s)
    if m := re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})", s):
        return make(m[1], m[3], m[4])
    if m := re.fullmatch(r"(\d{4})(\d{2})(\d{2})", s):
        return make(m[1], m[2], m[3])
    if m := re.fullmatch(r"(\d{1,2})([/.-])(\d{1,2})\2(\d{2}|\d{4})", s):
        return make(full_year(m[4]), m[3], m[1])
    if m := re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{2}|\d{4})", s):
        name = m[2].lower()
        idx = next((k + 1 for k, full in enumerate(MONTHS) if name in (full, full[:3])), None)
        if idx:
            return make(full_year(m[3]), idx, m[1])
    return None


def created_day(raw):
    if raw is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
                     r"(Z|[+-]\d{2}:\d{2})?", raw)
    if not m:
        return None
    try:
        t = dt.datetime.fromisoformat(f"{m[1]}T{m[2]}")
    except ValueError:
        return None
    off = m[3]
    tz = dt.timezone.utc if off in (None, "Z") else dt.timezone(
        (1 if off[0] == "+" else -1) * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
    return t.replace(tzinfo=tz).astimezone(SYDNEY).date()


def quantity(raw):
    if raw is None:
        return 0
    s = ustrip(raw)
    if not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", s):
        return 0
    x = float(s)
    return int(math.trunc(x)) if math.isfinite(x) else 0


def read_uploads(files: pd.DataFrame, lines: pd.DataFrame, names: dict[str, str]):
    """(layouts, header maps, validation, sale rows) as plain lists of dicts."""
    lines = lines.drop_duplicates(["file_id", "line_no"])
    by_file = {fid: g.sort_values("line_no") for fid, g in lines.groupby("file_id")}
    layouts, headers, verdicts, sales, cells_out = [], [], [], [], []
    for f in files.itertuples(index=False):
        is_csv = re.search(r"\.csv$", f.file_name, re.I) is not None
        g = by_file.get(f.file_id)
        head = None
        if is_csv and g is not None and (g.line_no == 0).any():
            head = g[g.line_no == 0].line.iloc[0]
            head = re.sub("\r$", "", re.sub("^\ufeff", "", head))
        if head is None:
            verdicts.append(dict(file_id=f.file_id, accepted=False,
                                 reason="bad_name" if not is_csv else "missing_columns",
                                 missing=[] if not is_csv else
                                 ["sale_day_manual", "item_name", "quantity"], bad_days=[]))
            continue
        d = delimiter(head)
        hf = split(head, d)
        layouts.append(dict(file_id=f.file_id, delimiter=d, n_fields=len(hf)))
        seen, pos = set(), {}
        for k, raw in enumerate(hf):
            name = unquote(raw)
            if name in seen:
                continue
            seen.add(name)
            target = ALIASES.get(names[name])
            if target:
                pos[target] = (k, names[name])
        for target, (k, h) in pos.items():
            headers.append(dict(file_id=f.file_id, target=target, position=k, header=h))
        data = []
        for r in g[g.line_no >= 1].itertuples(index=False):
            text = re.sub("\r$", "", r.line)
            if text == "":
                continue
            fields = split(text, d)
            data.append((r.line_no, fields))

        def get(fields, target):
            k = pos.get(target, (None,))[0]
            return cell(fields[k]) if k is not None and k < len(fields) else None

        has_day = "sale_day_manual" in pos
        rows = []
        for line_no, fields in data:
            raw_day = get(fields, "sale_day_manual" if has_day else "created_at")
            day = sale_day(raw_day) if has_day else (
                created_day(raw_day) if "created_at" in pos else None)
            rows.append((line_no, fields, raw_day, day))
            cells_out.append(dict(file_id=f.file_id, line_no=line_no, has_day=has_day,
                                  has_created_at="created_at" in pos, raw_day=raw_day, day=day,
                                  raw_qty=get(fields, "quantity"),
                                  has_qty="quantity" in pos))
        missing = [c for c, ok in (("sale_day_manual", has_day or "created_at" in pos),
                                   ("item_name", "item_name" in pos),
                                   ("quantity", "quantity" in pos)) if not ok]
        reason, bad = None, []
        if not is_csv:
            reason = "bad_name"
        elif any(len(fl) > len(hf) for _, fl, _, _ in rows):
            reason = "surplus_field"
        elif missing:
            reason = "missing_columns"
        elif any(day is None for *_, day in rows):
            reason = "bad_day"
            bad = [raw for _, _, raw, day in rows if day is None][:5]
        verdicts.append(dict(file_id=f.file_id, accepted=reason is None, reason=reason,
                             missing=missing if reason == "missing_columns" else [],
                             bad_days=bad))
        if reason is not None:
            continue
        last = {}
        for line_no, fields, _, day in rows:
            item = get(fields, "item_name")
            if item is None:
                continue
            vid = get(fields, "variation_id")
            key = (day, ustrip(item), vid if vid is not None else "NA")
            last[key] = dict(file_id=f.file_id, line_no=line_no, sale_day_manual=day,
                             item_name=key[1],
                             item_variation_name=ustrip(get(fields, "item_variation_name")),
                             category_name=ustrip(get(fields, "category_name")),
                             variation_id=key[2], quantity=quantity(get(fields, "quantity")))
        sales.extend(last.values())
    return layouts, headers, verdicts, sales, cells_out
