"""Credit-report features recomputed file by file with Python's ElementTree.

An independent, deliberately plain implementation used only to check the
Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from millrace.functions.text import camel_case
from millrace.operators.credit import GRANTED_CODES, SNAPSHOT_FIELDS, TRADELINE_CODES

_BLOCK = re.compile(r"<OriginalData>.*?</OriginalData>", re.S)
_DECL = re.compile(r"^[\s﻿]*<\?xml.*?\?>", re.S)


def parse(content: str):
    body = _DECL.sub("", _BLOCK.sub("", content), count=1)
    try:
        return ET.fromstring(f"<r>{body}</r>")
    except ET.ParseError:
        return None


def report_id(path: str) -> str:
    return path.rsplit("/", 1)[-1].replace(".xml", "")


def attr(el, name):
    if el is None:
        return None
    v = el.get(name)
    return None if v is None else v.strip()


def path(root, *tags):
    """All elements at root/tags..., in document order."""
    cur = [root]
    for t in tags:
        cur = [c for e in cur for c in e.findall(t)]
    return cur


def label(el):
    a, d = attr(el, "abbreviation"), attr(el, "description")
    return a if a else (d if d else None)


def ratio(a, b):
    if a is None or b is None or b == 0:
        return None
    return float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def snapshot(root):
    snaps = root.findall("Snapshot")
    s = snaps[0] if snaps else None
    out = {}
    for name, kind in SNAPSHOT_FIELDS:
        raw = attr(s, camel_case(name, True))
        if raw is None:
            raw = attr(s, camel_case(name, False))
        if kind == "int":
            v = int(raw) if raw is not None and re.fullmatch(r"[0-9]+", raw) and int(raw) < 2**63 else None
        elif kind == "money":
            v = (Decimal(raw).quantize(Decimal("0.01"), ROUND_HALF_UP)
                 if raw is not None and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", raw) else None)
        elif name == "utilization":
            v = "100%" if raw is not None and re.fullmatch(r"0+", raw) else raw
        else:
            v = raw
        out[name] = v
    out["closed_account_pct"] = ratio(out["total_closed_accounts"], out["total_accounts"])
    out["open_account_pct"] = ratio(out["open_accounts"], out["total_accounts"])
    out["deragatory_account_pct"] = ratio(out["derogatory_accounts"], out["open_accounts"])
    return out


def iso(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def borrower(root, as_of=dt.date(2025, 1, 1)):
    tl = ["TrueLinkCreditReportType"]
    inq = path(root, *tl, "Sources", "Source", "InquiryDate")
    inquiry = (inq[0].text or "").strip() if inq else ""
    names = path(root, *tl, "Borrower", "BorrowerName")
    name = names[0].findall("Name") if names else []
    parts = [attr(name[0], k) for k in ("first", "middle", "last")] if name else []
    username = " ".join(p for p in parts if p) or None
    addr = path(root, *tl, "Borrower", "BorrowerAddress")
    d = iso(attr(addr[0], "dateReported")) if addr else None
    births = path(root, *tl, "Borrower", "Birth")
    b = iso(attr(births[0], "date")) if births else None
    age = None if b is None else float((Decimal((as_of - b).days) / Decimal(365))
                                       .quantize(Decimal("0.01"), ROUND_HALF_UP))
    emps = path(root, *tl, "Borrower", "Employer")
    employers = {f"employer_{i + 1}": (attr(e, "name") if attr(e, "name") is not None else "Unknown",
                                       attr(e, "dateUpdated") if attr(e, "dateUpdated") is not None else "Unknown")
                 for i, e in enumerate(emps)}
    scores = path(root, *tl, "Borrower", "CreditScore")
    s = attr(scores[0], "riskScore") if scores else None
    risk = int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None
    return {
        "inquiry_date": inquiry, "username": username,
        "days_current_address": None if d is None else (as_of - d).days,
        "num_previous_addresses": len(path(root, *tl, "Borrower", "PreviousAddress")),
        "users_age": age, "recent_employers": employers, "risk_score": risk,
    }


def label_counts(root):
    tl = ["TrueLinkCreditReportType"]
    out = {}
    factors = path(root, *tl, "Borrower", "CreditScore", "CreditScoreFactor")
    out["factor_type_counts"] = Counter(v for v in (attr(f, "FactorType") for f in factors) if v)
    parts = path(root, *tl, "TradeLinePartition")
    out["account_type_counts"] = Counter(attr(p, "accountTypeDescription") or "" for p in parts)
    trades = path(root, *tl, "TradeLinePartition", "Tradeline")
    for tag, feature in TRADELINE_CODES:
        out[feature] = Counter(v for v in (label(c) for t in trades for c in t.findall(tag)) if v)
    granted = [g for t in trades for g in t.findall("GrantedTrade")]
    for tag, feature in GRANTED_CODES:
        out[feature] = Counter(v for v in (label(c) for g in granted for c in g.findall(tag)) if v)
    hist = [h for g in granted for h in g.findall("PayStatusHistory")]
    out["pay_status_history"] = Counter(ch for h in hist for ch in (attr(h, "status") or ""))
    codes = path(root, *tl, "Message", "Code")
    out["messages"] = Counter(v for v in (attr(c, "symbol") for c in codes) if v)
    return {k: dict(v) for k, v in out.items()}


def pay_history_with_monthly(root):
    trades = path(root, "TrueLinkCreditReportType", "TradeLinePartition", "Tradeline")
    counts = Counter()
    missing = 0
    for t in trades:
        empty = False
        for g in t.findall("GrantedTrade"):
            for h in g.findall("PayStatusHistory"):
                counts.update(attr(h, "status") or "")
                for m in h.findall("MonthlyPayStatus"):
                    v = attr(m, "status")
                    if v:
                        counts[v] += 1
                if not h.attrib and len(h) == 0:
                    empty = True
        missing += empty
    return dict(counts), missing


def employers(root):
    emps = path(root, "TrueLinkCreditReportType", "Borrower", "Employer")
    return [(i + 1, attr(e, "name") if attr(e, "name") is not None else "Unknown",
             attr(e, "dateUpdated") if attr(e, "dateUpdated") is not None else "Unknown")
            for i, e in enumerate(emps)]
