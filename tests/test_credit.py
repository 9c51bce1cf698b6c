import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from millrace.operators import credit as cr
from millrace.plans import credit as plans
from tests import xml_oracle as xo
from tests.oracle import assert_same, duck_connection

FOLDERS = ["sf0.01", "odd"]


def _files(root):
    con = duckdb.connect()
    return con.execute(f"SELECT file_path, content, arrived_at FROM '{root}/report_files.parquet'").fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    root = f"{data_root}/{request.param}"
    parsed = {p: xo.parse(c) for p, c, _ in _files(root)}
    return root, parsed


def test_rejects_match_a_plain_parser(spark, folder):
    root, parsed = folder
    got = {r.file_path: r.report_id for r in plans.credit_report_rejects(spark, root).collect()}
    want = {p: xo.report_id(p) for p, doc in parsed.items() if doc is None}
    assert got == want
    assert len(parsed) - len(want) > 0


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def test_snapshot_features(spark, folder):
    root, parsed = folder
    rows = {r.file_path: r.asDict() for r in plans.credit_snapshot_features(spark, root).collect()}
    assert set(rows) == {p for p, d in parsed.items() if d is not None}
    for p, doc in parsed.items():
        if doc is None:
            continue
        want = xo.snapshot(doc)
        got = {k: rows[p][k] for k in want}
        assert {k: _norm(v) for k, v in got.items()} == {k: _norm(v) for k, v in want.items()}, p


def test_borrower_features(spark, folder):
    root, parsed = folder
    rows = {r.file_path: r.asDict(recursive=True) for r in plans.borrower_features(spark, root).collect()}
    for p, doc in parsed.items():
        if doc is None:
            continue
        want = xo.borrower(doc)
        got = dict(rows[p])
        got["recent_employers"] = {k: (v["name"], v["dateUpdated"])
                                   for k, v in (got["recent_employers"] or {}).items()}
        assert {k: got[k] for k in want} == want, p


def test_label_counts(spark, folder):
    root, parsed = folder
    got = {}
    for r in plans.report_label_counts(spark, root).collect():
        got.setdefault(r.file_path, {}).setdefault(r.feature, {})[r.label] = r.n
    for p, doc in parsed.items():
        if doc is None:
            continue
        want = {k: v for k, v in xo.label_counts(doc).items() if v}
        assert got.get(p, {}) == want, p


def test_pay_history_with_monthly(spark, folder):
    root, parsed = folder
    rows = {r.file_path: r for r in plans.pay_history_with_monthly(spark, root).collect()}
    for p, doc in parsed.items():
        if doc is None:
            continue
        counts, missing = xo.pay_history_with_monthly(doc)
        assert dict(rows[p].status_counts) == counts, p
        assert rows[p].missing_histories == missing, p


def test_employers(spark, folder):
    root, parsed = folder
    got = {}
    for r in plans.report_employers(spark, root).collect():
        got.setdefault(r.file_path, []).append((r.position, r.name, r.date_updated))
    for p, doc in parsed.items():
        if doc is None:
            continue
        assert sorted(got.get(p, [])) == xo.employers(doc), p


def test_feature_record_has_fifty_fields(spark, sf001):
    df = plans.credit_report_features(spark, sf001)
    assert df.columns[:2] == ["file_path", "report_id"]
    assert len(df.columns) - 2 == 50
    assert dict(df.dtypes)["factor_type_counts"] == "map<string,bigint>"


def test_duplicate_deliveries_match_sql(spark, data_root):
    for f in FOLDERS:
        root = f"{data_root}/{f}"
        assert_same(plans.duplicate_report_deliveries(spark, root), duck_connection(root),
                    plans.DUPLICATE_REPORT_DELIVERIES_SQL)


def _one(spark, content, path="in/a b/r-1.XML.xml"):
    files = spark.createDataFrame([(path, content, dt.datetime(2024, 1, 1))],
                                  "file_path string, content string, arrived_at timestamp_ntz")
    return cr.parse_reports(files)


def test_single_children_and_declaration(spark):
    # A made-up report: one of each repeatable child, a declaration and a raw block.
    xml = ('<?xml version="1.0"?>\n<Snapshot totalAccounts="4" totalClosedAccounts="1" OpenAccounts="2" '
           'DerogatoryAccounts="1" Utilization="000"/>\n'
           '<OriginalData>raw & <unbalanced\n lines</OriginalData>'
           '<TrueLinkCreditReportType><Borrower><CreditScore riskScore="N/A">'
           '<CreditScoreFactor FactorType="Positive"/></CreditScore></Borrower>'
           '<TradeLinePartition><Tradeline><PayStatus abbreviation="" description="Late"/>'
           '<GrantedTrade><PayStatusHistory/></GrantedTrade></Tradeline></TradeLinePartition>'
           '<Message><Code symbol="X"/></Message></TrueLinkCreditReportType>')
    parsed = _one(spark, xml)
    assert parsed.first().parsed
    f = cr.credit_features(parsed).first()
    assert f.report_id == "r-1.XML"
    assert f.total_accounts == 4 and f.utilization == "100%"
    assert f.closed_account_pct == 0.25 and f.open_account_pct == 0.5 and f.deragatory_account_pct == 0.5
    assert f.risk_score is None and f.factor_type_counts == {"Positive": 1}
    assert f.account_type_counts == {"": 1} and f.pay_status == {"Late": 1} and f.messages == {"X": 1}
    assert f.recent_employers == {} and f.num_previous_addresses == 0 and f.inquiry_date == ""
    ph = cr.pay_history_with_monthly(parsed).first()
    assert ph.missing_histories == 1 and ph.status_counts == {}


def test_truncated_file_is_rejected(spark):
    parsed = _one(spark, '<Snapshot TotalAccounts="1"/><TrueLinkCreditReportType><Borrower>')
    rej = cr.rejects(parsed).collect()
    assert len(rej) == 1 and "truncated" in rej[0].reason
    assert cr.credit_features(parsed).count() == 0


def test_decode_codes(spark):
    xml = ('<TrueLinkCreditReportType><TradeLinePartition accountTypeDescription="Revolving">'
           '<Tradeline><IndustryCode abbreviation="BC"/><PayStatus abbreviation="" description="4"/>'
           '</Tradeline></TradeLinePartition><TradeLinePartition><Tradeline>'
           '<IndustryCode abbreviation="ZZ"/></Tradeline></TradeLinePartition></TrueLinkCreditReportType>')
    rows = cr.decode_tradeline_codes(_one(spark, xml)).orderBy("tradeline_no").collect()
    assert [(r.tradeline_no, r.account_type, r.industry_code, r.industry_name, r.pay_status, r.pay_status_name)
            for r in rows] == [(1, "Revolving", "BC", "Bank Card", "4", "120+ Days Late"),
                               (2, None, "ZZ", None, None, None)]


def _rows(root):
    return [(p, c, a) for p, c, a in _files(root)]


def test_intake_daily_matches_plain_count(spark, folder):
    root, parsed = folder
    files = sorted(_rows(root), key=lambda r: (r[2], r[0]))
    seen, want = set(), {}
    for p, c, a in files:
        d = want.setdefault(a.date(), {"files": 0, "rejected": 0, "repeats": 0, "contents": set()})
        d["files"] += 1
        d["rejected"] += parsed[p] is None
        d["repeats"] += c in seen
        d["contents"].add(c)
        seen.add(c)
    got = {r.arrival_date: r for r in plans.report_intake_daily(spark, root).collect()}
    assert set(got) == set(want)
    for day, w in want.items():
        g = got[day]
        assert (g.files, g.rejected, g.parsed, g.repeats, g.distinct_contents) == \
            (w["files"], w["rejected"], w["files"] - w["rejected"], w["repeats"], len(w["contents"]))


def test_risk_bands_and_quantiles(spark, folder):
    import math
    root, parsed = folder
    scores, bands = [], {}
    for p, doc in parsed.items():
        if doc is None:
            continue
        s = xo.borrower(doc)["risk_score"]
        snap = xo.snapshot(doc)
        band = None if s is None else 50 * math.floor(s / 50)
        b = bands.setdefault(band, {"n": 0, "open": [], "derog": []})
        b["n"] += 1
        if snap["open_account_pct"] is not None:
            b["open"].append(snap["open_account_pct"])
        if snap["deragatory_account_pct"] is not None:
            b["derog"].append(snap["deragatory_account_pct"])
        if s is not None:
            scores.append(s)
    got = {r.band_start: r for r in plans.risk_score_bands(spark, root).collect()}
    assert set(got) == set(bands)
    for k, b in bands.items():
        g = got[k]
        assert g.reports == b["n"]
        mean = (lambda xs: sum(xs) / len(xs) if xs else None)
        for have, want in ((g.avg_open_account_pct, mean(b["open"])), (g.avg_deragatory_account_pct, mean(b["derog"]))):
            assert (have is None and want is None) or abs(have - want) < 1e-9
    q = {r.percentile: r.risk_score for r in plans.risk_score_quantiles(spark, root).collect()}
    scores.sort()
    n = len(scores)
    for p, v in q.items():
        ranks = [i + 1 for i, s in enumerate(scores) if s == v]
        target = math.ceil(p * n)
        assert any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks) or n == 0


def test_portfolio_totals_and_codes(spark, folder):
    root, parsed = folder
    want = {}
    for p, doc in parsed.items():
        if doc is None:
            continue
        for feature, counts in xo.label_counts(doc).items():
            for label, n in counts.items():
                w = want.setdefault((feature, label), [0, 0])
                w[0] += 1
                w[1] += n
    got = {(r.feature, r.label): [r.reports, r.occurrences]
           for r in plans.portfolio_label_totals(spark, root).collect()}
    assert got == want
    decoded = plans.decode_tradeline_codes(spark, root).collect()
    n_parts = sum(len(xo.path(doc, "TrueLinkCreditReportType", "TradeLinePartition"))
                  for doc in parsed.values() if doc is not None)
    assert len(decoded) == n_parts
    for r in decoded:
        assert (r.industry_name is None) == (r.industry_code not in cr.INDUSTRY_NAMES)
        assert (r.pay_status_name is None) == (r.pay_status not in cr.PAY_STATUS_NAMES)


def test_flatten_and_sections(spark, sf001):
    flat = plans.flatten_reports(spark, sf001)
    assert "Borrower_Birth_date" in flat.columns and "Snapshot_TotalAccounts" in flat.columns
    assert dict(flat.dtypes)["SB168Frozen"].startswith("struct")
    sections = plans.report_fields_by_section(spark, sf001)
    assert {"Snapshot", "Borrower", "Sources"} <= set(sections.columns)
    row = sections.select("Snapshot.TotalAccounts", "Borrower.Birth_date").first()
    assert row is not None


def _leaves(value):
    if isinstance(value, (list, tuple)):
        return {leaf for v in value for leaf in _leaves(v)}
    return {value}


def test_flattening_keeps_every_value(spark, folder):
    root, parsed = folder
    flat = {r.file_path: _leaves(tuple(r)) for r in plans.flatten_reports(spark, root).collect()}
    assert flat.keys() == {p for p, doc in parsed.items() if doc is not None}
    for path, values in flat.items():
        # The XML reader trims blanks around values.
        found = {v.strip() for e in parsed[path].iter() for v in (*e.attrib.values(), e.text or "")}
        assert found - {""} <= values


def _report_files(spark, *contents):
    t = dt.datetime(2024, 1, 31, 23)
    return spark.createDataFrame([(f"in/{i}.xml", c, t + dt.timedelta(days=i)) for i, c in enumerate(contents)],
                                 "file_path string, content string, arrived_at timestamp_ntz")


def test_flattening_keeps_repeated_and_unknown_elements(spark):
    from millrace.operators import report_fields as rf
    # Made-up reports: repeated single elements, unknown names, names that differ by case, text beside attributes.
    files = _report_files(
        spark, '<TrueLinkCreditReportType><Borrower><Birth date="b1"/><Birth date="b2"/><CreditScore riskScore="s1"/></Borrower>'
               '<Borrower><CreditScore riskScore="s2"/></Borrower><Sources a="x1"/><Sources a="x2"/></TrueLinkCreditReportType>',
        '<New kind="k">note<kind>inner</kind><Deep><Deeper at="1"/></Deep></New><file_path>clash</file_path>', "<Broken>", '<NEW Kind="K"/>')
    rows = {r.file_path: r.asDict(recursive=True) for r in rf.flatten_reports(files, rf.report_type(files)).collect()}
    assert list(rows) == ["in/0.xml", "in/1.xml", "in/3.xml"]
    first, second = rows["in/0.xml"], rows["in/1.xml"]
    assert [[b["date"] for b in x["Birth"] or []] for x in first["Borrower"]] == [["b1", "b2"], []]
    assert [x["CreditScore"]["riskScore"] for x in first["Borrower"]] == ["s1", "s2"] and first["Sources"] == [{"a": "x1"}, {"a": "x2"}]
    assert (second["NEW_Kind"], second["NEW_kind_2"], second["NEW_text"]) == ("k", "inner", "note") and rows["in/3.xml"]["NEW_Kind"] == "K"
    assert second["NEW_Deep_Deeper_at"] == "1" and second["file_path_2"] == "clash"


def _inventory(root, parent=""):
    """Path and value of every element and attribute below ``root``."""
    for element in root:
        path = parent + element.tag
        yield path, (element.text or "") + "".join(child.tail or "" for child in element)
        yield from ((f"{path}/@{name}", value) for name, value in element.attrib.items())
        yield from _inventory(element, path + "/")


def test_field_inventory_matches_a_plain_parser(spark, folder):
    root, parsed = folder
    want = {}
    for path, _, arrived in _files(root):
        found = {}
        for field, value in _inventory(parsed[path] if parsed[path] is not None else []):
            found.setdefault(field, []).append(bool(value.strip(" \t\r\n")))
        for field, filled in found.items():
            want.setdefault(field, []).append((len(filled), sum(filled), arrived))
    got = {r.path: tuple(r)[1:] for r in plans.report_field_inventory(spark, root).collect()}
    assert got == {field: (len(f), sum(n for n, *_ in f), max(n for n, *_ in f), sum(k for _, k, _ in f), min(a for *_, a in f), max(a for *_, a in f))
                   for field, f in want.items()}


def _timeline(reports):
    """Path to (person, number, changes) by comparing all pairs of ``(path, arrived, keys, score, balance)``."""
    person = {path: path for path, *_ in reports}
    for path, _, keys, *_ in reports:
        for other, _, others, *_ in reports:
            if keys & others and person[path] != person[other]:
                low, high = sorted((person[path], person[other]))
                person = {p: low if q == high else q for p, q in person.items()}
    out, last = {}, {}
    for path, _, _, *values in sorted(reports, key=lambda r: (r[1], r[0])):
        n, old = last.get(person[path], (0, (None, None)))
        out[path] = (person[path], n + 1, *(None if None in (a, b) else a - b for a, b in zip(values, old, strict=True)))
        last[person[path]] = n + 1, values
    return out


def test_borrower_timeline_matches_a_plain_parser(spark, folder):
    root, parsed = folder
    reports = []
    for path, _, arrived in _files(root):
        if (doc := parsed[path]) is not None:
            births = xo.path(doc, "TrueLinkCreditReportType", "Borrower", "Birth")
            born = xo.iso(xo.attr(births[0], "date")) if births else None
            names = {((xo.attr(n, "first") or "").lower(), (xo.attr(n, "last") or "").lower(), born)
                     for n in xo.path(doc, "TrueLinkCreditReportType", "Borrower", "BorrowerName", "Name")}
            reports.append((path, arrived, {n for n in names if all(n)}, xo.borrower(doc)["risk_score"], xo.snapshot(doc)["total_balances"]))
    got = {r.file_path: (r.person_id, r.report_no, r.score_change, r.balance_change) for r in plans.borrower_timeline(spark, root).collect()}
    assert got == _timeline(reports)


def test_a_person_is_followed_over_changed_names(spark):
    def report(names, born):  # made-up people
        inner = "".join(f'<BorrowerName><Name first="{a}" last="{b}"/></BorrowerName>' for a, b in names)
        return f'<TrueLinkCreditReportType><Borrower>{inner}<Birth date="{born}"/></Borrower></TrueLinkCreditReportType>'

    files = _report_files(spark, report([("Ana", "Li")], "1980-01-01"), report([("ana", "li"), ("Ana", "Roe")], "1980-01-01"),
                          report([("Ana", "ROE")], "1980-01-01"), report([("Ana", "Roe")], "1981-01-01"), report([("", "Li")], "1980-01-01"),
                          report([("Ana", "Li")], "1980-02-30"), report([("Ana", "Roe"), ("Al", "Roe")], "1980-01-01"))
    got = {r.file_path[3]: (r.person_id[3], r.report_no) for r in cr.borrower_timeline(cr.parse_reports(files)).collect()}
    assert got == {"0": ("0", 1), "1": ("0", 2), "2": ("0", 3), "6": ("0", 4), "3": ("3", 1), "4": ("4", 1), "5": ("5", 1)}


def test_payment_roll_rates_match_a_plain_parser(spark, folder):
    root, parsed = folder
    moves = {}
    for doc in parsed.values():
        for history in doc.iter("PayStatusHistory") if doc is not None else ():
            months = {}
            for m in history.findall("MonthlyPayStatus"):
                if (day := xo.iso(xo.attr(m, "date"))) and xo.attr(m, "status"):
                    months[day.year * 12 + day.month] = xo.attr(m, "status")
            for month, status in months.items():
                if month + 1 in months:
                    move = status, months[month + 1]
                    moves[move] = moves.get(move, 0) + 1
    rows = plans.payment_roll_rates(spark, root).collect()
    assert {(r.from_status, r.to_status): r.moves for r in rows} == moves and len(rows) == len(moves) > 0
    for r in rows:
        assert r.share == pytest.approx(r.moves / sum(n for (a, _), n in moves.items() if a == r.from_status))
        assert (r.from_name, r.to_name) == (cr.PAY_STATUS_NAMES.get(r.from_status), cr.PAY_STATUS_NAMES.get(r.to_status))


def test_a_missing_month_gives_no_move(spark):
    months = [("2023-12-01", "C"), ("2024-02-30", "9"), ("2024-01-15", "1"), ("2024-01-02", "2"), ("2024-03-01", "C"), ("2024-04-01", ""), ("", "C")]
    content = "".join(f'<MonthlyPayStatus date="{d}" status="{s}"/>' for d, s in months)  # made up for the test
    wrap = "TrueLinkCreditReportType TradeLinePartition Tradeline GrantedTrade PayStatusHistory".split()
    files = _report_files(spark, "".join(f"<{w}>" for w in wrap) + content + "".join(f"</{w}>" for w in reversed(wrap)))
    assert [tuple(r)[:2] for r in cr.payment_roll_rates(cr.parse_reports(files)).collect()] == [("C", "2")]


def test_feature_drift_matches_a_plain_parser(spark, folder):
    root, parsed = folder
    months = {}
    for path, _, arrived in _files(root):
        if parsed[path] is not None:
            months.setdefault(arrived.date().replace(day=1), []).append((xo.snapshot(parsed[path]), xo.label_counts(parsed[path])))
    kinds = dict(cr.SNAPSHOT_FIELDS)
    keys = [(f, None) for f in kinds] + sorted({(f, label) for own in months.values() for _, counts in own for f, c in counts.items() for label in c})
    want, before = {}, {}
    for month, own in sorted(months.items()):
        for feature, label in keys:
            if label is None:
                values = [s[feature] for s, _ in own if s[feature] is not None]
                filled, value = len(values), float(sum(values)) / len(values) if values and kinds[feature] != "text" else None
            else:
                total = sum(sum(c[feature].values()) for _, c in own)
                filled = sum(label in c[feature] for _, c in own)
                value = sum(c[feature].get(label, 0) for _, c in own) / total if total else None
            share, (old_share, old) = filled / len(own), before.get((feature, label), (None, None))
            want[month, feature, label] = (len(own), filled, None if old_share is None else share - old_share,
                                           value, None if None in (old, value) else value - old)
            before[feature, label] = share, value
    got = {tuple(r)[:3]: tuple(r)[3:] for r in plans.report_feature_drift(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_reports_read_from_a_folder_and_written_as_json(spark, tmp_path):
    import json

    from millrace.sources.reports import scan_xml_documents
    # Made-up reports for the test, with a blank, a plus sign and an upper-case extension in names.
    folder = tmp_path / "in box" / "2024"
    folder.mkdir(parents=True)
    (folder / "rpt 1+a.xml").write_text('<Snapshot TotalAccounts="2" OpenAccounts="1"/>', encoding="utf-8")
    (folder / "rpt-2.XML").write_text('<TrueLinkCreditReportType><Borrower>', encoding="utf-8")
    files = scan_xml_documents(spark, str(tmp_path))
    names = sorted(r.file_path.rsplit("/", 1)[-1] for r in files.collect())
    assert names == ["rpt 1+a.xml", "rpt-2.XML"]
    out, rej = str(tmp_path / "features"), str(tmp_path / "rejects")
    plans.write_credit_features(spark, files, out, rej)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert [(x["report_id"], x["total_accounts"], x["open_account_pct"]) for x in lines] == [("rpt 1+a", 2, 0.5)]
    assert "risk_score" in lines[0] and lines[0]["risk_score"] is None
    assert [r.report_id for r in spark.read.parquet(rej).collect()] == ["rpt-2.XML"]


def test_documents_are_walked_few_at_a_time(spark):
    from pyspark.sql import functions as F

    from millrace.operators import report_fields as rf
    # Made-up report files for the test.
    files = (spark.range(1000).select(F.concat(F.col("id").cast("string"), F.lit(".xml")).alias("file_path"),
                                      F.lit('<A x="1"><B>2</B><B/></A>').alias("content"), F.lit(None).cast("timestamp_ntz").alias("arrived_at")))
    fields = rf.report_fields(files)
    assert {r.path: (r.occurrences, r.filled, r.siblings) for r in fields.where("file_path = '7.xml'").collect()} == {
        "A": (1, 0, 1), "A/@x": (1, 1, 1), "A/B": (2, 1, 2)}
    plan = fields._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan  # a hundred rows at a time, not ten thousand
