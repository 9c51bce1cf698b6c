"""Feature records from XML credit-report files.

Each delivered file is one XML fragment without a single root: a ``Snapshot``
element with account totals as attributes and a ``TrueLinkCreditReportType``
element with the borrower, score, tradelines and messages.  The pipeline is:

1. remove every ``<OriginalData>...</OriginalData>`` block and one leading XML
   declaration, wrap the rest in one root element;
2. parse it with ``from_xml`` against an explicit schema in which every
   repeatable child is an array, so one child and many children look alike;
   text that is not well-formed lands in the corrupt-record column and is
   reported as a reject instead of being lost;
3. derive every feature with array and map expressions inside the row.

Steps 1-3 are projections, so a report never leaves the task that read it: no
shuffle, whatever the number of files.  Paths below ``TrueLinkCreditReportType``
are followed through every matching element in document order; "first" means
the first match in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.money import ratio_half_up
from millrace.functions.text import camel_case
from millrace.operators.common import assign_sequence_ids, connected_components

WRAPPER = "millrace_report"
CORRUPT = "_corrupt_record"

# Snapshot totals in output order: (column, kind); kind is int, money or text.
SNAPSHOT_FIELDS = [
    ("total_accounts", "int"), ("total_closed_accounts", "int"),
    ("delinquent_accounts", "int"), ("derogatory_accounts", "int"), ("open_accounts", "int"),
    ("total_balances", "money"), ("total_monthly_payments", "money"),
    ("number_of_inquiries", "int"), ("total_public_records", "int"),
    ("balance_open_revolving_accounts", "money"), ("total_open_revolving_accounts", "int"),
    ("balance_open_installment_accounts", "money"), ("total_open_installment_accounts", "int"),
    ("balance_open_mortgage_accounts", "money"), ("total_open_mortgage_accounts", "int"),
    ("balance_open_collection_accounts", "money"), ("total_open_collection_accounts", "int"),
    ("balance_open_other_accounts", "money"), ("total_open_other_accounts", "int"),
    ("available_credit", "money"),
    ("utilization", "text"), ("on_time_payment_percentage", "text"),
    ("late_payment_percentage", "text"), ("date_of_oldest_trade", "text"),
    ("age_of_credit", "text"),
]

# Coded children of a Tradeline and of its GrantedTrade, with their feature names.
TRADELINE_CODES = [("AccountCondition", "account_condition"),
                   ("AccountDesignator", "account_designator"),
                   ("DisputeFlag", "dispute_flag"), ("IndustryCode", "industry_code"),
                   ("OpenClosed", "open_closed"), ("PayStatus", "pay_status"),
                   ("VerificationIndicator", "verification_indicator")]
GRANTED_CODES = [("CreditType", "credit_type"), ("PaymentFrequency", "payment_frequency"),
                 ("TermType", "term_type"), ("WorstPayStatus", "worst_pay_status")]

# The fifteen label histograms of a feature record, in output order.
HISTOGRAM_FEATURES = (["factor_type_counts", "account_type_counts"]
                      + [f for _, f in TRADELINE_CODES] + [f for _, f in GRANTED_CODES]
                      + ["pay_status_history", "messages"])

# Industry codes of a tradeline and their names.
INDUSTRY_NAMES = {"BC": "Bank Card", "HZ": "Home Improvement Loans", "BZ": "Auto Loans",
                  "FZ": "Consumer Finance", "BS": "Banking Services", "QU": "Utilities",
                  "B": "Mortgage"}
# Payment-status codes of a tradeline and their names.
PAY_STATUS_NAMES = {"C": "Current or Paid as Agreed", "U": "Unavailable or No Data",
                    "0": "Too New to Rate", "1": "30 Days Late", "2": "60 Days Late",
                    "3": "90 Days Late", "4": "120+ Days Late", "5": "Collection or Charge-Off",
                    "7": "Repossession", "8": "Foreclosure", "9": "Charge-Off"}

S = T.StringType()


def _attrs(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


def _many(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element)


CODED = T.StructType(_attrs("abbreviation", "description"))


def snapshot_schema() -> T.StructType:
    """Both spellings of each attribute: ``TotalAccounts`` and ``totalAccounts``."""
    fields = []
    for name, _ in SNAPSHOT_FIELDS:
        fields.append(T.StructField(camel_case(name, True), S))
        fields.append(T.StructField(camel_case(name, False), S))
    return T.StructType(fields)


def report_schema() -> T.StructType:
    pay_history = T.StructType(_attrs("startDate", "status") + [
        T.StructField("MonthlyPayStatus", _many(T.StructType(_attrs("date", "status"))))])
    granted = T.StructType([T.StructField(tag, _many(CODED)) for tag, _ in GRANTED_CODES] +
                           [T.StructField("PayStatusHistory", _many(pay_history))])
    tradeline = T.StructType(_attrs("creditorName", "currentBalance") +
                             [T.StructField(tag, _many(CODED)) for tag, _ in TRADELINE_CODES] +
                             [T.StructField("GrantedTrade", _many(granted))])
    partition = T.StructType(_attrs("accountTypeDescription") +
                             [T.StructField("Tradeline", _many(tradeline))])
    borrower = T.StructType([
        T.StructField("BorrowerName", _many(T.StructType([
            T.StructField("Name", _many(T.StructType(_attrs("first", "middle", "last"))))]))),
        T.StructField("BorrowerAddress", _many(T.StructType(_attrs("dateReported") + [
            T.StructField("CreditAddress", _many(T.StructType(_attrs("city", "postalCode"))))]))),
        T.StructField("PreviousAddress", _many(T.StructType(_attrs("dateReported", "city")))),
        T.StructField("Birth", _many(T.StructType(_attrs("date")))),
        T.StructField("Employer", _many(T.StructType(_attrs("name", "dateUpdated")))),
        T.StructField("CreditScore", _many(T.StructType(_attrs("riskScore") + [
            T.StructField("CreditScoreFactor", _many(T.StructType(_attrs("FactorType", "code"))))]))),
    ])
    truelink = T.StructType([
        T.StructField("SB168Frozen", _many(T.StructType(_attrs("experian", "equifax", "transUnion")))),
        T.StructField("Sources", _many(T.StructType([
            T.StructField("Source", _many(T.StructType([T.StructField("InquiryDate", _many(S))])))]))),
        T.StructField("Borrower", _many(borrower)),
        T.StructField("TradeLinePartition", _many(partition)),
        T.StructField("Message", _many(T.StructType([
            T.StructField("Code", _many(T.StructType(_attrs("symbol", "description"))))]))),
    ])
    return T.StructType([
        T.StructField("Snapshot", _many(snapshot_schema())),
        T.StructField("TrueLinkCreditReportType", _many(truelink)),
        T.StructField(CORRUPT, S),
    ])


XML_OPTIONS = {"mode": "PERMISSIVE", "attributePrefix": "", "columnNameOfCorruptRecord": CORRUPT}


# ---------------------------------------------------------------- text steps

def strip_xml_blocks(c: Column, tag: str = "OriginalData") -> Column:
    """Delete every ``<tag>...</tag>`` block, shortest match, across lines.

    Only the exact opening tag is matched, so ``<tag attr="...">`` stays.
    """
    return F.regexp_replace(c, f"(?s)<{tag}>.*?</{tag}>", "")


def strip_declaration(c: Column) -> Column:
    """Remove one leading XML declaration (blanks and a byte-order mark may precede it)."""
    return F.regexp_replace(c, r"^[\s\x{FEFF}]*<\?xml(?s:.)*?\?>", "")


def report_id(file_path: Column) -> Column:
    """File name after the last '/', with every case-sensitive '.xml' removed."""
    return F.replace(F.regexp_extract(file_path, r"([^/]*)$", 1), F.lit(".xml"), F.lit(""))


def wrapped_report(content: Column) -> Column:
    body = strip_declaration(strip_xml_blocks(content))
    return F.concat(F.lit(f"<{WRAPPER}>"), body, F.lit(f"</{WRAPPER}>"))


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse ``(file_path, content, ...)`` rows into a ``doc`` struct.

    Adds ``report_id``, ``doc`` and ``parsed`` (false for text that is not
    well-formed once wrapped).  Each file is judged alone.
    """
    doc = F.from_xml(wrapped_report(F.col("content")), report_schema(), XML_OPTIONS)
    # The document comes out of a generator so that later filters on it stay
    # above the parse: pushed below a projection they would parse every file
    # a second time.
    parsed = (files.withColumn("report_id", report_id(F.col("file_path")))
              .select("*", F.explode(F.array(doc)).alias("doc"))
              .withColumn("parsed", F.col(f"doc.{CORRUPT}").isNull()))
    return with_paths(parsed)


# Element lists every feature walks, computed once per report as columns so
# that no feature rebuilds the chain of nested lookups.
PATH_COLUMNS = ("_truelink", "_borrowers", "_partitions", "_tradelines", "_granted")


def with_paths(parsed: DataFrame) -> DataFrame:
    tl = F.col("doc.TrueLinkCreditReportType")
    level1 = parsed.select("*", tl.alias("_truelink"), kids(tl, "Borrower").alias("_borrowers"),
                           kids(tl, "TradeLinePartition").alias("_partitions"))
    level2 = level1.withColumn("_tradelines", kids(F.col("_partitions"), "Tradeline"))
    return level2.withColumn("_granted", kids(F.col("_tradelines"), "GrantedTrade"))


def reject_reason(content: Column) -> Column:
    """A short description of why a file did not parse."""
    body = strip_declaration(strip_xml_blocks(content))
    tail = F.regexp_extract(body, r"(\S)\s*$", 1)
    opened = F.regexp_count(body, F.lit(r"<[A-Za-z_][^<>]*(?<!/)>"))
    closed = F.regexp_count(body, F.lit(r"</[^<>]+>"))
    return (F.when(F.length(F.trim(body)) == 0, "empty file")
            .when(tail != ">", "not well-formed XML: the file ends inside markup (truncated)")
            .when(opened > closed, "not well-formed XML: elements are left open (truncated)")
            .otherwise("not well-formed XML once wrapped in a single root element"))


def rejects(parsed: DataFrame) -> DataFrame:
    """Files that do not parse, with the reason, for quarantine."""
    return (parsed.where(~F.col("parsed"))
            .select("file_path", "report_id", reject_reason(F.col("content")).alias("reason")))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parsed"))


# ------------------------------------------------------------ path helpers

def kids(arr: Column, name: str) -> Column:
    """All ``name`` children of every element of ``arr``, in document order."""
    return F.flatten(F.filter(F.transform(arr, lambda x: x[name]), lambda a: a.isNotNull()))


def first(arr: Column) -> Column:
    """First element of an array, null when it is empty or null."""
    return F.get(arr, 0)


def truelink() -> Column:
    return F.col("_truelink")


def borrowers() -> Column:
    return F.col("_borrowers")


def partitions() -> Column:
    return F.col("_partitions")


def label_fallback(coded: Column) -> Column:
    """A coded element's label: its abbreviation, else its description; empty is absent."""
    return F.coalesce(F.nullif(coded["abbreviation"], F.lit("")),
                      F.nullif(coded["description"], F.lit("")))


def _kids_sql(arr: str, name: str) -> str:
    return f"flatten(filter(transform({arr}, x -> x.`{name}`), a -> a IS NOT NULL))"


def _present_sql(arr: str) -> str:
    return f"filter({arr}, x -> x IS NOT NULL AND x != '')"


_FALLBACK_SQL = "c -> coalesce(nullif(c.abbreviation, ''), nullif(c.description, ''))"


def histogram_sql(arr: str) -> str:
    """SQL for ``array<string>`` -> ``map<string,bigint>`` label counts (empty map for none)."""
    safe = f"coalesce({arr}, array())"
    return (f"map_from_entries(transform(array_distinct({safe}), "
            f"v -> struct(v AS key, CAST(size(filter({safe}, y -> y = v)) AS BIGINT) AS value)))")


def _history_sql() -> str:
    return _kids_sql("_granted", "PayStatusHistory")


def label_arrays_sql() -> dict[str, str]:
    """SQL of the label list behind each of the fifteen histograms."""
    factors = _kids_sql(_kids_sql("_borrowers", "CreditScore"), "CreditScoreFactor")
    out = {
        "factor_type_counts": _present_sql(f"transform({factors}, f -> f.FactorType)"),
        "account_type_counts": "transform(_partitions, p -> coalesce(p.accountTypeDescription, ''))",
    }
    for tag, feature in TRADELINE_CODES:
        out[feature] = _present_sql(f"transform({_kids_sql('_tradelines', tag)}, {_FALLBACK_SQL})")
    for tag, feature in GRANTED_CODES:
        out[feature] = _present_sql(f"transform({_kids_sql('_granted', tag)}, {_FALLBACK_SQL})")
    out["pay_status_history"] = pay_history_chars_sql()
    codes = _kids_sql(_kids_sql("_truelink", "Message"), "Code")
    out["messages"] = _present_sql(f"transform({codes}, c -> c.symbol)")
    return out


def pay_history_chars_sql() -> str:
    """Every character of every non-empty PayStatusHistory status, blanks included."""
    statuses = _present_sql(f"transform({_history_sql()}, h -> h.status)")
    return f"flatten(transform({statuses}, s -> regexp_extract_all(s, '(?s)(.)', 1)))"


def monthly_statuses_sql() -> str:
    months = _kids_sql(_history_sql(), "MonthlyPayStatus")
    return _present_sql(f"transform({months}, m -> m.status)")


def empty_histories_sql() -> str:
    """Tradelines whose GrantedTrade has a PayStatusHistory without attributes or children."""
    inner = _kids_sql("t.GrantedTrade", "PayStatusHistory")
    return (f"coalesce(size(filter(_tradelines, t -> exists({inner}, h -> h.startDate IS NULL "
            f"AND h.status IS NULL AND h.MonthlyPayStatus IS NULL))), 0)")


# ---------------------------------------------------------------- features

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def snapshot_text_sql() -> str:
    """SQL of the first Snapshot's attributes as text, one field per attribute.

    Field names are resolved without regard to case, so the two spellings of
    an attribute are renamed by position before they are read.
    """
    positional = ",".join(f"{n}__{case}:string" for n, _ in SNAPSHOT_FIELDS for case in ("upper", "lower"))
    raw = f"CAST(get(doc.Snapshot, 0) AS struct<{positional}>)"
    fields = ", ".join(f"'{camel_case(n)}', coalesce({raw}.{n}__upper, {raw}.{n}__lower)"
                       for n, _ in SNAPSHOT_FIELDS)
    return f"CASE WHEN {raw} IS NOT NULL THEN named_struct({fields}) END"


def snapshot_text() -> Column:
    return F.expr(snapshot_text_sql())


def snapshot_columns_sql(snap: str = "_snap") -> list[tuple[str, str]]:
    """``(column, SQL)`` of the 25 typed snapshot totals."""
    out = []
    for name, kind in SNAPSHOT_FIELDS:
        raw = f"{snap}.`{camel_case(name)}`"
        if kind == "int":
            sql = f"CASE WHEN {raw} RLIKE '{_DIGITS}' THEN try_cast({raw} AS BIGINT) END"
        elif kind == "money":
            sql = f"CASE WHEN {raw} RLIKE '{_DECIMAL}' THEN try_cast({raw} AS DECIMAL(18,2)) END"
        elif name == "utilization":
            sql = f"CASE WHEN {raw} RLIKE '^0+$' THEN '100%' ELSE {raw} END"
        else:
            sql = raw
        out.append((name, sql))
    return out


def with_snapshot(parsed: DataFrame) -> DataFrame:
    """Adds the typed snapshot totals and the three account ratios."""
    out = parsed.withColumn("_snap", snapshot_text())
    out = out.select("*", *[F.expr(sql).alias(name) for name, sql in snapshot_columns_sql()])
    return out.select(
        "*",
        ratio_half_up(F.col("total_closed_accounts"), F.col("total_accounts")).alias("closed_account_pct"),
        ratio_half_up(F.col("open_accounts"), F.col("total_accounts")).alias("open_account_pct"),
        ratio_half_up(F.col("derogatory_accounts"), F.col("open_accounts")).alias("deragatory_account_pct"))


SNAPSHOT_OUTPUT = [n for n, _ in SNAPSHOT_FIELDS] + [
    "closed_account_pct", "open_account_pct", "deragatory_account_pct"]


def iso_date_sql(c: str) -> str:
    """A strict ``yyyy-MM-dd`` date; anything else (2019-02-30, 'unknown', '') is null."""
    return f"CAST(CASE WHEN {c} RLIKE '{_ISO_DATE}' THEN try_to_timestamp({c}, 'yyyy-MM-dd') END AS DATE)"


EMPLOYER_TYPE = "array<struct<name:string,dateUpdated:string>>"


def with_borrower(parsed: DataFrame, as_of: str) -> DataFrame:
    """Adds name, inquiry date, address tenure, age, previous addresses, employers, score."""
    day = f"CAST('{as_of}' AS DATE)"
    inquiry = _kids_sql(_kids_sql(_kids_sql("_truelink", "Sources"), "Source"), "InquiryDate")
    first_of = {
        "_name": f"get(get({_kids_sql('_borrowers', 'BorrowerName')}, 0).Name, 0)",
        "_address": f"get({_kids_sql('_borrowers', 'BorrowerAddress')}, 0).dateReported",
        "_birth": f"get({_kids_sql('_borrowers', 'Birth')}, 0).date",
        "_score": f"get({_kids_sql('_borrowers', 'CreditScore')}, 0).riskScore",
    }
    step = parsed.select("*", *[F.expr(sql).alias(name) for name, sql in first_of.items()])
    employers = f"coalesce({_kids_sql('_borrowers', 'Employer')}, CAST(array() AS {EMPLOYER_TYPE}))"
    cols = {
        "inquiry_date": f"coalesce(get({inquiry}, 0), '')",
        "username": "nullif(array_join(filter(array(_name.first, _name.middle, _name.last), "
                    "p -> p IS NOT NULL AND p != ''), ' '), '')",
        "days_current_address": f"datediff({day}, {iso_date_sql('_address')})",
        "num_previous_addresses": f"CAST(coalesce(size({_kids_sql('_borrowers', 'PreviousAddress')}), 0) AS INT)",
        "users_age": f"CAST(round(CAST(datediff({day}, {iso_date_sql('_birth')}) AS DECIMAL(12,0)) / 365, 2) AS DOUBLE)",
        "recent_employers": f"map_from_entries(transform({employers}, (e, i) -> struct("
                            "concat('employer_', CAST(i + 1 AS STRING)) AS key, "
                            "named_struct('name', coalesce(e.name, 'Unknown'), "
                            "'dateUpdated', coalesce(e.dateUpdated, 'Unknown')) AS value)))",
        "risk_score": "CASE WHEN _score RLIKE '^[+-]?[0-9]+$' THEN try_cast(_score AS INT) END",
    }
    out = step.select("*", *[F.expr(sql).alias(name) for name, sql in cols.items()])
    return out.drop(*first_of)


BORROWER_OUTPUT = ["inquiry_date", "username", "days_current_address", "num_previous_addresses",
                   "users_age", "recent_employers", "risk_score"]


def with_labels(parsed: DataFrame) -> DataFrame:
    """Adds one ``_lab_<feature>`` label list per histogram."""
    return parsed.select("*", *[F.expr(sql).alias(f"_lab_{f}") for f, sql in label_arrays_sql().items()])


def histogram_columns() -> list[Column]:
    """The fifteen histograms, from the label lists of :func:`with_labels`."""
    return [F.expr(histogram_sql(f"_lab_{f}")).alias(f) for f in HISTOGRAM_FEATURES]


def label_counts_long(parsed: DataFrame) -> DataFrame:
    """``(file_path, report_id, feature, label, n)`` for every counted label."""
    per_feature = F.array(*[F.struct(F.lit(f).alias("feature"), F.expr(histogram_sql(f"_lab_{f}")).alias("h"))
                            for f in HISTOGRAM_FEATURES])
    return (with_labels(parsed).select("file_path", "report_id", F.inline(per_feature))
            .select("file_path", "report_id", "feature", F.explode("h").alias("label", "n")))


def pay_history_with_monthly(parsed: DataFrame) -> DataFrame:
    """Status counts including monthly statuses, and the empty-history count."""
    lists = parsed.select("file_path", "report_id", F.expr(pay_history_chars_sql()).alias("_chars"),
                          F.expr(monthly_statuses_sql()).alias("_months"),
                          F.expr(empty_histories_sql()).cast("int").alias("missing_histories"))
    return lists.select("file_path", "report_id",
                        F.expr(histogram_sql("concat(_chars, _months)")).alias("status_counts"),
                        "missing_histories")


def _lookup(codes: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def decode_tradeline_codes(parsed: DataFrame) -> DataFrame:
    """One row per tradeline partition with its industry and pay-status names."""
    rows = parsed.select("file_path", "report_id", F.posexplode(partitions()).alias("pos", "p"))
    t = first(F.col("p")["Tradeline"])
    industry = label_fallback(first(t["IndustryCode"]))
    pay = label_fallback(first(t["PayStatus"]))
    return rows.select(
        "file_path", "report_id", (F.col("pos") + 1).cast("int").alias("tradeline_no"),
        F.col("p")["accountTypeDescription"].alias("account_type"),
        industry.alias("industry_code"), _lookup(INDUSTRY_NAMES, industry).alias("industry_name"),
        pay.alias("pay_status"), _lookup(PAY_STATUS_NAMES, pay).alias("pay_status_name"))


def report_employers(parsed: DataFrame) -> DataFrame:
    """One row per Borrower/Employer element, in document order."""
    rows = parsed.select("file_path", "report_id", F.posexplode(borrowers_employers()).alias("pos", "e"))
    return rows.select("file_path", "report_id", (F.col("pos") + 1).cast("int").alias("position"),
                       F.coalesce(F.col("e.name"), F.lit("Unknown")).alias("name"),
                       F.coalesce(F.col("e.dateUpdated"), F.lit("Unknown")).alias("date_updated"))


def borrowers_employers() -> Column:
    return kids(borrowers(), "Employer")


FEATURE_COLUMNS = (
    [n for n, _ in SNAPSHOT_FIELDS[:20]]
    + ["utilization", "on_time_payment_percentage", "late_payment_percentage",
       "date_of_oldest_trade", "age_of_credit",
       "closed_account_pct", "open_account_pct", "deragatory_account_pct",
       "inquiry_date", "username", "days_current_address", "num_previous_addresses", "users_age",
       "recent_employers", "risk_score"]
    + HISTOGRAM_FEATURES)


def credit_features(parsed: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """The fifty-field feature record of every parsing file, plus its ids."""
    return _feature_records(accepted(parsed), as_of)


def features_and_rejects(parsed: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """The feature record of every file and, for those that do not parse, the ``reason``; others have none.

    Both come from one parse, and rows are as small as the records, so they can be kept for two writes.
    """
    return _feature_records(parsed.withColumn("reason", F.when(~F.col("parsed"), reject_reason(F.col("content")))), as_of, "reason")


def _feature_records(parsed: DataFrame, as_of: str, *also: str) -> DataFrame:
    out = with_labels(with_borrower(with_snapshot(parsed), as_of)).select(
        "file_path", "report_id", *also, *SNAPSHOT_OUTPUT, *BORROWER_OUTPUT, *histogram_columns())
    return out.select("file_path", "report_id", *also, *FEATURE_COLUMNS)


def payment_roll_rates(parsed: DataFrame) -> DataFrame:
    """How often accounts move from one monthly payment status to another, and each move's share.

    An account is one payment history; a move needs statuses in two calendar months that follow each other.
    Of several statuses for a month the last in the document counts.  Moves are found within
    the row, so only their counts are shuffled.
    """
    day = iso_date_sql("m.date")
    known = f"""array_sort(filter(transform(h.MonthlyPayStatus, (m, i) -> named_struct(
        'month', year({day}) * 12 + month({day}), 'at', i, 'status', m.status)), m -> m.month IS NOT NULL AND m.status != ''))"""
    histories = parsed.select(F.explode(F.expr(_history_sql())).alias("h")).select(F.explode(F.array(F.expr(known))).alias("known"))
    last = histories.select(F.expr("filter(known, (m, i) -> NOT coalesce(get(known, i + 1).month = m.month, false))").alias("last"))
    moves = "filter(zip_with(last, slice(last, 2, greatest(size(last), 1)), (a, b) -> struct(a, b)), m -> m.b.month = m.a.month + 1)"
    counts = (last.select(F.explode(F.expr(moves)).alias("m"))
              .groupBy(F.col("m.a.status").alias("from_status"), F.col("m.b.status").alias("to_status")).agg(F.count(F.lit(1)).alias("moves")))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return counts.select("from_status", "to_status", _lookup(PAY_STATUS_NAMES, F.col("from_status")).alias("from_name"),
                         _lookup(PAY_STATUS_NAMES, F.col("to_status")).alias("to_name"), "moves", share.alias("share"))


def feature_drift(parsed: DataFrame) -> DataFrame:
    """Per month of arrival: how often each snapshot total and label is filled, its value, and the change of both.

    ``value`` is the mean of a numeric total and a label's share of its feature.  Every label that any month has
    is reported for all months with files.  Reports are reduced to sums per month, feature
    and label in one pass; all that follows works on these sums.
    """
    number = "decimal(21,2)"
    totals = [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("string").alias("label"), F.col(name).isNotNull().cast("bigint").alias("filled"),
                       (F.col(name) if kind != "text" else F.lit(None)).cast(number).alias("total"), F.lit(None).cast("bigint").alias("n"))
              for name, kind in SNAPSHOT_FIELDS]
    labels = [F.expr(f"transform(map_entries({histogram_sql(f'_lab_{f}')}), e -> named_struct('feature', '{f}', 'label', e.key, "
                     f"'filled', 1L, 'total', CAST(NULL AS {number}), 'n', e.value))") for f in HISTOGRAM_FEATURES]
    month = F.trunc(F.to_date("arrived_at"), "month").alias("month")
    sums = (with_labels(with_snapshot(parsed)).select(month, F.inline(F.concat(F.array(*totals), *labels)))
            .groupBy("month", "feature", "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("filled").alias("filled"), F.sum("total").alias("total"), F.sum("n").alias("n"))
            .checkpoint(eager=True))
    # Every report has one row for each total, so these count the month's reports.
    months = sums.where(F.col("feature") == SNAPSHOT_FIELDS[0][0]).agg(F.collect_list(F.struct("month", F.col("rows").alias("reports")))).scalar()
    grid = sums.select("feature", "label").distinct().select("feature", "label", F.inline(months))
    at = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("month", "feature", "label")]
    rows = grid.alias("g").join(sums.alias("s"), at[0] & at[1] & at[2], "left").select(
        "g.month", "g.feature", "g.label", "g.reports", F.coalesce("s.filled", F.lit(0)).alias("filled"), "s.total", "s.n")
    occurrences = F.sum("n").over(Window.partitionBy("month", "feature"))
    value = F.when(F.col("label").isNull(), F.col("total").cast("double") / F.nullif("filled", F.lit(0))) \
        .otherwise(F.coalesce("n", F.lit(0)) / occurrences)
    before = Window.partitionBy("feature", "label").orderBy("month")
    filled = F.col("filled") / F.col("reports")
    return rows.withColumn("value", value).select(
        "month", "feature", "label", "reports", "filled", (filled - F.lag(filled).over(before)).alias("filled_change"),
        "value", (F.col("value") - F.lag("value").over(before)).alias("value_change"))


def borrower_timeline(parsed: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Every report with the person it is about, its place in time and what changed since the one before.

    Reports that share a first and last name and the date of birth are about one person, also through other
    reports, as names change.  Each name is linked to its first report only, so a common one makes no more links than
    it has reports.  All reports are numbered in one order, in which the preceding one is found by its
    number, so no person's reports have to fit in one task.
    """
    names = f"flatten(transform({_kids_sql('_borrowers', 'BorrowerName')}, n -> coalesce(n.Name, array())))"
    rows = with_borrower(with_snapshot(parsed), as_of).select(
        "file_path", "arrived_at", "risk_score", "total_balances", F.expr(iso_date_sql(f"get({_kids_sql('_borrowers', 'Birth')}, 0).date")).alias("born"),
        F.expr(f"transform({names}, n -> struct(lower(trim(n.first)) AS first, lower(trim(n.last)) AS last))").alias("names")).checkpoint(eager=True)
    named = (rows.where(F.col("born").isNotNull()).select("file_path", "born", F.inline("names"))
             .where("first != '' AND last != ''").distinct())
    key = ["born", "first", "last"]
    links = named.join(named.groupBy(*key).agg(F.min("file_path").alias("b")), key).select(F.col("file_path").alias("a"), "b")
    persons = connected_components(links).withColumnRenamed("node", "file_path")
    known = rows.drop("born", "names").join(persons, "file_path", "left").withColumn("person_id", F.coalesce("component", "file_path"))
    numbered = assign_sequence_ids(known.drop("component"), ["person_id", "arrived_at", "file_path"], 0, "_nth").checkpoint(eager=True)
    first = numbered.groupBy("person_id").agg(F.min("_nth").alias("_first"))
    previous = numbered.select((F.col("_nth") + 1).alias("_nth"), F.col("person_id").alias("_person"), F.col("risk_score").alias("_score"),
                               F.col("total_balances").alias("_balance"))
    same = F.col("_person") == F.col("person_id")
    return numbered.join(first, "person_id").join(previous, "_nth", "left").select(
        "file_path", "person_id", (F.col("_nth") - F.col("_first") + 1).cast("int").alias("report_no"), "arrived_at",
        "risk_score", F.when(same, F.col("risk_score") - F.col("_score")).alias("score_change"),
        "total_balances", F.when(same, F.col("total_balances") - F.col("_balance")).cast("decimal(19,2)").alias("balance_change"))


# ------------------------------------------------- flattened columns by name

def split_by_prefix(df: DataFrame, prefixes: list[str], sep: str = "_",
                    keep: tuple[str, ...] = ("file_path", "report_id")) -> DataFrame:
    """Group columns named ``<prefix><sep><rest>`` into one struct per prefix.

    Inside each struct the prefix is stripped from the field names; columns
    matching no prefix are kept at the top level.
    """
    groups: dict[str, list[Column]] = {p: [] for p in prefixes}
    rest = []
    for name in df.columns:
        hit = next((p for p in sorted(prefixes, key=len, reverse=True)
                    if name.startswith(p + sep) and name not in keep), None)
        if hit:
            groups[hit].append(F.col(name).alias(name[len(hit) + len(sep):]))
        else:
            rest.append(F.col(name))
    return df.select(*rest, *[F.struct(*cols).alias(p) for p, cols in groups.items() if cols])


def section_prefixes(df: DataFrame, sep: str = "_",
                     keep: tuple[str, ...] = ("file_path", "report_id")) -> list[str]:
    """The first name segment of every flattened column, e.g. ``Borrower``."""
    return sorted({c.split(sep, 1)[0] for c in df.columns if sep in c and c not in keep})
