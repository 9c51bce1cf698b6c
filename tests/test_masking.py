import re
import xml.etree.ElementTree as ET

import pytest

from millrace.operators import credit as cr
from millrace.operators.masking import first_of_year, masked_document, masked_reports, token
from millrace.plans import credit as plans
from tests import xml_oracle as xo

KEY = b"a key made up for this test"
PERSONAL = {"BorrowerName", "BorrowerAddress", "PreviousAddress", "Employer"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def masked(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    files = spark.read.parquet(f"{root}/report_files.parquet")
    return files, masked_reports(files, KEY).checkpoint()


def _compare(before, after, inside, tokens):
    """Walk both documents side by side; collects value and token pairs."""
    inside = inside or before.tag in PERSONAL
    assert before.tag == after.tag and list(before.attrib) == list(after.attrib)
    for name, value in before.attrib.items():
        if inside and value.strip() and name not in ("dateReported", "dateUpdated"):
            tokens.append((value.strip(), after.attrib[name]))
        elif before.tag == "Birth" and name == "date" and not inside:
            assert after.attrib[name] in ("", value[:4] + "-01-01")
        else:
            assert after.attrib[name] == value
    kept = [child for child in before if child.tag != "OriginalData"]
    assert len(kept) == len(after)
    for one, other in zip(kept, after, strict=True):
        _compare(one, other, inside, tokens)


def test_masked_files_differ_in_personal_details_only(masked):
    files, result = masked
    rows = {r.file_path: r for r in result.collect()}
    content = {r.file_path: r.content for r in files.collect()}
    assert set(rows) == {p for p, c in content.items() if xo.parse(c) is not None}
    known = {}
    for path, row in rows.items():
        body = re.sub(r"(?s)<OriginalData>.*?</OriginalData>", "", content[path])
        body = re.sub(r"(?s)^[\s﻿]*<\?xml.*?\?>", "", body)
        tokens = []
        _compare(ET.fromstring(f"<r>{body}</r>"), ET.fromstring(f"<r>{row.masked_content}</r>"), False, tokens)
        assert row.masked_values == len(tokens) and row.report_id == xo.report_id(path)
        for value, masked_value in tokens:
            assert known.setdefault(value, masked_value) == masked_value != value
    assert len(set(known.values())) == len(known) > 0


def test_features_without_personal_details_stay(masked):
    files, result = masked
    again = result.select("file_path", result.masked_content.alias("content"))

    def features(df):
        parsed = cr.accepted(cr.parse_reports(df))
        totals = cr.with_snapshot(parsed).select("file_path", *cr.SNAPSHOT_OUTPUT)
        return [sorted(map(str, rows.collect())) for rows in (totals, cr.label_counts_long(parsed))]

    assert features(files) == features(again)


def test_odd_markup():
    # Names and addresses are made up for this test.
    document = ('<r>a &lt; b<?note Ann?><!-- Ann --><OriginalData x="1">Ann<OriginalData>Ann</OriginalData></OriginalData>'
                '<Employer name=" Ann &amp; Co&#10;" dateUpdated="2020-02-03" city=" ">Ann<!-- x --> Lee<b> Ann<![CDATA[ & Co]]></b>\n</Employer>'
                '<Birth date="1990-02-30"/><Birth date="1990-02-28"/><Code symbol="&quot;&#9;&lt;"/>]]&gt;</r>')
    text, count = masked_document(document, KEY)
    company, person = token("Ann & Co", KEY), token("Ann Lee", KEY)
    assert text == (f'a &lt; b<Employer name="{company}" dateUpdated="2020-02-03" city=" ">{person}<b>{company}</b>\n</Employer>'
                    '<Birth date=""></Birth><Birth date="1990-01-01"></Birth><Code symbol="&quot;&#9;&lt;"></Code>]]&gt;')
    assert count == 3
    assert token("Ann", KEY) not in (token("ann", KEY), token("Ann", KEY + b"2"))
    assert masked_document("<r><a></r>", KEY) is None and masked_document(None, KEY) is None
    assert masked_document("<r></r>", KEY) == ("", 0)
    assert [first_of_year(d) for d in ("2000-02-29", "19900228", "1990-2-3", "", "0000-01-01", "1990-02-28 ")] == ["2000-01-01", *[""] * 5]


def test_files_are_written_apart_and_keys_must_be_long(spark, odd, tmp_path):
    files = spark.read.parquet(f"{odd}/report_files.parquet")
    with pytest.raises(ValueError):
        masked_reports(files, b"short")
    one = plans.masked_credit_reports(spark, odd, KEY, str(tmp_path / "masked"))
    assert one.count() == masked_reports(files.limit(0).union(files), KEY).count()
    with pytest.raises(Exception, match="(?i)exists"):
        plans.masked_credit_reports(spark, odd, KEY, str(tmp_path / "masked"))
    assert {r[0] for r in one.select("file_path").collect()} == {r[0] for r in plans.masked_credit_reports(spark, odd).select("file_path").collect()}
