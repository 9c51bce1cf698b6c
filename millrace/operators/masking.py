"""Credit reports with the borrower's personal details replaced by tokens.

A token is a keyed hash (HMAC-SHA-256) of the value it stands for: equal values get equal tokens in
all files, so people and employers can still be counted and joined, but without the key no value can
be found, even by hashing likely ones.  Each file is rewritten alone, in the task that read it.
"""

from __future__ import annotations

import datetime as dt
import hmac
import re
from collections.abc import Iterator
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.credit import report_id, wrapped_report
from millrace.operators.report_fields import BLANK

PERSONAL = {"BorrowerName", "BorrowerAddress", "PreviousAddress", "Employer"}
KEPT_ATTRIBUTES = {"dateReported", "dateUpdated"}
DROPPED = "OriginalData"
TOKEN_DIGITS = 32
LEAST_KEY_BYTES = 16

# Written as references, since a parser would turn these characters into others.
_IN_TEXT = {"\r": "&#13;"}
_IN_ATTRIBUTE = {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}


def token(value: str, key: bytes) -> str:
    """The token of a value; white space around the value makes no difference."""
    return hmac.digest(key, value.strip(BLANK).encode(), "sha256").hex()[:TOKEN_DIGITS]


def first_of_year(date: str) -> str:
    """1 January of the year of a ``yyyy-MM-dd`` date, empty for anything else."""
    try:
        valid = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) and dt.date.fromisoformat(date)
    except ValueError:
        return ""
    return f"{date[:4]}-01-01" if valid else ""


def masked_document(document: str | None, key: bytes) -> tuple[str, int] | None:
    """What stands inside the document's root, masked, and the number of tokens in it.

    None for a document that is null or not well-formed.
    """
    out: list[str] = []
    text: list[str] = []
    personal = dropped = depth = tokens = 0

    def masked(value: str) -> str:
        nonlocal tokens
        if not value.strip(BLANK):
            return value
        tokens += 1
        return token(value, key)

    def end_text() -> None:
        if text:
            run = "".join(text)
            text.clear()
            out.append(escape(masked(run) if personal else run, _IN_TEXT))

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal personal, dropped, depth
        depth += 1
        if dropped or name == DROPPED:
            dropped += 1
            return
        end_text()
        personal += bool(personal) or name in PERSONAL
        if depth == 1:
            return
        out.append(f"<{name}")
        for attribute, value in attributes.items():
            if personal:
                value = value if attribute in KEPT_ATTRIBUTES else masked(value)
            elif name == "Birth" and attribute == "date":
                value = first_of_year(value)
            out.append(f' {attribute}="{escape(value, _IN_ATTRIBUTE)}"')
        out.append(">")

    def end(name: str) -> None:
        nonlocal personal, dropped, depth
        depth -= 1
        if dropped:
            dropped -= 1
            return
        end_text()
        personal -= bool(personal)
        if depth:
            out.append(f"</{name}>")

    def characters(value: str) -> None:
        if not dropped:
            text.append(value)

    if document is None:
        return None
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return "".join(out), tokens


def masked_reports(files: DataFrame, key: bytes) -> DataFrame:
    """``file_path, report_id, masked_content, masked_values`` of every file that parses.

    All attribute values and runs of text in names, addresses and employers become tokens, except
    the dates of their report or update; a birth date keeps its year only.  Raw bureau data,
    comments and processing instructions are left out, as they may hold anything.  What
    else a report says stays.  White space alone is no value.  ``key`` must be secret and have 16 bytes or more.
    """
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes, or it could be guessed")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = [masked_document(document.as_py(), key) for document in batch.column("document")]
            parsed = batch.filter(pa.array([m is not None for m in masked], pa.bool_()))
            content, values = zip(*filter(None, masked), strict=True) if len(parsed) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [parsed.column("file_path"), parsed.column("report_id"), pa.array(content, pa.string()), pa.array(values, pa.int64())],
                names=["file_path", "report_id", "masked_content", "masked_values"])

    return (files.select("file_path", report_id(F.col("file_path")).alias("report_id"), wrapped_report(F.col("content")).alias("document"))
            .mapInArrow(mask, "file_path string, report_id string, masked_content string, masked_values bigint"))
