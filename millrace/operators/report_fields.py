"""The elements and attributes that credit reports really carry, and reports flattened by them.

Other modules read a fixed list of elements.  This one walks each document, whatever its names
and depth, and counts what it finds per path.  The paths of all files together are a schema that
leaves nothing out; flattening parses the files with it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.credit import CORRUPT, XML_OPTIONS, report_id, wrapped_report

BLANK = " \t\r\n"
FIELD = "path: string, occurrences: bigint, filled: bigint, siblings: bigint"


def fields_of(document: str) -> dict[str, list[int]]:
    """Per path: occurrences, those with a value, and the most of that name (in any case) under one parent.

    An element's path is its name after those of the elements around it, joined by ``/`` and without
    the root; an attribute's ends in ``/@`` and its name.  A document that is not well-formed has none.
    """
    found: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    open_elements: list[tuple[str, Counter, list[bool]]] = []

    def start(name: str, attributes: dict[str, str]) -> None:
        path = ""
        if open_elements:
            parent, children, _ = open_elements[-1]
            path = f"{parent}/{name}" if parent else name
            children[path] += 1
        open_elements.append((path, Counter(), [False]))
        for attribute, value in attributes.items():
            field = found[f"{path}/@{attribute}"]
            field[0] += 1
            field[1] += bool(value.strip(BLANK))
            field[2] = 1

    def text(value: str) -> None:
        if value.strip(BLANK):
            open_elements[-1][2][0] = True

    def end(_: str) -> None:
        path, children, filled = open_elements.pop()
        if open_elements:
            found[path][0] += 1
            found[path][1] += filled[0]
        for child in children:
            same_name = sum(n for other, n in children.items() if other.lower() == child.lower())
            found[child][2] = max(found[child][2], same_name)

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, text, end
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return {}
    return found


def report_fields(files: DataFrame) -> DataFrame:
    """``file_path, arrived_at, path, occurrences, filled, siblings``: every path of every parsing file."""
    # Not by Arrow: its batches hold thousands of documents, whose fields take gigabytes together.
    walk = F.udf(lambda document: [(path, *counts) for path, counts in fields_of(document).items()], f"array<struct<{FIELD}>>", useArrow=False)
    return files.select("file_path", "arrived_at", F.inline(walk(wrapped_report(F.col("content")))))


def field_inventory(files: DataFrame) -> DataFrame:
    """Per path: files that have it, occurrences, the most in one file, those with a value, first and last arrival."""
    return report_fields(files).groupBy("path").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("occurrences").alias("occurrences"), F.max("occurrences").alias("max_per_report"),
        F.sum("filled").alias("filled"), F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))


def report_type(files: DataFrame) -> T.StructType:
    """The type of a document that holds every element and attribute of ``files``.

    Elements that occur more than once under one parent in any file are arrays.  Names that differ only in
    case are one field, as Spark's reader cannot tell them apart: of two such attributes of one element it keeps the
    last.  Only the distinct paths reach the driver; their number is that of the names in use, not of the files.
    """
    paths = (report_fields(files).groupBy(F.lower("path").alias("key"))
             .agg(F.min("path").alias("path"), F.max("siblings").alias("siblings"), F.sum("filled").alias("filled")).orderBy("path").collect())
    children = defaultdict(list)
    for row in paths:
        children[row.key.rpartition("/")[0]].append(row)

    def build(key: str, filled: int) -> T.DataType:
        fields = []
        for row in children[key]:
            name = row.path.rpartition("/")[2]
            if name[0] == "@":
                fields.append(T.StructField(name, T.StringType()))
            else:
                kind = build(row.key, row.filled)
                fields.append(T.StructField(name, T.ArrayType(kind) if row.siblings > 1 else kind))
        if filled and fields:
            fields.append(T.StructField("#text", T.StringType()))
        return T.StructType(fields) if fields else T.StringType()

    root = build("", 0)
    return root if isinstance(root, T.StructType) else T.StructType([])


def plain_names(kind: T.DataType) -> T.DataType:
    """The same type with attribute marks taken off its names; names that then clash are numbered."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(plain_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    seen, fields = Counter(), []
    for field in kind.fields:
        name = field.name.lstrip("@#")
        seen[name.lower()] += 1
        nth = seen[name.lower()]
        fields.append(T.StructField(name if nth == 1 else f"{name}_{nth}", plain_names(field.dataType)))
    return T.StructType(fields)


def lifted(column: Column, kind: T.StructType, sep: str, keep_nested: tuple[str, ...], prefix: str = "") -> Iterator[tuple[str, Column]]:
    """``(name, value)`` of every field that no array holds, named by its path."""
    for field in kind.fields:
        value, name = column.getField(field.name), prefix + field.name
        if isinstance(field.dataType, T.StructType) and field.name not in keep_nested:
            yield from lifted(value, field.dataType, sep, keep_nested, name + sep)
        else:
            yield name, value


def flatten_reports(files: DataFrame, kind: T.StructType, sep: str = "_", unnamed: tuple[str, ...] = ("TrueLinkCreditReportType",),
                    keep_nested: tuple[str, ...] = ("SB168Frozen",)) -> DataFrame:
    """One wide row per parsing report: nested elements lifted to ``Parent_child`` columns.

    ``kind`` is what :func:`report_type` found in the files, so every attribute and text is in some column.
    Elements that repeat stay whole as arrays.  The elements in ``unnamed`` add nothing to names, and
    those in ``keep_nested`` stay one nested column.  Names that clash are numbered.
    """
    options = XML_OPTIONS | {"attributePrefix": "@", "valueTag": "#text"}
    plain = plain_names(kind)
    document = F.from_xml(wrapped_report(F.col("content")), T.StructType([*kind.fields, T.StructField(CORRUPT, T.StringType())]), options)
    # A generator keeps the filter and every column on one parse of each file.
    rows = (files.select("file_path", report_id(F.col("file_path")).alias("report_id"), F.explode(F.array(document)).alias("_document"))
            .where(F.col(f"_document.{CORRUPT}").isNull())
            .withColumn("_document", F.col("_document").cast(T.StructType([*plain.fields, T.StructField(CORRUPT, T.StringType())]))))
    seen, columns = Counter(["file_path", "report_id"]), []
    for name, value in lifted(F.col("_document"), plain, sep, keep_nested):
        for element in unnamed:
            name = name.removeprefix(element + sep)
        seen[name.lower()] += 1
        nth = seen[name.lower()]
        columns.append(value.alias(name if nth == 1 else f"{name}_{nth}"))
    return rows.select("file_path", "report_id", *columns)
