"""Person records: parse XML documents, flatten the records, cast, trim and lift nested fields.

Leaves are parsed as strings and cast afterwards. Parsing an integer leaf directly would turn the whole
record array NULL when a single value is bad; string leaves keep every record and let the cast flag only
the bad field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import BAD_TYPE, BAD_XML, NO_RECORDS

# Shape handed to from_xml: the record with string leaves, always as an array of records, plus the
# corrupt-record column that flags documents that are not well-formed.
def xml_parse_schema(fields: Sequence[str] = ()) -> str:
    """The schema, with the optional record elements ``fields``."""
    more = "".join(f", `{f}`: STRING" for f in fields)
    return ("Record ARRAY<STRUCT<ID: STRING, `@ID`: STRING, Name: STRING, "
            f"Details: STRUCT<Age: STRING, Address: STRUCT<City: STRING, State: STRING>>{more}>>, _corrupt_record STRING")


XML_PARSE_SCHEMA = xml_parse_schema()

# Attributes have a prefix, so that none but ID's is taken for an element; surrounding white space is kept so that
# trimming rules are ours, not the parser's.
XML_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
}

XML_SPACE = " \t\r\n"
_INT_TEXT = r"^[+-]?[0-9]+$"


# What may stand before a document's root element; a document type may hold declarations of its own.
_DECLARATIONS = r"""\[(?:"[^"]*"|'[^']*'|<!--.*?-->|<\?.*?\?>|[^\]"'])*+\]"""
_PROLOG = rf"(?s)^\uFEFF?\s*+(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:{_DECLARATIONS}\s*)?>)\s*+)*+"


def parse_document(xml: Column, schema: str = XML_PARSE_SCHEMA, root: str = "Root") -> Column:
    """Parse an XML document string into ``struct<Record: array<...>, _corrupt_record: string>``, the form of every ``schema``.

    The parser takes any root element and stops at its end, so it reads the document inside an element of our own, followed by a
    mark. Only if the mark is reached, with one element and no text before it, was there one whole document. One with another root is
    well-formed, but its records don't count."""
    fields = schema.removesuffix(", _corrupt_record STRING")
    records = fields.split()[0]
    mark = F.xxhash64(xml).cast("string")
    framed = F.concat(F.regexp_replace(xml, _PROLOG, "$0<_doc>"), F.lit("<_end>"), mark, F.lit("</_end></_doc>"))
    parsed = F.from_xml(framed, f"`{root}` ARRAY<STRUCT<{fields}>>, _end STRING, _other ARRAY<STRING>, _VALUE STRING, _corrupt_record STRING",
                        {**XML_OPTIONS, "wildcardColName": "_other"})
    is_root = xml.rlike(_PROLOG + rf"<{root}[\s/>]")

    def content(doc: Column) -> Column:
        elements = F.greatest(F.size(doc[root]), F.lit(0)) + F.greatest(F.size(doc["_other"]), F.lit(0))
        text = F.coalesce(F.btrim(doc["_VALUE"], F.lit(XML_SPACE)), F.lit(""))
        whole = F.coalesce((doc["_end"] == mark) & (elements == 1) & (text == "") & doc["_corrupt_record"].isNull(), F.lit(False))
        found = F.when(whole & is_root, doc[root][0])
        return F.struct(found[records].alias(records), F.when(~whole, xml).alias("_corrupt_record"))

    # Through an array, so that the parse is one expression however often its parts are read.
    return F.when(xml.isNotNull(), F.transform(F.array(parsed), content)[0])


def record_id(rec: Column) -> Column:
    """The record's ID as received: its attribute where there is one, else its element."""
    return F.coalesce(rec["@ID"], rec["ID"])


def document_error(doc: Column, records: str = "Record") -> Column:
    """``bad_xml`` for documents that are not well-formed, ``no_records`` for ones without a record."""
    return (F.when(doc.isNull(), F.lit(None).cast("string"))
            .when(doc["_corrupt_record"].isNotNull(), F.lit(BAD_XML))
            .when(F.coalesce(F.size(doc[records]), F.lit(-1)) < 1, F.lit(NO_RECORDS)))


def strip_xml_space(text: Column) -> Column:
    """Remove surrounding XML white space (space, tab, CR, LF)."""
    return F.btrim(text, F.lit(XML_SPACE))


def int_or_flag(text: Column) -> tuple[Column, Column]:
    """Cast integer text: surrounding white space ignored, empty or NULL gives NULL without a flag,
    anything that is not a base-10 INT gives NULL with the flag set."""
    t = strip_xml_space(text)
    empty = t.isNull() | (t == F.lit(""))
    value = F.when(t.rlike(_INT_TEXT), t.try_cast("int"))
    bad = ~empty & value.isNull()
    return value, bad


def trim_spaces(text: Column) -> Column:
    """Strip outer U+0020 spaces only; tabs and newlines stay."""
    return F.btrim(text, F.lit(" "))


def explode_records(df: DataFrame, doc_col: str = "doc", error_col: str = "_msg_error",
                    records: str = "Record") -> DataFrame:
    """One row per Record of the parsed document, ``record_pos`` its 0-based position.

    A message with an error (``error_col``), a broken document or no records keeps one row, with
    ``record_pos`` and ``rec`` NULL and ``_msg_error`` set. ``posexplode_outer`` keeps the parse to a single
    evaluation in the plan.
    """
    doc = F.col(doc_col)
    msg_error = F.coalesce(F.col(error_col), document_error(doc, records))
    staged = df.withColumn(error_col, msg_error)
    items = F.when(F.col(error_col).isNull(), doc[records])
    return (staged.select("*", F.posexplode_outer(items).alias("record_pos", "rec"))
            .withColumn("record_pos", F.col("record_pos").cast("int")))


def typed_record_columns(rec: Column) -> dict[str, Column]:
    """Typed person columns from a string-leaved record: the nested record with Age cast, and trimmed
    top-level copies of Name, City and State; ``_bad`` tells whether any cast failed."""
    id_value, id_bad = int_or_flag(record_id(rec))
    age_value, age_bad = int_or_flag(rec["Details"]["Age"])
    details = F.when(rec["Details"].isNotNull(),
                     F.struct(age_value.alias("Age"), rec["Details"]["Address"].alias("Address")))
    return {
        "ID": id_value,
        "Name": trim_spaces(rec["Name"]),
        "Details": details,
        "Age": age_value,
        "City": trim_spaces(rec["Details"]["Address"]["City"]),
        "State": trim_spaces(rec["Details"]["Address"]["State"]),
        "_bad": id_bad | age_bad,
    }


def record_error(msg_error: Column, bad: Column) -> Column:
    """The row's _error: the message-level error, else ``bad_type`` when a field failed its cast."""
    return F.coalesce(msg_error, F.when(bad, F.lit(BAD_TYPE)))
