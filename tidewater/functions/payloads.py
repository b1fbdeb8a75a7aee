"""Message payloads: bytes to text, JSON envelopes in and out, XML documents in and out.

Every function returns Columns, so it runs inside whole-stage code generation on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import BAD_JSON, NO_PAYLOAD

ENVELOPE_FIELD = "xml_data"


def payload_text(value: Column | str) -> Column:
    """A message value as text: UTF-8, each invalid byte sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def envelope_columns(payload: Column, doc: Column, field: str = ENVELOPE_FIELD) -> tuple[Column, Column]:
    """Pull the string ``field`` out of a JSON object, given the payload and its parsed VARIANT ``doc``.

    Returns ``(text, error)``: error is ``no_payload`` for a NULL payload or an object without a string
    ``field``, ``bad_json`` when the text is not a JSON object, else NULL (and then text is not NULL).
    The variant's type tags tell objects and strings from the rest.
    """
    is_object = F.coalesce(F.startswith(F.schema_of_variant(doc), F.lit("OBJECT")), F.lit(False))
    inner = F.variant_get(doc, f"$.{field}", "variant")
    is_string = F.coalesce(F.schema_of_variant(inner) == F.lit("STRING"), F.lit(False))
    error = (F.when(payload.isNull(), F.lit(NO_PAYLOAD))
             .when(~is_object, F.lit(BAD_JSON))
             .when(~is_string, F.lit(NO_PAYLOAD)))
    text = F.when(error.isNull(), F.variant_get(doc, f"$.{field}", "string"))
    return text, error


def with_envelope(df: DataFrame, payload: str = "payload", text: str = "xml_data", error: str = "_msg_error",
                  field: str = ENVELOPE_FIELD) -> DataFrame:
    """Add the envelope's text and error columns. The JSON is parsed once into its own column first;
    the optimizer keeps that projection separate because the parse is costly and read several times."""
    # The parser stops after the first value. Inside an array, it has to read on to a mark that only this text has.
    mark = F.xxhash64(payload)
    parsed = df.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(","), mark.cast("string"), F.lit("]"))))
    whole = F.try_variant_get("_json", "$[1]", "long") == mark
    parsed = parsed.withColumn("_json", F.when(whole, F.variant_get("_json", "$[0]", "variant")))
    t, e = envelope_columns(F.col(payload), F.col("_json"), field)
    return parsed.select("*", t.alias(text), e.alias(error)).drop("_json")


def encode_envelope(text: Column, field: str = ENVELOPE_FIELD) -> Column:
    """Wrap a string in a one-field JSON object, e.g. ``{"xml_data": "<Root>...</Root>"}``."""
    return F.to_json(F.struct(text.alias(field)))


def encode_person_xml(id_: Column, name: Column, age: Column, city: Column, state: Column) -> Column:
    """Render flat person values as ``<Root><Record>...</Record></Root>``.

    Elements with NULL values are left out; ``Address`` when City and State are both NULL and ``Details``
    when Age, City and State all are. ``to_xml`` escapes ``&``, ``<`` and ``>`` (so ``]]>`` survives) and
    keeps outer white space, so a parser that keeps white space returns every value unchanged.
    """
    address = F.when(city.isNotNull() | state.isNotNull(),
                     F.struct(city.alias("City"), state.alias("State")))
    details = F.when(age.isNotNull() | address.isNotNull(),
                     F.struct(age.alias("Age"), address.alias("Address")))
    record = F.struct(id_.cast("string").alias("ID"), name.alias("Name"), details.alias("Details"))
    body = F.to_xml(F.struct(record.alias("Record")), {"rowTag": "Root", "indent": ""})
    return body


def to_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string column."""
    return F.encode(text, "UTF-8")
