"""A slow, obviously-correct reading of the ingest rules in plain Python (expat + json), used to check the
Spark jobs row by row on small inputs."""

from __future__ import annotations

import json
import re
import xml.parsers.expat as expat

XML_SPACE = " \t\r\n"
INT_RE = re.compile(r"^[+-]?[0-9]+$")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_xml(text: str):
    """Return (error, records); a record maps 'ID', 'Name', 'Details', 'Age', 'City', 'State' presence and
    texts. Repeated leaves keep the last occurrence; an ID attribute overrides the ID element."""
    stack: list[str] = []
    texts: list[list[str]] = []
    records: list[dict] = []
    cur: dict | None = None

    def start(name, attrs):
        nonlocal cur
        stack.append(name)
        texts.append([])
        if len(stack) == 2 and stack[0] == "Root" and name == "Record":
            cur = {"_attr_id": attrs.get("ID")}
            records.append(cur)
        elif cur is not None and len(stack) >= 3 and stack[:2] == ["Root", "Record"]:
            cur.setdefault("present", set()).add("/".join(stack[2:]))

    def end(name):
        text = "".join(texts.pop())
        if cur is not None and len(stack) >= 3 and stack[:2] == ["Root", "Record"]:
            cur["/".join(stack[2:])] = text
        stack.pop()

    def chars(data):
        if texts:
            texts[-1].append(data)

    p = expat.ParserCreate()
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(text, True)
    except expat.ExpatError:
        return "bad_xml", []
    if not records:
        return "no_records", []
    return None, records


def cast_int(text):
    if text is None:
        return None, False
    t = text.strip(XML_SPACE)
    if t == "":
        return None, False
    if INT_RE.match(t):
        v = int(t)
        if INT_MIN <= v <= INT_MAX:
            return v, False
    return None, True


def decode_envelope(value: bytes | None):
    if value is None:
        return None, None, "no_payload"
    payload = value.decode("utf-8", "replace")
    try:
        obj = json.loads(payload)
    except ValueError:
        return payload, None, "bad_json"
    if not isinstance(obj, dict):
        return payload, None, "bad_json"
    xml = obj.get("xml_data")
    if not isinstance(xml, str):
        return payload, None, "no_payload"
    return payload, xml, None


def record_row(rec: dict, trim: bool = True):
    present = rec.get("present", set())
    id_text = rec["_attr_id"] if rec.get("_attr_id") is not None else rec.get("ID")
    id_v, id_bad = cast_int(id_text)
    age_v, age_bad = cast_int(rec.get("Details/Age"))
    city, state = rec.get("Details/Address/City"), rec.get("Details/Address/State")
    if "Details" in present:
        address = (city, state) if "Details/Address" in present else None
        details = (age_v, address)
    else:
        details = None
    strip = (lambda s: s.strip(" ") if s is not None else None) if trim else (lambda s: s)
    return {
        "ID": id_v, "Name": strip(rec.get("Name")), "Details": details, "Age": age_v,
        "City": strip(city), "State": strip(state), "_bad": id_bad or age_bad,
    }


def ingest_message(value: bytes | None):
    """Rows (without message columns) for one message, as the ingest rules give them."""
    payload, xml, err = decode_envelope(value)
    if err is None:
        err, records = parse_xml(xml)
    if err is not None:
        return [{"ID": None, "Name": None, "Details": None, "Age": None, "City": None, "State": None,
                 "record_pos": None, "_error": err, "_payload": payload}]
    rows = []
    for pos, rec in enumerate(records):
        r = record_row(rec)
        bad = r.pop("_bad")
        r.update(record_pos=pos, _error="bad_type" if bad else None, _payload=None)
        rows.append(r)
    return rows
