"""The change-record decode written out by hand with Python's json module.

It states each typing rule explicitly, one field at a time; the tests compare the
engine's single `from_json` with it over real payloads.
"""

from __future__ import annotations

import json

OPEN = object()  # payloads holding invalid UTF-8: their rows are not checked


class _Number:
    def __init__(self, text: str, integral: bool):
        self.text = text
        self.integral = integral


def _compact(value) -> str:
    """Compact JSON text of a parsed value, numbers as they were written."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return value.text
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    return "[" + ",".join(_compact(v) for v in value) + "]"


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return _compact(value)


def _integer(value, bits: int):
    if isinstance(value, _Number) and value.integral:
        number = int(value.text)
        if -(1 << (bits - 1)) <= number < (1 << (bits - 1)):
            return number
    return None


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def decode(payload):
    """The 11-tuple a payload decodes to; None for an all-NULL row; OPEN for invalid UTF-8."""
    if payload is None:
        return None
    if isinstance(payload, (bytes, bytearray, memoryview)):
        try:
            payload = bytes(payload).decode("utf-8")
        except UnicodeDecodeError:
            return OPEN
    try:
        doc = json.loads(
            payload,
            parse_int=lambda s: _Number(s, True),
            parse_float=lambda s: _Number(s, False),
            parse_constant=_reject,
        )
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    meta = doc.get("meta")
    meta = (_text(meta.get("id")), _text(meta.get("dt")), _text(meta.get("domain"))) if isinstance(meta, dict) else None
    bot = doc.get("bot")
    record = (
        meta,
        _integer(doc.get("id"), 64),
        _text(doc.get("type")),
        _integer(doc.get("namespace"), 32),
        _text(doc.get("title")),
        _text(doc.get("comment")),
        _integer(doc.get("timestamp"), 64),
        _text(doc.get("user")),
        bot if isinstance(bot, bool) else None,
        _text(doc.get("server_name")),
        _text(doc.get("wiki")),
    )
    return None if all(v is None for v in record) else record


def as_tuple(row):
    """An engine row (11 change columns) as the tuple `decode` gives; None when all NULL."""
    meta = None if row[0] is None else tuple(row[0])
    record = (meta, *row[1:])
    return None if all(v is None for v in record) else record
