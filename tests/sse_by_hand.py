"""A line-by-line event-stream parser written directly from the standard.

It walks the text one line at a time with plain Python and keeps the frame
buffers the standard describes; the tests compare the engine's column-based
framing with it.
"""

from __future__ import annotations


def split_lines(text: str) -> tuple[list[str], bool]:
    """Lines of `text` ended by CRLF, LF or CR; and whether the last line was ended."""
    lines, current, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r":
            lines.append("".join(current))
            current = []
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            lines.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    if current:
        return lines + ["".join(current)], False
    return lines, True


def frames(body: str) -> list[tuple[str, str]]:
    """(event, data) of every dispatched frame, in order."""
    if body.startswith("\ufeff"):
        body = body[1:]
    lines, last_ended = split_lines(body)
    if not last_ended:
        lines = lines[:-1]  # a cut-off last line never ends a frame
    out: list[tuple[str, str]] = []
    event, data, has_data = "", [], False
    for line in lines:
        if line == "":
            if has_data:
                out.append((event or "message", "\n".join(data)))
            event, data, has_data = "", [], False
            continue
        if line.startswith(":"):
            continue
        if ":" in line:
            name, value = line.split(":", 1)
            if value.startswith(" "):
                value = value[1:]
        else:
            name, value = line, ""
        if name == "event":
            event = value
        elif name == "data":
            data.append(value)
            has_data = True
    return out
