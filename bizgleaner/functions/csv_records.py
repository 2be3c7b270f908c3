"""Splitting one CSV file body into records, as the export reader needs it.

Runs inside Spark tasks and imports only the standard library, so it can be shipped to
executors by value. Quoted fields may hold commas, doubled quotes and line breaks; a CR
before an LF ends a line and is not data; blank lines are skipped. The splitter reports
records that run past the end of the body inside a quoted field, so that the reader can
leave them out and say why.
"""

from __future__ import annotations

import re

_UNQUOTED = re.compile(r"[^,\r\n]*")

TOO_MANY_FIELDS = "too_many_fields"
UNTERMINATED = "unterminated"


def split_records(body):
    """The records of ``body`` as ``(fields, terminated)`` pairs, blank lines left out."""
    records = []
    n = len(body)
    pos = 0
    while pos < n:
        fields = []
        terminated = True
        while True:
            if pos < n and body[pos] == '"':
                parts = []
                start = pos + 1
                while True:
                    q = body.find('"', start)
                    if q < 0:
                        parts.append(body[start:])
                        pos = n
                        terminated = False
                        break
                    if q + 1 < n and body[q + 1] == '"':
                        parts.append(body[start:q + 1])
                        start = q + 2
                        continue
                    parts.append(body[start:q])
                    pos = q + 1
                    break
                if terminated:
                    m = _UNQUOTED.match(body, pos)
                    if m.end() > pos:
                        parts.append(m.group())
                        pos = m.end()
                fields.append("".join(parts))
            else:
                m = _UNQUOTED.match(body, pos)
                fields.append(m.group())
                pos = m.end()
            if pos >= n:
                break
            c = body[pos]
            if c == ",":
                pos += 1
                continue
            pos += 1
            if c == "\r" and pos < n and body[pos] == "\n":
                pos += 1
            break
        if fields == [""] and terminated:
            continue
        records.append((fields, terminated))
    return records


def header_names(fields):
    """Column names of a header record; a repeated name gets the first free ``.1``, ``.2`` ... suffix."""
    taken = set(fields)
    seen = {}
    names = []
    for name in fields:
        unique = name
        if name in seen:
            while unique in taken:
                seen[name] += 1
                unique = f"{name}.{seen[name]}"
            taken.add(unique)
        seen.setdefault(name, 0)
        names.append(unique)
    return names


def file_records(body):
    """Data records of one file bound to its header.

    Returns ``(header, rows)`` where each row is ``(record_pos, values, problem)``:
    ``values`` has one entry per header name (short records padded with None, empty
    fields None) and ``problem`` is None, ``too_many_fields`` or ``unterminated``.
    """
    records = split_records(body)
    if not records:
        return [], []
    head, head_ok = records[0]
    header = header_names(head)
    rows = []
    if not head_ok:
        return header, [(0, [None] * len(header), UNTERMINATED)]
    width = len(header)
    for pos, (fields, terminated) in enumerate(records[1:]):
        problem = None
        if not terminated:
            problem = UNTERMINATED
        elif len(fields) > width:
            problem = TOO_MANY_FIELDS
        values = [v if v != "" else None for v in fields[:width]]
        values += [None] * (width - len(values))
        rows.append((pos, values, problem))
    return header, rows
