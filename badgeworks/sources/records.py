"""Records of delimited text with their place in the file.

Quotes decide where a record ends: a field that begins with a double quote may hold delimiters, doubled quotes
and line ends. Lines end at LF or CRLF; a CR elsewhere is text. Scanning can begin at any record, so
a long file can be cut between records and its parts read apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

#: Delimiters, in the order they are tried on the header line.
DELIMITERS = [",", ";", "\t", "|"]


@cache
def patterns(delimiter: str) -> tuple[re.Pattern, re.Pattern]:
    """A record with its line end, and a field: its quoted text, or what follows the quotes, or plain text."""
    d = re.escape(delimiter)
    quoted = r'"[^"]*+(?:""[^"]*+)*+'
    field = rf'(?:{quoted}(?:"[^{d}\n]*+)?|[^"{d}\n][^{d}\n]*+)?+'
    return re.compile(rf"{field}(?:{d}{field})*+\n?"), re.compile(rf'"([^"]*+(?:""[^"]*+)*+)(?:"([^{d}\n]*+))?|([^{d}\n]*+)')


def scan(text: str, delimiter: str, line: int = 1) -> Iterator[tuple[int, int, int, int]]:
    """Where each record starts, where its text ends, where the next one starts, and the line on which it starts.

    `text` begins with a record, on the file's line `line`. Blank lines are records without text.
    """
    record, at = patterns(delimiter)[0], 0
    while at < len(text):
        after = record.match(text, at).end()
        end = after
        if text[after - 1] == "\n" and not _open(text, at, after, delimiter):
            end -= 2 if text[at:after].endswith("\r\n") else 1
        yield at, end, after, line
        line += text.count("\n", at, after)
        at = after


def _open(text: str, at: int, end: int, delimiter: str) -> bool:
    """Whether the record that fills the rest of the text ends inside quotes, so that its last line end is text."""
    if end < len(text) or '"' not in text[at:end]:
        return False
    field = patterns(delimiter)[1]
    while True:
        found = field.match(text, at)
        if found.end() >= end or text[found.end()] != delimiter:
            return found.group(1) is not None and found.group(2) is None
        at = found.end() + 1


def split(record: str, delimiter: str) -> list[str]:
    """The fields of a record without its line end, quotes removed."""
    if '"' not in record:
        return record.split(delimiter)
    field, at, out = patterns(delimiter)[1], 0, []
    while True:
        found = field.match(record, at)
        quoted, rest, plain = found.groups()
        out.append(plain if quoted is None else quoted.replace('""', '"') + (rest or ""))
        if found.end() >= len(record):
            return out
        at = found.end() + 1


def sniff_delimiter(first_line: str) -> str:
    """The first delimiter that gives the header line more than one field, else a comma."""
    return next((d for d in DELIMITERS if len(split(first_line, d)) > 1), ",")
