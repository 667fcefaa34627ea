"""Tag lists.

Tags are stored as the printed form of a Python list of strings, for example
``['lo-fi beats', "rock'n'roll", 'xmas\\xa0mix']``. :func:`parse_tag_list` turns
that text back into an ``array<string>`` with JVM expressions only, and
:func:`format_tag_list` prints an array in the same notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element of a printed list: single- or double-quoted, with
# backslash escapes inside.
QUOTED_ELEMENT = r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
# Pieces of an element's body: hex and Unicode escapes, other escapes, and
# runs of plain text.
ESCAPE_PIECE = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]+"

# Single-character escapes of Python string literals and the characters they stand for.
SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\v": "\x0b",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decode_piece(piece: Column) -> Column:
    code = F.substring(piece, 3, 8)
    decoded = (
        F.when(piece.startswith(F.lit("\\x")), F.decode(F.unhex(F.concat(F.lit("00"), code)), "UTF-16BE"))
        .when(piece.startswith(F.lit("\\u")), F.decode(F.unhex(code), "UTF-16BE"))
        .when(piece.startswith(F.lit("\\U")), F.decode(F.unhex(code), "UTF-32"))
    )
    for escape, char in SIMPLE_ESCAPES.items():
        decoded = decoded.when(piece == F.lit(escape), F.lit(char))
    return decoded.otherwise(piece)


def _decode_element(element: Column) -> Column:
    body = F.substring(element, F.lit(2), F.length(element) - F.lit(2))
    pieces = F.regexp_extract_all(body, F.lit(ESCAPE_PIECE), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def parse_tag_list(c) -> Column:
    """Printed list literal to ``array<string>``.

    Quotes are removed and escapes such as ``\\xa0``, ``\\'`` or ``\\n`` decoded;
    ``'[]'`` gives an empty array and NULL gives NULL.
    """
    text = _col(c)
    elements = F.regexp_extract_all(text, F.lit(QUOTED_ELEMENT), 0)
    return F.when(text.isNotNull(), F.transform(elements, _decode_element))


# Characters printed as escapes inside a quoted tag: quote, newline, return and
# tab by name, the other control characters as \xNN.
NAMED_ESCAPES = {"'": "\\'", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
HEX_ESCAPED = [chr(c) for c in (*range(0x00, 0x20), 0x7F) if chr(c) not in NAMED_ESCAPES]


def _escape_element(tag: Column) -> Column:
    escaped = F.replace(tag, F.lit("\\"), F.lit("\\\\"))
    for raw, printed in NAMED_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(raw), F.lit(printed))
    for raw in HEX_ESCAPED:
        escaped = F.replace(escaped, F.lit(raw), F.lit(f"\\x{ord(raw):02x}"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def format_tag_list(c) -> Column:
    """``array<string>`` to a list literal of single-quoted strings; ``[]`` when empty."""
    tags = _col(c)
    return F.when(
        tags.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(tags, _escape_element), ", "), F.lit("]")),
    )
