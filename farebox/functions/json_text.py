"""JSON arrays cut into their records without rewriting them.

``from_json`` gives numbers in Spark's own spelling and loses a whole array when
one record is broken.  Here the text itself is cut: every record keeps the
characters that were sent, however deeply its fields nest, and a broken record
leaves its neighbours alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|["\[\]{},]|-?\d[\d.eE+-]*+', re.DOTALL)
_NEXT_RECORD = re.compile(r"\}\s*,\s*(?=\{)")


def split_records(text: str | None) -> list[tuple[str, str | None]]:
    """The elements of a JSON array: each one's text as sent, and the same with the numbers of its own fields quoted.

    The second is None for an element that is no object with all brackets and
    quotes closed.  Such an element ends where the next record begins, or with
    the text.  Text that is no array is its own only element.
    """
    found, at = [], 0
    if text is None:
        return found
    inside = re.match(r"\s*\[", text)
    at = inside.end() if inside else 0
    while at < len(text):
        element, end = _element(text, at)
        if element is not None:
            found.append(element)
        at = end
    return found


def _element(text: str, begin: int) -> tuple[tuple[str, str | None] | None, int]:
    # The element that starts at begin, if one does, and where to go on.
    open_brackets, quoted, copied = [], [], begin
    for token in _TOKEN.finditer(text, begin):
        mark = token[0]
        if mark in "[{":
            open_brackets.append("]" if mark == "[" else "}")
        elif mark == '"':
            break
        elif not open_brackets and mark in ",]}":
            return _cut(text, begin, token.start(), quoted, copied), token.end()
        elif mark in "]}":
            if open_brackets.pop() != mark:
                break
        elif len(open_brackets) == 1 and mark != "," and mark[0] != '"':
            quoted += [text[copied : token.start()], f'"{mark}"']
            copied = token.end()
    else:
        if not open_brackets:
            return _cut(text, begin, len(text), quoted, copied), len(text)
    # Something is not closed: the next record may still be whole.
    following = _NEXT_RECORD.search(text, begin)
    end = following.end() if following else len(text)
    return (text[begin : following.start() + 1 if following else end].strip(), None), end


def _cut(text: str, begin: int, end: int, quoted: list[str], copied: int) -> tuple[str, str | None] | None:
    element = text[begin:end].strip()
    if not element:
        return None
    if element[0] != "{" or element[-1] != "}":
        return element, None
    # One text for both where no number had to be quoted: it is held and sent once.
    return element, "".join([*quoted, text[copied:end]]).strip() if quoted else element


_RECORDS = T.ArrayType(T.StructType([T.StructField("record", T.StringType()), T.StructField("quoted", T.StringType())]))


@F.udf(_RECORDS, useArrow=False)
def record_texts(body: str | None) -> list[tuple[str, str | None]]:
    """``split_records`` of a column.

    Without Arrow a worker holds a hundred rows and their records at a time; an
    Arrow batch has thousands of rows, which is gigabytes where a row is a page.
    """
    return split_records(body)


def _nested(depth: int) -> str:
    # Which bracket closes which is left to the JSON parser.
    inner = r'[^"\[\]{}]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"' + (f"|{_nested(depth - 1)}" if depth > 1 else "")
    return rf"[\[{{](?:{inner})*+[\]}}]"


# A GeoJSON object nests four deep at most; two more are for members of other kinds.
_SMALL_OBJECT = rf"(?s)^\s*+(?=\{{){_nested(6)}\s*$"


def is_whole(text: Column) -> Column:
    """True when the text is one small object whose brackets and quotes all close, with nothing after it."""
    return text.rlike(_SMALL_OBJECT)
