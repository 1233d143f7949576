"""Text expressions: whitespace tokenizer, first field, code-point length.

Tokens follow the rule of splitting at runs of ASCII white space (space, tab,
newline, carriage return, form feed, vertical tab) with empty tokens at the
end dropped: a line starting with white space yields one leading empty token,
the empty line yields one empty token, and an all-blank line yields none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a Java regex class: space, tab, newline, carriage return, form feed, vertical tab
WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"
# the same six characters for Python code
WS_CHARS = " \t\n\r\f\v"
_WS_RE = re.compile("[ \t\n\r\f\v]+")


def tokens(line: Column) -> Column:
    """Array of tokens of ``line`` (null for a null line)."""
    stripped = F.regexp_replace(line, WS_CLASS + "+\\z", "")
    return (F.when(line.isNull(), F.lit(None))
            .when((stripped == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WS_CLASS + "+", -1)))


def tokenize(line: str | None) -> list[str]:
    """The same tokenizer as ordinary Python code, for user functions and tests."""
    if line is None:
        return []
    if line == "":
        return [""]
    stripped = line.rstrip(WS_CHARS)
    if stripped == "":
        return []
    return _WS_RE.split(stripped)


def first_field(line: Column, sep: str = ",") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(line, sep, 1)


def java_concat(*parts: Column | str) -> Column:
    """Concatenate, writing null parts as the text 'null'."""
    cols = [F.coalesce(p if isinstance(p, Column) else F.lit(p), F.lit("null")) for p in parts]
    return F.concat(*cols)
