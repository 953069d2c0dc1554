"""Text column expressions.

Everything here is a native Spark expression (regular expressions, array functions and
higher-order functions), so it runs inside the JVM and never calls Python per row.

The rules follow the corpus conventions:

* cleaning deletes every character except the ASCII letters and the six whitespace
  characters, then lower-cases; nothing is inserted where characters are removed;
* tokenizing splits at every single whitespace character, keeps leading and interior
  empty tokens and drops trailing ones, so an empty text gives ``[""]`` and a text of
  whitespace only gives ``[]``;
* n-grams join ``n`` adjacent tokens with one space and never cross documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters: space, tab, LF, VT (U+000B), FF and CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# ASCII letters and the six whitespace characters by their class names, which Java looks up several times faster than ranges.
_NOT_KEPT = r"[^\p{Alpha}\s]+"
_WHITESPACE = " \t\n\x0B\f\r"

# Header label and year patterns. The label is matched without regard to ASCII case and
# anywhere in the text; the author is the rest of the line after any whitespace.
AUTHOR_LABEL = r"(?i)author:"
AUTHOR_PATTERN = r"(?i)author:\s*(.*)"
UNKNOWN_AUTHOR = "Unknown"
# A year is four ASCII digits starting with 18, 19 or 20, at the earliest position.
YEAR_PATTERN = r"((?:18|19|20)[0-9]{2})"
# Characters at or below U+0020, which are trimmed from author names.
_EDGE_CONTROL = "".join(map(chr, range(33)))

def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Delete all but ASCII letters and whitespace, then lower-case."""
    return F.lower(F.regexp_replace(_col(text), _NOT_KEPT, ""))


def tokenize(clean: Column | str, keep_empty: bool = True) -> Column:
    """Split cleaned text at every whitespace character.

    Adjacent whitespace gives empty tokens between them and leading whitespace a leading
    empty token; trailing empty tokens are dropped. A null text gives ``[]``. With
    ``keep_empty=False`` the empty tokens are removed as well.
    """
    c = _col(clean)
    trimmed = F.rtrim(c, F.lit(_WHITESPACE))
    tokens = (
        F.when(c.isNull(), empty_strings())
        .when(trimmed == "", F.when(c == "", F.array(F.lit(""))).otherwise(empty_strings()))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS))
    )
    if not keep_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Every run of ``n`` adjacent tokens joined with one space, in order.

    Built from ``n`` shifted slices zipped together, so no lambda refers to the token
    list itself and the list is computed once per row even if the optimizer inlines it.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    if n == 1:
        return t
    size = F.size(t)
    count = size - n + 1
    runs = F.slice(t, 1, count)
    for k in range(1, n):
        runs = F.zip_with(runs, F.slice(t, k + 1, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, runs).otherwise(empty_strings())


def extract_author(text: Column | str) -> Column:
    """Author from the first ``author:`` label, or ``"Unknown"`` when there is none.

    Whitespace after the label is skipped across line ends; the author is the rest of
    that line (up to LF, CR, U+0085, U+2028 or U+2029), with characters at or below
    U+0020 removed from both ends. A label at the very end gives the empty string, which
    stays distinct from "no label".
    """
    t = _col(text)
    found = F.regexp_like(t, F.lit(AUTHOR_LABEL))
    captured = F.regexp_extract(t, AUTHOR_PATTERN, 1)
    trimmed = F.trim(captured, F.lit(_EDGE_CONTROL))
    return F.when(found, trimmed).otherwise(F.lit(UNKNOWN_AUTHOR))


def extract_year(text: Column | str) -> Column:
    """First four-digit run reading 1800 to 2099 anywhere in the text, else 0."""
    m = F.regexp_extract(_col(text), YEAR_PATTERN, 1)
    return F.coalesce(F.when(m != "", m.cast("int")), F.lit(0))


def base_name(file_name: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(file_name), "/", -1)
