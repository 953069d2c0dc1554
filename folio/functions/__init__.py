"""Column expressions used by the operators."""

from folio.functions.text import (
    empty_strings,
    WHITESPACE_CLASS,
    base_name,
    clean_text,
    extract_author,
    extract_year,
    ngrams,
    tokenize,
)

__all__ = [
    "empty_strings",
    "WHITESPACE_CLASS",
    "base_name",
    "clean_text",
    "extract_author",
    "extract_year",
    "ngrams",
    "tokenize",
]
