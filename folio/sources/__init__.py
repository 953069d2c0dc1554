"""Readers for the book archive, the incoming line feed and the side tables."""

from folio.sources.archive import (
    BOOK_COLUMNS,
    current_books,
    file_quarantine,
    latest_versions,
    load_text_files,
    merge_removals,
    upsert_books,
)
from folio.sources.feed import feed_books, feed_line_quarantine, kept_feed_lines
from folio.sources.tables import read_table, stop_word_set

__all__ = [
    "BOOK_COLUMNS",
    "current_books",
    "feed_books",
    "feed_line_quarantine",
    "file_quarantine",
    "kept_feed_lines",
    "latest_versions",
    "load_text_files",
    "merge_removals",
    "read_table",
    "stop_word_set",
    "upsert_books",
]
