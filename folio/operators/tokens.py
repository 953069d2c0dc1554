"""Per-book text stages: cleaning, tokens, stop-word removal and n-grams.

Each function maps one row per book to one row per book; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.feature import StopWordsRemover

from folio.functions.text import clean_text, ngrams, tokenize


def cleaned(books: DataFrame, text_col: str = "text", output_col: str = "clean_text") -> DataFrame:
    """Add ``clean_text``: lower-case ASCII letters and whitespace only."""
    return books.withColumn(output_col, clean_text(text_col))


def tokenized(books: DataFrame, text_col: str = "text", output_col: str = "words",
              keep_empty: bool = True) -> DataFrame:
    """Add the ordered token list of the cleaned text."""
    return books.withColumn(output_col, tokenize(clean_text(text_col), keep_empty=keep_empty))


def remove_stop_words(books: DataFrame, stop_set: DataFrame, input_col: str = "words",
                      output_col: str = "filtered") -> DataFrame:
    """Add ``filtered``: the tokens without stop words, keeping order, duplicates and empties.

    ``stop_set`` has one normalised word per row. The list describes a language and does not
    grow with the corpus, so it goes into a ``StopWordsRemover``: a hash-set lookup per token.
    """
    words = [r["word"] for r in stop_set.collect()]
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words, caseSensitive=True)
    return remover.transform(books)


def with_ngrams(books: DataFrame, n: int = 2, input_col: str = "words",
                output_col: str | None = None) -> DataFrame:
    """Add the list of n-grams of the tokens."""
    return books.withColumn(output_col or ("bigrams" if n == 2 else f"ngrams{n}"),
                            ngrams(input_col, n))


def term_occurrences(tokens: DataFrame, min_length: int = 3, key: str = "file_name",
                     words_col: str = "words") -> DataFrame:
    """One row per token of at least ``min_length`` characters: ``file_name, position, word``."""
    occ = tokens.select(key, F.posexplode_outer(words_col).alias("position", "word"))
    return (occ.where(F.length("word") >= min_length)
            .select(key, F.col("position").cast("int").alias("position"), "word"))
