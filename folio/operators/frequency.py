"""Word and n-gram frequencies.

Counting is ``explode`` followed by ``groupBy(...).count()``. Spark aggregates partially in
every task before the shuffle, so a very frequent word (``the``) costs one row per task,
not one row per occurrence: frequent-word skew is absorbed on the map side.

Arrays are flattened with ``explode_outer`` and the null rows filtered: with a plain
``explode`` the optimizer infers a ``size(array) > 0`` filter that repeats the whole
tokenizing expression, so every book would be tokenized twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.ranking import top_k, top_k_per_group

if TYPE_CHECKING:
    import pandas as pd

MIN_WORD_LENGTH = 3


def _words(tokens: DataFrame, keys: list[str], words_col: str, min_length: int,
           book_totals: Sequence[str] = ()) -> DataFrame:
    if not book_totals:
        occ = tokens.select(*keys, F.explode_outer(words_col).alias("word"))
        return occ.where(F.length("word") >= min_length)
    occ = tokens.select(*keys, *book_totals, F.posexplode_outer(words_col).alias("position", "word"))
    starts_book = F.coalesce("position", F.lit(0)) == 0
    word = F.when(F.length("word") >= min_length, F.col("word"))
    return (occ.where(starts_book | word.isNotNull())
            .select(*keys, word.alias("word"), *[F.when(starts_book, F.col(c)).alias(c) for c in book_totals]))


def word_frequency(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH,
                   words_col: str = "words", book_totals: Sequence[str] = ()) -> DataFrame:
    """``word, count`` over all books for tokens of at least ``min_length`` characters.

    Columns of ``tokens`` named in ``book_totals`` are summed in the same pass. Each book adds its value once, to the
    row of its first token, or to a row whose word is null and whose count is 0 if that token is missing or too short.
    """
    words = _words(tokens, [], words_col, min_length, book_totals)
    if not book_totals:
        return words.groupBy("word").count()
    return words.groupBy("word").agg(F.count("word").alias("count"), *[F.sum(c).alias(c) for c in book_totals])


def book_word_frequency(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH,
                        words_col: str = "words", key: str = "file_name", most: int | None = None) -> DataFrame:
    """``file_name, word, count`` within each book, for tokens with one row per book.

    A book's words are sorted and counted in its own row, so that a task holds the words of one book at a
    time and nothing is shuffled. With ``most``, each book has only its so many most frequent words, ties by word.
    """
    # Short words go at the end: a filter on the list itself would repeat the tokenizing expression.
    ordered = tokens.select(key, F.sort_array(words_col).alias("ordered"))
    # The last place of every word, then its distance from the last place of the word before.
    numbered = F.transform("ordered", lambda w, i: F.struct(w.alias("word"), (i + 1).alias("place")))
    following = F.slice("ordered", 2, F.size("ordered"))
    last = F.filter(F.zip_with(numbered, following, lambda a, b: F.when(~a["word"].eqNullSafe(b), a)), lambda x: x.isNotNull())
    ends = ordered.select(key, last.alias("ends"))
    before = F.slice(F.concat(F.array(F.lit(0)), F.col("ends.place")), 1, F.size("ends"))
    counts = F.zip_with("ends", before, lambda a, b: F.struct((b - a["place"]).alias("less"), a["word"].alias("word")))
    counts = F.filter(counts, lambda c: F.length(c["word"]) >= min_length)
    if most is not None:
        counts = F.slice(F.sort_array(counts), 1, most)
    occ = ends.select(key, F.explode_outer(counts).alias("c")).where(F.col("c").isNotNull())
    return occ.select(key, F.col("c.word").alias("word"), (-F.col("c.less")).cast("bigint").alias("count"))


def ngram_frequency(grams: DataFrame, grams_col: str, output_col: str) -> DataFrame:
    """Occurrences of every distinct n-gram, with no length or stop-word filter."""
    occ = grams.select(F.explode_outer(grams_col).alias(output_col))
    return occ.where(F.col(output_col).isNotNull()).groupBy(output_col).count()


def top_words(freq: DataFrame, k: int = 20) -> DataFrame:
    """``rank, word, count``: highest counts, ties by word."""
    out = top_k(freq, [F.col("count").desc(), F.col("word").asc()], k)
    return out.select("rank", "word", "count")


def top_ngrams(freq: DataFrame, col: str, k: int = 20) -> DataFrame:
    """``rank, <col>, count``: highest counts, ties by the n-gram."""
    out = top_k(freq, [F.col("count").desc(), F.col(col).asc()], k)
    return out.select("rank", col, "count")


def top_book_word_rows(book_freq: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest ``(file_name, word)`` counts over all books together."""
    order = [F.col("count").desc(), F.col("file_name").asc(), F.col("word").asc()]
    return top_k(book_freq, order, k).select("rank", "file_name", "word", "count")


def top_words_per_book(book_freq: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words within each book, ties by word."""
    out = top_k_per_group(book_freq, ["file_name"], [F.col("count").desc(), F.col("word").asc()], k)
    return out.select("file_name", "rank", "word", "count")


def vocabulary_size(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH,
                    words_col: str = "words") -> DataFrame:
    """One row: ``distinct_words, occurrences, books_with_words, books``, from one pass over the tokens."""
    has_words = F.coalesce(F.exists(words_col, lambda w: F.length(w) >= min_length), F.lit(False))
    books = tokens.select(words_col, F.lit(1).alias("books"), has_words.cast("int").alias("books_with_words"))
    return word_frequency(books, min_length, words_col, ["books", "books_with_words"]).agg(
        F.count("word").alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.sum("books_with_words").alias("books_with_words"),
        F.coalesce(F.sum("books"), F.lit(0)).cast("bigint").alias("books"))


def approx_vocabulary_size(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH,
                           words_col: str = "words", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words with HyperLogLog++ (relative standard deviation ``rsd``).

    Register merges are order-independent, so the estimate does not depend on row order
    or partitioning.
    """
    w = _words(tokens, [], words_col, min_length)
    return w.agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words"))


def heavy_words(batches: Iterator[pd.DataFrame], k: int, epsilon: float) -> Iterator[pd.DataFrame]:
    """``word, local_count`` of the words with at least ``epsilon`` times all occurrences in ``batches``, and of the first ``k``.

    No more than ``40 / epsilon`` words are kept from one batch to the next. Beyond that, the count in the middle is taken off
    all counts and words without a rest are dropped. Each such step takes its amount off ``20 / epsilon`` words, so that
    no count loses more than a twentieth of ``epsilon`` times all occurrences.
    """
    import pandas as pd
    most = math.ceil(40 / epsilon)
    counts, total, lost = pd.Series(dtype="int64"), 0, 0
    for batch in batches:
        found = batch["word"].value_counts()
        total += int(found.sum())
        counts = pd.concat([counts, found]).groupby(level=0).sum() if len(counts) else found
        if len(counts) > most:
            middle = int(counts.nlargest(most // 2).iloc[-1])
            above = counts[counts > middle] - middle
            # At least k words stay, with a count of one or more.
            counts = above if len(above) >= k else (counts.nlargest(k) - middle).clip(lower=1)
            lost += middle
    if total:
        # Always forward the local top k as well, so that k distinct words survive
        # whenever the corpus has that many.
        keep = counts[(counts >= epsilon * total - lost) | counts.index.isin(counts.nlargest(k).index)]
        yield pd.DataFrame({"word": keep.index.astype(object), "local_count": keep.values.astype("int64")})


def approx_top_words(tokens: DataFrame, k: int = 20, epsilon: float = 0.0005,
                     min_length: int = MIN_WORD_LENGTH, words_col: str = "words") -> DataFrame:
    """Approximate top-k words with a count error of at most ``epsilon`` times all occurrences.

    Each task counts its own words and forwards only those whose local count is at least
    ``epsilon`` times its local total (at most ``1 / epsilon`` words per task). A word's
    estimate is the sum of its forwarded local counts, so it is never over and at most
    ``epsilon * T`` under its true count. The shuffle is bounded by tasks / epsilon rows
    whatever the vocabulary size.
    """
    w = _words(tokens, [], words_col, min_length).select("word")

    heavy = w.mapInPandas(lambda batches: heavy_words(batches, k, epsilon), "word string, local_count bigint")
    est = heavy.groupBy("word").agg(F.sum("local_count").cast("bigint").alias("estimated_count"))
    return est.orderBy(F.col("estimated_count").desc(), F.col("word").asc()).limit(k)


def book_token_counts(tokens: DataFrame, min_length: int = MIN_WORD_LENGTH,
                      words_col: str = "words", filtered_col: str = "filtered") -> DataFrame:
    """Per-book ``tokens, empty_tokens, words, distinct_words, filtered``; computed in the row."""
    long_words = F.filter(words_col, lambda t: F.length(t) >= min_length)
    return tokens.select(
        "file_name",
        F.size(words_col).cast("bigint").alias("tokens"),
        F.size(F.filter(words_col, lambda t: t == "")).cast("bigint").alias("empty_tokens"),
        F.size(long_words).cast("bigint").alias("words"),
        F.size(F.array_distinct(long_words)).cast("bigint").alias("distinct_words"),
        F.size(filtered_col).cast("bigint").alias("filtered"),
    )
