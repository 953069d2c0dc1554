"""Archive ingestion and text-frequency jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import UNKNOWN_AUTHOR, clean_text, extract_author, extract_year, tokenize
from folio.operators import frequency, tokens
from folio.plans import common
from folio.sources import archive
from folio.sources.tables import read_table


def current_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every readable, non-empty book file."""
    return common.books(spark, data_dir)


def book_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose latest version is unreadable or empty, with the reason."""
    return archive.file_quarantine(read_table(spark, data_dir, "book_files"))


def corpus_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current books not withdrawn since their current version."""
    removals = read_table(spark, data_dir, "file_removals")
    return archive.merge_removals(common.books(spark, data_dir), removals)


def corpus_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive books and feed books together; a feed book replaces an archive book of the same name."""
    arch = common.books(spark, data_dir).select("file_name", "text", F.lit("archive").alias("source"))
    fed = common.feed_books(spark, data_dir).select("file_name", "text", F.lit("feed").alias("source"))
    return archive.upsert_books(arch, fed)


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, clean_text`` for every book."""
    return tokens.cleaned(common.books(spark, data_dir)).select("file_name", "clean_text")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, words``: ordered tokens, empty tokens kept."""
    return common.words_of(common.books(spark, data_dir))


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, filtered``: tokens without stop words."""
    return common.filtered_of(spark, data_dir, common.books(spark, data_dir)).select("file_name", "filtered")


def book_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, bigrams``: adjacent token pairs of every book."""
    return tokens.with_ngrams(tokenize_corpus(spark, data_dir), 2).select("file_name", "bigrams")


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, position, word`` for every token of at least three characters."""
    return tokens.term_occurrences(tokenize_corpus(spark, data_dir))


def corpus_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` over the whole corpus, stop words included."""
    return frequency.word_frequency(tokenize_corpus(spark, data_dir))


def top_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words."""
    return frequency.top_words(corpus_word_frequency(spark, data_dir), 20)


def book_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, word, count`` within each book."""
    return frequency.book_word_frequency(tokenize_corpus(spark, data_dir))


def top_book_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest per-book word counts over all books together."""
    return frequency.top_book_word_rows(book_word_frequency(spark, data_dir), 20)


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words of every book."""
    counts = frequency.book_word_frequency(tokenize_corpus(spark, data_dir), most=20)
    return frequency.top_words_per_book(counts, 20)


def corpus_bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bigram, count`` over all books."""
    return frequency.ngram_frequency(book_bigrams(spark, data_dir), "bigrams", "bigram")


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent bigrams."""
    return frequency.top_ngrams(corpus_bigram_frequency(spark, data_dir), "bigram", 20)


def trigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trigram, count`` over all books."""
    grams = tokens.with_ngrams(tokenize_corpus(spark, data_dir), 3, output_col="trigrams")
    return frequency.ngram_frequency(grams, "trigrams", "trigram")


def feed_bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bigram, count`` over the books reassembled from the feed."""
    grams = tokens.with_ngrams(common.words_of(common.feed_books(spark, data_dir)), 2)
    return frequency.ngram_frequency(grams, "bigrams", "bigram")


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_words, occurrences, books_with_words, books``."""
    return frequency.vocabulary_size(tokenize_corpus(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++)."""
    return frequency.approx_vocabulary_size(tokenize_corpus(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20 most frequent words with bounded count error."""
    return frequency.approx_top_words(tokenize_corpus(spark, data_dir), 20)


def book_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book counts of tokens, empty tokens, words, distinct words and filtered tokens."""
    docs = common.filtered_of(spark, data_dir, common.books(spark, data_dir))
    return frequency.book_token_counts(docs)


def _words_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Word counts by a metadata attribute (``year`` or ``author``), from one pass over the books.

    Metadata and tokens come from the same row, so the books are read once and no join is
    needed; a prolific author is absorbed by the partial aggregation before the shuffle.
    """
    books = common.books(spark, data_dir)
    rows = books.select(
        "file_name", extract_author("text").alias("author"), extract_year("text").alias("year"),
        tokenize(clean_text("text")).alias("words"))
    known = rows.where((F.col("author") != F.lit(UNKNOWN_AUTHOR)) & (F.col("year") > 0)).select(key, "words")
    words = known.select(key, F.explode_outer("words").alias("word"))
    words = words.where(F.length("word") >= frequency.MIN_WORD_LENGTH)
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def year_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, word, count`` over the books with a known author and year."""
    return _words_by(spark, data_dir, "year")


def author_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, word, count`` over the books with a known author and year."""
    return _words_by(spark, data_dir, "author")


def incremental_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept current by deltas while listings and removals arrive in three increments.

    The tables are kept in a fresh folder under the session's shared folder.
    """
    from folio.plans import jobs
    from folio.session import fresh_dir

    return jobs.incremental_word_counts(
        spark, fresh_dir(spark, "corpus-tables"), read_table(spark, data_dir, "book_files"),
        read_table(spark, data_dir, "file_removals"), jobs.time_increments(["2024-05-01", "2024-09-01"]))


def corpus_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every corpus analysis on the current snapshot, writing each result table.

    Results go to a fresh folder under the session's shared folder; the returned table
    lists the stages with their output folder, status and row count.
    """
    from folio.plans import analysis
    from folio.session import fresh_dir

    return analysis.run(spark, data_dir, fresh_dir(spark, "analysis"))
