"""What words say about books and authors: keywords, collocations and borrowed vocabulary.

All three compare a word's use in one place with its use in the whole corpus. Words are counted by plain
aggregations, which Spark combines within each task, so that a word used everywhere is not a burden for one
task. Counts that are needed more than once are stored under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import empty_strings, ngrams
from folio.operators.frequency import MIN_WORD_LENGTH, ngram_frequency
from folio.operators.ranking import rounded_desc, top_k_per_group
from folio.session import stored

# The smallest log-likelihood ratio that chance exceeds in one of a thousand pairs.
SIGNIFICANT = 10.83


def book_keywords(docs: DataFrame, k: int = 20, min_length: int = MIN_WORD_LENGTH, common_share: float = 0.01) -> DataFrame:
    """``file_name, rank, word, count, doc_freq, score``: the ``k`` words that best characterise each book.

    ``docs`` has ``file_name`` and ``filtered``, the tokens without stop words. A word's score is its count in
    the book times ``ln((N + 1) / (doc_freq + 1))``, where ``N`` counts all books, also those without words.
    Ranks follow the score rounded to six decimals, then the word.

    Words in more than ``common_share`` of the books are broadcast with their frequencies. There are at most
    ``1 / common_share`` times as many of them as a book has distinct words on average. The other words are
    joined, where none has more than that share of the rows.
    """
    # The empty word stands for the book itself: its document frequency is the number of books.
    long_words = F.coalesce(F.filter("filtered", lambda w: F.length(w) >= min_length), empty_strings())
    words = F.concat(F.array(F.lit("")), long_words)
    counts = stored(docs.select("file_name", F.explode_outer(words).alias("word")).groupBy("file_name", "word").count(),
                    "book-word-counts")
    frequency = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq")), "document-frequencies")
    books = frequency.where("word = ''").first()
    n = books["doc_freq"] if books else 0

    is_common = F.col("doc_freq") > n * common_share
    words_of_books = counts.where("word <> ''")
    looked_up = words_of_books.join(F.broadcast(frequency.where(is_common)), "word", "left")
    rare = looked_up.where("doc_freq is null").drop("doc_freq").join(frequency.where(~is_common), "word")
    known = looked_up.where("doc_freq is not null").unionByName(rare)
    scored = known.withColumn("score", F.col("count") * F.log((F.lit(n) + 1) / (F.col("doc_freq") + 1)))
    best = top_k_per_group(scored, ["file_name"], [rounded_desc("score"), F.col("word").asc()], k)
    return best.select("file_name", "rank", "word", "count", "doc_freq", "score")


def collocations(tokens: DataFrame, stop_set: DataFrame, min_count: int = 5, min_score: float = SIGNIFICANT,
                 min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """``word1, word2, count, score``: neighbouring words that meet more often than chance.

    ``tokens`` has ``words``, each book's token list; its empty tokens are skipped. The score is the
    log-likelihood ratio of the pair's two-by-two table. Words in ``stop_set`` and short words take part in the
    table but not in the result.
    """
    pairs = ngram_frequency(tokens.select(ngrams(F.filter("words", lambda w: w != ""), 2).alias("pairs")), "pairs", "pair")
    word = F.split("pair", " ")
    pairs = stored(pairs.select(word[0].alias("word1"), word[1].alias("word2"), "count"), "word-pairs")
    total = pairs.agg(F.sum("count")).first()[0] or 0
    firsts = pairs.groupBy("word1").agg(F.sum("count").alias("r"))
    seconds = pairs.groupBy("word2").agg(F.sum("count").alias("c"))
    candidates = pairs.where((F.col("count") >= min_count) & (F.length("word1") >= min_length) & (F.length("word2") >= min_length))
    for side in ("word1", "word2"):
        candidates = candidates.join(stop_set.select(F.col("word").alias(side)), side, "left_anti")
    table = candidates.join(firsts, "word1").join(seconds, "word2")

    n, r, c, both = F.lit(total), F.col("r"), F.col("c"), F.col("count")

    def cell(observed, row, column):
        expected = row.cast("double") * column / n
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    score = 2 * (cell(both, r, c) + cell(r - both, r, n - c) + cell(c - both, n - r, c) + cell(n - r - c + both, n - r, n - c))
    # The products can pass 64 bits, so they are compared as decimals.
    attracted = both.cast("decimal(19,0)") * n.cast("decimal(19,0)") > r.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    return table.where(attracted).select("word1", "word2", "count", score.alias("score")).where(F.col("score") >= min_score)


def vocabulary_influence(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """``author1, author2, words``: how many words ``author1`` introduced that ``author2`` took up.

    ``docs`` has ``author``, ``year`` and ``words`` of each dated book. An author introduced a word if no one else
    used it up to the end of the year of their first book with it. Everyone else who uses it took it up.
    """
    used = docs.select("author", "year", F.explode_outer("words").alias("word")).where(F.length("word") >= min_length)
    used = stored(used.groupBy("word", "author").agg(F.min("year").alias("year")), "author-words")
    # The first and the last author, by name, of a word's first year; they are the same if it has only one.
    first = used.groupBy("word").agg(F.min(F.struct("year", "author")).alias("low"),
                                     F.max(F.struct(-F.col("year"), "author")).alias("high"), F.count(F.lit(1)).alias("users"))
    introduced = first.where("low.author = high.author and users > 1").select("word", F.col("low.author").alias("author1"))
    taken_up = used.withColumnRenamed("author", "author2").join(introduced, "word").where("author1 <> author2")
    return taken_up.groupBy("author1", "author2").agg(F.count(F.lit(1)).alias("words"))
