"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each ``*_SQL`` constant is a complete query over the raw tables registered as views under
their names (``book_files``, ``book_lines``, ``stop_words``, ``file_removals``). The tests
run them with DuckDB and compare their rows with the Spark jobs. They are written for
clarity, not speed, and are not used by the jobs themselves.

DuckDB's regular expressions differ from Spark's: ``\\s`` omits VT and ``.`` matches CR,
so whitespace and line ends are spelled out as character classes.
"""

# ---- shared common table expressions -------------------------------------------------

_BOOKS = r"""
latest AS (
  SELECT file_name, text, modified_at, file_size FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC) AS rn
    FROM book_files) WHERE rn = 1),
books AS (SELECT * FROM latest WHERE text IS NOT NULL AND text <> '')"""

_FEED = r"""
kept AS (
  SELECT file_name, line_no, line, sent_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY sent_at) AS rn
    FROM book_lines) WHERE rn = 1),
feed AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS text,
         count(*)::BIGINT AS n_lines, max(sent_at) AS last_sent_at
  FROM kept WHERE line IS NOT NULL GROUP BY file_name)"""


def _tokens(source: str, prefix: str = "") -> str:
    """CTEs ``clean`` and ``tok`` (names prefixed) over a ``(file_name, text)`` relation ``source``."""
    p = prefix
    return rf"""
{p}clean AS (
  SELECT file_name, text, lower(regexp_replace(text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')) AS clean_text
  FROM {source}),
{p}spaced AS (
  SELECT file_name, clean_text, rtrim(regexp_replace(clean_text, '[\t\n\x0B\f\r]', ' ', 'g')) AS s
  FROM {p}clean),
{p}tok AS (
  SELECT file_name,
         CASE WHEN clean_text = '' THEN ['']
              WHEN s = '' THEN []::VARCHAR[]
              ELSE string_split(s, ' ') END AS words
  FROM {p}spaced)"""


_STOPS = r"""
stops AS (SELECT DISTINCT lower(trim(word)) AS w FROM stop_words WHERE word IS NOT NULL),
stoplist AS (SELECT coalesce(list(w), []::VARCHAR[]) AS l FROM stops),
filt AS (
  SELECT file_name, words, list_filter(words, lambda x: NOT list_contains(l, x)) AS filtered
  FROM tok, stoplist)"""

_META = r"""
meta AS (
  SELECT file_name,
         CASE WHEN regexp_matches(text, '(?i)author:')
              THEN regexp_replace(
                     regexp_extract(text, '(?i)author:[ \t\n\x0B\f\r]*([^\n\r\x{0085}\x{2028}\x{2029}]*)', 1),
                     '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE 'Unknown' END AS author,
         coalesce(TRY_CAST(nullif(regexp_extract(text, '((?:18|19|20)[0-9]{2})', 1), '') AS INTEGER), 0) AS year
  FROM books),
ay AS (SELECT file_name, author, year FROM meta WHERE author <> 'Unknown' AND year > 0)"""

_EDGES = r"""
pairs AS (
  SELECT a.author AS author1, b.author AS author2, b.year - a.year AS gap
  FROM ay a JOIN ay b ON b.year BETWEEN a.year AND a.year + {window}
  WHERE a.author <> b.author)"""

# MurmurHash3 x86-32 of ASCII terms with seed 42, reduced to a bucket out of 1000 as a
# signed integer with a non-negative remainder. ``vocab(term)`` holds the distinct terms.
_BUCKETS = r"""
blocks AS (
  SELECT term, i, length(s) AS n,
         ((ascii(s[1]) + 256 * ascii(s[2]) + 65536 * ascii(s[3]) + 16777216 * ascii(s[4]))::HUGEINT
          * 3432918353) % 4294967296 AS k
  FROM (SELECT term, i, substr(term, 4 * i + 1, 4) AS s
        FROM (SELECT term, unnest(range((length(term) + 3) // 4)) AS i FROM vocab))),
state(term, i, h) AS (
  SELECT term, 0::BIGINT, 42::HUGEINT FROM vocab
  UNION ALL
  SELECT term, i + 1, CASE WHEN n < 4 THEN x
         ELSE (((x * 8192) % 4294967296 + x // 524288) * 5 + 3864292196) % 4294967296 END
  FROM (SELECT term, i, n,
               xor(h, (((k * 32768) % 4294967296 + k // 131072) * 461845907) % 4294967296) AS x
        FROM state JOIN blocks USING (term, i))),
f0 AS (SELECT term, xor(h, length(term)::HUGEINT) AS h FROM state WHERE i = (length(term) + 3) // 4),
f1 AS (SELECT term, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM f0),
f2 AS (SELECT term, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM f1),
f3 AS (SELECT term, xor(h, h >> 16) AS h FROM f2),
buckets AS (SELECT term, (((h - (h >> 31) * 4294967296) % 1000 + 1000) % 1000)::INT AS bucket FROM f3)"""

_TFIDF = r"""
vocab AS (SELECT DISTINCT unnest(filtered) AS term FROM filt),
""" + _BUCKETS.strip() + r""",
tf AS (
  SELECT o.file_name, b.bucket, count(*)::DOUBLE AS tf
  FROM (SELECT file_name, unnest(filtered) AS term FROM filt) o JOIN buckets b USING (term)
  GROUP BY o.file_name, b.bucket),
n AS (SELECT count(*) AS n FROM books),
df AS (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY bucket),
idf AS (
  SELECT r.bucket, coalesce(df.doc_freq, 0)::BIGINT AS doc_freq,
         ln(((SELECT n FROM n) + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
  FROM (SELECT range::INT AS bucket FROM range(1000)) r LEFT JOIN df USING (bucket)),
vec AS (SELECT tf.file_name, tf.bucket, tf.tf, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (bucket)),
norms AS (
  SELECT b.file_name, coalesce(sqrt(sum(v.weight * v.weight)), 0.0) AS norm
  FROM books b LEFT JOIN vec v USING (file_name) GROUP BY b.file_name),
dots AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, sum(a.weight * b.weight) AS dot
  FROM vec a JOIN vec b USING (bucket) WHERE a.file_name <> b.file_name GROUP BY 1, 2),
cos AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b,
         CASE WHEN a.norm = 0 OR b.norm = 0 THEN NULL
              ELSE coalesce(d.dot, 0.0) / (a.norm * b.norm) END AS cosine
  FROM norms a JOIN norms b ON a.file_name <> b.file_name
  LEFT JOIN dots d ON d.file_a = a.file_name AND d.file_b = b.file_name)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts) + "\n"


_BOOK_TOKENS = _with(_BOOKS, _tokens("books"))
_FEED_TOKENS = _with(_FEED, _tokens("feed"))
_BOOK_FILTERED = _with(_BOOKS, _tokens("books"), _STOPS)
_BOOK_META = _with(_BOOKS, _META)
_BOOK_VECTORS = _with(_BOOKS, _tokens("books"), _STOPS, _TFIDF)
_SAMPLE_VECTORS = _with(
    _BOOKS, "sample AS (SELECT * FROM books ORDER BY file_name LIMIT 10)", _tokens("sample"), _STOPS,
    _TFIDF.replace("count(*) AS n FROM books", "count(*) AS n FROM sample")
          .replace("FROM books b LEFT JOIN vec", "FROM sample b LEFT JOIN vec"))

_WORDS = "SELECT file_name, unnest(words) AS word FROM tok"
_BIGRAMS = ("SELECT file_name, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) "
            "AS bigrams FROM tok")
_BOOK_WORD_COUNTS = (f"SELECT file_name, word, count(*)::BIGINT AS count FROM ({_WORDS}) "
                     "WHERE length(word) >= 3 GROUP BY ALL")

# ---- archive ---------------------------------------------------------------------------

CURRENT_BOOKS_SQL = _with(_BOOKS) + "SELECT file_name, text, modified_at, file_size FROM books"

BOOK_FILE_QUARANTINE_SQL = _with(_BOOKS) + """
SELECT file_name, CASE WHEN text IS NULL THEN 'unreadable' ELSE 'empty' END AS reason, modified_at, file_size
FROM latest WHERE text IS NULL OR text = ''"""

CORPUS_SNAPSHOT_MERGE_SQL = _with(_BOOKS) + """
SELECT file_name, text, modified_at, file_size FROM books b
WHERE NOT EXISTS (SELECT 1 FROM file_removals r WHERE r.file_name = b.file_name AND r.removed_at >= b.modified_at)"""

CORPUS_WITH_FEED_SQL = _with(_BOOKS, _FEED) + """
SELECT file_name, text, 'feed' AS source FROM feed
UNION ALL
SELECT file_name, text, 'archive' AS source FROM books WHERE file_name NOT IN (SELECT file_name FROM feed)"""

INCREMENTAL_WORD_FREQUENCY_SQL = _with(_BOOKS, r"""
merged AS (
  SELECT file_name, text FROM books b
  WHERE NOT EXISTS (SELECT 1 FROM file_removals r
                    WHERE r.file_name = b.file_name AND r.removed_at >= b.modified_at))""",
                                        _tokens("merged")) + f"""
SELECT word, count(*)::BIGINT AS count FROM ({_WORDS}) WHERE length(word) >= 3 GROUP BY word"""

# ---- text ------------------------------------------------------------------------------

CLEAN_CORPUS_SQL = _BOOK_TOKENS + "SELECT file_name, clean_text FROM clean"
TOKENIZE_CORPUS_SQL = _BOOK_TOKENS + "SELECT file_name, words FROM tok"
FILTERED_TOKENS_SQL = _BOOK_FILTERED + "SELECT file_name, filtered FROM filt"
BOOK_BIGRAMS_SQL = _BOOK_TOKENS + _BIGRAMS

TERM_OCCURRENCES_SQL = _BOOK_TOKENS + """
SELECT file_name, position, word FROM (
  SELECT file_name, (generate_subscripts(words, 1) - 1)::INT AS position, unnest(words) AS word FROM tok)
WHERE length(word) >= 3"""

CORPUS_WORD_FREQUENCY_SQL = _BOOK_TOKENS + f"""
SELECT word, count(*)::BIGINT AS count FROM ({_WORDS}) WHERE length(word) >= 3 GROUP BY word"""

TOP_CORPUS_WORDS_SQL = _BOOK_TOKENS + f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count FROM (
  SELECT word, count(*)::BIGINT AS count FROM ({_WORDS}) WHERE length(word) >= 3 GROUP BY word)
ORDER BY rank LIMIT 20"""

BOOK_WORD_FREQUENCY_SQL = _BOOK_TOKENS + _BOOK_WORD_COUNTS

TOP_BOOK_WORD_ROWS_SQL = _BOOK_TOKENS + f"""
SELECT (row_number() OVER (ORDER BY count DESC, file_name, word))::INT AS rank, file_name, word, count
FROM ({_BOOK_WORD_COUNTS}) ORDER BY rank LIMIT 20"""

TOP_WORDS_PER_BOOK_SQL = _BOOK_TOKENS + f"""
SELECT file_name, rank, word, count FROM (
  SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word))::INT AS rank,
         word, count FROM ({_BOOK_WORD_COUNTS}))
WHERE rank <= 20"""

CORPUS_BIGRAM_FREQUENCY_SQL = _BOOK_TOKENS + f"""
SELECT bigram, count(*)::BIGINT AS count FROM (SELECT unnest(bigrams) AS bigram FROM ({_BIGRAMS})) GROUP BY bigram"""

TOP_BIGRAMS_SQL = _BOOK_TOKENS + f"""
SELECT (row_number() OVER (ORDER BY count DESC, bigram))::INT AS rank, bigram, count FROM (
  SELECT bigram, count(*)::BIGINT AS count FROM (SELECT unnest(bigrams) AS bigram FROM ({_BIGRAMS})) GROUP BY bigram)
ORDER BY rank LIMIT 20"""

TRIGRAM_FREQUENCY_SQL = _BOOK_TOKENS + """
SELECT trigram, count(*)::BIGINT AS count FROM (
  SELECT unnest(list_transform(range(1, len(words) - 1),
                               lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])) AS trigram
  FROM tok) GROUP BY trigram"""

FEED_BIGRAM_FREQUENCY_SQL = _FEED_TOKENS + f"""
SELECT bigram, count(*)::BIGINT AS count FROM (SELECT unnest(bigrams) AS bigram FROM ({_BIGRAMS})) GROUP BY bigram"""

VOCABULARY_SIZE_SQL = _BOOK_TOKENS + f"""
SELECT (SELECT count(DISTINCT word) FROM ({_WORDS}) WHERE length(word) >= 3)::BIGINT AS distinct_words,
       (SELECT count(*) FROM ({_WORDS}) WHERE length(word) >= 3)::BIGINT AS occurrences,
       (SELECT count(*) FROM tok WHERE len(list_filter(words, lambda x: length(x) >= 3)) > 0)::BIGINT AS books_with_words,
       (SELECT count(*) FROM books)::BIGINT AS books"""

BOOK_TOKEN_COUNTS_SQL = _BOOK_FILTERED + """
SELECT file_name, len(words)::BIGINT AS tokens,
       len(list_filter(words, lambda x: x = ''))::BIGINT AS empty_tokens,
       len(list_filter(words, lambda x: length(x) >= 3))::BIGINT AS words,
       len(list_distinct(list_filter(words, lambda x: length(x) >= 3)))::BIGINT AS distinct_words,
       len(filtered)::BIGINT AS filtered
FROM filt"""

YEAR_WORD_FREQUENCY_SQL = _with(_BOOKS, _tokens("books"), _META) + f"""
SELECT ay.year, w.word, sum(w.count)::BIGINT AS count FROM ({_BOOK_WORD_COUNTS}) w JOIN ay USING (file_name)
GROUP BY ay.year, w.word"""

AUTHOR_WORD_FREQUENCY_SQL = _with(_BOOKS, _tokens("books"), _META) + f"""
SELECT ay.author, w.word, sum(w.count)::BIGINT AS count FROM ({_BOOK_WORD_COUNTS}) w JOIN ay USING (file_name)
GROUP BY ay.author, w.word"""

# ---- metadata and graph ----------------------------------------------------------------

EXTRACT_BOOK_AUTHORS_SQL = _BOOK_META + "SELECT file_name, author FROM meta"
EXTRACT_BOOK_YEARS_SQL = _BOOK_META + "SELECT file_name, year FROM meta"
BOOK_AUTHOR_YEARS_SQL = _BOOK_META + "SELECT file_name, author, year FROM ay"

METADATA_REJECTS_SQL = _BOOK_META + """
SELECT file_name,
       CASE WHEN author = 'Unknown' AND year = 0 THEN 'no_author_no_year'
            WHEN author = 'Unknown' THEN 'no_author' ELSE 'no_year' END AS reason, author, year
FROM meta WHERE author = 'Unknown' OR year = 0"""

AUTHOR_YEAR_COUNTS_SQL = _BOOK_META + "SELECT author, year, count(*)::BIGINT AS books FROM ay GROUP BY ALL"

_BOOK_PAIRS = _with(_BOOKS, _META, _EDGES.format(window=5))

INFLUENCE_EDGES_SQL = _BOOK_PAIRS + "SELECT author1, author2 FROM pairs"
INFLUENCE_EDGE_COUNT_SQL = _BOOK_PAIRS + "SELECT count(*)::BIGINT AS edges FROM pairs"
WEIGHTED_INFLUENCE_EDGES_SQL = _BOOK_PAIRS + """
SELECT author1, author2, count(*)::BIGINT AS weight FROM pairs GROUP BY ALL"""
AUTHOR_OUT_DEGREE_SQL = _BOOK_PAIRS + """
SELECT author1 AS author, count(*)::BIGINT AS degree FROM pairs GROUP BY 1"""
AUTHOR_IN_DEGREE_SQL = _BOOK_PAIRS + """
SELECT author2 AS author, count(*)::BIGINT AS degree FROM pairs GROUP BY 1"""
TOP_INFLUENCERS_SQL = _BOOK_PAIRS + """
SELECT (row_number() OVER (ORDER BY degree DESC, author))::INT AS rank, author, degree FROM (
  SELECT author1 AS author, count(*)::BIGINT AS degree FROM pairs GROUP BY 1) ORDER BY rank LIMIT 5"""
TOP_INFLUENCED_SQL = _BOOK_PAIRS + """
SELECT (row_number() OVER (ORDER BY degree DESC, author))::INT AS rank, author, degree FROM (
  SELECT author2 AS author, count(*)::BIGINT AS degree FROM pairs GROUP BY 1) ORDER BY rank LIMIT 5"""

AUTHOR_DEGREES_SQL = _BOOK_PAIRS + """
SELECT a.author, a.books, coalesce(o.d, 0)::BIGINT AS out_degree, coalesce(i.d, 0)::BIGINT AS in_degree
FROM (SELECT author, count(*)::BIGINT AS books FROM ay GROUP BY 1) a
LEFT JOIN (SELECT author1 AS author, count(*) AS d FROM pairs GROUP BY 1) o USING (author)
LEFT JOIN (SELECT author2 AS author, count(*) AS d FROM pairs GROUP BY 1) i USING (author)"""

INFLUENCE_WINDOW_SWEEP_SQL = _with(_BOOKS, _META, _EDGES.format(window=10)) + """
SELECT w::INT AS window_years,
       (SELECT count(*) FROM pairs WHERE gap <= w)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT author1, author2 FROM pairs WHERE gap <= w))::BIGINT AS author_pairs,
       CASE WHEN a.n >= 2 THEN
         (SELECT count(*) FROM (SELECT DISTINCT author1, author2 FROM pairs WHERE gap <= w)) / (a.n * (a.n - 1.0))
       END AS density
FROM range(11) r(w), (SELECT count(DISTINCT author) AS n FROM ay) a"""

INFLUENCE_EDGES_BY_YEAR_GAP_SQL = _with(_BOOKS, _META) + """
SELECT g::INT AS year_gap, count(b.year)::BIGINT AS edges FROM range(11) r(g) CROSS JOIN ay a
LEFT JOIN ay b ON b.author <> a.author AND b.year = a.year + g GROUP BY g"""
INFLUENCE_COMPONENTS_SQL = _BOOK_PAIRS + """,
und AS (SELECT DISTINCT author1 AS u, author2 AS v FROM pairs
        UNION SELECT DISTINCT author2 AS u, author1 AS v FROM pairs),
reach(author, r) AS (
  SELECT DISTINCT author, author FROM ay
  UNION
  SELECT reach.author, und.v FROM reach JOIN und ON und.u = reach.r)
SELECT author, min(r) AS component FROM reach GROUP BY author"""

CORPUS_COUNTS_SQL = _BOOK_PAIRS + """
SELECT (SELECT count(*) FROM books)::BIGINT AS books, (SELECT count(*) FROM books)::BIGINT AS vectors,
       ((SELECT count(*) FROM books) * ((SELECT count(*) FROM books) - 1))::BIGINT AS ordered_pairs,
       (SELECT count(DISTINCT author) FROM ay)::BIGINT AS authors,
       (SELECT count(*) FROM pairs)::BIGINT AS edges"""

FEED_AUTHOR_YEARS_SQL = _with(_FEED, _META.replace("FROM books)", "FROM feed)")) + "SELECT file_name, author, year FROM ay"

# ---- feed ------------------------------------------------------------------------------

FEED_BOOKS_SQL = _with(_FEED) + "SELECT file_name, text, n_lines, last_sent_at FROM feed"

FEED_LINE_QUARANTINE_SQL = """
SELECT file_name, line_no, sent_at, CASE WHEN rn > 1 THEN 'repeated' ELSE 'corrupt' END AS reason FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY sent_at) AS rn FROM book_lines)
WHERE rn > 1 OR line IS NULL"""

STREAM_INGEST_BOOK_FILES_SQL = CURRENT_BOOKS_SQL
STREAM_FEED_BOOKS_SQL = FEED_BOOKS_SQL
STREAM_FEED_WORD_FREQUENCY_SQL = _FEED_TOKENS + f"""
SELECT word, count(*)::BIGINT AS count FROM ({_WORDS}) WHERE length(word) >= 3 GROUP BY word"""

# ---- TF-IDF and similarity -------------------------------------------------------------

TERM_BUCKETS_SQL = _BOOK_VECTORS + "SELECT term, bucket FROM buckets"
HASHED_TERM_FREQUENCY_SQL = _BOOK_VECTORS + "SELECT file_name, bucket, tf FROM tf"
FIT_IDF_MODEL_SQL = _BOOK_VECTORS + "SELECT bucket, doc_freq, idf FROM idf"
TFIDF_VECTORS_SQL = _BOOK_VECTORS + "SELECT file_name, bucket, tf, weight FROM vec"
TFIDF_DENSE_ARRAYS_SQL = _BOOK_VECTORS + """
SELECT b.file_name,
       list_transform(range(1000), lambda i: coalesce(
         list_extract(list_filter(w.ws, lambda e: e.bucket = i), 1).weight, 0.0)) AS "values"
FROM books b LEFT JOIN (
  SELECT file_name, list(struct_pack(bucket := bucket, weight := weight)) AS ws FROM vec GROUP BY file_name) w
USING (file_name)"""
DOCUMENT_NORMS_SQL = _BOOK_VECTORS + "SELECT file_name, norm FROM norms"
ALL_PAIRS_COSINE_SQL = _BOOK_VECTORS + "SELECT file_a, file_b, cosine FROM cos"
SIMILAR_PAIRS_ABOVE_THRESHOLD_SQL = _BOOK_VECTORS + """
SELECT file_a, file_b, cosine FROM cos WHERE round(cosine, 6) >= 0.8"""
TOP_SIMILAR_PAIRS_SQL = _BOOK_VECTORS + """
SELECT (row_number() OVER (ORDER BY round(cosine, 6) DESC NULLS LAST, file_a, file_b))::INT AS rank,
       file_a, file_b, cosine FROM cos ORDER BY rank LIMIT 10"""
SIMILAR_TO_BOOK_SQL = _BOOK_VECTORS + """
SELECT (row_number() OVER (ORDER BY round(cosine, 6) DESC NULLS LAST, file_a, file_b))::INT AS rank,
       file_a, file_b, cosine FROM cos WHERE contains(file_a, '10.txt') ORDER BY rank LIMIT 5"""
SIMILAR_TO_BOOK_EXACT_SQL = _BOOK_VECTORS + """
SELECT (row_number() OVER (ORDER BY round(cosine, 6) DESC NULLS LAST, file_a, file_b))::INT AS rank,
       file_a, file_b, cosine FROM cos WHERE split_part(file_a, '/', -1) = '10.txt' ORDER BY rank LIMIT 5"""

ANSWER_SIMILARITY_REQUESTS_SQL = _BOOK_VECTORS + """,
req AS (
  SELECT DISTINCT ON (request_id) request_id, target, coalesce(k, 5) AS k,
         coalesce(match_mode, 'contains') AS mode
  FROM similarity_requests),
src AS (
  SELECT r.request_id, r.k, b.file_name FROM req r JOIN books b
  ON (r.mode = 'contains' AND contains(b.file_name, r.target))
  OR (r.mode = 'exact' AND split_part(b.file_name, '/', -1) = r.target)),
ranked AS (
  SELECT s.request_id, s.k, c.file_a, c.file_b, c.cosine,
         row_number() OVER (PARTITION BY s.request_id
                            ORDER BY round(c.cosine, 6) DESC NULLS LAST, c.file_a, c.file_b) AS rank
  FROM src s JOIN cos c ON c.file_a = s.file_name)
SELECT request_id, rank::INT AS rank, file_a, file_b, cosine FROM ranked WHERE rank <= k"""

TEN_BOOK_TFIDF_SQL = _SAMPLE_VECTORS + "SELECT file_name, bucket, tf, weight FROM vec"
TEN_BOOK_SIMILARITY_SQL = _SAMPLE_VECTORS + """
SELECT (row_number() OVER (ORDER BY round(cosine, 6) DESC NULLS LAST, file_a, file_b))::INT AS rank,
       file_a, file_b, cosine FROM cos WHERE contains(file_a, '10.txt') ORDER BY rank LIMIT 5"""

_FEED_VECTORS = _with(
    _BOOKS, _FEED, _tokens("books"), _STOPS, _tokens("feed", "f"),
    "ffilt AS (SELECT file_name, list_filter(words, lambda x: NOT list_contains(l, x)) AS filtered FROM ftok, stoplist)",
    _TFIDF.replace("SELECT DISTINCT unnest(filtered) AS term FROM filt",
                   "SELECT DISTINCT unnest(filtered) AS term FROM (SELECT filtered FROM filt UNION ALL "
                   "SELECT filtered FROM ffilt)")) + r""",
ftf AS (
  SELECT o.file_name, b.bucket, count(*)::DOUBLE AS tf
  FROM (SELECT file_name, unnest(filtered) AS term FROM ffilt) o JOIN buckets b USING (term)
  GROUP BY o.file_name, b.bucket),
fvec AS (SELECT ftf.file_name, ftf.bucket, ftf.tf, ftf.tf * idf.idf AS weight FROM ftf JOIN idf USING (bucket)),
fnorms AS (
  SELECT f.file_name, coalesce(sqrt(sum(v.weight * v.weight)), 0.0) AS norm
  FROM feed f LEFT JOIN fvec v USING (file_name) GROUP BY f.file_name),
fdots AS (
  SELECT f.file_name AS feed_file, a.file_name AS archive_file, sum(f.weight * a.weight) AS dot
  FROM fvec f JOIN vec a USING (bucket) GROUP BY 1, 2),
fcos AS (
  SELECT f.file_name AS feed_file, a.file_name AS archive_file,
         CASE WHEN f.norm = 0 OR a.norm = 0 THEN NULL ELSE coalesce(d.dot, 0.0) / (f.norm * a.norm) END AS cosine
  FROM fnorms f CROSS JOIN norms a
  LEFT JOIN fdots d ON d.feed_file = f.file_name AND d.archive_file = a.file_name)
"""

APPLY_IDF_MODEL_TO_FEED_SQL = _FEED_VECTORS + "SELECT file_name, bucket, tf, weight FROM fvec"
FEED_SIMILAR_TO_ARCHIVE_SQL = _FEED_VECTORS + """
SELECT feed_file, rank, archive_file, cosine FROM (
  SELECT feed_file, (row_number() OVER (PARTITION BY feed_file
                                        ORDER BY round(cosine, 6) DESC NULLS LAST, archive_file))::INT AS rank,
         archive_file, cosine FROM fcos)
WHERE rank <= 5"""

TOPICAL_INFLUENCE_NETWORK_SQL = _BOOK_VECTORS.rstrip() + "," + _META + """
SELECT a.author AS author1, b.author AS author2, count(*)::BIGINT AS book_pairs, max(cosine) AS max_cosine
FROM cos JOIN ay a ON a.file_name = file_a JOIN ay b ON b.file_name = file_b
WHERE a.author <> b.author AND b.year BETWEEN a.year AND a.year + 5 AND round(cosine, 6) >= 0.8
GROUP BY ALL"""


# ---- vocabulary -----------------------------------------------------------------------

BOOK_KEYWORDS_SQL = _BOOK_FILTERED.rstrip() + """,
counts AS (
  SELECT file_name, word, count(*)::BIGINT AS count FROM (SELECT file_name, unnest(filtered) AS word FROM filt)
  WHERE length(word) >= 3 GROUP BY ALL),
scored AS (
  SELECT *, count * ln(((SELECT count(*) FROM books) + 1.0) / (doc_freq + 1.0)) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS doc_freq FROM counts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)::INT AS rank FROM scored)
SELECT file_name, rank, word, count, doc_freq, score FROM ranked WHERE rank <= 20"""

CORPUS_COLLOCATIONS_SQL = _BOOK_FILTERED.rstrip() + """,
kept AS (SELECT list_filter(words, lambda w: w <> '') AS w FROM tok),
pairs AS (
  SELECT p.word1, p.word2, count(*)::BIGINT AS count
  FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: {'word1': w[i], 'word2': w[i + 1]})) AS p FROM kept)
  GROUP BY ALL),
margins AS (
  SELECT *, sum(count) OVER (PARTITION BY word1)::DOUBLE AS r, sum(count) OVER (PARTITION BY word2)::DOUBLE AS c,
         sum(count) OVER ()::DOUBLE AS n FROM pairs),
cells AS (
  SELECT word1, word2, count, unnest([
    {'o': count, 'e': r * c / n}, {'o': r - count, 'e': r * (n - c) / n},
    {'o': c - count, 'e': (n - r) * c / n}, {'o': n - r - c + count, 'e': (n - r) * (n - c) / n}]) AS cell
  FROM margins, stoplist
  WHERE count >= 5 AND count * n > r * c AND length(word1) >= 3 AND length(word2) >= 3
    AND NOT list_contains(l, word1) AND NOT list_contains(l, word2))
SELECT word1, word2, count, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY ALL HAVING score >= 10.83"""

VOCABULARY_INFLUENCE_SQL = _with(_BOOKS, _tokens("books"), _META).rstrip() + """,
used AS (
  SELECT DISTINCT author, year, word FROM (SELECT file_name, unnest(words) AS word FROM tok) JOIN ay USING (file_name)
  WHERE length(word) >= 3),
introduced AS (
  SELECT word, min(author) AS author1 FROM used u
  WHERE year = (SELECT min(year) FROM used v WHERE v.word = u.word)
  GROUP BY word HAVING count(DISTINCT author) = 1)
SELECT author1, author AS author2, count(DISTINCT word)::BIGINT AS words
FROM used JOIN introduced USING (word) WHERE author <> author1 GROUP BY ALL"""


def all_reference_sql() -> dict[str, str]:
    """Every reference query, keyed by the job it describes."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(sql, str)}
