"""Physical plans: no pairing of every row with every row, and Python only where intended."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from folio.plans import corpus, graph, vectors
from tests.conftest import data_root

NESTED = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [graph.influence_edges, graph.weighted_influence_edges, graph.author_degrees,
                                 graph.influence_window_sweep, corpus.corpus_word_frequency,
                                 corpus.top_words_per_book, corpus.corpus_bigram_frequency,
                                 corpus.feed_bigram_frequency, corpus.author_word_frequency])
def test_no_nested_loops_and_no_python(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(n in plan for n in NESTED)
    assert not any(n in plan for n in PYTHON)


def test_similarity_uses_grouped_pandas_without_nested_loops(spark):
    d = os.path.join(data_root(), "sf0.001")
    for job in (vectors.all_pairs_cosine, vectors.answer_similarity_requests, vectors.similar_to_book):
        plan = _plan(job(spark, d))
        assert "FlatMapGroupsInPandas" in plan
        assert not any(n in plan for n in NESTED)


def test_per_book_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(corpus.top_words_per_book(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [graph.extract_book_authors, graph.extract_book_years, graph.book_author_years,
                                 graph.metadata_rejects, graph.author_year_counts, corpus.book_file_quarantine])
def test_metadata_jobs_shuffle_no_texts(spark, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, os.path.join(data_root(), "sf0.001")).explain("formatted")
    exchanges = [part for part in buf.getvalue().split("\n\n") if "Exchange" in part.partition("\n")[0]]
    assert exchanges and not any("text#" in part for part in exchanges)


@pytest.mark.parametrize("job", [graph.author_degrees, graph.influence_edge_count, graph.author_pagerank, graph.influence_components])
def test_network_figures_pair_no_authors(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "author1" not in plan and "author2" not in plan


@pytest.mark.parametrize("job", [corpus.current_books, corpus.clean_corpus, corpus.filtered_tokens, corpus.corpus_word_frequency,
                                 corpus.corpus_bigram_frequency, corpus.book_word_frequency, vectors.hashed_term_frequency])
def test_choosing_current_versions_shuffles_no_texts(spark, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, os.path.join(data_root(), "sf0.001")).explain("formatted")
    exchanges = [part for part in buf.getvalue().split("\n\n") if "Exchange" in part.partition("\n")[0]]
    assert exchanges and not any("text#" in part for part in exchanges)
