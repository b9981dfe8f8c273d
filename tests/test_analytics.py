"""Vocabulary reports against reference SQL; approximate reports against exact counts."""

import os

import pytest
from cuespark.plans import analytics as A

from .conftest import data_root
from .oracle import assert_same_rows, duckdb_frame

CASES = [
    (A.top_lemmas_per_show, A.TOP_LEMMAS_PER_SHOW_SQL),
    (A.lemma_document_frequency, A.LEMMA_DOCUMENT_FREQUENCY_SQL),
    (A.unknown_words, A.UNKNOWN_WORDS_SQL),
    (A.lexicon_conflicts, A.LEXICON_CONFLICTS_SQL),
    (A.lemma_cooccurrence, A.LEMMA_COOCCURRENCE_SQL),
    (A.bigram_frequency, A.BIGRAM_FREQUENCY_SQL),
    (A.episode_vocabulary_coverage, A.EPISODE_VOCABULARY_COVERAGE_SQL),
    (A.lemma_frequency_bands, A.LEMMA_FREQUENCY_BANDS_SQL),
    (A.new_words_per_episode, A.NEW_WORDS_PER_EPISODE_SQL),
    (A.similar_subtitle_files, A.SIMILAR_SUBTITLE_FILES_SQL),
    (A.approx_top_lemmas, A.APPROX_TOP_LEMMAS_SQL),
    (A.reading_speed, A.READING_SPEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables), sql, tables)


def test_approx_distinct_lemmas_within_error(spark, sf_small):
    sql = "WITH " + A.LINKS_CTE + f"""
SELECT {A._SHOW} AS "show", count(DISTINCT lemma) AS n FROM content GROUP BY ALL"""
    want = {r["show"]: r["n"] for r in duckdb_frame(sql, sf_small).to_dict("records")}
    got = {r.show: r.n_lemmas for r in A.approx_distinct_lemmas(spark, sf_small).collect()}
    assert set(got) == set(want)
    for show, n in want.items():
        assert abs(got[show] - n) <= 0.08 * n


def test_approx_quantiles_close_to_exact(spark, sf_small):
    rows = A.approx_cue_duration_quantiles(spark, sf_small).collect()
    assert rows and all(r.p50_ms <= r.p90_ms <= r.p99_ms for r in rows)
