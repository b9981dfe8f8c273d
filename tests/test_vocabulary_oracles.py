"""The vocabulary queries against their reference SQL on the sf0.01 tables."""

import pytest

from cuespark.plans import vocabulary as V

from .oracle import assert_same_rows

CASES = [
    (V.read_srt, V.READ_SRT_SQL),
    (V.build_subtitles, V.BUILD_SUBTITLES_SQL),
    (V.resolve_subtitle_ids, V.RESOLVE_SUBTITLE_IDS_SQL),
    (V.lemmatize, V.LEMMATIZE_SQL),
    (V.content_lemmas, V.CONTENT_LEMMAS_SQL),
    (V.lemma_frequency, V.LEMMA_FREQUENCY_SQL),
    (V.new_lemmas, V.NEW_LEMMAS_SQL),
    (V.link_lemmas, V.LINK_LEMMAS_SQL),
    (V.pick_card_subtitle, V.PICK_CARD_SUBTITLE_SQL),
    (V.vocabulary_lemmas, V.BUILD_VOCABULARY_INDEX_SQL),
    (V.lemmas_of_cue, V.LEMMAS_OF_CUE_SQL),
    (V.cues_of_lemma, V.CUES_OF_LEMMA_SQL),
    (V.top_lemmas_with_example, V.TOP_LEMMAS_WITH_EXAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)
