"""Deck queries against their reference SQL on the sf0.01 tables and the odd tables."""

import os

import pytest

from cuespark.plans import decks as K

from .conftest import data_root
from .oracle import assert_same_rows

CASES = [
    (K.clip_windows, K.CLIP_WINDOWS_SQL),
    (K.complete_clips, K.COMPLETE_CLIPS_SQL),
    (K.build_notes, K.BUILD_NOTES_SQL),
    (K.make_flashcard_decks, K.MAKE_FLASHCARD_DECKS_SQL),
    (K.deck_completeness, K.DECK_COMPLETENESS_SQL),
    (K.still_coverage, K.STILL_COVERAGE_SQL),
    (K.pick_frames, K.PICK_FRAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_deck_media_list(spark, folder):
    import zlib
    tables = os.path.join(data_root(), folder)
    listed = K.export_deck(spark, tables)
    assert_same_rows(listed.select("deck_dir", "pos", "file_name"), K.DECK_MEDIA_LIST_SQL, tables)
    for r in listed.select("deck_dir", "deck_id").distinct().collect():
        assert r.deck_id == zlib.crc32(r.deck_dir.rsplit("/", 1)[1].encode("utf-8")) % 2 ** 31
