"""Index storage modes, incremental merge and retraction, SubRip round trip, and more reference SQL."""

import os

import pytest

from cuespark.operators import deliveries as D
from cuespark.operators import vocabulary as OV
from cuespark.plans import analytics as A
from cuespark.plans import condense as C
from cuespark.plans import decks as K
from cuespark.plans import vocabulary as V
from cuespark.sources.srt import read_srt
from cuespark.sources.tables import Tables

from .conftest import data_root
from .oracle import assert_same_rows, duckdb_frame, rows

CASES = [
    (V.retract_links, V.RETRACT_LINKS_SQL),
    (K.reject_media, K.REJECT_MEDIA_SQL),
    (A.library_inventory, A.LIBRARY_INVENTORY_SQL),
    (C.audio_duration_mismatch, C.AUDIO_DURATION_MISMATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables), sql, tables)


def test_srt_round_trip(spark, sf_small):
    docs = V.write_srt(spark, sf_small)
    again = read_srt(docs.selectExpr("sub_id", "'' AS path", "'fr' AS lang", "srt_text AS content"))
    cues = OV.current_cues(Tables(spark, sf_small).subtitle_files).filter("text <> ''")
    got = {(r.sub_id, r.start_ms, r.end_ms, r.text) for r in again.filter("text <> ''").collect()}
    want = {(r.sub_id, r.start_ms, r.end_ms, r.text) for r in cues.collect()}
    assert got == want


def test_upsert_equals_full_build_except_examples(spark, sf_small):
    arrivals = sorted(r.received_at for r in D.current_deliveries(
        Tables(spark, sf_small).subtitle_files).select("received_at").collect())
    cut = arrivals[len(arrivals) // 2].isoformat(sep=" ")
    merged = V.upsert_lemmas(spark, sf_small, cut=cut).toPandas()
    full = duckdb_frame(V.BUILD_VOCABULARY_INDEX_SQL, sf_small)
    cols = ["lemma_id", "lemma", "frequency", "n_cues"]
    assert rows(merged, cols) == rows(full, cols)
