"""Interval, audio-validation and timing queries against their reference SQL."""

import os

import pytest

from cuespark.plans import condense as C
from cuespark.plans import vocabulary as V

from .conftest import data_root
from .oracle import assert_same_rows

CASES = [
    (C.pad_intervals, C.PAD_INTERVALS_SQL),
    (C.merge_intervals, C.MERGE_INTERVALS_SQL),
    (C.read_audio, C.READ_AUDIO_SQL),
    (C.condensed_timeline, C.CONDENSED_TIMELINE_SQL),
    (C.speech_coverage, C.SPEECH_COVERAGE_SQL),
    (C.speech_frame_gaps, C.SPEECH_FRAME_GAPS_SQL),
    (C.cue_timing_anomalies, C.CUE_TIMING_ANOMALIES_SQL),
    (V.number_cues, V.NUMBER_CUES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables), sql, tables)
