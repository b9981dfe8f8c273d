"""Interval, audio and voice-activity jobs against plain-Python restatements on the test tables."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cuespark.plans import condense as C
from cuespark.operators import vocabulary as V
from cuespark.sources.tables import Tables

from . import brute
from .conftest import data_root


def _table(folder, name):
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def expected(spark, folder):
    tables = os.path.join(data_root(), folder)
    cues = [r.asDict() for r in V.current_cues(Tables(spark, tables).subtitle_files).collect()]
    per_sub = defaultdict(list)
    for r in cues:
        if r["start_ms"] <= r["end_ms"]:
            per_sub[r["sub_id"]].append((max(0, r["start_ms"] - 1000), r["end_ms"] + 1000, r["cue_idx"]))
    spans = {sid: brute.merge(iv) for sid, iv in per_sub.items()}
    audio = brute.valid_audio(_table(folder, "audio_chunks"))
    pairs = C._pairs(spark, tables).collect()
    placed, sliced = {}, {}
    for p in pairs:
        if p.file_id in audio and p.sub_id in spans:
            rate, channels, pcm = audio[p.file_id]
            duration = (len(pcm) // (2 * channels)) * 1000 // rate
            placed[p.file_id] = brute.timeline(spans[p.sub_id], duration)
            sliced[p.file_id] = brute.slices(placed[p.file_id], rate, channels, pcm)
    return {"tables": tables, "spans": spans, "audio": audio, "placed": placed, "sliced": sliced}


def test_merge_intervals(spark, expected):
    got = sorted(tuple(r) for r in C.merge_intervals(spark, expected["tables"]).collect())
    want = sorted((sid, i, s, e, n) for sid, spans in expected["spans"].items() for i, (s, e, n) in enumerate(spans))
    assert got == want


def test_merging_twice_changes_nothing(spark, expected):
    from cuespark.operators import intervals as I
    spans = C.merge_intervals(spark, expected["tables"])
    again = I.merge_intervals(spans.withColumnRenamed("span_idx", "cue_idx"), "sub_id", "start_ms", "end_ms")
    assert sorted((r.sub_id, r.start_ms, r.end_ms) for r in again.collect()) == \
        sorted((r.sub_id, r.start_ms, r.end_ms) for r in spans.collect())


def test_read_audio(spark, expected):
    got = {r.file_id: (r.n_samples, r.sample_rate, r.channels, r.duration_ms)
           for r in C.read_audio(spark, expected["tables"]).collect()}
    want = {fid: (len(pcm) // (2 * ch), rate, ch, (len(pcm) // (2 * ch)) * 1000 // rate)
            for fid, (rate, ch, pcm) in expected["audio"].items()}
    assert got == want


def test_condensed_timeline(spark, expected):
    got = sorted(tuple(r) for r in C.condensed_timeline(spark, expected["tables"]).collect())
    want = sorted((fid, *row) for fid, rows in expected["placed"].items() for row in rows)
    assert got == want


def test_slice_audio(spark, expected):
    got = sorted(tuple(r) for r in C.slice_audio(spark, expected["tables"]).collect())
    want = sorted((fid, idx, n, brute.sha(data)) for fid, rows in expected["sliced"].items()
                  for idx, n, data in rows)
    assert got == want


def test_condense_audio_chunks_concatenate_to_whole(spark, expected):
    rows = C.condense_audio(spark, expected["tables"]).collect()
    per_file = defaultdict(list)
    for r in rows:
        per_file[r.file_id].append(r)
    for fid, sliced in expected["sliced"].items():
        whole = b"".join(data for _, _, data in sliced)
        rate, channels, _ = expected["audio"][fid]
        size = 10000 * rate // 1000
        chunks = [whole[i:i + size * 2 * channels] for i in range(0, len(whole), size * 2 * channels)]
        got = sorted(per_file.get(fid, []), key=lambda r: r.chunk_idx)
        assert [(r.chunk_idx, r.start_sample, r.n_samples, r.sha256) for r in got] == \
            [(i, i * size, len(c) // (2 * channels), brute.sha(c)) for i, c in enumerate(chunks)]


def test_condense_media_audio_writes_wavs(spark, expected, scratch):
    rows = C.condense_media_audio(spark, expected["tables"], out_dir=scratch).collect()
    for r in rows:
        whole = b"".join(data for _, _, data in expected["sliced"].get(r.file_id, []))
        assert r.sha256 == brute.sha(whole)
        assert r.n_samples == len(whole) // (2 * r.channels)
        if whole:
            with open(os.path.join(scratch, "audio", f"{r.file_id}.wav"), "rb") as fh:
                data = fh.read()
            assert data[:4] == b"RIFF" and data[44:] == whole
    assert {r.file_id for r in rows} >= set(expected["placed"])


def test_speech_segments(spark, folder):
    frames = defaultdict(list)
    for r in _table(folder, "speech_frames"):
        frames[r["file_id"]].append((r["start_ms"], r["end_ms"], r["prob"]))
    want = sorted((fid, i, s, e) for fid, fr in frames.items()
                  for i, (s, e) in enumerate(brute.speech_segments(fr)))
    got = sorted(tuple(r) for r in C.speech_segments(spark, os.path.join(data_root(), folder)).collect())
    assert got == want
