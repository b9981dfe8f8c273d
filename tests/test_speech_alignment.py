"""Voice-activity agreement and offset estimation against plain-Python restatements."""

import bisect
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cuespark.operators import vocabulary as OV
from cuespark.plans import condense as C
from cuespark.sources.tables import Tables

from . import brute
from .conftest import data_root


def _union(intervals):
    out = []
    for s, e in sorted(intervals):
        if e <= s:
            continue
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], e))
        else:
            out.append((s, e))
    return out


def _length(spans):
    return sum(e - s for s, e in spans)


def _intersection(a, b):
    total = 0
    for s1, e1 in a:
        for s2, e2 in b:
            total += max(0, min(e1, e2) - max(s1, s2))
    return total


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark):
    tables = os.path.join(data_root(), request.param)
    frames = defaultdict(list)
    for r in pq.read_table(os.path.join(tables, "speech_frames.parquet")).to_pylist():
        frames[r["file_id"]].append((r["start_ms"], r["end_ms"], r["prob"]))
    cues = defaultdict(list)
    for r in OV.current_cues(Tables(spark, tables).subtitle_files, ranked=False).collect():
        cues[r.sub_id].append((r.start_ms, r.end_ms))
    pairs = [(p.file_id, p.sub_id) for p in C._pairs(spark, tables).collect()]
    return tables, frames, cues, pairs


def test_vad_subtitle_agreement(spark, inputs):
    tables, frames, cues, pairs = inputs
    subs_of = defaultdict(list)
    for fid, sid in pairs:
        subs_of[fid].append(sid)
    want = {}
    for fid, fr in frames.items():
        cue_spans = _union([(s, e) for sid in subs_of[fid] for s, e in cues[sid] if s <= e])
        vad_spans = _union(brute.speech_segments(fr))
        both = _intersection(cue_spans, vad_spans)
        cue_ms, vad_ms = _length(cue_spans), _length(vad_spans)
        want[fid] = (cue_ms, vad_ms, both, both / cue_ms if cue_ms else None, both / vad_ms if vad_ms else None)
    got = {r.file_id: (r.cue_ms, r.vad_ms, r.both_ms, r.precision, r.recall)
           for r in C.vad_subtitle_agreement(spark, tables).collect()}
    assert set(got) == set(want)
    for fid, w in want.items():
        g = got[fid]
        assert g[:3] == w[:3]
        for x, y in zip(g[3:], w[3:]):
            assert (x is None and y is None) or abs(x - y) < 1e-12


def test_subtitle_offset_estimate(spark, inputs):
    tables, frames, cues, pairs = inputs
    want = {}
    for fid, sid in pairs:
        if fid not in frames:
            continue
        distinct = {}
        for s, e, p in frames[fid]:
            distinct.setdefault(s, p)
        starts = sorted(s for s, p in distinct.items() if p is not None and p >= 0.5)
        spans = _union([(s, e) for s, e in cues[sid] if s < e])
        best = None
        for k in range(-50, 51):
            o = k * 100
            score = sum(bisect.bisect_left(starts, e + o) - bisect.bisect_left(starts, s + o) for s, e in spans)
            key = (score, -abs(o), -o)
            if best is None or key > best[0]:
                best = (key, o, score)
        prev = want.get(sid)
        want[sid] = (best[1], best[2]) if prev is None else prev
    got = {r.sub_id: (r.offset_ms, r.score) for r in C.subtitle_offset_estimate(spark, tables).collect()}
    assert got == want
