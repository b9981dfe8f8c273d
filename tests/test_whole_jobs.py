"""Flashcard media, bilingual cards, translation requests and the study order against plain Python."""

import hashlib
import itertools
import json
import os
from collections import Counter, defaultdict

import pytest
from cuespark.operators.inference import annotate
from cuespark.operators.study import study_rounds
from cuespark.plans import decks, vocabulary
from cuespark.sources.tables import Tables

from .brute import valid_audio
from .conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_flashcard_media(spark, tables, scratch):
    t = Tables(spark, tables)
    got = decks.cut_flashcard_media(spark, tables, out_dir=scratch).collect()
    audio = valid_audio([r.asDict() for r in t.audio_chunks.collect()])
    stills = {(r.file_id, r.ts_ms): bytes(r.image) for r in t.video_stills.collect()}
    times = {(r.audio_file, r.start_ms, r.end_ms) for r in decks.clip_windows(spark, tables).collect()}
    by_name = defaultdict(set)
    for name, start, end in times:
        by_name[name].add((start, end))
    assert got and len({(r.file_id, r.cue_idx) for r in got}) == len(got)
    shown = {(r.file_id, r.cue_idx): r.ts_ms for r in decks.pick_frames(spark, tables).collect()}
    for r in got:
        possible = set()
        for start, end in by_name[r.audio_file]:
            rate, channels, pcm = audio.get(r.file_id, (1, 1, b""))
            total = len(pcm) // (2 * channels)
            cut = pcm[min(start * rate // 1000, total) * 2 * channels:min(end * rate // 1000, total) * 2 * channels]
            possible.add((len(cut) // (2 * channels), hashlib.sha256(cut).hexdigest() if cut else None))
        assert (r.n_samples, r.audio_sha256) in possible
        assert r.ts_ms == shown.get((r.file_id, r.cue_idx))
        for name, digest, header in ((r.audio_file, r.audio_sha256, 44), (r.image_file, r.image_sha256, 0)):
            path = os.path.join(scratch, "files", str(r.file_id), name)
            assert os.path.exists(path) == (digest is not None)
            if digest:
                with open(path, "rb") as file:
                    assert hashlib.sha256(file.read()[header:]).hexdigest() == digest
        assert r.ts_ms is None or hashlib.sha256(stills[r.file_id, r.ts_ms]).hexdigest() == r.image_sha256
    missing = spark.read.parquet(os.path.join(scratch, "incomplete")).count()
    assert missing == sum(r.audio_sha256 is None or r.image_sha256 is None for r in got)


@pytest.mark.parametrize("n", [0, 300])
def test_study_order(spark, tables, n):
    cues = {r.subtitle_id: r for r in vocabulary.build_subtitles(spark, tables).collect()}
    ids = {(r.sub_id, r.cue_idx): r.subtitle_id for r in cues.values()}
    frequency, words = Counter(), defaultdict(set)
    for r in vocabulary.content_lemmas(spark, tables).collect():
        frequency[r.lemma] += 1
        words[ids[r.sub_id, r.cue_idx]].add(r.lemma)
    known = set(sorted(frequency, key=lambda w: (-frequency[w], w))[:n])
    want = {w: (frequency[w], None, 0, None, None) for w in frequency if w not in known}
    for number in itertools.count(1):
        taught = defaultdict(list)
        for cue, own in words.items():
            if len(own - known) == 1:
                taught[min(own - known)].append(cue)
        if not taught:
            break
        known |= set(taught)
        want |= {w: (frequency[w], number, len(c), min(c), cues[min(c)].text) for w, c in taught.items()}
    got = {r.lemma: tuple(r)[1:] for r in vocabulary.plan_study_order(spark, tables, n=n).collect()}
    assert got == want


def test_no_words_give_no_rounds(spark):
    assert study_rounds(spark.createDataFrame([], "subtitle_id long, lemma string")).count() == 0


class CountingModel:
    """Lemmas tell the number of texts that the model was given before."""

    seen = 0

    def annotate(self, texts, langs):
        out = []
        for text in texts:
            self.seen += 1
            out.append([(text, f"{os.getpid()}-{self.seen}", False)])
        return out


def test_repeated_texts_reach_the_model_once(spark):
    cues = spark.createDataFrame([(i, 0, "same" if i % 2 else "other", None if i % 4 < 2 else "fr") for i in range(40)],
                                 "sub_id long, cue_idx long, text string, lang string")
    got = annotate(cues.repartition(4), CountingModel).collect()
    assert len(got) == 40 and len({r.lemma for r in got}) == 4
