"""Jobs that combine several parts of the library, against plain Python over the same rows."""

import os
from collections import Counter, defaultdict

import pytest
from cuespark.plans import analytics, condense, decks, vocabulary
from cuespark.sources.srt import explode_blocks
from tests.oracle import assert_same_rows


def test_subtitle_languages(spark, sf_tiny):
    assert_same_rows(analytics.detect_subtitle_language(spark, sf_tiny), analytics.DETECT_SUBTITLE_LANGUAGE_SQL, sf_tiny)


def test_condensed_subtitles_follow_their_speech(spark, sf_tiny, scratch):
    got = sorted(tuple(r) for r in condense.condense_subtitles(spark, sf_tiny, scratch).collect())
    spans = defaultdict(list)
    for r in condense.condensed_timeline(spark, sf_tiny).collect():
        spans[r.file_id].append(r)
    delivery = {r.file_id: r.sub_id for r in condense._pairs(spark, sf_tiny).collect()}
    audio = {r.file_id: r.duration_ms for r in condense.read_audio(spark, sf_tiny).collect()}
    cues = defaultdict(list)
    for r in condense._cues(spark, sf_tiny).collect():
        cues[r.sub_id].append(r)
    wanted = []
    for file, placed in spans.items():
        rows = []
        for c in cues[delivery[file]]:
            if c.start_ms <= c.end_ms and c.start_ms < audio[file]:
                span = max((s for s in placed if s.start_ms <= max(0, c.start_ms - 1000)), key=lambda s: s.start_ms)
                shift = span.out_start_ms - span.start_ms
                rows.append((c.start_ms + shift, min(c.end_ms, audio[file]) + shift, c.cue_idx, c.text))
        wanted.extend((file, i, n, a, b, text) for n, (a, b, i, text) in enumerate(sorted(rows), 1))
    assert got == sorted(wanted) and got
    file = got[0][0]
    with open(f"{scratch}/files/{file}.srt", encoding="utf-8") as text:
        again = explode_blocks(spark.createDataFrame([(text.read(),)], "content string"), keep=[])
    assert again.count() == sum(r[0] == file and r[5] != "" for r in got)


def test_default_speech_settings_are_among_the_tuned(spark, sf_tiny):
    rows = condense.tune_speech_detection(spark, sf_tiny).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 37)) and [r.f1 for r in sorted(rows)] == sorted((r.f1 for r in rows), reverse=True)
    usual = next(r for r in rows if (r.threshold, r.min_silence_ms, r.pad_ms) == (0.5, 600, 200))
    each = [r for r in condense.vad_subtitle_agreement(spark, sf_tiny).collect() if r.cue_ms]
    assert (usual.cue_ms, usual.vad_ms, usual.both_ms) == tuple(sum(r[c] for r in each) for c in ("cue_ms", "vad_ms", "both_ms"))


def proposed(word, entries, least):
    for k in range(len(word), -1, -1):
        near = [(s, m) for s, m in entries if s.endswith(word[len(word) - k:])]
        rules = Counter()
        for surface, lemma in near:
            n = len(os.path.commonprefix([surface, lemma]))
            if word.endswith(surface[n:]) and len(word) > len(surface[n:]):
                rules[surface[n:], lemma[n:]] += 1
        if len(near) >= least and rules:
            (old, new), n = min(rules.items(), key=lambda r: (-r[1], -len(r[0][0]), r[0][1]))
            return word[:len(word) - len(old)] + new, n
    return word, 0


def test_extended_lexicon_is_written(spark, sf_tiny, scratch):
    rows = analytics.extend_lexicon(spark, sf_tiny, scratch)
    written = spark.read.parquet(f"{scratch}/lexicon")
    assert rows.count() == analytics.unknown_words(spark, sf_tiny).where("lang IS NOT NULL").count()
    assert written.count() == rows.where("support > 0").count() == written.select("entry_id").distinct().count()
    assert written.columns == spark.read.parquet(f"{sf_tiny}/lexicon.parquet").columns


def test_vocabulary_deck(spark, sf_tiny, scratch):
    cards = decks.make_vocabulary_deck(spark, sf_tiny, scratch).collect()
    frequency = {r.lemma: r.frequency for r in vocabulary.lemma_frequency(spark, sf_tiny).collect()}
    assert [c.word for c in sorted(cards, key=lambda c: c.card_idx)] == sorted((c.word for c in cards), key=lambda w: (-frequency[w], w.encode()))
    notes = {(n.deck_dir, n.cue_idx): n for n in decks.fill_card_explanations(spark, sf_tiny).collect()}
    for card in cards:
        note = notes[card.deck_dir, card.cue_idx]
        assert (card.sentence, card.explanation, card.frequency) == (note.sentence, note.explanation, frequency[card.word])
        assert card.image == f'<img src="vocabulary_{card.card_idx:04d}.jpg">'
    files = spark.read.parquet(f"{scratch}/media").orderBy("pos").collect()
    present = {f"{a.deck_dir}/{a.file_name}" for a in spark.read.parquet(f"{sf_tiny}/deck_assets.parquet").where("size_bytes > 0").collect()}
    assert [f.pos for f in files] == list(range(2 * len(cards))) and {f.source for f in files} <= present
