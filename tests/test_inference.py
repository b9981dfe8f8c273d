"""Model jobs with stand-in backends: segment offsets, PCM handed to the model, token alignment."""

import hashlib
import os
from cuespark.operators import inference as N
from cuespark.plans import inference as P
from cuespark.plans import vocabulary as V

from .conftest import data_root


class HashModel:
    """Returns one cue spanning the whole input, its text the SHA-256 of the PCM it was given."""

    def transcribe(self, pcm, sample_rate, channels, language="fr", hotwords=(), initial_prompt=""):
        return [(0.0, len(pcm) / (2 * channels) / sample_rate, hashlib.sha256(pcm).hexdigest())]


def hash_model():
    return HashModel()


def test_transcripts_are_numbered_and_written(spark, scratch):
    tables = os.path.join(data_root(), "sf0.01")
    cues = P.transcribe_media(spark, tables, out_dir=scratch).collect()
    per_file = {}
    for r in cues:
        per_file.setdefault(r.file_id, []).append(r)
    for rows in per_file.values():
        ordered = sorted(rows, key=lambda r: r.cue_idx)
        assert [r.cue_idx for r in ordered] == list(range(len(ordered)))
        assert all(a.start_ms <= b.start_ms for a, b in zip(ordered, ordered[1:]))
    written = [f for _, _, fs in os.walk(os.path.join(scratch, "transcripts")) for f in fs if f.endswith(".srt")]
    assert len(written) == len(per_file)


def test_annotated_tokens_line_up_with_lexicon_tokens(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = {(r.sub_id, r.cue_idx, r.token_idx, r.surface)
           for r in P.annotate_tokens(spark, tables, backend=N.lowercase_token_model).collect()}
    want = {(r.sub_id, r.cue_idx, r.token_idx, r.surface) for r in V.lemmatize(spark, tables).collect()}
    assert got == want
