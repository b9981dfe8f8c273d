"""Caller-supplied models run as distributed jobs: speech to cues, and tokens to lemmas.

A backend is a picklable zero-argument factory returning the model.  Each
Python worker builds a model once and reuses it across the Arrow batches and
groups it is given.  Audio reaches a speech model in bounded windows: the
voice-activity pieces of a media file (at most a few seconds each) or, when
no spans are used, fixed windows; a model never sees a whole long recording.

Speech model interface::

    model.transcribe(pcm: bytes, sample_rate: int, channels: int, language: str,
                     hotwords: tuple[str, ...], initial_prompt: str) -> list[(start_s, end_s, text)]

Token model interface::

    model.annotate(texts: list[str], langs: list[str | None]) -> list[list[(surface, lemma, is_stop)]]
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import TOKEN_PATTERN, nfc
from ..functions.timecode import seconds_to_ms
from ..functions.worker import kept

def _model(factory: Callable[[], object]):
    """The factory's model, built once in each worker process."""
    content = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
    return kept(("model", content), factory)


class EnergySpeechModel:
    """Stand-in speech model: loud stretches become cues whose text states their length.

    It exercises the job (batching, offsets, numbering, SRT output) on real
    PCM and says nothing about recognition quality.
    """

    def __init__(self, frame_ms: int = 250, threshold: float = 0.02, min_ms: int = 250):
        self.frame_ms, self.threshold, self.min_ms = frame_ms, threshold, min_ms

    def transcribe(self, pcm, sample_rate, channels, language="fr", hotwords=(), initial_prompt=""):
        samples = np.frombuffer(pcm[: len(pcm) - len(pcm) % (2 * channels)], dtype="<i2").astype(np.float64)
        if channels > 1:
            samples = samples.reshape(-1, channels).mean(axis=1)
        step = max(1, sample_rate * self.frame_ms // 1000)
        n = len(samples) // step
        if n == 0:
            return []
        rms = np.sqrt((samples[: n * step].reshape(n, step) / 32768.0) ** 2).mean(axis=1)
        loud = rms >= self.threshold
        out, start = [], None
        for i, flag in enumerate(list(loud) + [False]):
            if flag and start is None:
                start = i
            elif not flag and start is not None:
                if (i - start) * self.frame_ms >= self.min_ms:
                    s, e = start * step / sample_rate, i * step / sample_rate
                    out.append((s, e, f"[{language}] speech {e - s:.2f}s"))
                start = None
        return out


def energy_speech_model() -> EnergySpeechModel:
    return EnergySpeechModel()


class LowercaseTokenModel:
    """Stand-in token model: tokens are letter/number runs, lemmas their lower case, nothing is a stop word."""

    def annotate(self, texts, langs):
        import regex

        pattern = regex.compile(TOKEN_PATTERN)
        return [[(t, t.lower(), False) for t in pattern.findall(text or "")] for text in texts]


def lowercase_token_model() -> LowercaseTokenModel:
    return LowercaseTokenModel()


WINDOW_MS = 30_000
CUE_SCHEMA = "file_id long, seg_idx long, start_ms long, end_ms long, text string"


def fixed_windows(files: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """``(file_id, seg_idx, start_ms, end_ms)`` windows covering each file's duration."""
    n = F.ceil(F.col("duration_ms") / F.lit(window_ms)).cast("long")
    return (files.filter(F.col("duration_ms") > 0)
            .select("file_id", "duration_ms", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("seg_idx"))
            .select("file_id", "seg_idx", (F.col("seg_idx") * window_ms).alias("start_ms"),
                    F.least((F.col("seg_idx") + 1) * window_ms, F.col("duration_ms")).alias("end_ms")))


def transcribe_pieces(pieces: DataFrame, segments: DataFrame, files: DataFrame,
                      factory: Callable[[], object], language: str = "fr",
                      hotwords: tuple[str, ...] = (), initial_prompt: str = "") -> DataFrame:
    """Run the model once per segment on its PCM; cue times are offset by the segment's start.

    ``pieces`` are PCM pieces ``(file_id, span_idx, out_f0, pcm)`` whose
    ``span_idx`` is the segment number.  Each group is one bounded segment.
    """
    meta = segments.select("file_id", F.col("seg_idx").alias("span_idx"), F.col("start_ms").alias("seg_start_ms"))
    rows = (pieces.join(meta, ["file_id", "span_idx"])
            .join(files.select("file_id", "sample_rate", "channels"), "file_id")
            .select("file_id", "span_idx", "out_f0", "pcm", "seg_start_ms", "sample_rate", "channels"))
    words = tuple(hotwords)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("out_f0")
        model = _model(factory)
        pcm = b"".join(bytes(b) for b in pdf["pcm"])
        first = pdf.iloc[0]
        segs = model.transcribe(pcm, int(first["sample_rate"]), int(first["channels"]), language, words,
                                initial_prompt)
        offset = float(first["seg_start_ms"]) / 1000.0
        return pd.DataFrame({
            "file_id": np.full(len(segs), int(first["file_id"]), dtype=np.int64),
            "seg_idx": np.full(len(segs), int(first["span_idx"]), dtype=np.int64),
            "start_s": np.array([float(s) + offset for s, _, _ in segs], dtype=np.float64),
            "end_s": np.array([float(e) + offset for _, e, _ in segs], dtype=np.float64),
            "text": pd.Series([str(t) for _, _, t in segs], dtype=object),
        })

    out = rows.groupBy("file_id", "span_idx").applyInPandas(
        run, "file_id long, seg_idx long, start_s double, end_s double, text string")
    return out.select("file_id", "seg_idx", seconds_to_ms(F.col("start_s")).alias("start_ms"),
                      seconds_to_ms(F.col("end_s")).alias("end_ms"), "text")


def number_transcript(cues: DataFrame) -> DataFrame:
    """``cue_idx`` from 0 per file in time order (ties by segment and text)."""
    w = Window.partitionBy("file_id").orderBy("start_ms", "end_ms", "seg_idx", "text")
    return cues.withColumn("cue_idx", (F.row_number().over(w) - 1).cast("long"))


def annotate(cues: DataFrame, factory: Callable[[], object]) -> DataFrame:
    """Token rows ``(sub_id, cue_idx, token_idx, surface, lemma, is_stop)`` from the token model, in batches.

    The model gets each distinct text of a language once, however many cues repeat it.
    """
    schema = "text string, lang string, tokens array<struct<surface string, lemma string, is_stop boolean>>"

    def run(batches):
        model = _model(factory)
        for pdf in batches:
            result = model.annotate(pdf["text"].tolist(), pdf["lang"].tolist())
            yield pdf.assign(tokens=[[{"surface": s, "lemma": (s if lemma is None else lemma).lower(), "is_stop": bool(stop)}
                                      for s, lemma, stop in found] for found in result])

    normal = cues.select("sub_id", "cue_idx", nfc(F.col("text")).alias("text"), "lang")
    known = normal.select("text", "lang").distinct().mapInPandas(run, schema).withColumnsRenamed({"text": "_text", "lang": "_lang"})
    return (normal.join(known, (F.col("text") == F.col("_text")) & F.col("lang").eqNullSafe(F.col("_lang")))
            .select("sub_id", "cue_idx", F.posexplode("tokens").alias("token_idx", "_t"))
            .select("sub_id", "cue_idx", F.col("token_idx").cast("long"), "_t.surface", "_t.lemma", "_t.is_stop"))
