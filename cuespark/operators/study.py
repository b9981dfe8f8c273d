"""Study order: which unknown words can be met next in a sentence whose other words are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def study_rounds(words: DataFrame) -> DataFrame:
    """``(lemma, round, n_sentences, subtitle_id)`` of every lemma that can be learned.

    ``words`` has one row per cue (``subtitle_id``) and distinct unknown
    ``lemma``.  A round teaches each lemma that is the only unknown one of some
    cue: ``n_sentences`` counts these cues and ``subtitle_id`` is the smallest.
    What a round taught counts as known in the next.  Each round is written to
    the shared checkpoint folder, and only the cues with unknown words go on.
    """
    left, learned, number = materialize(words, "unknown-words"), None, 0
    while True:
        number += 1
        single = left.groupBy("subtitle_id").agg(F.count(F.lit(1)).alias("_n"), F.min("lemma").alias("lemma")).where("_n = 1")
        taught = materialize(single.groupBy("lemma").agg(
            F.lit(number).cast("long").alias("round"), F.count(F.lit(1)).cast("long").alias("n_sentences"),
            F.min("subtitle_id").alias("subtitle_id")), "taught-words")
        learned = taught if learned is None else learned.union(taught)
        if taught.isEmpty():
            return learned
        left = materialize(left.join(taught.select("lemma"), "lemma", "left_anti"), "unknown-words")
