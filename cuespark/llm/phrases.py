"""Collocations: phrases whose words occur together more often than their parts alone would suggest.

Only windows of the greatest length are counted, padded where a piece of text
ends.  Every shorter phrase is the beginning of such windows, so a ROLLUP over
their leading words gives its count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Characters that end a piece of text, and those that separate words within it.
BREAKS = r"[.,;:!?\x0A-\x0D]"
SPACES = r"[ \t]"
# About so many bytes of text are counted before their windows are sent on.
CHUNK_BYTES = 8 << 20


def lead_windows(texts: pa.Array, length: int, buckets: int) -> tuple[pa.Array, pa.Array]:
    """Distinct windows of ``length`` words in the texts, as lines ``count word word ...`` joined per bucket.

    A window starts at every word and never reaches into the next piece of
    text; missing words are empty.  All windows that begin with the same
    ``length - 1`` words are in one bucket.
    """
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), BREAKS).flatten()
    split = pc.split_pattern_regex(pieces, SPACES)
    place, words = pc.list_parent_indices(split), split.flatten()
    real = pc.not_equal(words, "")
    place, coded = place.filter(real).to_numpy(), words.filter(real).dictionary_encode()
    names = pa.concat_arrays([pa.array([""], coded.dictionary.type), coded.dictionary])
    first = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    leads = [first]
    for k in range(1, length):
        lead = np.zeros_like(first)
        same = place[k:] == place[:-k]
        lead[:len(same)][same] = first[k:][same]
        leads.append(lead)
    code = first
    for lead in leads[1:]:
        _, at, code, count = np.unique(code * len(names) + lead, return_index=True, return_inverse=True, return_counts=True)
    mixed = np.zeros(len(at), np.uint64)
    hashes = _name_hashes(names)
    for lead in leads[:-1]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[lead[at]]
    bucket = ((mixed >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    lines = pc.binary_join_element_wise(pa.array(count[order]).cast(names.type), *[names.take(pa.array(lead[at[order]])) for lead in leads], " ")
    own, begin = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.r_[begin, len(order)].astype(np.int32))
    return pa.array(own), pc.binary_join(pa.ListArray.from_arrays(ends, lines), "\n")


def _name_hashes(names: pa.Array) -> np.ndarray:
    """The same 64-bit number for a word in every process."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(n) for n in names.to_pylist()], np.uint64)


def count_windows(docs: DataFrame, length: int, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """``grp, bucket, w1 .. wN, n``: windows of ``length`` words and how often they occur, one row for each.

    Windows are counted chunk by chunk first, so a very frequent one is a few
    rows only; they travel as lines of text, a third of the size of rows.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col(f"`{group_col}`").cast("string"), F.lit("und")).alias("grp"),
                         F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.searchsorted(sizes, np.arange(CHUNK_BYTES, (sizes[-1] if len(sizes) else 0), CHUNK_BYTES)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                rows = batch.slice(begin, end - begin)
                for grp in rows.column(0).unique():
                    bucket, lines = lead_windows(rows.column(1).filter(pc.equal(rows.column(0), grp)).drop_null(), length, buckets)
                    yield pa.RecordBatch.from_arrays([pa.array([grp.as_py()] * len(bucket), pa.string()), bucket, lines.cast(pa.string())],
                                                     names=["grp", "bucket", "lines"])

    line = F.split("line", " ")
    words = [f"w{k}" for k in range(1, length + 1)]
    return (source.mapInArrow(run, "grp string, bucket int, lines string").repartition("bucket")
            .select("grp", "bucket", F.explode(F.split("lines", "\n")).alias("line"))
            .select("grp", "bucket", line[0].cast("long").alias("n"), *[line[k + 1].alias(w) for k, w in enumerate(words)])
            .groupBy("bucket", "grp", *words).agg(F.sum("n").alias("n")))


def count_phrases(windows: DataFrame, length: int, min_count: int) -> DataFrame:
    """``grp, words, phrase, f``: all phrases of up to ``length`` words that occur ``min_count`` times or more.

    The row without words holds the number of all words of the group.
    """
    names = [f"w{k}" for k in range(1, length + 1)]
    # Rare endings matter only to the sums over shorter beginnings, so they are taken together before rows travel again.
    begins = F.sum("n").over(Window.partitionBy("bucket", "grp", *names[:-1]))
    known = windows.withColumn("begins", begins)
    common = known.select("bucket", "grp", *names[:-2], F.when(F.col("begins") >= min_count, F.col(names[-2])).otherwise("").alias(names[-2]),
                          F.when(F.col("n") >= min_count, F.col(names[-1])).otherwise("").alias(names[-1]), "n")
    few = common.groupBy("bucket", "grp", *names).agg(F.sum("n").alias("n"))
    sums = few.rollup("grp", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    words = F.lit(length) - F.bit_count("left_out")
    last = F.coalesce(*[F.col(w) for w in reversed(names)], F.lit("all"))
    return (sums.where(F.col("grp").isNotNull() & (last != "") & ((F.col("f") >= min_count) | F.col("w1").isNull()))
            .select("grp", words.cast("int").alias("words"), F.concat_ws(" ", *names).alias("phrase"), "f"))


def rank_phrases(counted: DataFrame, max_words: int, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Score and rank the phrases of ``count_phrases``; see ``collocations``."""
    totals = counted.where("words = 0").select("grp", F.col("f").alias("n"))
    # A part of a phrase occurs at least as often as the phrase, so it is in the table too.
    parts = counted.where(F.col("words").between(1, max_words - 1))
    phrases = counted.where("words > 1").select("grp", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("grp", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "grp", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"))
    # Products may pass 64 bits.
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "l", "r", "longer")}
    cut = (cuts.join(parts.select("grp", F.col("phrase").alias("first"), F.col("f").alias("l")), ["grp", "first"])
           .join(parts.select("grp", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["grp", "rest"])
           .withColumn("score", F.expr("(1000000 * {a} * {a}) div ({l} * {r})".format(**exact))))
    scored = cut.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
                      i -> array_join(slice(w, i, m), ' '))))""")
    longer = (phrases.where("words > 2").select("grp", F.explode(inner).alias("phrase"), "a")
              .groupBy("grp", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["grp", "phrase"], "left")
            .where("longer is null or 100 * {longer} < {percent} * {a}".format(percent=covered_percent, **exact)))
    order = Window.partitionBy("grp").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "grp").select("grp", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each group: ``grp, rank, phrase, a, l, r, n, score``.

    ASCII letters are lower-cased; pieces end at sentence and clause marks and
    at line ends, words at spaces and tabs.  A phrase of 2 to ``max_words``
    words that occurs ``a >= min_count`` times is cut in two where
    ``score = floor(1000000 a a / (l r))`` is lowest (ties: the shorter first
    part); ``l`` and ``r`` count the parts, ``n`` all words of the group.  A
    phrase is left out if a longer one that contains it and occurs often enough
    itself has at least ``covered_percent`` percent of its occurrences.  Order:
    score, then ``a``, both descending, then the phrase.

    Null groups count as ``und``, null texts as empty; repeated rows count
    again.  Groups without phrases give no rows.  All arithmetic is exact.
    """
    windows = count_windows(docs, max_words, text_col, group_col)
    return rank_phrases(materialize(count_phrases(windows, max_words, min_count), "phrases"), max_words, covered_percent, top)
