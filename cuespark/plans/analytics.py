"""Vocabulary and library reports over the current deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..functions.text import code_points, nfc, tokens
from ..operators import audio as A
from ..operators import intervals as I
from ..operators import lexicon_stats as S
from ..operators import media as M
from ..operators import vocabulary as V
from ..operators.deliveries import current_deliveries
from ..operators.ranking import dense_rank_by
from ..session import materialize, new_output_dir
from ..sources.tables import Tables
from .vocabulary import LINKS_CTE


def _deliveries(spark: SparkSession, tables_dir: str, ranked: bool = False) -> DataFrame:
    return current_deliveries(Tables(spark, tables_dir).subtitle_files, ranked=ranked)


def _content(spark: SparkSession, tables_dir: str, ranked: bool = False) -> DataFrame:
    """Content-token rows of the current deliveries, with path, language and lexicon match."""
    cues = V.delivery_cues(_deliveries(spark, tables_dir, ranked))
    keep = ["path", "batch_seq"] if ranked else ["path"]
    return V.content_lemmas(V.lemmatize(cues, Tables(spark, tables_dir).lexicon, keep=keep))


def top_lemmas_per_show(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return S.top_lemmas_per_show(_content(spark, tables_dir), k)


def lemma_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lemma_document_frequency(_content(spark, tables_dir))


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.unknown_words(_content(spark, tables_dir))


def detect_subtitle_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language each current delivery is really in: the one whose dictionary knows most of its words."""
    deliveries = _deliveries(spark, tables_dir)
    toks = V.delivery_cues(deliveries).select("sub_id", F.explode(tokens(nfc(F.col("text")))).alias("surface"))
    found = S.detect_languages(toks, Tables(spark, tables_dir).lexicon)
    return deliveries.select("sub_id", F.lower("lang").alias("declared")).join(found, "sub_id", "left").select(
        "sub_id", "declared", "language", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_known")])


def extend_lexicon(spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_entries: int = 5) -> DataFrame:
    """Whole job: propose a lemma for every word the lexicon lacks, by the inflection of entries with the same ending.

    Words with a rule are written as new lexicon entries to ``<out_dir>/lexicon``.
    """
    out_dir = out_dir or new_output_dir(spark, "extend-lexicon")
    lexicon = Tables(spark, tables_dir).lexicon
    unknown = S.unknown_words(_content(spark, tables_dir)).where("lang IS NOT NULL")
    proposed = materialize(S.propose_lemmas(unknown, lexicon, min_entries), "proposed-lemmas")
    last = lexicon.agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0]
    (dense_rank_by(proposed.where("support > 0"), ["lang", "surface"], "entry_id", start=last + 1)
     .select("entry_id", "lang", "surface", "lemma", F.lit(False).alias("is_stop"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "lexicon")))
    return proposed


def lexicon_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lexicon_conflicts(Tables(spark, tables_dir).lexicon)


def lemma_cooccurrence(spark: SparkSession, tables_dir: str, min_cues: int = 5) -> DataFrame:
    return S.lemma_cooccurrence(_content(spark, tables_dir), min_cues)


def bigram_frequency(spark: SparkSession, tables_dir: str, min_count: int = 3) -> DataFrame:
    return S.bigram_frequency(_content(spark, tables_dir), min_count)


def episode_vocabulary_coverage(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    return S.episode_vocabulary_coverage(_content(spark, tables_dir), n)


def lemma_frequency_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lemma_frequency_bands(_content(spark, tables_dir))


def new_words_per_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries = _deliveries(spark, tables_dir, ranked=True)
    cues = V.delivery_cues(deliveries)
    content = V.content_lemmas(V.lemmatize(cues, Tables(spark, tables_dir).lexicon, keep=["batch_seq"]))
    return S.new_words_per_delivery(content, deliveries)


def similar_subtitle_files(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    return S.similar_sets(_content(spark, tables_dir), threshold)


def approx_distinct_lemmas(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct content lemmas per show, estimated with HyperLogLog++ (relative error ``rsd``)."""
    return (S.with_show(_content(spark, tables_dir)).groupBy("show")
            .agg(F.approx_count_distinct("lemma", rsd).cast("long").alias("n_lemmas")))


def approx_top_lemmas(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Lemmas above ``share`` of all occurrences, with their counts.

    Counts come from one aggregate with a map-side partial phase, which is as
    cheap as a sketch here and exact, so nothing above the share is missed
    and nothing below it is reported.
    """
    freq = _content(spark, tables_dir).groupBy("lemma").agg(F.count(F.lit(1)).cast("long").alias("frequency"))
    total = freq.agg(F.sum("frequency").alias("_total"))
    return (freq.join(F.broadcast(total), how="inner")
            .filter(F.col("frequency") > F.lit(share) * F.col("_total")).select("lemma", "frequency"))


def approx_cue_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of cue durations per language (Greenwald-Khanna, rank error 1/accuracy)."""
    cues = V.delivery_cues(_deliveries(spark, tables_dir)).filter(F.col("end_ms") > F.col("start_ms"))
    q = F.percentile_approx((F.col("end_ms") - F.col("start_ms")).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (cues.groupBy("lang").agg(q.alias("_q"))
            .select("lang", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


FAST_CPS = 20.0


def reading_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters per second of each delivery's cues; cues above 20 per second count as fast."""
    cues = V.delivery_cues(_deliveries(spark, tables_dir)).filter(F.col("end_ms") > F.col("start_ms"))
    per_cue = cues.select("sub_id", code_points(F.regexp_replace(nfc(F.col("text")), "\n", "")).alias("_c"),
                          ((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("_s"))
    out = per_cue.groupBy("sub_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_cues"), F.sum("_c").cast("long").alias("chars"),
        F.sum("_s").cast("double").alias("seconds"),
        F.sum(F.when(F.col("_c") / F.col("_s") > FAST_CPS, 1).otherwise(0)).cast("long").alias("n_fast"))
    return out.select("sub_id", "n_cues", "chars", "seconds", (F.col("chars") / F.col("seconds")).alias("cps"),
                      "n_fast")


def library_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per show and kind: media count and size, and how many have subtitles, transcripts and valid audio."""
    t = Tables(spark, tables_dir)
    media = M.scan_media(t.media_files, ranked=False)
    ids = current_deliveries(t.subtitle_files, ranked=False).select("sub_id", "path")
    with_subs = I.media_of_deliveries(media, ids).select("file_id").distinct().withColumn("_s", F.lit(1))
    transcribed = M.with_transcript_flag(M.artifact_paths(media), t.media_files).select(
        "file_id", F.col("has_transcript").cast("int").alias("_t"))
    files, _, _ = A.validate_audio(t.audio_chunks)
    with_audio = files.select("file_id").withColumn("_a", F.lit(1))
    rows = (media.join(with_subs, "file_id", "left").join(transcribed, "file_id", "left")
            .join(with_audio, "file_id", "left").withColumn("show", paths.show(F.col("path"))))
    return rows.groupBy("show", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("n_media"),
        F.sum("size_bytes").cast("long").alias("size_bytes"),
        F.sum(F.coalesce("_s", F.lit(0))).cast("long").alias("n_with_subtitles"),
        F.sum(F.coalesce("_t", F.lit(0))).cast("long").alias("n_with_transcript"),
        F.sum(F.coalesce("_a", F.lit(0))).cast("long").alias("n_with_audio"))


# ---------------------------------------------------------------- reference SQL

_SHOW = "CASE WHEN starts_with(path, '/srv/media/') THEN nullif(regexp_extract(path, '^/srv/media/([^/]+)/', 1), '') END"

TOP_LEMMAS_PER_SHOW_SQL = "WITH " + LINKS_CTE + f"""
SELECT "show", rank, lemma, frequency FROM (
  SELECT "show", lemma, frequency,
         CAST(row_number() OVER (PARTITION BY "show" ORDER BY frequency DESC, lemma) AS BIGINT) AS rank
  FROM (SELECT {_SHOW} AS "show", lemma, CAST(count(*) AS BIGINT) AS frequency FROM content GROUP BY ALL))
WHERE rank <= 20"""

LEMMA_DOCUMENT_FREQUENCY_SQL = "WITH " + LINKS_CTE + f"""
SELECT lemma, CAST(count(*) AS BIGINT) AS frequency, CAST(count(DISTINCT sub_id) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT {_SHOW}) AS BIGINT) AS n_shows
FROM content GROUP BY lemma"""

DETECT_SUBTITLE_LANGUAGE_SQL = "WITH " + LINKS_CTE + """,
_known AS (SELECT DISTINCT lower(surface) AS word, lower(lang) AS language FROM lexicon),
_counts AS (SELECT sub_id, language, count(*) AS n FROM _tokens JOIN _known ON lower(surface) = word GROUP BY ALL),
_best AS (SELECT * FROM _counts QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY n DESC, language) = 1)
SELECT d.sub_id, lower(d.lang) AS declared, language,
       CAST((SELECT count(*) FROM _tokens t WHERE t.sub_id = d.sub_id) AS BIGINT) AS n_words, coalesce(n, 0) AS n_known
FROM current_deliveries d LEFT JOIN _best USING (sub_id)"""

UNKNOWN_WORDS_SQL = "WITH " + LINKS_CTE + """
SELECT lang, lower(surface) AS surface, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT sub_id) AS BIGINT)
       AS n_deliveries
FROM content WHERE NOT in_lexicon GROUP BY lang, lower(surface)"""

LEXICON_CONFLICTS_SQL = """
SELECT lang, lower(surface) AS surface, CAST(count(DISTINCT lower(lemma)) AS BIGINT) AS n_lemmas,
       array_to_string(list_sort(list(DISTINCT lower(lemma))), '|') AS lemmas
FROM lexicon GROUP BY lang, lower(surface) HAVING count(DISTINCT lower(lemma)) >= 2"""

LEMMA_COOCCURRENCE_SQL = "WITH " + LINKS_CTE + """,
cl AS (SELECT DISTINCT sub_id, cue_idx, lemma FROM content)
SELECT a.lemma AS lemma_a, b.lemma AS lemma_b, CAST(count(*) AS BIGINT) AS n_cues
FROM cl a JOIN cl b ON a.sub_id = b.sub_id AND a.cue_idx = b.cue_idx AND a.lemma < b.lemma
GROUP BY a.lemma, b.lemma HAVING count(*) >= 5"""

BIGRAM_FREQUENCY_SQL = "WITH " + LINKS_CTE + """
SELECT lemma AS first, second, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT lemma, lead(lemma) OVER (PARTITION BY sub_id, cue_idx ORDER BY token_idx) AS second FROM content)
WHERE second IS NOT NULL GROUP BY lemma, second HAVING count(*) >= 3"""

EPISODE_VOCABULARY_COVERAGE_SQL = "WITH " + LINKS_CTE + """,
known AS (SELECT lemma FROM (SELECT lemma, count(*) AS f FROM content GROUP BY lemma)
          ORDER BY f DESC, lemma LIMIT 2000)
SELECT sub_id, CAST(count(*) AS BIGINT) AS tokens,
       CAST(count(*) FILTER (WHERE k.lemma IS NOT NULL) AS BIGINT) AS known,
       count(*) FILTER (WHERE k.lemma IS NOT NULL) / count(*) AS coverage,
       CAST(count(DISTINCT c.lemma) FILTER (WHERE k.lemma IS NULL) AS BIGINT) AS unknown_lemmas
FROM content c LEFT JOIN known k USING (lemma) GROUP BY sub_id"""

LEMMA_FREQUENCY_BANDS_SQL = "WITH " + LINKS_CTE + """
SELECT lemma, rank, frequency,
       CAST(CASE WHEN rank <= 1000 THEN 1 WHEN rank <= 3000 THEN 2 WHEN rank <= 8000 THEN 3 ELSE 4 END AS INTEGER)
       AS band
FROM (SELECT lemma, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, lemma) AS BIGINT) AS rank
      FROM (SELECT lemma, CAST(count(*) AS BIGINT) AS frequency FROM content GROUP BY lemma))"""

NEW_WORDS_PER_EPISODE_SQL = "WITH " + LINKS_CTE + """,
firsts AS (SELECT batch_seq, count(*) AS n FROM (SELECT lemma, min(batch_seq) AS batch_seq FROM content
                                                 GROUP BY lemma) GROUP BY batch_seq)
SELECT d.sub_id, d.batch_seq, CAST(coalesce(f.n, 0) AS BIGINT) AS n_new,
       CAST(sum(coalesce(f.n, 0)) OVER (ORDER BY d.batch_seq) AS BIGINT) AS total_lemmas
FROM current_deliveries d LEFT JOIN firsts f USING (batch_seq)"""

SIMILAR_SUBTITLE_FILES_SQL = "WITH " + LINKS_CTE + """,
sets AS (SELECT DISTINCT sub_id, path, lemma FROM content),
sizes AS (SELECT sub_id, count(*) AS n FROM sets GROUP BY sub_id),
shared AS (SELECT a.sub_id AS sub_a, b.sub_id AS sub_b, count(*) AS inter FROM sets a JOIN sets b
           ON a.lemma = b.lemma AND a.sub_id < b.sub_id AND a.path <> b.path GROUP BY ALL)
SELECT sub_a, sub_b, inter / (na.n + nb.n - inter) AS jaccard
FROM shared JOIN sizes na ON na.sub_id = sub_a JOIN sizes nb ON nb.sub_id = sub_b
WHERE inter / (na.n + nb.n - inter) >= 0.8"""

APPROX_TOP_LEMMAS_SQL = "WITH " + LINKS_CTE + """
SELECT lemma, CAST(count(*) AS BIGINT) AS frequency FROM content GROUP BY lemma
HAVING count(*) > 0.001 * (SELECT count(*) FROM content)"""

READING_SPEED_SQL = "WITH " + LINKS_CTE.split(",\n_offsets AS")[0] + """
SELECT sub_id, CAST(count(*) AS BIGINT) AS n_cues, CAST(sum(c) AS BIGINT) AS chars, sum(s) AS seconds,
       sum(c) / sum(s) AS cps, CAST(count(*) FILTER (WHERE c / s > 20) AS BIGINT) AS n_fast
FROM (SELECT sub_id, length(replace(nfc_normalize(text), chr(10), '')) AS c, (end_ms - start_ms) / 1000.0 AS s
      FROM cues WHERE end_ms > start_ms)
GROUP BY sub_id"""

from .condense import VALID_AUDIO_CTE
from .media import MEDIA_CTE
from .vocabulary import CURRENT_DELIVERIES_CTE

LIBRARY_INVENTORY_SQL = "WITH " + CURRENT_DELIVERIES_CTE + ", " + MEDIA_CTE + ", " + VALID_AUDIO_CTE + rf""",
pairs AS (
  SELECT DISTINCT m.file_id FROM media m JOIN current_deliveries d
    ON m.folder = regexp_extract(d.path, '^(.*)/[^/]*$', 1)
   AND m.stem = regexp_replace(regexp_extract(d.path, '([^/]*)$', 1), '\.srt$', '')
)
SELECT {_SHOW.replace("path", "m.path")} AS "show", a.kind, CAST(count(*) AS BIGINT) AS n_media, CAST(sum(m.size_bytes) AS BIGINT) AS size_bytes,
       CAST(count(*) FILTER (WHERE a.file_id IN (SELECT file_id FROM pairs)) AS BIGINT) AS n_with_subtitles,
       CAST(count(*) FILTER (WHERE a.srt_path IN (SELECT srt_path FROM _listed)) AS BIGINT) AS n_with_transcript,
       CAST(count(*) FILTER (WHERE a.file_id IN (SELECT file_id FROM valid_audio)) AS BIGINT) AS n_with_audio
FROM artifacts a JOIN media m USING (file_id)
GROUP BY ALL"""
