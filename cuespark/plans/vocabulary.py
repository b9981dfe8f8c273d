"""Subtitle and vocabulary jobs over the corpus tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import deliveries as D
from ..operators import vocabulary as V
from ..operators.study import study_rounds
from ..session import in_short_tasks, materialize, new_output_dir
from ..sources import index_store
from ..sources.srt import read_srt as parse_deliveries
from ..sources.srt import render_srt, write_srt_files
from ..sources.tables import Tables


def read_srt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cue rows of every subtitle delivery."""
    return parse_deliveries(Tables(spark, tables_dir).subtitle_files)


def write_srt(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              overwrite: bool = False) -> DataFrame:
    """Normalized SubRip text of each current delivery with cues; files written when ``out_dir`` is given."""
    cues = V.current_cues(Tables(spark, tables_dir).subtitle_files, ranked=False)
    docs = render_srt(cues)
    if out_dir is not None:
        write_srt_files(docs.withColumn("_name", F.concat(F.col("sub_id").cast("string"), F.lit(".srt"))),
                        out_dir, "_name", overwrite=overwrite).count()
    return docs


def number_cues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SRT numbers (from 1) and asset indexes (from 0) of cues in time order per delivery."""
    cues = V.current_cues(Tables(spark, tables_dir).subtitle_files, ranked=False)
    w = Window.partitionBy("sub_id").orderBy("start_ms", "end_ms", "cue_idx")
    return cues.select("sub_id", "cue_idx", F.row_number().over(w).cast("long").alias("srt_number")) \
        .withColumn("asset_idx", F.col("srt_number") - 1)


def build_subtitles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.current_index(Tables(spark, tables_dir).subtitle_files, Tables(spark, tables_dir).lexicon).subtitles


def resolve_subtitle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.resolve_subtitle_ids(V.build_subtitles(V.current_cues(t.subtitle_files)))


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.lemmatize(V.current_cues(t.subtitle_files, ranked=False), t.lexicon) \
        .select("sub_id", "cue_idx", "token_idx", "surface", "lemma", "is_stop")


def _content(spark: SparkSession, tables_dir: str, ranked: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    keep = ["batch_seq", "path"] if ranked else ["path"]
    toks = V.lemmatize(V.current_cues(t.subtitle_files, ranked=ranked), t.lexicon, keep=keep)
    return V.content_lemmas(toks)


def content_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _content(spark, tables_dir).select("sub_id", "batch_seq", "cue_idx", "token_idx", "surface", "lemma")


def lemma_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.lemma_frequency(_content(spark, tables_dir, ranked=False))


def new_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.new_lemmas(_content(spark, tables_dir))


def _index(spark: SparkSession, tables_dir: str, seed: int = V.DEFAULT_SEED) -> V.VocabularyIndex:
    """The index of the current deliveries; cues and links are written once, as ids and counts read them again."""
    t = Tables(spark, tables_dir)
    return V.current_index(t.subtitle_files, t.lexicon, seed, materialize=True)


def link_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _index(spark, tables_dir).links


def pick_card_subtitle(spark: SparkSession, tables_dir: str, seed: int = V.DEFAULT_SEED) -> DataFrame:
    return V.pick_card_subtitle(_index(spark, tables_dir, seed).links_raw, seed)


def vocabulary_lemmas(spark: SparkSession, tables_dir: str, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """The lemma table of the current deliveries, computed without writing it."""
    return _index(spark, tables_dir, seed).lemmas


def cues_of_lemma(spark: SparkSession, tables_dir: str, lemmas: Sequence[str] | None = None) -> DataFrame:
    idx = _index(spark, tables_dir)
    return V.cues_of_lemma(idx.links_raw, idx.subtitles, lemmas)


def lemmas_of_cue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.lemmas_of_cue(_index(spark, tables_dir).links)


def top_lemmas_with_example(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    idx = _index(spark, tables_dir)
    return V.top_lemmas_with_example(idx.lemmas, idx.subtitles, k)


def upsert_lemmas(spark: SparkSession, tables_dir: str, cut: str | None = None,
                  seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Lemma table of deliveries received before ``cut``, merged with the batch received at or after it.

    Without ``cut`` the instant is the median arrival time of the current
    deliveries, computed by Spark.
    """
    t = Tables(spark, tables_dir)
    deliveries = D.current_deliveries(t.subtitle_files)
    idx = V.VocabularyIndex(deliveries, t.lexicon, seed, materialize=True)
    # Deliveries are ranked by arrival, so those before the cut are the first of them.
    arrived = F.unix_micros("received_at")
    cut_us = (deliveries.agg(F.percentile_approx(arrived, 0.5, 10000)).first()[0] if cut is None
              else F.unix_micros(F.lit(cut).cast("timestamp")))
    n_early = deliveries.where(arrived < cut_us).count()
    state = V.lemma_table(idx.links_raw.where(F.col("batch_seq") < n_early), seed)
    merged = V.upsert_lemmas(state, idx.links_raw.where(F.col("batch_seq") >= n_early), seed)
    return materialize(merged.select("lemma_id", "lemma", "frequency", "n_cues", "definition", "card_subtitle_id"), "lemmas")


def retract_links(spark: SparkSession, tables_dir: str, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Index over every delivery, each its own batch; retract the links of superseded ones."""
    t = Tables(spark, tables_dir)
    ids = t.subtitle_files.select("sub_id", "path", "received_at")
    every = t.subtitle_files.join(D.load_order(ids).select("sub_id", "batch_seq"), "sub_id")
    idx = V.VocabularyIndex(every, t.lexicon, seed, materialize=True)
    current = D.current_delivery_ids(t.subtitle_files).select("sub_id")
    removed = materialize(ids.select("sub_id").join(current, "sub_id", "left_anti"), "superseded-deliveries")
    return V.retract_links(idx.lemmas, idx.links_raw, removed)


def extend_index(spark: SparkSession, root: str, load: DataFrame, paths: DataFrame, lexicon: DataFrame,
                 seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Fold a load of current deliveries into the stored index at ``root`` as one committed batch.

    Each delivery replaces the stored one of its path (``paths`` has ``sub_id``
    and ``path`` of every delivery).  Only the load is parsed; stored cues and
    links of replaced deliveries are subtracted.  Returns ``lemma, added,
    removed``.  Deliveries that are stored already are left out, so applying a
    load again changes nothing.
    """
    stored = index_store.read_index(spark, root)
    known = materialize(stored["subtitles"].select("sub_id").distinct(), "stored-deliveries")
    load = load.join(known, "sub_id", "left_anti")
    replaced = (known.join(paths.select("sub_id", "path"), "sub_id")
                .join(load.select("path", F.col("sub_id").alias("_new")), "path").select("sub_id").distinct())
    replaced = materialize(replaced, "replaced-deliveries")
    top = stored["subtitles"].agg(F.coalesce(F.max("subtitle_id"), F.lit(0)), F.coalesce(F.max("batch_seq"), F.lit(-1))).first()
    order = D.load_order(load.select("sub_id", "received_at")).select("sub_id", (F.col("batch_seq") + top[1] + 1).alias("batch_seq"))
    idx = V.VocabularyIndex(load.drop("batch_seq").join(order, "sub_id"), lexicon, seed, materialize=True)
    links = idx.links_raw.withColumn("subtitle_id", F.col("subtitle_id") + top[0])
    removed = materialize(stored["links"].join(replaced, "sub_id", "left_semi").groupBy("lemma").agg(
        F.count(F.lit(1)).alias("removed"), F.count_distinct("subtitle_id").alias("_cues")), "removed-links")
    state = (stored["lemmas"].join(removed, "lemma", "left")
             .withColumn("frequency", F.col("frequency") - F.coalesce("removed", F.lit(0)))
             .withColumn("n_cues", F.col("n_cues") - F.coalesce("_cues", F.lit(0))).select(*V.LEMMA_COLUMNS))
    batch = materialize(V.lemma_stats(links, seed), "load-lemmas")
    added = batch.select("lemma", F.col("frequency").alias("added"))
    changed = added.join(removed.drop("_cues"), "lemma", "full_outer")
    if not (added.isEmpty() and replaced.isEmpty()):
        lemmas = materialize(V.merge_lemmas(state, batch), "lemmas")
        subtitles = idx.subtitles.withColumn("subtitle_id", F.col("subtitle_id") + top[0])
        index_store.store_index(spark, root, subtitles, V.link_table(links, lemmas), lemmas, mode="extend", removed=replaced)
    return changed


def plan_study_order(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """Whole job: the words beyond the ``n`` most frequent, in rounds, each met in a cue whose other words are known.

    Lemmas that no round teaches have a null ``round`` and no sentence.
    """
    t = Tables(spark, tables_dir)
    cues = materialize(V.build_subtitles(V.current_cues(t.subtitle_files)), "subtitles")
    words = materialize(V.content_lemmas(V.lemmatize(cues, t.lexicon, keep=["subtitle_id"])).select("subtitle_id", "lemma"), "words")
    frequency = V.lemma_frequency(words)
    known = frequency.orderBy(F.desc("frequency"), "lemma").limit(n).select("lemma")
    unknown = materialize(frequency.join(known, "lemma", "left_anti"), "unknown-lemmas")
    learned = study_rounds(words.join(unknown.select("lemma"), "lemma", "left_semi").distinct())
    return (unknown.join(learned, "lemma", "left").join(cues.select("subtitle_id", "text"), "subtitle_id", "left")
            .select("lemma", "frequency", "round", F.coalesce("n_sentences", F.lit(0)).cast("long").alias("n_sentences"),
                    "subtitle_id", "text"))


UPDATE_CUT = "2026-04-28 00:00:00"


@in_short_tasks
def update_vocabulary_index(spark: SparkSession, tables_dir: str, cut: str = UPDATE_CUT, out_dir: str | None = None,
                            seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Whole job: store the index of deliveries received before ``cut``, then fold in those received from then on.

    Returns every lemma of the updated index with its counts and what the load
    added and removed.  Loaded deliveries without a valid block are written to
    ``<out_dir>/quarantine`` with the reason.
    """
    out_dir = out_dir or new_output_dir(spark, "update-index")
    root = os.path.join(out_dir, "index")
    t = Tables(spark, tables_dir)
    early = F.col("received_at") < F.lit(cut).cast("timestamp")
    idx = V.VocabularyIndex(D.current_deliveries(t.subtitle_files.where(early)), t.lexicon, seed, materialize=True)
    index_store.store_index(spark, root, idx.subtitles, idx.links, idx.lemmas, mode="reset")
    load = D.current_deliveries(t.subtitle_files, ranked=False).where(~early)
    D.unusable_deliveries(load).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    changed = extend_index(spark, root, load, t.subtitle_files, t.lexicon, seed)
    return (index_store.read_index(spark, root)["lemmas"].join(changed, "lemma", "left")
            .select("lemma_id", "lemma", "frequency", "n_cues", F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))


def _store_current(spark: SparkSession, root: str, t: Tables, mode: str, seed: int) -> None:
    """Store the index of the current deliveries; ``extend`` parses only those that are not stored yet."""
    if mode == "extend":
        extend_index(spark, root, D.current_deliveries(t.subtitle_files, ranked=False), t.subtitle_files, t.lexicon, seed)
        return
    idx = V.VocabularyIndex(D.current_deliveries(t.subtitle_files), t.lexicon, seed, materialize=True)
    index_store.store_index(spark, root, idx.subtitles, idx.links, idx.lemmas, mode=mode)


@in_short_tasks
def build_vocabulary_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           mode: str = "reset", seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Whole job: current deliveries to the stored index; returns the committed lemma table.

    Writes ``subtitles``, ``links`` and ``lemmas`` as one committed batch
    and a ``quarantine`` table of current deliveries without a valid block.
    The returned lemmas are read back from the committed tables.
    """
    out_dir = out_dir or new_output_dir(spark, "vocabulary-index")
    t = Tables(spark, tables_dir)
    D.unusable_deliveries(D.current_deliveries(t.subtitle_files, ranked=False)).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    _store_current(spark, os.path.join(out_dir, "index"), t, mode, seed)
    return index_store.read_index(spark, os.path.join(out_dir, "index"))["lemmas"].select(*V.LEMMA_COLUMNS)


@in_short_tasks
def store_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "reset") -> DataFrame:
    """Store the index of the current deliveries and report the committed row counts."""
    out_dir = out_dir or new_output_dir(spark, "store-index")
    _store_current(spark, out_dir, Tables(spark, tables_dir), mode, V.DEFAULT_SEED)
    return index_store.table_counts(spark, out_dir)


NUMBER_CUES_SQL_BODY = """
SELECT sub_id, cue_idx, CAST(row_number() OVER (PARTITION BY sub_id ORDER BY start_ms, end_ms, cue_idx) AS BIGINT)
       AS srt_number,
       CAST(row_number() OVER (PARTITION BY sub_id ORDER BY start_ms, end_ms, cue_idx) - 1 AS BIGINT) AS asset_idx
FROM cues"""


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over views named after the corpus tables.  They restate
# each query's result in plain SQL (window functions over whole tables), so
# tests can compare the distributed plans above against an independent
# single-node evaluation on small data.

# Whitespace stripped from cue text, the same class as functions.text.
_WS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_TIME = r"(\d{2}):(\d{2}):(\d{2}),(\d{3})"
# A whole SubRip block, consuming its blank-line separator.
_BLOCK = r"(?s)\d+ *\n" + _TIME + r"\s*-->\s*" + _TIME + r"[^\S\n]*\n.*?(?:\n\n|\z)"
_BLOCK_HEAD = r"(?s)^\d+ *\n" + _TIME + r"\s*-->\s*" + _TIME + r"[^\S\n]*\n"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _ms_sql(block: str, first_group: int) -> str:
    g = first_group
    parts = [f"CAST(regexp_extract({block}, '{_BLOCK_HEAD}', {g + i}) AS BIGINT)" for i in range(4)]
    return f"({parts[0]} * 3600000 + {parts[1]} * 60000 + {parts[2]} * 1000 + {parts[3]})"


# Current delivery of each path and its load order.
CURRENT_DELIVERIES_CTE = """
current_deliveries AS (
  SELECT sub_id, path, lang, content, received_at,
         CAST(row_number() OVER (ORDER BY received_at, sub_id) - 1 AS BIGINT) AS batch_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY received_at DESC, sub_id DESC) AS rn
        FROM subtitle_files)
  WHERE rn = 1
)"""

# Cue rows of the current deliveries (the SubRip block rules).
CURRENT_CUES_CTE = CURRENT_DELIVERIES_CTE + f""",
_blocks AS (
  SELECT sub_id, path, lower(lang) AS lang, batch_seq,
         unnest(b) AS block, CAST(generate_subscripts(b, 1) - 1 AS BIGINT) AS cue_idx
  FROM (SELECT *, regexp_extract_all(
          {_strip_sql("replace(regexp_replace(content, '^\\x{FEFF}', ''), chr(13) || chr(10), chr(10))")},
          '{_BLOCK}', 0) AS b
        FROM current_deliveries)
),
cues AS (
  SELECT sub_id, path, lang, batch_seq, cue_idx,
         {_ms_sql("block", 1)} AS start_ms,
         {_ms_sql("block", 5)} AS end_ms,
         {_strip_sql(f"regexp_replace(block, '{_BLOCK_HEAD}', '')")} AS text
  FROM _blocks
)"""

# Stored subtitle rows with dense ids and resolved ids.
SUBTITLES_CTE = CURRENT_CUES_CTE + """,
_offsets AS (
  SELECT sub_id, coalesce(sum(n) OVER (ORDER BY batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS off
  FROM (SELECT sub_id, batch_seq, count(*) AS n FROM cues GROUP BY sub_id, batch_seq)
),
_numbered AS (
  SELECT c.*, CAST(o.off + c.cue_idx + 1 AS BIGINT) AS subtitle_id,
         regexp_replace(regexp_extract(c.path, '([^/]*)$', 1), '\\.srt$', '') AS stem,
         c.start_ms / 1000.0 AS starts_at, c.end_ms / 1000.0 AS ends_at
  FROM cues c JOIN _offsets o USING (sub_id)
),
subtitles AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(stem, '[0-9]+') THEN coalesce(TRY_CAST(stem AS BIGINT), 0) ELSE 0 END
                 AS BIGINT) AS episode_number,
         max(subtitle_id) OVER (PARTITION BY sub_id, text, start_ms, end_ms) AS resolved_id
  FROM _numbered
)"""

# Tokens with their lexicon lemma, content occurrences, lemma ids and links.
LINKS_CTE = SUBTITLES_CTE + """,
_lex AS (
  SELECT lower(lang) AS lex_lang, lower(surface) AS lex_key, lower(min(lemma)) AS lex_lemma,
         bool_or(is_stop) AS lex_stop
  FROM lexicon GROUP BY lower(lang), lower(surface)
),
_tokens AS (
  SELECT sub_id, path, lang, batch_seq, cue_idx, resolved_id,
         unnest(t) AS surface, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS token_idx
  FROM (SELECT *, regexp_extract_all(nfc_normalize(text), '[\\p{L}\\p{N}]+', 0) AS t FROM subtitles)
),
lemmatized AS (
  SELECT t.*, coalesce(l.lex_lemma, lower(t.surface)) AS lemma, coalesce(l.lex_stop, false) AS is_stop,
         l.lex_lemma IS NOT NULL AS in_lexicon
  FROM _tokens t LEFT JOIN _lex l ON t.lang = l.lex_lang AND lower(t.surface) = l.lex_key
),
content AS (
  SELECT * FROM lemmatized WHERE regexp_full_match(surface, '\\p{L}+') AND NOT is_stop
),
_lemma_first AS (
  SELECT lemma, min(batch_seq) AS first_batch_seq FROM content GROUP BY lemma
),
lemma_ids AS (
  SELECT lemma, first_batch_seq,
         CAST(row_number() OVER (ORDER BY first_batch_seq, lemma) AS BIGINT) AS lemma_id
  FROM _lemma_first
),
links AS (
  SELECT c.resolved_id AS subtitle_id, i.lemma_id, c.lemma, c.sub_id, c.batch_seq, c.cue_idx, c.token_idx
  FROM content c JOIN lemma_ids i USING (lemma)
),
_draws AS (
  SELECT lemma, subtitle_id, batch_seq,
         md5(concat_ws('|', '42', lemma, CAST(sub_id AS VARCHAR), CAST(cue_idx AS VARCHAR),
                       CAST(token_idx AS VARCHAR))) AS draw
  FROM links
),
cards AS (
  SELECT lemma, arg_min(subtitle_id, draw) AS card_subtitle_id
  FROM (SELECT *, max(batch_seq) OVER (PARTITION BY lemma) AS last_seq FROM _draws)
  WHERE batch_seq = last_seq GROUP BY lemma
),
lemma_table AS (
  SELECT i.lemma_id, i.lemma, CAST(count(*) AS BIGINT) AS frequency,
         CAST(count(DISTINCT l.subtitle_id) AS BIGINT) AS n_cues, CAST(i.first_batch_seq AS BIGINT) AS first_batch_seq,
         CAST(NULL AS VARCHAR) AS definition, c.card_subtitle_id
  FROM links l JOIN lemma_ids i USING (lemma) JOIN cards c USING (lemma)
  GROUP BY i.lemma_id, i.lemma, i.first_batch_seq, c.card_subtitle_id
)"""

READ_SRT_SQL = "WITH " + CURRENT_CUES_CTE.replace("FROM current_deliveries)", "FROM (SELECT *, 0 AS batch_seq FROM subtitle_files))") + """
SELECT sub_id, path, lang, cue_idx, start_ms, end_ms, text FROM cues"""

BUILD_SUBTITLES_SQL = "WITH " + SUBTITLES_CTE + """
SELECT subtitle_id, sub_id, batch_seq, cue_idx, text, episode_number, starts_at, ends_at FROM subtitles"""

RESOLVE_SUBTITLE_IDS_SQL = "WITH " + SUBTITLES_CTE + """
SELECT subtitle_id, resolved_id FROM subtitles"""

LEMMATIZE_SQL = "WITH " + LINKS_CTE + """
SELECT sub_id, cue_idx, token_idx, surface, lemma, is_stop FROM lemmatized"""

CONTENT_LEMMAS_SQL = "WITH " + LINKS_CTE + """
SELECT sub_id, batch_seq, cue_idx, token_idx, surface, lemma FROM content"""

LEMMA_FREQUENCY_SQL = "WITH " + LINKS_CTE + """
SELECT lemma, CAST(count(*) AS BIGINT) AS frequency FROM content GROUP BY lemma"""

NEW_LEMMAS_SQL = "WITH " + LINKS_CTE + """
SELECT lemma, CAST(min(batch_seq) AS BIGINT) AS batch_seq, arg_min(sub_id, batch_seq) AS sub_id
FROM content GROUP BY lemma"""

LINK_LEMMAS_SQL = "WITH " + LINKS_CTE + """
SELECT subtitle_id, lemma_id, lemma, sub_id, batch_seq, cue_idx, token_idx FROM links"""

PICK_CARD_SUBTITLE_SQL = "WITH " + LINKS_CTE + """
SELECT lemma, card_subtitle_id FROM cards"""

BUILD_VOCABULARY_INDEX_SQL = "WITH " + LINKS_CTE + """
SELECT lemma_id, lemma, frequency, n_cues, first_batch_seq, definition, card_subtitle_id FROM lemma_table"""

LEMMAS_OF_CUE_SQL = "WITH " + LINKS_CTE + """
SELECT subtitle_id, lemma_id, lemma, CAST(count(*) AS BIGINT) AS n_occ FROM links
GROUP BY subtitle_id, lemma_id, lemma"""

CUES_OF_LEMMA_SQL = "WITH " + LINKS_CTE + """
SELECT l.lemma, l.subtitle_id, CAST(count(*) AS BIGINT) AS n_occ, s.episode_number, s.starts_at, s.text
FROM links l JOIN subtitles s USING (subtitle_id)
GROUP BY l.lemma, l.subtitle_id, s.episode_number, s.starts_at, s.text"""

TOP_LEMMAS_WITH_EXAMPLE_SQL = "WITH " + LINKS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, lemma) AS BIGINT) AS rank, lemma, frequency,
       s.episode_number, s.starts_at, s.text
FROM (SELECT * FROM lemma_table ORDER BY frequency DESC, lemma LIMIT 100) t
LEFT JOIN subtitles s ON s.subtitle_id = t.card_subtitle_id"""

NUMBER_CUES_SQL = "WITH " + CURRENT_CUES_CTE + NUMBER_CUES_SQL_BODY

# Every delivery as its own batch in arrival order, with the links of superseded ones removed.
RETRACT_LINKS_SQL = "WITH " + LINKS_CTE.replace("  WHERE rn = 1\n", "") + """,
_current AS (
  SELECT sub_id FROM (SELECT sub_id, row_number() OVER (PARTITION BY path ORDER BY received_at DESC, sub_id DESC)
                             AS rn FROM subtitle_files) WHERE rn = 1
),
_removed AS (SELECT lemma, count(*) AS removed FROM links WHERE sub_id NOT IN (SELECT sub_id FROM _current)
             GROUP BY lemma)
SELECT t.lemma, CAST(greatest(t.frequency - coalesce(r.removed, 0), 0) AS BIGINT) AS frequency,
       CAST(coalesce(r.removed, 0) AS BIGINT) AS removed, t.card_subtitle_id
FROM lemma_table t LEFT JOIN _removed r USING (lemma)"""
