"""Flashcard jobs: clip windows, complete clips, notes, stills, deck export and media rejection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..operators import audio as A
from ..operators import decks as K
from ..operators import intervals as I
from ..operators import media as M
from ..operators import translation as T
from ..operators import vocabulary as V
from ..operators.deliveries import current_deliveries
from ..operators.ranking import dense_rank_by
from ..operators.vocabulary import delivery_cues
from ..session import materialize, new_output_dir
from ..sources.srt import write_srt_files
from ..sources.tables import Tables
from ..sources.wav import write_wav_files
from .translation import latest_text

CLIP_COLUMNS = ["sub_id", "cue_idx", "deck", "start_ms", "end_ms", "mid_ms", "image_file", "audio_file", "batch"]


def _clips(spark: SparkSession, tables_dir: str, batch_size: int = K.DEFAULT_BATCH_SIZE) -> DataFrame:
    cues = delivery_cues(current_deliveries(Tables(spark, tables_dir).subtitle_files, ranked=False))
    return K.clip_windows(cues, batch_size)


def clip_windows(spark: SparkSession, tables_dir: str, batch_size: int = K.DEFAULT_BATCH_SIZE) -> DataFrame:
    return _clips(spark, tables_dir, batch_size).select(*CLIP_COLUMNS)


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.complete_clips(_clips(spark, tables_dir), Tables(spark, tables_dir).deck_assets)


def complete_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(spark, tables_dir).select("deck_dir", "cue_idx", "image_file", "audio_file")


def build_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.build_notes(_complete(spark, tables_dir))


def make_flashcard_decks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: notes of every deck, written as a table and per deck as tab-separated text, with media lists.

    Layout under ``out_dir``: ``notes/`` (Parquet, all decks), ``tsv/deck=<name>-<key>/``
    (tab-separated notes of each deck, in cue order; the key tells apart decks
    of one name in different folders) and ``media/`` (Parquet,
    one row per referenced file in order).  A deck with no notes has no rows
    and so writes nothing.  The notes table is read back.
    """
    return _write_decks(K.build_notes(_complete(spark, tables_dir)), out_dir or new_output_dir(spark, "decks"))


def fill_card_explanations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: the notes of every deck with the translation of their sentence as explanation, written as decks.

    A cue's translation counts where it kept the printed number and both times;
    of a number printed twice only the first block takes part.  Notes without a
    translation keep an empty explanation.
    """
    sources = current_deliveries(Tables(spark, tables_dir).subtitle_files, ranked=False)
    targets = latest_text(spark, tables_dir).join(sources.select("sub_id"), "sub_id", "left_semi")
    translated = T.translated_cues(T.first_blocks(sources.join(targets.select("sub_id"), "sub_id", "left_semi"), "content"),
                                   T.first_blocks(targets, "target"))
    texts = (translated.join(sources.select("sub_id", K.deck_dir_of(F.col("path")).alias("deck_dir")), "sub_id")
             .select("deck_dir", "cue_idx", "translation"))
    notes = (K.build_notes(_complete(spark, tables_dir)).join(texts, ["deck_dir", "cue_idx"], "left")
             .withColumn("explanation", F.coalesce("translation", F.lit(""))).select(*K.NOTE_COLUMNS))
    return _write_decks(notes, out_dir or new_output_dir(spark, "bilingual-decks"))


def make_vocabulary_deck(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Whole job: one deck named ``vocabulary`` with a card per word of the library, most frequent first.

    A card shows the note of one cue that holds the word: drawn from the last
    delivery that has such a cue, as the index draws its examples.  Under
    ``out_dir``: ``notes`` in card order, and ``media``, which names each file of
    the deck and the deck folder and file it is a copy of, image before audio.
    """
    out_dir = out_dir or new_output_dir(spark, "vocabulary-deck")
    t = Tables(spark, tables_dir)
    notes = materialize(fill_card_explanations(spark, tables_dir, os.path.join(out_dir, "bilingual-decks")), "notes")
    cues = V.delivery_cues(current_deliveries(t.subtitle_files)).withColumn("deck_dir", K.deck_dir_of(F.col("path")))
    links = materialize(V.content_lemmas(V.lemmatize(cues, t.lexicon, keep=["deck_dir", "batch_seq"])).select(
        "lemma", "sub_id", "batch_seq", "cue_idx", "token_idx", "deck_dir"), "content-tokens")
    draw = V.card_draw(seed, F.col("lemma"), F.col("sub_id"), F.col("cue_idx"), F.col("token_idx"))
    noted = materialize(links.join(notes.select("deck_dir", "cue_idx"), ["deck_dir", "cue_idx"], "left_semi"), "noted-tokens")
    last = materialize(noted.groupBy("lemma").agg(F.max("batch_seq").alias("batch_seq")), "last-deliveries")
    chosen = (noted.join(last, ["lemma", "batch_seq"])
              .groupBy("lemma").agg(F.min(F.struct(draw.alias("draw"), "deck_dir", "cue_idx")).alias("_m")))
    words = links.groupBy("lemma").agg(F.count(F.lit(1)).alias("frequency")).join(chosen, "lemma")
    ranked = dense_rank_by(words.withColumn("_rare", -F.col("frequency")), ["_rare", "lemma"], "card_idx")
    name = F.format_string("vocabulary_%04d", "card_idx")
    cards = ranked.select(F.col("lemma").alias("word"), "card_idx", "frequency", "_m.deck_dir", "_m.cue_idx").join(
        notes.select("deck_dir", "cue_idx", "sentence", "explanation", F.regexp_extract("image", '"(.*)"', 1).alias("image_source"),
                     F.regexp_extract("sentence_audio", r"^\[sound:(.*)\]$", 1).alias("audio_source")), ["deck_dir", "cue_idx"])
    cards = materialize(cards.withColumns({"sentence_audio": F.concat(F.lit("[sound:"), name, F.lit(".mp3]")),
                                           "image": F.concat(F.lit('<img src="'), name, F.lit('.jpg">'))}), "cards")
    columns = ["word", "card_idx", "frequency", "deck_dir", "cue_idx", "sentence", "explanation", "sentence_audio", "image"]
    ordered = cards.orderBy("card_idx")
    ordered.select(*columns).write.mode("overwrite").parquet(os.path.join(out_dir, "notes"))
    files = F.array(F.struct(F.lit(0).alias("k"), F.concat(name, F.lit(".jpg")).alias("file_name"), F.col("image_source").alias("source_name")),
                    F.struct(F.lit(1).alias("k"), F.concat(name, F.lit(".mp3")).alias("file_name"), F.col("audio_source").alias("source_name")))
    (ordered.select("card_idx", "deck_dir", F.explode(files).alias("f"))
     .select((F.col("card_idx") * 2 + F.col("f.k")).alias("pos"), "f.file_name", F.concat_ws("/", "deck_dir", "f.source_name").alias("source"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "media")))
    return cards.select(*columns)


def _write_decks(notes: DataFrame, out_dir: str) -> DataFrame:
    """Write notes as a table, per deck as text, and each deck's media list; return the notes read back."""
    spark = notes.sparkSession
    notes.write.mode("overwrite").parquet(os.path.join(out_dir, "notes"))
    stored = spark.read.parquet(os.path.join(out_dir, "notes"))
    name = F.concat_ws("-", F.regexp_extract("deck_dir", r"([^/]*)$", 1), F.substring(F.sha2("deck_dir", 256), 1, 12))
    (stored.withColumn("deck", name).repartition("deck").sortWithinPartitions("deck", "cue_idx")
     .drop("deck_dir")
     .write.mode("overwrite").partitionBy("deck")
     .option("sep", "\t").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(out_dir, "tsv")))
    K.deck_media_list(stored).write.mode("overwrite").parquet(os.path.join(out_dir, "media"))
    return stored.select(*K.NOTE_COLUMNS)


def export_deck(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each deck's ordered media list (image then audio per note); notes written per deck."""
    out_dir = out_dir or new_output_dir(spark, "export")
    make_flashcard_decks(spark, tables_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "media"))


def pick_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The still shown for each cue of a video: the first non-empty frame at or after the cue's midpoint."""
    t = Tables(spark, tables_dir)
    ids = current_deliveries(t.subtitle_files, ranked=False).select("sub_id", "path")
    videos = M.scan_media(t.media_files, ranked=False).filter(F.col("kind") == "video")
    pairs = I.media_of_deliveries(videos, ids)
    clips = pairs.join(_clips(spark, tables_dir).select("sub_id", "cue_idx", "mid_ms"), "sub_id")
    stills = t.video_stills.join(videos.select("file_id"), "file_id", "left_semi")
    return K.pick_frames(clips.join(stills.select("file_id").distinct(), "file_id", "left_semi"), stills)


def cut_flashcard_media(spark: SparkSession, tables_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Whole job: cut every cue's audio clip and still out of its media and write them as flashcard files.

    Files go to ``<out_dir>/files/<file_id>/`` under the names that notes refer
    to, so media of one stem keep apart; clips hold 16-bit PCM with a WAV
    header.  Cues that lack a clip or a still are listed in
    ``<out_dir>/incomplete``.  Returns one row per cue of each media with valid
    audio or stills.
    """
    out_dir = out_dir or new_output_dir(spark, "flashcard-media")
    folder = os.path.join(out_dir, "files")
    t = Tables(spark, tables_dir)
    media = M.scan_media(t.media_files, ranked=False)
    audio, chunks = A.valid_chunks(t.audio_chunks)
    audio = materialize(audio, "valid-audio")
    usable = audio.select("file_id").union(t.video_stills.select("file_id")).distinct()
    pairs = I.media_of_deliveries(media, current_deliveries(t.subtitle_files, ranked=False).select("sub_id", "path"))
    cues = materialize(pairs.join(usable, "file_id", "left_semi").join(_clips(spark, tables_dir), "sub_id").select(
        "file_id", "cue_idx", "start_ms", "end_ms", "mid_ms", "image_file", "audio_file"), "cues")

    spans = materialize(A.frame_ranges(cues.withColumnRenamed("cue_idx", "span_idx"), audio).where("_nf > 0").select(
        "file_id", "span_idx", "f0", "f1", F.lit(0).cast("long").alias("out_f0"), "sample_rate", "channels",
        F.concat_ws("/", "file_id", "audio_file").alias("_name"), F.col("_nf").alias("n_samples")), "spans")
    pieces = (A.cut_pieces(spans, chunks).select("file_id", "span_idx", F.col("out_f0").alias("chunk_idx"), "pcm")
              .join(spans.select("file_id", "span_idx", "sample_rate", "channels", "_name",
                                 (F.col("n_samples") * 2 * F.col("channels")).alias("data_bytes")), ["file_id", "span_idx"]))
    clips = materialize(write_wav_files(pieces, folder, overwrite, key="_name", extension=""), "written-clips")
    clips = spans.join(clips, "_name").select("file_id", F.col("span_idx").alias("cue_idx"), "n_samples", F.col("sha256").alias("audio_sha256"))

    videos = media.where("kind = 'video'").select("file_id")
    frames = K.pick_frames(cues.join(videos, "file_id", "left_semi"), t.video_stills.join(videos, "file_id", "left_semi"))
    images = (frames.select("file_id", "cue_idx", "ts_ms")
              .join(t.video_stills.dropDuplicates(["file_id", "ts_ms"]), ["file_id", "ts_ms"])
              .join(cues.select("file_id", "cue_idx", "image_file"), ["file_id", "cue_idx"]))
    images = materialize(images.withColumn("_name", F.concat_ws("/", "file_id", "image_file")), "images")
    write_srt_files(images, folder, "_name", "image", overwrite).write.parquet(os.path.join(out_dir, "written-stills"))

    made = (cues.join(images.select("file_id", "cue_idx", "ts_ms", F.sha2("image", 256).alias("image_sha256")), ["file_id", "cue_idx"], "left")
            .join(clips, ["file_id", "cue_idx"], "left")
            .select("file_id", "cue_idx", "image_file", "audio_file", "ts_ms", "image_sha256",
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"), "audio_sha256"))
    made = materialize(made, "flashcard-media")
    made.where("audio_sha256 IS NULL OR image_sha256 IS NULL").write.mode("overwrite").parquet(os.path.join(out_dir, "incomplete"))
    return made


def deck_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.deck_completeness(_clips(spark, tables_dir), t.deck_assets, current_deliveries(t.subtitle_files, ranked=False))


def still_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.still_coverage(Tables(spark, tables_dir).video_stills)


def rejected_media(spark: SparkSession, tables_dir: str, cues: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """First reason each media file cannot be condensed or carded; media without one are absent.

    The cues of the current deliveries and the valid audio files may be given if they are stored.
    """
    t = Tables(spark, tables_dir)
    media = M.scan_media(t.media_files, ranked=False).select("file_id", "folder", "stem")
    files = A.validate_audio(t.audio_chunks)[0] if files is None else files
    deliveries = current_deliveries(t.subtitle_files, ranked=False)
    pairs = I.media_of_deliveries(media, deliveries.select("sub_id", "path"))
    cues = delivery_cues(deliveries) if cues is None else cues
    with_cues = cues.select("sub_id").distinct().withColumn("_has_cues", F.lit(True))
    notes = K.build_notes(K.complete_clips(K.clip_windows(cues), t.deck_assets))
    with_notes = notes.select("deck_dir").distinct().withColumn("_has_notes", F.lit(True))
    decks = t.deck_assets.select("deck_dir").distinct().withColumn("_has_deck", F.lit(True))
    judged = (media.withColumn("deck_dir", F.concat_ws("/", "folder", F.lit("decks"), "stem"))
              .join(files.select("file_id").withColumn("_has_audio", F.lit(True)), "file_id", "left")
              .join(pairs, "file_id", "left")
              .join(with_cues, "sub_id", "left")
              .join(decks, "deck_dir", "left").join(with_notes, "deck_dir", "left"))
    reason = (F.when(F.col("_has_audio").isNull(), F.lit("missing audio"))
              .when(F.col("sub_id").isNull(), F.lit("missing subtitles"))
              .when(F.col("_has_cues").isNull(), F.lit("no cues"))
              .when(F.col("_has_deck").isNotNull() & F.col("_has_notes").isNull(), F.lit("no notes")))
    return (judged.select("file_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
            .dropDuplicates(["file_id"]))


def reject_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_media(spark, tables_dir)


# ---------------------------------------------------------------- reference SQL

from ..functions.text import WHITESPACE_CLASS as _WS
from .media import MEDIA_CTE
from .vocabulary import CURRENT_CUES_CTE

CLIPS_CTE = CURRENT_CUES_CTE + r""",
clips AS (
  SELECT sub_id, cue_idx, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.srt$', '') AS deck,
         start_ms, end_ms, (start_ms + end_ms) / 2.0 AS mid_ms,
         regexp_extract(path, '^(.*)/[^/]*$', 1) || '/decks/'
           || regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.srt$', '') AS deck_dir,
         text, path
  FROM cues
),
named AS (
  SELECT *, printf('%s_%04d.jpg', deck, cue_idx) AS image_file, printf('%s_%04d.mp3', deck, cue_idx) AS audio_file,
         CAST(cue_idx // 100 AS BIGINT) AS batch
  FROM clips
),
present AS (SELECT DISTINCT deck_dir, file_name FROM deck_assets WHERE size_bytes > 0),
complete AS (
  SELECT n.* FROM named n
  WHERE EXISTS (SELECT 1 FROM present p WHERE p.deck_dir = n.deck_dir AND p.file_name = n.image_file)
    AND EXISTS (SELECT 1 FROM present p WHERE p.deck_dir = n.deck_dir AND p.file_name = n.audio_file)
)"""

CLIP_WINDOWS_SQL = "WITH " + CLIPS_CTE + """
SELECT sub_id, cue_idx, deck, start_ms, end_ms, mid_ms, image_file, audio_file, batch FROM named"""

COMPLETE_CLIPS_SQL = "WITH " + CLIPS_CTE + """
SELECT deck_dir, cue_idx, image_file, audio_file FROM complete"""

BUILD_NOTES_SQL = "WITH " + CLIPS_CTE + f"""
SELECT deck_dir, cue_idx, regexp_extract(text, '^[{_WS}]*([^{_WS}]+)', 1) AS word, text AS sentence,
       '' AS explanation, '' AS word_audio, '[sound:' || audio_file || ']' AS sentence_audio,
       '' AS explanation_audio, '<img src="' || image_file || '">' AS image
FROM complete"""

MAKE_FLASHCARD_DECKS_SQL = BUILD_NOTES_SQL

# The ordered media list of each deck (the deck id, a CRC-32, is checked apart).
DECK_MEDIA_LIST_SQL = "WITH " + CLIPS_CTE + """
SELECT deck_dir, CAST(2 * r + k AS BIGINT) AS pos, file_name
FROM (SELECT deck_dir, row_number() OVER (PARTITION BY deck_dir ORDER BY cue_idx) - 1 AS r,
             image_file, audio_file FROM complete) c,
     LATERAL (SELECT 0 AS k, c.image_file AS file_name UNION ALL SELECT 1, c.audio_file)"""

DECK_COMPLETENESS_SQL = "WITH " + CLIPS_CTE + """,
flags AS (
  SELECT n.deck_dir,
         EXISTS (SELECT 1 FROM present p WHERE p.deck_dir = n.deck_dir AND p.file_name = n.image_file) AS i,
         EXISTS (SELECT 1 FROM present p WHERE p.deck_dir = n.deck_dir AND p.file_name = n.audio_file) AS a
  FROM named n
),
names AS (SELECT deck_dir, image_file AS file_name FROM named UNION SELECT deck_dir, audio_file FROM named),
stray AS (
  SELECT deck_dir, count(*) AS n_stray FROM (SELECT DISTINCT deck_dir, file_name FROM deck_assets) l
  WHERE NOT EXISTS (SELECT 1 FROM names m WHERE m.deck_dir = l.deck_dir AND m.file_name = l.file_name)
  GROUP BY deck_dir
)
SELECT d.deck_dir, CAST(count(i) AS BIGINT) AS n_cues,
       CAST(count(*) FILTER (WHERE i AND a) AS BIGINT) AS n_both,
       CAST(count(*) FILTER (WHERE i AND NOT a) AS BIGINT) AS n_image_only,
       CAST(count(*) FILTER (WHERE a AND NOT i) AS BIGINT) AS n_audio_only,
       CAST(count(*) FILTER (WHERE NOT i AND NOT a) AS BIGINT) AS n_none,
       CAST(coalesce(max(s.n_stray), 0) AS BIGINT) AS n_stray
FROM (SELECT DISTINCT deck_dir FROM deck_assets
      WHERE deck_dir IN (SELECT regexp_replace(path, '/([^/]*)[.]srt$', '/decks/\\1') FROM current_deliveries)) d
LEFT JOIN flags f USING (deck_dir) LEFT JOIN stray s USING (deck_dir)
GROUP BY d.deck_dir"""

STILL_COVERAGE_SQL = """
SELECT file_id, CAST(count(*) AS BIGINT) AS n_stills,
       CAST(count(*) FILTER (WHERE octet_length(image) = 0) AS BIGINT) AS n_empty,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_ms
FROM (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY file_id ORDER BY ts_ms) AS gap
      FROM (SELECT DISTINCT ON (file_id, ts_ms) * FROM video_stills))
GROUP BY file_id"""

PICK_FRAMES_SQL = "WITH " + CLIPS_CTE + ", " + MEDIA_CTE + """,
video_clips AS (
  SELECT m.file_id, n.cue_idx, n.mid_ms FROM named n
  JOIN media m ON m.kind = 'video' AND m.folder = regexp_extract(n.path, '^(.*)/[^/]*$', 1) AND m.stem = n.deck
  WHERE m.file_id IN (SELECT file_id FROM video_stills)
),
stills AS (SELECT file_id, ts_ms, octet_length(image) AS image_bytes FROM video_stills WHERE octet_length(image) > 0)
SELECT c.file_id, c.cue_idx, s.ts_ms, CAST(s.image_bytes AS BIGINT) AS image_bytes
FROM video_clips c ASOF JOIN stills s ON c.file_id = s.file_id AND c.mid_ms <= s.ts_ms"""

from .condense import VALID_AUDIO_CTE

REJECT_MEDIA_SQL = "WITH " + CLIPS_CTE + ", " + MEDIA_CTE + ", " + VALID_AUDIO_CTE + r""",
pairs AS (
  SELECT m.file_id, d.sub_id FROM media m JOIN current_deliveries d
    ON m.folder = regexp_extract(d.path, '^(.*)/[^/]*$', 1)
   AND m.stem = regexp_replace(regexp_extract(d.path, '([^/]*)$', 1), '\.srt$', '')
),
judged AS (
  SELECT m.file_id,
         CASE WHEN m.file_id NOT IN (SELECT file_id FROM valid_audio) THEN 'missing audio'
              WHEN p.sub_id IS NULL THEN 'missing subtitles'
              WHEN p.sub_id NOT IN (SELECT sub_id FROM cues) THEN 'no cues'
              WHEN m.folder || '/decks/' || m.stem IN (SELECT deck_dir FROM deck_assets)
               AND m.folder || '/decks/' || m.stem NOT IN (SELECT deck_dir FROM complete) THEN 'no notes'
         END AS reason
  FROM media m LEFT JOIN pairs p USING (file_id)
)
SELECT file_id, reason FROM judged WHERE reason IS NOT NULL"""
