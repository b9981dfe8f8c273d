"""The vocabulary index: cues, lemmas and the links between them.

Data flow, all over DataFrames::

    deliveries (with batch_seq)
      -> read_srt            cue rows
      -> build_subtitles     subtitle_id, episode, seconds, resolved_id
      -> lemmatize           one row per token, lexicon lemma, stop flag
      -> content_lemmas      alphabetic, non-stop tokens = links
      -> lemma aggregates    frequency, n_cues, first batch, example cue
      -> lemma ids           rank by (first batch, lemma)

Every per-delivery step (cue numbering, duplicate resolution) is a window
partitioned by the delivery, and links carry their cue's resolved id from
the row they were exploded from, so no join is needed between cues and
tokens.  Per-lemma counts come from hash aggregates over numbers, first per
cue, then per lemma, which keeps very frequent lemmas from landing in one
task; example cues are drawn from the links of each lemma's last delivery only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import paths
from ..functions.text import LETTERS_ONLY, nfc, tokens
from ..session import materialize as write_once
from ..sources.srt import read_srt
from .deliveries import current_deliveries
from .ranking import blocked_prefix_sum, dense_rank_by

DEFAULT_SEED = 42


# ---------------------------------------------------------------- cues

def delivery_cues(deliveries: DataFrame) -> DataFrame:
    """Cue rows of deliveries, carrying ``batch_seq`` when the deliveries have it.

    Deliveries are hash-partitioned by ``sub_id`` before parsing: the parse
    (regular expressions over whole files) runs spread over all partitions,
    and every later per-delivery step (numbering, identical-cue resolution,
    windows over a delivery's cues) finds its rows already co-located.  The
    partitions are not merged by size: words need many times the memory of
    the text they come from.
    """
    extra = ["batch_seq"] if "batch_seq" in deliveries.columns else []
    n = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return read_srt(deliveries.select("sub_id", "path", "lang", "content", *extra).repartition(n, "sub_id"))


def current_cues(subtitle_files: DataFrame, ranked: bool = True) -> DataFrame:
    """Cue rows of the current delivery of each path, with ``batch_seq`` when ``ranked``."""
    return delivery_cues(current_deliveries(subtitle_files, ranked=ranked))


def mark_repeats(cues: DataFrame) -> DataFrame:
    """Add ``last_idx``: the largest ``cue_idx`` among identical cues of the same delivery.

    The times come first, so that sorting seldom compares texts.  On cues
    straight from ``delivery_cues`` this needs no shuffle.
    """
    same_cue = Window.partitionBy("sub_id", "start_ms", "end_ms", "text")
    return cues.withColumn("last_idx", F.max("cue_idx").over(same_cue))


def cue_offsets(cues: DataFrame) -> DataFrame:
    """``(sub_id, _offset)``: the number of cues of deliveries with smaller ``batch_seq``, by a blocked running sum."""
    per_delivery = cues.groupBy("sub_id", "batch_seq").agg(F.count(F.lit(1)).alias("_n"))
    return blocked_prefix_sum(per_delivery, [], "batch_seq", "_n", "_offset").select("sub_id", "_offset")


def build_subtitles(cues: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Stored subtitle rows: dense ``subtitle_id``, episode number, times in seconds.

    ``subtitle_id = 1 + cues of deliveries with smaller batch_seq + cue_idx``.
    ``resolved_id`` is the largest id among identical cues of the same
    delivery; links point to it.  ``cues`` may have passed ``mark_repeats``
    already, and ``offsets`` may be given if they were stored.
    """
    marked = cues if "last_idx" in cues.columns else mark_repeats(cues)
    return marked.join(cue_offsets(cues) if offsets is None else offsets, "sub_id").withColumns({
        "subtitle_id": (F.col("_offset") + F.col("cue_idx") + 1).cast("long"),
        "episode_number": paths.episode_number(paths.srt_stem(F.col("path"))),
        "starts_at": (F.col("start_ms") / 1000.0).cast("double"),
        "ends_at": (F.col("end_ms") / 1000.0).cast("double"),
        "resolved_id": (F.col("_offset") + F.col("last_idx") + 1).cast("long"),
    }).drop("_offset", "last_idx")


SUBTITLE_COLUMNS = ["subtitle_id", "sub_id", "batch_seq", "cue_idx", "text", "episode_number", "starts_at", "ends_at"]


def resolve_subtitle_ids(subtitles: DataFrame) -> DataFrame:
    return subtitles.select("subtitle_id", "resolved_id")


# ---------------------------------------------------------------- tokens

def lexicon_index(lexicon: DataFrame) -> DataFrame:
    """One entry per ``(lang, lower(surface))``: the smallest lemma, lower-cased, and the stop flag."""
    return (lexicon.groupBy(F.lower("lang").alias("_lex_lang"), F.lower("surface").alias("_lex_key"))
            .agg(F.lower(F.min("lemma")).alias("_lex_lemma"), F.bool_or("is_stop").alias("_lex_stop")))


def lemmatize(cues: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``surface``, lower-cased ``lemma``, ``is_stop`` and ``in_lexicon``.

    Text is NFC-normalized, then split into maximal runs of letters and
    numbers.  The lexicon is matched on the cue's language and the
    lower-cased token; unknown tokens are their own lemma.  The lexicon side
    is a fixed dictionary, so Spark broadcasts it when its statistics say it
    is small and falls back to a shuffle join (with skew splitting) if not.
    """
    base = ["sub_id", "lang", "cue_idx", *keep]
    toks = (cues.select(*base, F.posexplode(tokens(nfc(F.col("text")))).alias("token_idx", "surface"))
            .withColumn("token_idx", F.col("token_idx").cast("long"))
            .withColumn("_key", F.lower("surface")))
    lex = lexicon_index(lexicon)
    joined = toks.join(lex, (toks["lang"] == lex["_lex_lang"]) & (toks["_key"] == lex["_lex_key"]), "left")
    return joined.select(
        *base, "token_idx", "surface",
        F.coalesce(F.col("_lex_lemma"), F.col("_key")).alias("lemma"),
        F.coalesce(F.col("_lex_stop"), F.lit(False)).alias("is_stop"),
        F.col("_lex_lemma").isNotNull().alias("in_lexicon"),
    )


def is_content_word(surface: Column, is_stop: Column) -> Column:
    return surface.rlike(LETTERS_ONLY) & ~is_stop


def content_lemmas(tokens_df: DataFrame) -> DataFrame:
    """Alphabetic, non-stop tokens; the token is tested, not its lemma.  Repeats stay."""
    return tokens_df.filter(is_content_word(F.col("surface"), F.col("is_stop")))


def index_links(subtitles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Content tokens of stored cues, each carrying its cue's ``resolved_id`` as ``subtitle_id``."""
    cues = subtitles.select("sub_id", "lang", "cue_idx", "batch_seq", "text", "resolved_id")
    toks = lemmatize(cues, lexicon, keep=["batch_seq", "resolved_id"])
    return (content_lemmas(toks)
            .select(F.col("resolved_id").alias("subtitle_id"), "lemma", "sub_id", "batch_seq", "cue_idx", "token_idx"))


# ---------------------------------------------------------------- lemmas

def card_draw(seed: int, lemma: Column, sub_id: Column, cue_idx: Column, token_idx: Column) -> Column:
    """Seeded pseudo-random draw of one link: md5 of the key joined by ``|``."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), lemma, sub_id.cast("string"), cue_idx.cast("string"),
                             token_idx.cast("string")))


def lemma_cards(links: DataFrame, last: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(lemma, card_subtitle_id)``: the link with the smallest draw in the lemma's last delivery.

    ``last`` has each lemma's largest ``batch_seq``; only links of that
    delivery are drawn.
    """
    draw = card_draw(seed, F.col("lemma"), F.col("sub_id"), F.col("cue_idx"), F.col("token_idx"))
    return (links.join(last, ["lemma", "batch_seq"])
            .groupBy("lemma").agg(F.min(F.struct(draw.alias("draw"), F.col("subtitle_id").alias("sid"))).alias("_card"))
            .select("lemma", F.col("_card.sid").cast("long").alias("card_subtitle_id")))


def lemma_stats(links: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per lemma: frequency, distinct cues, first and last batch, example cue.

    Links are dealt by cue, not by lemma, so no task gets all links of a
    frequent lemma.  The counts are written once: the example cues and the
    result both read them.
    """
    n = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_cue = (links.select("lemma", "subtitle_id", "batch_seq").repartition(n, "subtitle_id").groupBy("lemma", "subtitle_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("batch_seq").alias("_first"), F.max("batch_seq").alias("_last")))
    counts = write_once(per_cue.groupBy("lemma").agg(
        F.sum("_n").cast("long").alias("frequency"),
        F.count(F.lit(1)).cast("long").alias("n_cues"),
        F.min("_first").cast("long").alias("first_batch_seq"),
        F.max("_last").cast("long").alias("card_batch_seq")), "lemma-counts")
    cards = lemma_cards(links, counts.select("lemma", F.col("card_batch_seq").alias("batch_seq")), seed)
    return counts.join(cards, "lemma").select("lemma", "frequency", "n_cues", "first_batch_seq", "card_subtitle_id", "card_batch_seq")


def number_lemmas(stats: DataFrame, start: int = 1) -> DataFrame:
    """``lemma_id``: rank by ``(first_batch_seq, lemma)`` from ``start``."""
    return dense_rank_by(stats, ["first_batch_seq", "lemma"], "lemma_id", start=start)


LEMMA_COLUMNS = ["lemma_id", "lemma", "frequency", "n_cues", "first_batch_seq", "definition", "card_subtitle_id"]


def lemma_table(links: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    stats = number_lemmas(lemma_stats(links, seed))
    return stats.withColumn("definition", F.lit(None).cast("string")).select(*LEMMA_COLUMNS)


def link_table(links: DataFrame, lemmas: DataFrame) -> DataFrame:
    """The inverted index: one row per link with its ``lemma_id``; no deduplication."""
    return (links.join(lemmas.select("lemma", "lemma_id"), "lemma")
            .select("subtitle_id", "lemma_id", "lemma", "sub_id", "batch_seq", "cue_idx", "token_idx"))


class VocabularyIndex:
    """The three index DataFrames of a set of deliveries (which carry ``batch_seq``).

    ``cues`` may be given instead of parsing the deliveries again.  With
    ``materialize``, the parsed cues, each delivery's first id and the
    content-token links are each written once (to the shared checkpoint
    folder), so writing all three tables parses and tokenizes each delivery
    once and a lost executor does not send the job back to the raw files.
    Given ``cues`` that passed ``mark_repeats`` are taken to be stored already.
    """

    def __init__(self, deliveries: DataFrame | None, lexicon: DataFrame, seed: int = DEFAULT_SEED,
                 cues: DataFrame | None = None, materialize: bool = False):
        self.cues = cues if cues is not None else delivery_cues(deliveries)
        offsets = None
        if materialize:
            if "last_idx" not in self.cues.columns:
                self.cues = write_once(mark_repeats(self.cues), "cues")
            offsets = write_once(cue_offsets(self.cues), "cue-offsets")
        self.subtitles_full = build_subtitles(self.cues, offsets)
        links = index_links(self.subtitles_full, lexicon)
        self.links_raw = write_once(links, "links") if materialize else links
        self.seed = seed

    @property
    def subtitles(self) -> DataFrame:
        return self.subtitles_full.select(*SUBTITLE_COLUMNS)

    @cached_property
    def lemmas(self) -> DataFrame:
        return lemma_table(self.links_raw, self.seed)

    @cached_property
    def links(self) -> DataFrame:
        return link_table(self.links_raw, self.lemmas)


def current_index(subtitle_files: DataFrame, lexicon: DataFrame, seed: int = DEFAULT_SEED,
                  materialize: bool = False) -> VocabularyIndex:
    return VocabularyIndex(current_deliveries(subtitle_files), lexicon, seed, materialize=materialize)


def lemma_frequency(links: DataFrame) -> DataFrame:
    """Occurrences per lemma (a lemma twice in a cue counts twice)."""
    return links.groupBy("lemma").agg(F.count(F.lit(1)).cast("long").alias("frequency"))


def pick_card_subtitle(links: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    last = links.groupBy("lemma").agg(F.max("batch_seq").alias("batch_seq"))
    return lemma_cards(links, write_once(last, "last-deliveries"), seed)


def new_lemmas(links: DataFrame) -> DataFrame:
    """Per lemma: the first delivery (smallest ``batch_seq``) containing it."""
    first = links.groupBy("lemma").agg(F.min(F.struct("batch_seq", "sub_id")).alias("_f"))
    return first.select("lemma", F.col("_f.batch_seq").alias("batch_seq"), F.col("_f.sub_id").alias("sub_id"))


# ---------------------------------------------------------------- incremental state

def upsert_lemmas(state: DataFrame, batch_links: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Merge a later batch into a lemma table.

    New lemmas are numbered after the largest existing id by
    ``(first_batch_seq, lemma)``; ids and definitions are kept; counts add up;
    a lemma present in the batch takes the batch's example.
    """
    return merge_lemmas(state, lemma_stats(batch_links, seed))


def merge_lemmas(state: DataFrame, stats: DataFrame) -> DataFrame:
    """``upsert_lemmas`` with the ``lemma_stats`` of the batch."""
    batch = stats.select(
        "lemma", F.col("frequency").alias("_bf"), F.col("n_cues").alias("_bn"),
        F.col("first_batch_seq").alias("_bfirst"), F.col("card_subtitle_id").alias("_bcard"))
    merged = write_once(state.join(batch, "lemma", "full_outer"), "merged-lemmas")
    known = merged.filter(F.col("lemma_id").isNotNull())
    fresh = merged.filter(F.col("lemma_id").isNull())
    top = state.agg(F.coalesce(F.max("lemma_id"), F.lit(0)).alias("_top")).withColumn("_k", F.lit(1))
    fresh_ids = (dense_rank_by(fresh.select("lemma", "_bfirst"), ["_bfirst", "lemma"], "_new_rank", start=1)
                 .withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k")
                 .select("lemma", (F.col("_top") + F.col("_new_rank")).cast("long").alias("_new_id")))
    fresh = fresh.drop("lemma_id").join(fresh_ids, "lemma").withColumnRenamed("_new_id", "lemma_id")
    out = known.unionByName(fresh)
    return out.select(
        "lemma_id", "lemma",
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("_bf", F.lit(0))).cast("long").alias("frequency"),
        (F.coalesce("n_cues", F.lit(0)) + F.coalesce("_bn", F.lit(0))).cast("long").alias("n_cues"),
        F.least(F.col("first_batch_seq"), F.col("_bfirst")).cast("long").alias("first_batch_seq"),
        F.col("definition").cast("string").alias("definition"),
        F.coalesce(F.col("_bcard"), F.col("card_subtitle_id")).cast("long").alias("card_subtitle_id"),
    )


def retract_links(lemmas: DataFrame, links: DataFrame, removed_keys: DataFrame) -> DataFrame:
    """Lower lemma counts by the links of removed deliveries (``removed_keys`` has ``sub_id``).

    Lemmas stay, at 0 if need be, and keep their example.
    """
    removed = (links.join(removed_keys.select("sub_id").distinct(), "sub_id", "left_semi")
               .groupBy("lemma").agg(F.count(F.lit(1)).cast("long").alias("removed")))
    return (lemmas.join(removed, "lemma", "left")
            .select("lemma",
                    F.greatest(F.col("frequency") - F.coalesce("removed", F.lit(0)), F.lit(0)).cast("long").alias("frequency"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
                    "card_subtitle_id"))


# ---------------------------------------------------------------- concordance

def cues_of_lemma(links: DataFrame, subtitles: DataFrame, lemmas: Sequence[str] | None = None) -> DataFrame:
    """Every stored cue containing each lemma (all lemmas when ``lemmas`` is None), once per cue."""
    if lemmas is not None:
        wanted = [w.lower() for w in lemmas]
        links = links.filter(F.col("lemma").isin(*wanted))
    per_cue = links.groupBy("lemma", "subtitle_id").agg(F.count(F.lit(1)).cast("long").alias("n_occ"))
    return (per_cue.join(subtitles.select("subtitle_id", "episode_number", "starts_at", "text"), "subtitle_id")
            .select("lemma", "subtitle_id", "n_occ", "episode_number", "starts_at", "text"))


def lemmas_of_cue(links: DataFrame) -> DataFrame:
    return (links.groupBy("subtitle_id", "lemma_id", "lemma")
            .agg(F.count(F.lit(1)).cast("long").alias("n_occ")))


def top_lemmas_with_example(lemmas: DataFrame, subtitles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lemmas (ties by lemma) with their example cue."""
    top = lemmas.orderBy(F.col("frequency").desc(), F.col("lemma")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("frequency").desc(), F.col("lemma"))).cast("long"))
    examples = (subtitles.select(F.col("subtitle_id").alias("card_subtitle_id"), "episode_number", "starts_at", "text")
                .join(F.broadcast(top.select("card_subtitle_id")), "card_subtitle_id", "left_semi"))
    return (ranked.join(examples, "card_subtitle_id", "left")
            .select("rank", "lemma", "frequency", "episode_number", "starts_at", "text"))
