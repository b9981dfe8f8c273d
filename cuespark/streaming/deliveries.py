"""Streaming over subtitle deliveries: sources, per-path versions, validation, lemma counts, index.

Every job here is a set of Structured Streaming queries with file sinks and
checkpoints: a sink commits each micro-batch atomically in its metadata log
and the source offsets in the checkpoint say which input files are done, so
a stopped job resumes where it left off and a replayed batch is not written
twice.  ``trigger(availableNow=True)`` processes whatever has arrived and
stops; a long-running deployment uses a processing-time trigger instead.

Version tracking is ``applyInPandasWithState`` keyed by path: the state of a
path is its current delivery (arrival key and content digest), so it holds
one small record per path however many versions arrive.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import deliveries as D
from ..operators import vocabulary as V
from ..sources.srt import read_srt
from ..sources.tables import SCHEMAS


def delivery_stream(spark: SparkSession, source_dir: str, table: str = "subtitle_files",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Subtitle deliveries arriving in ``source_dir`` as a stream.

    Each ``<table>*.parquet`` there is a Parquet file or, as Spark writes
    tables, a folder of them.
    """
    reader = spark.readStream.schema(SCHEMAS["subtitle_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source_dir, f"{table}*.parquet"))


def _run(df: DataFrame, sink: str, checkpoint: str, partition_cols: list[str] | None = None) -> None:
    writer = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.start().awaitTermination()


EVENT_SCHEMA = ("path string, sub_id long, arrival_us long, digest string, event string, "
                "replaces_sub_id long")
_VERSION_STATE = "sub_id long, arrival_us long, digest string"


def _track_versions(key, batches, state):
    """Per path: ``current`` for new content, ``duplicate`` for a repeat of the current content,
    ``stale`` for an arrival older than the current one.  Rows are taken in arrival order."""
    (path,) = key
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_us", "sub_id"])
    cur = tuple(state.get) if state.exists else None
    out = []
    for r in rows.itertuples(index=False):
        sid, us = int(r.sub_id), int(r.arrival_us)
        if cur is not None and (us, sid) <= (cur[1], cur[0]):
            out.append((path, sid, us, r.digest, "stale", None))
        elif cur is not None and r.digest == cur[2]:
            out.append((path, sid, us, r.digest, "duplicate", cur[0]))
            cur = (sid, us, r.digest)
        else:
            out.append((path, sid, us, r.digest, "current", None if cur is None else cur[0]))
            cur = (sid, us, r.digest)
    state.update(cur)
    yield pd.DataFrame(out, columns=["path", "sub_id", "arrival_us", "digest", "event", "replaces_sub_id"])


def version_events(stream: DataFrame) -> DataFrame:
    """Version events of each arriving delivery (see ``_track_versions``)."""
    keyed = stream.select("path", "sub_id", F.unix_micros("received_at").alias("arrival_us"),
                          F.sha2("content", 256).alias("digest"))
    return keyed.groupBy("path").applyInPandasWithState(
        _track_versions, EVENT_SCHEMA, _VERSION_STATE, "append", GroupStateTimeout.NoTimeout)


def _dirs(out_dir: str, *names: str) -> list[str]:
    return [os.path.join(out_dir, n) for n in names]


# ---------------------------------------------------------------- validation

_FIRST_STATE = "sub_id long, arrival_us long"
_CHECK_SCHEMA = ("sub_id long, status string, has_bom boolean, crlf boolean, n_cues long, n_blocks long, "
                 "n_skipped long, empty_cues long, reversed long")


def _mark_duplicates(key, batches, state):
    """Per (path, digest): the first arrival keeps its status, later ones are duplicates."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_us", "sub_id"])
    first = tuple(state.get) if state.exists else None
    statuses = []
    for r in rows.itertuples(index=False):
        if first is None or (int(r.arrival_us), int(r.sub_id)) <= (first[1], first[0]):
            first = (int(r.sub_id), int(r.arrival_us))
            statuses.append(r.status)
        else:
            statuses.append(r.status if r.status in ("empty", "not_srt") else "duplicate")
    state.update(first)
    rows["status"] = statuses
    yield rows[["sub_id", "status", "has_bom", "crlf", "n_cues", "n_blocks", "n_skipped", "empty_cues", "reversed"]]


def validation_stream(stream: DataFrame) -> DataFrame:
    checks = D.delivery_checks(stream)
    own = (checks.select("*", D.delivery_status(checks, F.lit(False)).alias("status"))
           .withColumn("arrival_us", F.unix_micros("received_at")).drop("_blank", "received_at"))
    return own.groupBy("path", "digest").applyInPandasWithState(
        _mark_duplicates, _CHECK_SCHEMA, _FIRST_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_delivery_validation(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Validate deliveries as they arrive; quarantine bad ones from the validation sink, also as a stream."""
    checks_dir, quarantine_dir, ck = _dirs(out_dir, "validation", "quarantine", "_checkpoints")
    _run(validation_stream(delivery_stream(spark, source_dir)), checks_dir, os.path.join(ck, "validation"))
    bad = (spark.readStream.schema(_CHECK_SCHEMA).parquet(checks_dir)
           .filter(F.col("status").isin(*D.QUARANTINE_STATUSES))
           .select("sub_id", F.col("status").alias("reason"), "n_blocks", "n_skipped"))
    _run(bad, quarantine_dir, os.path.join(ck, "quarantine"))
    return spark.read.schema(_CHECK_SCHEMA).parquet(checks_dir)


# ---------------------------------------------------------------- lemma counts

_COUNT_STATE = "sub_id long, arrival_us long, digest string, lemmas array<string>, counts array<long>"
DELTA_SCHEMA = "path string, sub_id long, lemma string, delta long"


def _count_deltas(key, batches, state):
    """Per path: when a delivery with new content becomes current, emit its lemma counts minus the old ones."""
    (path,) = key
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        sid, us, dig, lem, cnt = state.get
        cur = {"sub_id": int(sid), "arrival_us": int(us), "digest": dig, "counts": dict(zip(lem, cnt))}
    else:
        cur = None
    out = []
    per_delivery = rows.groupby(["arrival_us", "sub_id", "digest"], sort=True)
    for (us, sid, dig), grp in per_delivery:
        us, sid = int(us), int(sid)
        if cur is not None and (us, sid) <= (cur["arrival_us"], cur["sub_id"]):
            continue
        if cur is not None and dig == cur["digest"]:
            cur = dict(cur, sub_id=sid, arrival_us=us)
            continue
        new = grp["lemma"].dropna().value_counts().to_dict()
        old = cur["counts"] if cur else {}
        for lemma in set(new) | set(old):
            d = int(new.get(lemma, 0)) - int(old.get(lemma, 0))
            if d:
                out.append((path, sid, lemma, d))
        cur = {"sub_id": sid, "arrival_us": us, "digest": dig, "counts": {k: int(v) for k, v in new.items()}}
    lemmas = sorted(cur["counts"])
    state.update((cur["sub_id"], cur["arrival_us"], cur["digest"], lemmas,
                  [cur["counts"][k] for k in lemmas]))
    yield pd.DataFrame(out, columns=["path", "sub_id", "lemma", "delta"])


def lemma_delta_stream(stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Signed per-lemma count changes, one set per delivery that changes its path's content.

    Tokens are parsed and matched to the lexicon in the JVM (a stream-static
    join); each delivery also sends one marker row so that a delivery with
    no content words still replaces its predecessor.
    """
    base = stream.select("sub_id", "path", "lang", "content", F.unix_micros("received_at").alias("arrival_us"),
                         F.sha2("content", 256).alias("digest"))
    cues = read_srt(base)
    toks = V.content_lemmas(V.lemmatize(cues, lexicon, keep=["path", "arrival_us", "digest"]))
    words = toks.select("path", "sub_id", "arrival_us", "digest", "lemma")
    markers = base.select("path", "sub_id", "arrival_us", "digest", F.lit(None).cast("string").alias("lemma"))
    return words.unionByName(markers).groupBy("path").applyInPandasWithState(
        _count_deltas, DELTA_SCHEMA, _COUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_lemma_counts(spark: SparkSession, source_dir: str, lexicon: DataFrame, out_dir: str) -> DataFrame:
    """Running content-lemma counts of the current version of each path; the sink holds the deltas."""
    deltas_dir, ck = _dirs(out_dir, "deltas", "_checkpoints")
    _run(lemma_delta_stream(delivery_stream(spark, source_dir), lexicon), deltas_dir, os.path.join(ck, "deltas"))
    return (spark.read.schema(DELTA_SCHEMA).parquet(deltas_dir).groupBy("lemma").agg(F.sum("delta").cast("long").alias("frequency"))
            .filter(F.col("frequency") > 0))


# ---------------------------------------------------------------- vocabulary index

_ARRIVAL_CUES = ("sub_id long, path string, lang string, cue_idx long, start_ms long, end_ms long, text string, "
                 "arrival_us long, digest string")


def arrival_cues(stream: DataFrame) -> DataFrame:
    """Parsed cues of every arriving delivery, with its arrival key and digest (row-local)."""
    base = stream.select("sub_id", "path", "lang", "content", F.unix_micros("received_at").alias("arrival_us"),
                         F.sha2("content", 256).alias("digest"))
    return read_srt(base).select(*[c.split(" ")[0] for c in _ARRIVAL_CUES.split(", ")])


def index_from_arrivals(spark: SparkSession, events: DataFrame, cues: DataFrame, lexicon: DataFrame,
                        seed: int = V.DEFAULT_SEED):
    """The lemma table of the deliveries current after all arrivals, with examples picked per arrival.

    Current: per path, the latest non-stale arrival; load order ranks those by
    ``(received_at, sub_id)``, as in the batch index.  Examples: each arrival
    that brought new content is its own batch in arrival order, so a lemma's
    example comes from the last such arrival containing it; it is mapped to
    the final id of the same cue (same path, content and cue), or null when
    that cue is no longer current.
    """
    live = events.filter(F.col("event") != "stale")
    latest = live.groupBy("path").agg(F.max(F.struct("arrival_us", "sub_id")).alias("_m")) \
        .select(F.col("_m.sub_id").alias("sub_id"), F.col("_m.arrival_us").alias("received_at"))
    final_ids = D.load_order(latest)
    final_cues = cues.join(final_ids.select("sub_id", "batch_seq"), "sub_id")
    final = V.VocabularyIndex(None, lexicon, seed, cues=final_cues.drop("arrival_us", "digest"), materialize=True)
    lemmas = final.lemmas

    applied = live.filter(F.col("event") == "current").select("sub_id", F.col("arrival_us").alias("received_at"))
    arrival_order = D.load_order(applied).select("sub_id", "batch_seq")
    arrival_cues_ = cues.join(arrival_order, "sub_id")
    per_arrival = V.VocabularyIndex(None, lexicon, seed, cues=arrival_cues_.drop("arrival_us", "digest"), materialize=True)
    cards = V.pick_card_subtitle(per_arrival.links_raw, seed)
    card_keys = (cards.join(per_arrival.subtitles_full.select(
        F.col("subtitle_id").alias("card_subtitle_id"), "path", "cue_idx", "sub_id"), "card_subtitle_id")
        .join(cues.select("sub_id", "digest").distinct(), "sub_id")
        .select("lemma", "path", "digest", "cue_idx"))
    final_keys = (final.subtitles_full.join(cues.select("sub_id", "digest").distinct(), "sub_id")
                  .select("path", "digest", "cue_idx", F.col("resolved_id").alias("_final_card")))
    mapped = card_keys.join(final_keys, ["path", "digest", "cue_idx"], "left").select("lemma", "_final_card")
    lemmas = (lemmas.drop("card_subtitle_id").join(mapped, "lemma", "left")
              .withColumnRenamed("_final_card", "card_subtitle_id").select(*V.LEMMA_COLUMNS))
    return final, lemmas


def stream_vocabulary_index(spark: SparkSession, source_dir: str, lexicon: DataFrame, out_dir: str,
                            seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Fold arriving deliveries into the index; return the lemma table after everything that has arrived.

    Two queries share the source: one appends each arrival's parsed cues
    (and quarantines deliveries with no valid block), the other its version
    event.  The lemma table is derived from what both sinks have committed
    and stored with the index tables under ``index/``.
    """
    from ..sources import index_store

    cues_dir, events_dir, quarantine_dir, ck = _dirs(out_dir, "arrival_cues", "events", "quarantine",
                                                     "_checkpoints")
    stream = delivery_stream(spark, source_dir)
    _run(arrival_cues(stream), cues_dir, os.path.join(ck, "cues"))
    _run(version_events(delivery_stream(spark, source_dir)), events_dir, os.path.join(ck, "events"))
    checks = D.delivery_checks(delivery_stream(spark, source_dir))
    bad = checks.filter(F.col("_blank") | (F.col("n_cues") == 0)).select(
        "sub_id", F.when(F.col("_blank"), F.lit("empty")).otherwise(F.lit("not_srt")).alias("reason"),
        "n_blocks", "n_skipped")
    _run(bad, quarantine_dir, os.path.join(ck, "quarantine"))
    events = spark.read.schema(EVENT_SCHEMA).parquet(events_dir)
    cues = spark.read.schema(_ARRIVAL_CUES).parquet(cues_dir)
    final, lemmas = index_from_arrivals(spark, events, cues, lexicon, seed)
    index_store.store_index(spark, os.path.join(out_dir, "index"), final.subtitles,
                            V.link_table(final.links_raw, lemmas), lemmas, mode="reset")
    return index_store.read_index(spark, os.path.join(out_dir, "index"))["lemmas"]
