"""Steps that several jobs share do their heavy work once, and on no more rows than they need."""
from cuespark.operators import vocabulary as V
from cuespark.plans import condense, vocabulary
from cuespark.sources.tables import Tables

LINKS = "subtitle_id long, lemma string, sub_id long, batch_seq long, cue_idx long, token_idx long"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _links(spark):
    rows = [(1, "chat", 10, 0, 0, 0), (1, "chat", 10, 0, 0, 1), (2, "chien", 10, 0, 1, 0), (3, "chat", 11, 1, 0, 0)]
    return spark.createDataFrame(rows, LINKS)


def test_examples_are_drawn_from_the_last_delivery_only(spark):
    cards = V.pick_card_subtitle(_links(spark))
    assert {tuple(r) for r in cards.collect()} == {("chat", 3), ("chien", 2)}
    plan = _plan(cards)
    assert 0 <= plan.index("md5") < plan.index("Join")


def test_lemma_counts(spark):
    got = {tuple(r) for r in V.lemma_stats(_links(spark)).collect()}
    assert got == {("chat", 3, 2, 0, 3, 1), ("chien", 1, 1, 0, 2, 0)}


def test_merged_lemmas_are_stored(spark, sf_tiny):
    merged = vocabulary.upsert_lemmas(spark, sf_tiny)
    assert merged.inputFiles() and "Join" not in _plan(merged)


def test_retracted_deliveries_are_stored(spark, sf_tiny, monkeypatch):
    stored, write = [], vocabulary.materialize
    monkeypatch.setattr(vocabulary, "materialize", lambda df, label: stored.append(write(df, label)) or stored[-1])
    vocabulary.retract_links(spark, sf_tiny)
    files = Tables(spark, sf_tiny).subtitle_files
    assert stored and stored[-1].count() == files.count() - files.select("path").distinct().count()


def test_parsed_deliveries_stay_spread(spark, sf_tiny):
    cues = V.delivery_cues(Tables(spark, sf_tiny).subtitle_files)
    assert cues.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_condensing_parses_deliveries_once(spark, sf_tiny, scratch, monkeypatch):
    calls, parse = [], V.read_srt
    monkeypatch.setattr(V, "read_srt", lambda df: calls.append(1) or parse(df))
    condense.condense_media_audio(spark, sf_tiny, out_dir=scratch)
    assert len(calls) == 1
