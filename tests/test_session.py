"""Tables that jobs write for themselves, and what they leave on disk."""

import os

import pytest
from pyspark.sql import functions as F

from cuespark.operators import deliveries as D
from cuespark.plans import vocabulary
from cuespark.session import checkpoint_root, in_short_tasks


def _tables(spark, label):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "cuespark-materialized")
    return {n for n in os.listdir(folder) if n.startswith(label)} if os.path.isdir(folder) else set()


@pytest.mark.parametrize("job", [vocabulary.link_lemmas, vocabulary.lemmas_of_cue, vocabulary.top_lemmas_with_example])
def test_index_jobs_parse_deliveries_once(spark, sf_tiny, job):
    assert not [f for f in job(spark, sf_tiny).inputFiles() if "subtitle_files" in f]


def test_tables_are_read_in_several_tasks_per_core(spark, scratch):
    spark.range(1600).repartition(32).write.parquet(f"{scratch}/rows")
    cores, before = spark.sparkContext.defaultParallelism, dict(spark.conf.getAll)
    tasks = in_short_tasks(lambda s: s.read.parquet(f"{scratch}/rows").rdd.getNumPartitions())(spark)
    assert tasks >= min(32, 4 * cores) and dict(spark.conf.getAll) == before


def test_update_counts_the_words_of_a_load_once(spark, sf_tiny, scratch):
    labels = ("added-links", "load-lemmas", "lemma-counts")
    before = [_tables(spark, label) for label in labels]
    vocabulary.update_vocabulary_index(spark, sf_tiny, out_dir=scratch)
    assert [len(_tables(spark, label) - old) for label, old in zip(labels, before)] == [0, 1, 2]


def test_unusable_deliveries_are_those_that_validation_rejects(spark):
    # Invented deliveries: one cue, none, white space only, a block without a time line, and a repeat of that.
    texts = ["1\n00:00:01,000 --> 00:00:02,000\nHi", "", " \r\n\n", "1\nno time\n\nmore", "1\nno time\n\nmore"]
    files = (spark.createDataFrame([(i, "/a.srt", t, i) for i, t in enumerate(texts)], "sub_id long, path string, content string, s long")
             .withColumn("received_at", F.timestamp_seconds("s")))
    got = {tuple(r) for r in D.unusable_deliveries(files).collect()}
    assert got == {tuple(r) for r in D.quarantined(D.validate_deliveries(files)).collect()}
    assert got == {(1, "empty", 0, 0), (2, "empty", 0, 0), (3, "not_srt", 2, 2), (4, "not_srt", 2, 2)}
