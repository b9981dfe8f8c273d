"""Inputs beyond the limits of regular expressions and 32-bit sizes, and folders that share a name."""

import os
import struct

from cuespark.operators import deliveries as D
from cuespark.plans import decks
from cuespark.plans.deliveries import current_subtitle_versions, validate_subtitle_deliveries
from cuespark.sources.tables import Tables


def test_a_delivery_of_very_many_lines_is_checked(spark):
    rows = [(1, "/a/b.srt", "fr", "line\n" * 200_000, None, None)]  # made up: a page without a single cue
    files = spark.createDataFrame(rows, "sub_id long, path string, lang string, content string, written_at timestamp, received_at timestamp")
    assert [(r.status, r.n_blocks) for r in D.validate_deliveries(files).collect()] == [("not_srt", 1)]


def test_decks_of_one_name_stay_apart(spark, sf_small, scratch):
    notes = decks.make_flashcard_decks(spark, sf_small, out_dir=scratch)
    written = [d for d in os.listdir(os.path.join(scratch, "tsv")) if d.startswith("deck=")]
    assert len(written) == notes.select("deck_dir").distinct().count()


def test_jobs_write_their_tables_by_default(spark, sf_small, scratch):
    checked = validate_subtitle_deliveries(spark, sf_small, out_dir=scratch)
    bad = checked.where(checked.status.isin("empty", "not_srt")).count()
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == bad
    assert checked.count() == Tables(spark, sf_small).subtitle_files.count()
    assert current_subtitle_versions(spark, sf_small).inputFiles()
