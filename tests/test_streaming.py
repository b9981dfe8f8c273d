"""Streaming jobs end equal to their batch counterparts, also when input arrives in parts and jobs restart."""

import os

import pyarrow.parquet as pq
import pytest

from cuespark.plans import deliveries as BD
from cuespark.plans import streaming as ST
from cuespark.plans import vocabulary as BV
from cuespark.sources.tables import Tables
from cuespark.streaming import deliveries as S

from .conftest import data_root
from .oracle import duckdb_frame, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_lemma_counts_equal_batch_counts(spark, folder, scratch):
    got = ST.stream_lemma_counts(spark, folder, out_dir=scratch).toPandas()
    want = duckdb_frame(BV.LEMMA_FREQUENCY_SQL, folder)
    assert rows(got, ["lemma", "frequency"]) == rows(want, ["lemma", "frequency"])


def test_validation_equals_batch_validation(spark, folder, scratch):
    got = ST.stream_delivery_validation(spark, folder, out_dir=scratch).toPandas()
    want = duckdb_frame(BD.VALIDATE_SUBTITLE_DELIVERIES_SQL, folder)
    assert rows(got, ["sub_id", "status", "n_cues"]) == rows(want, ["sub_id", "status", "n_cues"])
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert quarantine == int((want["status"].isin(["empty", "not_srt"])).sum())


def test_index_equals_batch_index_except_examples(spark, folder, scratch):
    got = ST.stream_vocabulary_index(spark, folder, out_dir=scratch).toPandas()
    want = duckdb_frame(BV.BUILD_VOCABULARY_INDEX_SQL, folder)
    cols = ["lemma_id", "lemma", "frequency", "n_cues", "first_batch_seq"]
    assert rows(got, cols) == rows(want, cols)
    assert got["card_subtitle_id"].notna().any()


def _split_deliveries(folder, target):
    """Write the deliveries as two files, the later half arriving second (derived test input)."""
    table = pq.read_table(os.path.join(folder, "subtitle_files.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("sub_id", "ascending")])
    half = table.num_rows // 2
    os.makedirs(target, exist_ok=True)
    return table.slice(0, half), table.slice(half)


def test_restart_and_replay_give_the_same_counts(spark, folder, scratch):
    source = os.path.join(scratch, "source")
    first, second = _split_deliveries(folder, source)
    lexicon = Tables(spark, folder).lexicon
    out = os.path.join(scratch, "out")
    pq.write_table(first, os.path.join(source, "subtitle_files-1.parquet"))
    S.stream_lemma_counts(spark, source, lexicon, out).count()
    pq.write_table(second, os.path.join(source, "subtitle_files-2.parquet"))
    S.stream_lemma_counts(spark, source, lexicon, out).count()
    again = S.stream_lemma_counts(spark, source, lexicon, out).toPandas()
    want = duckdb_frame(BV.LEMMA_FREQUENCY_SQL, folder)
    assert rows(again, ["lemma", "frequency"]) == rows(want, ["lemma", "frequency"])


def test_restarted_index_equals_one_pass(spark, folder, scratch):
    source = os.path.join(scratch, "source")
    first, second = _split_deliveries(folder, source)
    lexicon = Tables(spark, folder).lexicon
    pq.write_table(first, os.path.join(source, "subtitle_files-1.parquet"))
    out = os.path.join(scratch, "parts")
    S.stream_vocabulary_index(spark, source, lexicon, out).count()
    pq.write_table(second, os.path.join(source, "subtitle_files-2.parquet"))
    parts = S.stream_vocabulary_index(spark, source, lexicon, out).toPandas()
    whole = S.stream_vocabulary_index(spark, folder, lexicon, os.path.join(scratch, "whole")).toPandas()
    cols = list(whole.columns)
    assert rows(parts, cols) == rows(whole, cols)


@pytest.fixture()
def table_folders(spark, sf_tiny, scratch):
    """The tables as Spark writes them: ``<table>.parquet`` is a folder of part files."""
    for name in ("subtitle_files", "lexicon"):
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch, "tables", f"{name}.parquet"))
    return os.path.join(scratch, "tables")


def test_validation_reads_tables_stored_as_folders(spark, table_folders, scratch):
    got = ST.stream_delivery_validation(spark, table_folders, out_dir=os.path.join(scratch, "out")).toPandas()
    want = BD.validate_subtitle_deliveries(spark, table_folders).toPandas()
    cols = ["sub_id", "status", "n_cues"]
    assert len(want) and rows(got, cols) == rows(want, cols)


def test_validation_of_an_empty_source_has_no_rows(spark, scratch):
    assert S.stream_delivery_validation(spark, scratch, os.path.join(scratch, "out")).count() == 0


def test_lemma_counts_read_tables_stored_as_folders(spark, table_folders, scratch):
    got = ST.stream_lemma_counts(spark, table_folders, out_dir=os.path.join(scratch, "out")).toPandas()
    want = BV.lemma_frequency(spark, table_folders).toPandas()
    assert len(want) and rows(got, ["lemma", "frequency"]) == rows(want, ["lemma", "frequency"])


def test_lemma_counts_of_an_empty_source_have_no_rows(spark, sf_tiny, scratch):
    lexicon = Tables(spark, sf_tiny).lexicon
    assert S.stream_lemma_counts(spark, scratch, lexicon, os.path.join(scratch, "out")).count() == 0
