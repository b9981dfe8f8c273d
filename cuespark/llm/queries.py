"""Corpus jobs over the tables of one folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import decontaminate, language, licenses, line_templates, logbilinear, neighbours, packing, phrases, pieces, repeats, simhash, toxicity


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in the packed training sequences, with a checksum of each piece's token ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: links at 4 or fewer differing bits."""
    grouped = simhash.group_near_copies(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return grouped.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int, doc_id: str = "doc_id"):
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and a checksum of the items found."""
    found = decontaminate.find_benchmark_passages(read_table(spark, tables_dir, "documents"),
                                                  read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    items = F.array_compact(F.array_distinct("passages.item_id"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def recurring_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing recurring line templates leaves of every document."""
    left = line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "row.text", "n_lines", "n_chars")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labels of two folds in three."""
    return toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in three are never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "row.doc_id", F.coalesce(_fold(3, "row.doc_id") == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; documents of one fold in four are never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs.where(_fold(4) != 2)), keep=["doc_id"])
    return found.select("row.doc_id", F.coalesce(_fold(4, "row.doc_id") == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "shares")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents with its place in the text."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "license", "start", "stop", "containment")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; documents of one fold in five are never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    scored = logbilinear.score_texts(docs, docs.where(_fold(5) != 1), keep=["doc_id"])
    return scored.select("row.doc_id", F.coalesce(_fold(5, "row.doc_id") == 1, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", F.coalesce(F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)"), F.lit(0)).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    tokens = pieces.encode_texts(read_table(spark, tables_dir, "documents"), piece_model_file(), keep=["doc_id"])
    return pieces.decode_ids(tokens, piece_model_file()).select(
        "row.doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in the documents of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents")).withColumnRenamed("grp", "lang")


# Counts every phrase length by itself.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, doc_id, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
places AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
counts AS (
  SELECT lang, m AS words, array_to_string(w[i:i + m - 1], ' ') AS phrase, count(*) AS f
  FROM (SELECT *, unnest(range(1, least(3, len(w) - i + 1) + 1)) AS m FROM places) GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE words = 1 GROUP BY lang),
common AS (SELECT * FROM counts WHERE f >= 10),
cuts AS (
  SELECT lang, words, phrase, f AS a, unnest(range(1, words)) AS k, string_split(phrase, ' ') AS w FROM common WHERE words > 1),
parts AS (SELECT *, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail FROM cuts),
scores AS (
  SELECT p.lang, p.words, p.phrase, a, k, h.f AS l, t.f AS r, ((1000000::HUGEINT * a * a) // (h.f::HUGEINT * t.f))::BIGINT AS score
  FROM parts p JOIN common h ON h.lang = p.lang AND h.phrase = p.head JOIN common t ON t.lang = p.lang AND t.phrase = p.tail),
lowest AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
inner_pairs AS (
  SELECT lang, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase, a AS longer FROM cuts WHERE words = 3),
longest AS (SELECT lang, phrase, max(longer) AS longer FROM inner_pairs GROUP BY ALL),
kept AS (SELECT s.* FROM lowest s LEFT JOIN longest USING (lang, phrase) WHERE longer IS NULL OR 100 * longer < 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
