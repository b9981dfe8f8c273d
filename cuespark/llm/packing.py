"""Pack tokenized documents into training sequences of fixed length by concatenating and cutting.

All documents form one long token stream.  The first pass tokenizes each
partition once and records every document's position within its partition;
prefix sums over the partition totals turn these into global positions.  The
second pass cuts the stream at multiples of the sequence length.  A document
that crosses a cut yields one boundary record (piece) per sequence it touches.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.worker import kept
from ..session import materialize

# How byte-level BPE vocabularies of this family split text before merging, and their one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoder(path: str) -> Callable[[str], bytes]:
    """Text to little-endian unsigned 32-bit token ids, for a ``.tiktoken`` rank file or a ``tokenizers`` JSON file.

    Both kinds of file give the same ids for one vocabulary; ranks are several times faster.
    """
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokens of each document with its place in its partition: ``doc_id, part, first, n_tokens, tokens``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType)]
                          + T.StructType.fromDDL("part int, first long, n_tokens long, tokens binary").fields)
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext

        encode = kept(("tokenizer", tokenizer_path), lambda: load_encoder(tokenizer_path))
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                tokens = [encode(text or "") + end for text in rows.column(1).to_pylist()]
                sizes = np.array([len(t) // 4 for t in tokens], np.int64)
                starts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(tokens), part, np.int32)), pa.array(starts), pa.array(sizes),
                     pa.array(tokens, pa.binary())], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of ``sequence_length`` tokens; only the last sequence may be shorter.

    One row per piece: ``doc_id``, ``doc_tokens``, ``start`` (tokens of the
    document before the piece), ``length``, ``sequence_id``, ``offset`` (place
    in the sequence) and ``token_ids`` (little-endian unsigned 32-bit ids).
    Every document ends with ``end_id``, so a null or empty text is one token.
    Rows are packed as they come: repeated rows and null ids are packed like
    any other.  An empty table gives no rows.
    """
    tokens = materialize(tokenize(docs, tokenizer_path, end_id, id_col, text_col), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass: small however large the corpus.
    shifts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    placed = tokens.join(F.broadcast(shifts), "part").select(
        "doc_id", (F.col("shift") + F.col("first")).alias("at"), F.col("n_tokens").alias("doc_tokens"), "tokens")
    n = sequence_length

    def cut(k):
        start = F.greatest(k * n, F.col("at")) - F.col("at")
        length = F.least((k + 1) * n, F.col("at") + F.col("doc_tokens")) - F.col("at") - start
        ids = F.substring("tokens", (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(start.alias("start"), length.alias("length"), k.alias("sequence_id"),
                        (F.col("at") + start - k * n).alias("offset"), ids.alias("token_ids"))

    touched = F.sequence(F.expr(f"at div {n}"), F.expr(f"(at + doc_tokens - 1) div {n}"))
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(touched, cut)))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id, n_tokens, doc_ids, token_ids``; each group is one sequence."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "token_ids")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), inside.alias("p"))
            .select("sequence_id", "n_tokens", F.col("p.doc_id").alias("doc_ids"),
                    F.expr("aggregate(p.token_ids, cast('' as binary), (a, x) -> concat(a, x))").alias("token_ids")))
