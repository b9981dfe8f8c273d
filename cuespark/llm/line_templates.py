"""Drop lines whose template recurs across documents, found with a fixed-depth template tree.

A line is routed by its number of tokens and its first tokens to a leaf; tokens
with digits count as variable where at least half of the line is words.  Within
a leaf, lines that agree in most tokens share a template whose differing tokens
become variable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .wordhash import chunks, hash_words, mix

_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_LETTER = (np.arange(256) | 32 >= 97) & (np.arange(256) | 32 <= 122) | (np.arange(256) >= 128)


def parse_lines(texts: list[str | None], depth: int):
    """For each line with tokens: text index, line number, leaf, and its tokens as 16-bit marks (0: variable)."""
    for first, count, raws, sizes in chunks(texts):
        buf = np.frombuffer(b"\n".join(raws), np.uint8)
        starts, ends, hashes = hash_words(buf)
        if not len(starts):
            continue
        breaks = np.flatnonzero(buf == 10)
        line = np.searchsorted(breaks, starts)
        at = np.r_[0, np.flatnonzero(np.diff(line)) + 1, len(line)]
        begin, n = at[:-1], np.diff(at)
        digits, letters = (np.r_[0, np.cumsum(kind[buf])] for kind in (_DIGIT, _LETTER))
        numeric = digits[ends] > digits[starts]
        words = np.add.reduceat(~numeric & (letters[ends] > letters[starts]), begin, dtype=np.int64)
        # In a line of mostly numbers, such as a table row, they are the content.
        hashes = np.where(numeric & np.repeat(words * 2 >= n, n), np.uint64(0), hashes | np.uint64(1))
        leaf = mix(n.astype(np.uint64) + np.uint64(1))
        for k in range(depth):
            token = np.where(n > k, hashes[np.minimum(begin + k, len(hashes) - 1)], np.uint64(7))
            leaf = mix(leaf * np.uint64(0x100000001B3) + token)
        opens = np.r_[0, np.cumsum(sizes + 1)[:-1]]  # where each text begins
        doc = np.searchsorted(opens, starts[begin], "right") - 1
        number = line[begin] - np.searchsorted(breaks, opens)[doc]
        yield first + doc, number, leaf, at, (hashes >> np.uint64(48)).astype("<u2")


def _line_rows(depth: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for doc, number, leaf, at, marks in parse_lines(batch.column(2).to_pylist(), depth):
                tokens = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer((at * 2).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(marks))])
                at_doc = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at_doc), batch.column(1).take(at_doc), pa.array(number.astype(np.int32)),
                     pa.array(leaf.view(np.int64)), tokens], names=["doc_key", "doc_id", "line", "leaf", "tokens"])
    return run


class Leaf:
    """Templates of the distinct lines of one leaf.

    A line joins a template when the fixed tokens that both have equal make up
    the share ``similarity`` of the whole line, and also of the tokens after
    the first ``depth``, which all lines of the leaf have in common.  Variable
    tokens match nothing, so a template keeps that share of fixed tokens.
    """

    def __init__(self, n: int, similarity: float, depth: int):
        self.similarity, self.depth, self.count = similarity, depth, 0
        differ = int((n - depth) * (1 - similarity) + 1e-9)
        # Of one part more than tokens may differ, a line and its template have one in common.
        self.cuts = np.linspace(depth, n, differ + 2).astype(int).tolist() if differ > 0 else []
        self.templates: list[np.ndarray] = []
        self.having: dict[tuple[int, bytes], list[int]] = {}

    def name(self, tokens: bytes) -> int:
        """Number of the template of a line that was not seen before."""
        if self.cuts:
            marks = np.frombuffer(tokens, "<u2")
            parts = [(a, tokens[2 * a:2 * b]) for a, b in zip(self.cuts[:-1], self.cuts[1:])]
            near = sorted({t for part in parts for t in self.having.get(part, ())})
            if near:
                equal = (np.stack([self.templates[t] for t in near]) == marks) & (marks != 0)
                share = np.minimum(equal.mean(axis=1), equal[:, self.depth:].mean(axis=1))
                best = int(share.argmax())
                if share[best] >= self.similarity:
                    self.templates[near[best]] = np.where(equal[best], marks, 0).astype("<u2")
                    return near[best]
            for part in parts:
                self.having.setdefault(part, []).append(self.count)
            self.templates.append(marks)
        self.count += 1
        return self.count - 1


def assign_templates(similarity: float, depth: int):
    """Distinct lines sorted by leaf to their templates; a line alone in its leaf is its own template."""
    def run(batches: Iterator[pa.RecordBatch]):
        last, leaf = None, None  # the leaf that the previous batch ended in, and its templates
        for batch in batches:
            leaves, tokens = batch.column(0).to_numpy(), batch.column(1)
            names = np.zeros(len(leaves), np.int32)
            bounds = np.r_[0, np.flatnonzero(leaves[1:] != leaves[:-1]) + 1, len(leaves)]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if leaves[start] != last:
                    leaf = None
                    if end - start == 1 and end < len(leaves):
                        continue
                for i in range(start, end):
                    line = tokens[i].as_py()
                    leaf = leaf or Leaf(len(line) // 2, similarity, depth)
                    names[i] = leaf.name(line)
            last = leaves[-1] if len(leaves) else last
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(names), *batch.columns[2:]],
                                             names=["leaf", "tokens", "template", *batch.schema.names[2:]])
    return run


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, similarity: float = 0.8, depth: int = 4,
                         id_col: str = "doc_id", text_col: str = "text", long_line: int = 20) -> DataFrame:
    """The documents with recurring lines removed from all but the first document (smallest id) that holds them.

    A template recurs when at least ``min_docs`` documents hold it.  Of lines
    with ``long_line`` tokens or more, which hardly meet by chance, two
    documents are enough if all but their numbers is equal.  Returns
    ``row`` (the input row with the shorter text), ``n_lines`` dropped and
    ``n_chars`` removed.  Every document stays, if need be with an empty text;
    null and empty texts stay as they are.  Rows equal in id and text count as
    one document; documents with a null id never count as the first.
    """
    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc_key", T.LongType()), T.StructField("doc_id", id_type),
                           *T.StructType.fromDDL("line int, leaf long, tokens binary").fields])
    lines = materialize(docs.select(key.alias("doc_key"), F.col(f"`{id_col}`").alias("doc_id"),
                                    F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(_line_rows(depth), schema), "lines")
    lines = lines.withColumn("kind", F.xxhash64("leaf", "tokens"))
    kinds = lines.groupBy("leaf", "tokens").agg(F.count(F.lit(1)).alias("n"), F.min("doc_key").alias("low"),
                                                F.max("doc_key").alias("high"), F.min("doc_id").alias("first_doc"))
    schema = T.StructType([*T.StructType.fromDDL("leaf long, tokens binary, template int").fields, *kinds.schema.fields[2:]])
    assigned = materialize(kinds.repartition("leaf").sortWithinPartitions("leaf", "tokens")
                           .mapInArrow(assign_templates(similarity, depth), schema)
                           .withColumn("kind", F.xxhash64("leaf", "tokens"))
                           .withColumn("copied", (F.octet_length("tokens") >= 2 * long_line) & (F.col("low") != F.col("high")))
                           .drop("tokens"), "templates")
    def later(first):
        return F.coalesce(F.col("doc_id") != F.col(first), F.col(first).isNotNull())

    # Occurrences bound the number of documents from above, so this leaves few lines to count documents for.
    likely = (assigned.groupBy("leaf", "template")
              .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("first_doc").alias("first_doc"),
                   F.max("copied").alias("any_copied"))
              .where((F.col("n") >= min_docs) & (F.col("low") != F.col("high")) | F.col("any_copied")).select("leaf", "template", "first_doc"))
    likely = assigned.select("leaf", "template", "kind", F.when(F.col("copied"), F.col("first_doc")).alias("first_copy")).join(likely, ["leaf", "template"])
    held = materialize(lines.select("kind", "doc_key", "doc_id", "line").join(likely, "kind").groupBy("leaf", "template", "doc_key")
                       .agg(F.first("doc_id").alias("doc_id"), F.first("first_doc").alias("first_doc"), F.collect_set("line").alias("lines"),
                            F.collect_set(F.when(later("first_copy"), F.col("line"))).alias("copies")), "held")
    recurring = held.groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs)
    dropped = (held.join(recurring, ["leaf", "template"], "left")
               .select("doc_key", F.when(F.col("docs").isNotNull() & later("first_doc"), F.col("lines")).otherwise(F.col("copies")).alias("lines"))
               .where(F.size("lines") > 0).groupBy("doc_key").agg(F.flatten(F.collect_list("lines")).alias("lines")))
    return _without_lines(docs, key, dropped, text_col)


def _without_lines(docs: DataFrame, key, dropped: DataFrame, text_col: str) -> DataFrame:
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row, key.alias("doc_key")).join(dropped, "doc_key", "left").select("row", "lines")
    place = docs.columns.index(text_col)
    schema = T.StructType([joined.schema["row"], *T.StructType.fromDDL("n_lines int, n_chars long").fields])

    def run(batches):
        for batch in batches:
            rows, drop = batch.column(0), batch.column(1).to_pylist()
            texts, removed = rows.field(place).to_pylist(), np.zeros(len(drop), np.int64)
            for i, gone in enumerate(drop):
                if gone:
                    gone, before = set(gone), len(texts[i])
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
                    removed[i] = before - len(texts[i])
            columns = [rows.field(i) if i != place else pa.array(texts, rows.type.field(i).type) for i in range(rows.type.num_fields)]
            new = pa.StructArray.from_arrays(columns, fields=list(rows.type))
            yield pa.RecordBatch.from_arrays([new, pa.array([len(d or ()) for d in drop], pa.int32()), pa.array(removed)],
                                             names=schema.names)

    return joined.mapInArrow(run, schema)
