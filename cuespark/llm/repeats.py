"""Remove passages that repeat an earlier document, byte for byte, with suffix arrays.

Every string of ``length`` bytes is tied to an anchor: its 16-byte part with
the smallest hash.  Equal strings have equal anchors, so only text around
anchors that several documents share can repeat.  Strings in a row with one
anchor form a slice.  The slices of an anchor meet in one task, which sorts
their suffixes in two stages: suffixes smaller than their successor are sorted
directly, the others follow from these by scanning the buckets of first bytes.
Neighbours in that order with a common prefix of ``length`` bytes are repeats.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize
from .wordhash import _powers, mix

ANCHOR = 16
BLOCK_BYTES = 2 << 20
SORT_BYTES = 4 << 20  # text sorted at once; all slices of one anchor are sorted together
ANCHORS_PER_BUCKET = 1 << 20
_STEP = 1 << 15
_NO_ID = np.iinfo(np.int64).max


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as big-endian numbers; zeros follow the text."""
    padded = np.r_[text, np.zeros(72, np.uint8)]
    return np.ndarray((len(text) + 64,), ">u8", padded.tobytes(), strides=(1,))


def _sorted_by_text(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes from each on: eight bytes at a time, and only among ties."""
    values = words[starts].astype(np.uint64)
    order = np.argsort(values)
    starts, values = starts[order], values[order]
    tied = np.flatnonzero(np.r_[False, values[1:] == values[:-1]])
    group = np.cumsum(np.r_[True, values[1:] != values[:-1]])
    for at in range(8, depth, 8):
        if not len(tied):
            break
        mark = np.zeros(len(starts), bool)
        mark[tied] = mark[tied - 1] = True
        tied = np.flatnonzero(mark)
        own, values = group[tied], words[starts[tied] + at].astype(np.uint64)
        order = np.lexsort((values, own))
        starts[tied], values = starts[tied][order], values[order]
        same = np.r_[False, (values[1:] == values[:-1]) & (own[1:] == own[:-1])]
        group = np.zeros(len(starts), np.int64)
        group[tied] = np.cumsum(~same)
        tied = tied[same]
    return starts


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of the suffixes of ``text`` (bytes) in the order of at least their first ``depth`` bytes.

    With ``wanted`` (sorted positions), suffixes that neither are wanted nor
    lead to a wanted one may be left out.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.full(n, -1)
    which = np.searchsorted(change, np.arange(n))
    inside = which < len(change)
    after[inside] = text[change[which[inside]] + 1]
    direct = np.flatnonzero(text < after)  # smaller than their successor
    if wanted is not None:
        mark = np.zeros(n + 1, bool)
        mark[np.r_[direct, n][np.searchsorted(direct, wanted)]] = True
        direct = np.flatnonzero(mark[:n])
    direct = _sorted_by_text(_words(text), direct, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    incoming: list[list[np.ndarray]] = [[] for _ in range(256)]
    incoming[text[-1]].append(np.array([n - 1]))
    order = []
    for c in range(256):
        wave = np.concatenate(incoming[c]) if incoming[c] else np.empty(0, np.int64)
        found = []
        while len(wave):  # a run of one byte induces itself from its end backwards
            found.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == c]
        bucket = np.concatenate([*found, direct[bounds[c]:bounds[c + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        first = text[before]
        before, first = before[first > c], first[first > c]
        by_byte = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by_byte])) + 1
        for part in np.split(before[by_byte], cuts) if len(before) else ():
            incoming[text[part[0]]].append(part)
    return np.concatenate(order)


def least_owner(text: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest owner of any start with the same ``length`` bytes."""
    place = np.full(len(text), -1)
    place[starts] = np.arange(len(starts))
    order = suffix_order(text, length, starts)
    order = place[order]
    order = order[order >= 0]
    words, at = _words(text), starts[order]
    same = np.ones(max(0, len(at) - 1), bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        values = words[at + offset]
        same &= values[1:] == values[:-1]
    groups = np.r_[0, np.flatnonzero(~same) + 1]
    least = np.minimum.reduceat(owners[order], groups) if len(order) else owners
    out = np.empty(len(starts), np.int64)
    out[order] = np.repeat(least, np.diff(np.r_[groups, len(order)]))
    return out


def slices(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, document, anchor hash and content hash of every slice of a block."""
    n, window = len(text), length - ANCHOR + 1
    if n < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    words = np.ndarray((n + 1,), "<u8", np.r_[text, np.zeros(16, np.uint8)].tobytes(), strides=(1,))
    anchor = np.empty(n - length + 1, np.int64)  # of the string that starts at each position
    for at in range(0, len(anchor), _STEP):  # short steps stay in the processor's cache
        size = min(_STEP, len(anchor) - at) + window - 1
        least = words[at:at + size] * np.uint64(0x9E3779B97F4A7C15) + words[at + 8:at + 8 + size] * np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(32)
        least *= np.uint64(0xD6E8FEB86659FD93)
        least &= np.uint64(0xFFFFFFFF00000000)
        least |= np.arange(size, dtype=np.uint64)
        width = 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
        anchor[at:at + _STEP] = (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + at
    edges = np.r_[bounds, bounds - length + 1]  # where a document begins, and where its last string has begun
    first = np.union1d(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, edges[(edges >= 0) & (edges < len(anchor))])
    count = np.diff(np.r_[first, len(anchor)])
    doc = np.searchsorted(bounds, first, "right") - 1
    valid = first + length <= bounds[doc + 1]
    first, count, doc = first[valid], count[valid], doc[valid]
    own = anchor[first]
    power, inverse = _powers(n + 1)
    sums = np.r_[np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[:n])]
    content = mix((sums[first + count + length - 1] - sums[first]) * inverse[first])
    return first, count, doc, mix(words[own] ^ mix(words[own + 8])), content


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts of about ``BLOCK_BYTES`` together: ``block``, ids and byte lengths of the documents, and their bytes."""
    def run(batches):
        from pyspark import TaskContext

        part, n, ids, texts, size = TaskContext.get().partitionId() << 32, 0, [], [], 0

        def block():
            return pa.RecordBatch.from_arrays([pa.array([part + n]), pa.array([ids], pa.list_(pa.int64())),
                                               pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)])],
                                              names=["block", "ids", "sizes", "text"])

        for batch in batches:
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(own)
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    n, ids, texts, size = n + 1, [], [], 0
        if ids:
            yield block()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "block long, ids array<long>, sizes array<long>, text binary")


def _bucketed(blocks: DataFrame) -> DataFrame:
    """The blocks written once as a table bucketed by block, so that later joins move only the other side."""
    spark = blocks.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (blocks.write.format("parquet").option("compression", "zstd").bucketBy(buckets, "block").sortBy("block")
     .option("path", f"{checkpoint_root(spark)}/{name}").saveAsTable(name))
    return spark.table(name)


def _read(batch: pa.RecordBatch, length: int):
    """Each block of a batch with its bytes, document bounds, ids (null: largest) and slices."""
    for i in range(batch.num_rows):
        ids = np.array([_NO_ID if x is None else x for x in batch.column(1)[i].as_py()], np.int64)
        bounds = np.r_[0, np.cumsum(np.array(batch.column(2)[i].as_py(), np.int64))]
        text = np.frombuffer(batch.column(3)[i].as_buffer(), np.uint8)
        yield i, batch.column(0)[i].as_py(), text, bounds, ids, slices(text, bounds, length)


def _anchor_lists(first_docs, anchors, buckets):
    """Distinct anchors of a block by bucket; the lowest bit tells that several of its documents hold the anchor."""
    anchors, at = np.unique(anchors, return_inverse=True)
    low, high = np.full(len(anchors), _NO_ID), np.full(len(anchors), -1)
    np.minimum.at(low, at, first_docs)
    np.maximum.at(high, at, first_docs)
    bucket = ((anchors & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    marks = (anchors >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | (low < high)
    return order, bucket[order], marks[order].astype("<u4"), at


def _shared_anchors(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each block and bucket, which of the block's anchors lie in several documents, as bits."""
    def lists(batches):
        for batch in batches:
            for _, block, _, _, _, (_, _, doc, anchor, _) in _read(batch, length):
                if len(doc):
                    _, bucket, marks, _ = _anchor_lists(doc, anchor, buckets)
                    own, at = np.unique(bucket, return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), block)),
                                                      pa.array([m.tobytes() for m in np.split(marks, at[1:])])], names=["bucket", "block", "marks"])

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        marks = [np.frombuffer(m, "<u4") for m in rows["marks"]]
        every = np.concatenate(marks)
        values, at, n = np.unique(every >> 1, return_inverse=True, return_counts=True)
        several = n > 1
        several[at[(every & 1) > 0]] = True
        bits = np.split(several[at], np.cumsum([len(m) for m in marks])[:-1])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "bits": [np.packbits(b).tobytes() for b in bits]})

    return blocks.mapInArrow(lists, "bucket long, block long, marks binary").groupBy("bucket").applyInPandas(
        judge, "block long, bucket long, bits binary")


def _shared_slices(length: int, buckets: int):
    """Distinct slices around shared anchors of each block, with the smallest and largest id that hold them."""
    def run(batches):
        for batch in batches:
            for i, block, text, _, ids, (first, count, doc, anchor, content) in _read(batch, length):
                bits = {b["bucket"]: b["bits"] for b in batch.column(4)[i].as_py() or ()}
                if not bits:
                    continue
                order, bucket, marks, at = _anchor_lists(doc, anchor, buckets)
                own, begin = np.unique(bucket, return_index=True)
                size = np.diff(np.r_[begin, len(bucket)])
                several = np.empty(len(order), bool)
                several[order] = np.concatenate([np.unpackbits(np.frombuffer(bits[b], np.uint8), count=int(k)) for b, k in zip(own, size)]) > 0
                keep = np.flatnonzero(several[at])
                if not len(keep):
                    continue
                _, one, group = np.unique(content[keep], return_index=True, return_inverse=True)
                low, high = np.full(len(one), _NO_ID), np.full(len(one), np.iinfo(np.int64).min)
                np.minimum.at(low, group, ids[doc[keep]])
                np.maximum.at(high, group, ids[doc[keep]])
                raw, chosen = text.tobytes(), keep[one]
                parts = [raw[a:b] for a, b in zip(first[chosen].tolist(), (first + count + length - 1)[chosen].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[chosen].view(np.int64)), pa.array(content[chosen].view(np.int64)), pa.array(np.full(len(one), block)),
                     pa.array(low), pa.array(high), pa.array(parts, pa.binary())], names=["anchor", "content", "block", "low", "high", "text"])
    return run


def _sort_slices(length: int):
    """Slices sorted by anchor to the starts of each that an earlier document has too: ``block, content, first, last, least``."""
    def judge(columns):
        anchor, content, block, low, high, texts = columns
        _, one, group = np.unique(content, return_index=True, return_inverse=True)
        owner = np.full(len(one), _NO_ID)
        np.minimum.at(owner, group, low)
        parts = [texts[i] for i in one]
        size = np.array([len(p) for p in parts]) + 1
        begin, count = np.cumsum(size) - size, size - length
        starts = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.frombuffer(b"\xff".join([*parts, b""]), np.uint8)  # a byte that UTF-8 never has
        least = least_owner(text, starts, np.repeat(owner, count), length)
        which = np.repeat(np.arange(len(one)), count)
        run = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (which[1:] != which[:-1])])
        own, first = which[run], starts[run] - begin[which[run]]
        last = np.r_[starts[run[1:] - 1], starts[-1:]] - begin[own]
        at = np.searchsorted(own, np.arange(len(one) + 1))
        n = np.diff(at)[group]
        rows = np.repeat(np.arange(len(group)), n)
        runs = np.repeat(at[group] - np.cumsum(n) + n, n) + np.arange(n.sum())
        told = least[run][runs] < high[rows]
        rows, runs = rows[told], runs[told]
        return pa.RecordBatch.from_arrays([pa.array(block[rows]), pa.array(content[rows]), pa.array(first[runs].astype(np.int32)),
                                           pa.array(last[runs].astype(np.int32)), pa.array(least[run][runs])],
                                          names=["block", "content", "first", "last", "least"])

    def run(batches):
        held, size = None, 0
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(5)] + [np.array(batch.column(5).to_pylist() + [None], object)[:-1]]
            held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
            size += batch.column(5).nbytes
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if size >= SORT_BYTES and last:
                yield judge([c[:last] for c in held])
                held = [c[last:] for c in held]
                size = sum(map(len, held[5]))
        if held is not None and len(held[0]):
            yield judge(held)

    return run


def _remove(length: int):
    def run(batches):
        for batch in batches:
            for i, _, text, bounds, ids, (first, count, doc, _, content) in _read(batch, length):
                cover = np.zeros(len(text) + 1, np.int64)
                told = batch.column(4)[i]
                if told.is_valid and len(told.values):
                    t = {f.name: told.values.field(f.name).to_numpy() for f in told.values.type}
                    order = np.argsort(t["content"], kind="stable")
                    keys, at = t["content"][order], content.view(np.int64)
                    begin, end = np.searchsorted(keys, at, "left"), np.searchsorted(keys, at, "right")
                    n = end - begin
                    own = np.repeat(np.arange(len(at)), n)
                    rows = order[np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())]
                    earlier = t["least"][rows] < ids[doc[own]]
                    own, rows = own[earlier], rows[earlier]
                    np.add.at(cover, first[own] + t["first"][rows], 1)
                    np.add.at(cover, first[own] + t["last"][rows] + length, -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept, spans = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    kept.append(text[a:b][~gone[a:b]].tobytes())
                    edge = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
                    spans.append([{"start": s, "stop": e} for s, e in edge.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed runs, as byte ranges of
    the UTF-8 text) and ``kept`` (the bytes left).  Strings are judged on the
    input.  Null texts are empty; null ids count as larger than all others;
    rows with equal ids never repeat each other.  ``length`` is at least 24.
    """
    if length < ANCHOR + 8:
        raise ValueError("length must be at least 24")
    blocks = _bucketed(_blocks(docs, id_col, text_col))
    total = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, math.ceil(total / (length - ANCHOR) * 2 / ANCHORS_PER_BUCKET))
    bits = (_shared_anchors(blocks, length, buckets).groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("bits")))
    found = (blocks.join(bits, "block").select("block", "ids", "sizes", "text", "bits")
             .mapInArrow(_shared_slices(length, buckets), "anchor long, content long, block long, low long, high long, text binary"))
    told = materialize(found.repartition("anchor").sortWithinPartitions("anchor")
                       .mapInArrow(_sort_slices(length), "block long, content long, first int, last int, least long"), "repeats")
    told = told.groupBy("block").agg(F.collect_list(F.struct("content", "first", "last", "least")).alias("told"))
    return (blocks.join(told, "block", "left").select("block", "ids", "sizes", "text", "told")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary"))

