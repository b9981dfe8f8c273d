"""Texts to SentencePiece ids and back, for merge-type (BPE) models.

Encoding fills a table with the last token of every prefix of the text.  That
token is unique: of all pieces that end there, exactly one fits after the last
token of the prefix before it.  An Aho-Corasick automaton finds the pieces, and
two pieces fit if merging their characters alone ends with these two pieces.
Walking the table backwards from the end of the text gives the ids.  The work
grows with the text's length, also where a text has no spaces.

Most texts consist of short stretches, such as words, that can be encoded one
by one.  Those not met before are merged many at once: each is a row of a
matrix, and a step does the best merge of every row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.worker import kept
from .rows import map_texts

SPACE = "▁"
# Stretches of up to this many characters are remembered, so many of them per worker process.
SHORT, REMEMBERED = 32, 250_000
NEVER = np.int32(2**31 - 1)  # when two pieces merge that make no piece


def splitter(symbols: Sequence[str]) -> re.Pattern:
    """A pattern for stretches of text that can be encoded one by one, as no symbol reaches over their borders.

    Vocabularies are mostly made so that a piece starts a word or lies within
    one, and holds letters or other signs but not both.
    """
    mixed = re.compile(rf"[^\W\d_][^\w{SPACE}]|[^\w{SPACE}][^\W\d_]")
    odd = re.escape("".join(sorted({c for s in symbols if mixed.search(s) for c in s if not c.isalpha()})))
    letter, other = rf"[^\W\d_{odd}]", rf"(?:[\W\d_{odd}](?<![{SPACE}\n]))"
    crossing = re.compile(f"[^{SPACE}]{SPACE}|(?s:.)\n|\n(?s:.)|{letter}{other}|{other}{letter}")
    whole = any(crossing.search(s) for s in symbols)
    return re.compile("(?s).+" if whole else f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+|\n+")


class PieceModel:
    """The vocabulary of one model file, with its encoder and decoder.

    The model must be of merge type with a piece for every byte, and must leave
    texts as they are but for one leading space; others are refused.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        names = [model.id_to_piece(i) for i in ids]
        if sum(map(model.is_byte, ids)) != 256 or any(map(model.is_unused, ids)) or model.normalize(" ﬁ  a ") != f"{SPACE * 2}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError(f"{path}: needs byte pieces, no unused pieces, and texts left as they are")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.score = {p: model.get_score(i) for i, p in enumerate(names) if not special[i]}
        of_byte = {int(p[1:-1], 16): i for i, p in enumerate(names) if model.is_byte(i)}
        self.byte_ids = np.array([of_byte[b] for b in range(256)], "<u4")
        # What an id stands for: nothing for control ids, one byte for byte pieces.
        self.surface = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.surface[model.unk_id()] = " ⁇ ".encode()
        for byte, i in of_byte.items():
            self.surface[i] = bytes([byte])
        self.id_of = {p: i for i, p in enumerate(names) if not special[i]}
        self.fitting: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @cached_property
    def symbols(self) -> list[str]:
        """Pieces, and characters that only occur inside longer pieces, as these can be left over."""
        return sorted(self.id_of.keys() | {c for p in self.id_of for c in p})

    @cached_property
    def ids(self) -> list[bytes]:
        return [np.array([self.id_of[s]], "<u4").tobytes() if s in self.id_of else self._bytes(s) for s in self.symbols]

    @cached_property
    def pieces(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, symbol in enumerate(self.symbols):
            found.add_word(symbol, (number, len(symbol)))
        found.make_automaton()
        return found

    @cached_property
    def stretches(self):
        return splitter(self.symbols).findall

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids that make a piece (sorted), the ids of these pieces, and per id the order in which pieces are made."""
        ids, n = self.id_of, len(self.surface)
        made = {ids[p[:k]] * n + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        pairs = np.array(sorted(made), np.int64)
        rank = np.full(n + 1, NEVER)
        rank[list(ids.values())] = np.unique([-self.score[p] for p in ids], return_inverse=True)[1]
        return np.r_[pairs, n * n], np.array([*map(made.get, pairs.tolist()), n], np.int32), rank

    @cached_property
    def letters(self) -> np.ndarray:
        """The id of each character that is a piece, else the number of ids."""
        found = np.full(0x110000, len(self.surface), np.int32)
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                found[ord(piece)] = i
        return found

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of the piece that two ids make, or the number of ids."""
        (pairs, made, _), n = self.merges, len(self.surface)
        key = np.where((left < n) & (right < n), left.astype(np.int64) * n + right, n * n)
        at = np.searchsorted(pairs, key)
        return np.where(pairs[at] == key, made[at], n)

    def _encode_short(self, stretches: list[str], width: int) -> None:
        """Remember the ids of stretches of at most ``width`` characters."""
        none, rank = len(self.surface), self.merges[2]
        signs = np.frombuffer("".join([s.ljust(width, "\0") for s in stretches]).encode("utf-32-le", "surrogatepass"), "<u4")
        parts = np.pad(self.letters[signs].reshape(-1, width), ((0, 0), (1, 1)), constant_values=none)
        plain = (parts < none).sum(axis=1) == np.fromiter(map(len, stretches), int, len(stretches))
        for at in np.flatnonzero(~plain).tolist():  # has characters that are no pieces
            self.known[stretches[at]] = self._encode_stretch(stretches[at])
        rows, parts = np.flatnonzero(plain), parts[plain]
        order = rank[self._join(parts[:, :-1], parts[:, 1:])]  # of merging each part with the next one
        while len(rows):
            best = order.argmin(axis=1)
            done = order[np.arange(len(rows)), best] == NEVER
            if done.any():
                ended = parts[done]
                ids, stops = ended[ended < none].astype("<u4").tobytes(), 4 * np.cumsum((ended < none).sum(axis=1))
                for row, start, stop in zip(rows[done].tolist(), [0, *stops.tolist()], stops.tolist()):
                    self.known[stretches[row]] = ids[start:stop]
                rows, parts, order, best = rows[~done], parts[~done], order[~done], best[~done]
            every = np.arange(len(rows))
            parts[every, best] = self._join(parts[every, best], parts[every, best + 1])
            left = np.ones(parts.shape, bool)
            left[every, best + 1] = False
            parts, order = (m[left[:, -m.shape[1]:]].reshape(len(rows), m.shape[1] - 1) for m in (parts, order))
            for at in (best - 1, best):
                order[every, at] = rank[self._join(parts[every, at], parts[every, at + 1])]

    def _bytes(self, text: str) -> bytes:
        return self.byte_ids[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].tobytes()

    def fits(self, before: str, after: str) -> bool:
        """Whether the characters of both, merged best score first and leftmost first, end as ``before, after``."""
        parts, score = [*before, *after], self.score
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                value = score.get(parts[i] + parts[i + 1])
                if value is not None and (best is None or value > best):
                    best, at = value, i
            if best is None:
                return parts == [x for x in (before, after) if x]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _encode_stretch(self, text: str) -> bytes:
        last: list[int | None] = [None] * len(text)
        fitting, symbols, n = self.fitting, self.symbols, len(self.symbols)
        for end, (symbol, size) in self.pieces.iter(text):
            if last[end] is None:
                before = last[end - size] if end >= size else None
                pair = symbol if before is None else (before + 1) * n + symbol
                fit = fitting.get(pair)
                if fit is None:
                    fit = fitting[pair] = self.fits("" if before is None else symbols[before], symbols[symbol])
                if fit:
                    last[end] = symbol
        found, at = [], len(text) - 1
        while at >= 0:
            symbol = last[at]
            found.append(self._bytes(text[at]) if symbol is None else self.ids[symbol])
            at -= 1 if symbol is None else len(symbols[symbol])
        return b"".join(reversed(found))

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """Per text, little-endian unsigned 32-bit ids between the begin and end ids."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        known, found = self.known, []
        for first in range(0, len(texts), 512):
            if len(known) > REMEMBERED:
                known.clear()
            if len(self.fitting) > 2 * REMEMBERED:
                self.fitting.clear()
            split = [self.stretches(SPACE + t.replace(" ", SPACE)) if t else () for t in texts[first:first + 512]]
            fresh = sorted(set().union(*split).difference(known), key=len)
            start = 0
            for width in (SHORT // 4, SHORT // 2, SHORT):
                stop = bisect_right(fresh, width, key=len)
                self._encode_short(fresh[start:stop], width)
                start = stop
            known.update((s, self._encode_stretch(s)) for s in fresh[start:])
            found += [b"".join([begin, *map(known.__getitem__, stretches), end]) for stretches in split]
            for stretch in fresh[start:]:
                del known[stretch]
        return found

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes | None) -> str:
        """The text of such ids, without the leading space that encoding adds."""
        surface = self.surface
        raw = b"".join([surface[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def load_model(path: str) -> PieceModel:
    """The model of a file, read once per process."""
    return kept(("pieces", path), lambda: PieceModel(path))


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document as ``row`` (a struct of the ``keep`` columns, by default all) and ``token_ids``.

    The ids are little-endian unsigned 32-bit integers with the begin and end
    ids around them.  A null or empty text has these two alone.  Repeated rows
    are encoded like any other; an empty table gives no rows.  ``model_path``
    must be readable on every executor.
    """
    def run(texts):
        model = load_model(model_path)
        return [model.encode_all(texts)]

    return map_texts(docs, run, "token_ids binary", text_col, keep)


def decode_ids(tokens: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with one more column, the text of its ids; null ids give an empty text.

    A column of that name is replaced.  The texts are those given to
    ``encode_texts``, except that the model's own space sign (U+2581) comes
    back as a space.
    """
    rest = [F.col(f"`{c}`") for c in tokens.columns if c.lower() != text_col.lower()]
    source = tokens.select(*rest, F.col(f"`{ids_col}`").alias("__ids"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(text_col, T.StringType())])

    def run(batches):
        model = load_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = pa.array([model.decode(ids) for ids in rows.column(rows.num_columns - 1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], texts], names=schema.names)

    return source.mapInArrow(run, schema)
