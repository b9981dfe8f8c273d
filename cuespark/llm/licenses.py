"""Find license notices: MinHash bands over overlapping text windows, then exact shingle containment.

Templates are cut into pieces of at most 64 shingles of five words, and each
piece belongs to a level by its size.  A level's windows are wide enough that a
piece always lies inside one of them, with a known smallest similarity; the
number of bands follows from it, so that a window holding a piece shares a band
with it with a probability of at least 0.999.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.worker import kept
from .decontaminate import _WORD_BYTES
from .rows import map_texts
from .wordhash import chunks, hash_words, mix

SHINGLE = 5
# Step of each level's windows in shingles (windows are two steps wide) and the smallest piece on the level.
LEVELS = ((1, 1), (4, 2), (16, 5), (64, 17))
MISS = 1e-3
_SPACE = ~np.isin(np.arange(256), _WORD_BYTES)


def _gnu(kind: str, version: str, mark: str = ",") -> list[str]:
    """Short form, file header and title of a license of the GNU family."""
    return [f"licensed under the GNU {kind} License, version {version}",
            f"under the terms of the GNU {kind} License as published by the Free Software Foundation{mark} either version {version} of the "
            "License, or (at your option) any later version.",
            f"GNU {kind} License Version {version}, {_DATES[kind, version]}"]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    port = "International" if version == "4.0" else "Unported"
    return [f"Licensed under CC {code} {version}", f"licensed under a Creative Commons {name} {version} {port} License"]


_DATES = {("General Public", "2"): "June 1991", ("General Public", "3"): "29 June 2007", ("Affero General Public", "3"): "19 November 2007",
          ("Library General Public", "2"): "June 1991", ("Lesser General Public", "2.1"): "February 1999",
          ("Lesser General Public", "3"): "29 June 2007"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                "disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_ADVERTISING = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                    "This product includes software developed by ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")

# Common notices, as they stand in files and on pages.  Where licenses share sentences, the one whose text explains more of
# the passage is reported, so each has the clauses that tell it from its relatives.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "GPL-3.0": _gnu("General Public", "3"),
    "GPL-2.0": _gnu("General Public", "2", ";"),
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "LGPL-3.0": _gnu("Lesser General Public", "3"),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1", ";"),
    "LGPL-2.0": _gnu("Library General Public", "2", ";"),
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", _BSD + _BSD_CLAUSES],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", _BSD, _BSD + _BSD_CLAUSES + "3. " + _BSD_NAMES],
    "BSD-4-Clause": [_BSD + _BSD_CLAUSES + _BSD_ADVERTISING + "the organization. 4. " + _BSD_NAMES],
    "ISC": [
        "Released under the ISC License", "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
        "compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": [
        "Licensed under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions"],
    "BSL-1.0": [
        "under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"],
    "EPL-1.0": [
        "licensed under the Eclipse Public License 1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies "
        "this distribution"],
    "EPL-2.0": [
        "licensed under the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": [
        "Licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    **{f"CC-{code}-{version}": _creative_commons(code, name, version) for version in ("3.0", "4.0") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivs"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))},
}
for _code in ("BY-ND", "BY-NC-ND"):  # the word that version 4.0 has for it
    NOTICES[f"CC-{_code}-4.0"][1] = NOTICES[f"CC-{_code}-4.0"][1].replace("NoDerivs", "NoDerivatives")


def shingles(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every run of five words (letters and digits, ASCII case folded)."""
    folded = np.where((buf >= 65) & (buf <= 90), buf + 32, buf).astype(np.uint8)
    starts, ends, words = hash_words(folded, _SPACE)
    n = len(words) - SHINGLE + 1
    if n <= 0:
        return np.empty(0, np.uint64), starts[:0], ends[:0]
    joined = words[:n].copy()
    for k in range(1, SHINGLE):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    return mix(joined), starts[:n], ends[SHINGLE - 1:]


class TemplateIndex:
    def __init__(self, notices: dict[str, list[str]]):
        self.salt = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        self.notices, pieces = [], [[] for _ in LEVELS]
        for name, texts in notices.items():
            for text in texts:
                own = shingles(np.frombuffer(text.encode(), np.uint8))[0]
                self.notices.append((name, np.unique(own), len(own)))
                for at in range(0, len(own), LEVELS[-1][0]):
                    piece = own[at:at + LEVELS[-1][0]]
                    level = max(i for i, (_, least) in enumerate(LEVELS) if len(piece) >= least)
                    pieces[level].append((len(self.notices) - 1, at, piece))
        self.levels = []
        for (step, least), own in zip(LEVELS, pieces):
            n = math.ceil(math.log(MISS) / math.log(1 - least / (2 * step)))
            bands = []
            for salt in self.salt[:n] if own else []:
                values = np.array([(p * salt).min() for _, _, p in own], np.uint64)
                seen = np.zeros(1 << 16, bool)
                seen[(values >> np.uint64(32)).astype(np.int64) & 0xFFFF] = True
                bands.append((salt, seen, values))
            self.levels.append((step, bands, own))

    def _runs(self, hashes: np.ndarray, begin: int, notice: int, min_containment: float):
        """Runs of about the notice's length that hold enough of its shingles and do not overlap: fullest, then shortest first."""
        _, wanted, size = self.notices[notice]
        hits = np.flatnonzero(np.isin(hashes, wanted))
        values, runs = hashes[hits], []
        if len(np.unique(values)) < min_containment * len(wanted):
            return
        ends = np.searchsorted(hits, hits + math.ceil(size * 1.25))
        for i, end in enumerate(ends.tolist()):
            _, at = np.unique(values[i:end], return_index=True)
            if len(at) >= min_containment * len(wanted):
                runs.append((-len(at), int(hits[i + at.max()] - hits[i]), int(hits[i])))
        taken: list[tuple] = []
        for n, length, first in sorted(runs):
            if not any(a <= first + length and first <= b for a, b in taken):
                taken.append((first, first + length))
                yield -n / len(wanted), begin + first, begin + first + length, notice

    def find(self, hashes: np.ndarray, owner: np.ndarray, min_containment: float) -> list[tuple]:
        """``(license, first shingle, last shingle, containment)`` of every notice found; of overlapping ones that with most shingles.

        ``owner`` is the text of each shingle, in ascending order; a notice lies within one text.
        """
        candidates = set()
        for step, bands, own in self.levels:
            blocks = np.arange(0, len(hashes), step)
            for salt, seen, values in bands:
                least = hashes * salt if step == 1 else np.minimum.reduceat(hashes * salt, blocks)
                window = np.minimum(least, np.r_[least[1:], least[-1:]])
                for w in np.flatnonzero(seen[(window >> np.uint64(32)).astype(np.int64) & 0xFFFF]).tolist():
                    candidates.update((own[p][0], w * step - own[p][1], step) for p in np.flatnonzero(values == window[w]))
        found = set()
        for notice, at, step in candidates:
            begin, end = max(0, at), min(len(hashes), at + 2 * step + math.ceil(self.notices[notice][2] * 1.25))
            cuts = [begin, *(np.flatnonzero(np.diff(owner[begin:end])) + begin + 1).tolist(), end]
            for a, b in zip(cuts[:-1], cuts[1:]):
                found.update(self._runs(hashes[a:b], a, notice, min_containment))
        taken: list[tuple] = []
        for share, first, last, notice in sorted(found, key=lambda f: (-f[0] * len(self.notices[f[3]][1]), -f[0], f[1] - f[2], f[3], f[1])):
            if not any(a <= last and first <= b for _, a, b, _ in taken):
                taken.append((self.notices[notice][0], first, last, share))
        return sorted(taken, key=lambda t: t[1])


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, min_containment: float = 0.8,
                  text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per license notice found: ``row`` (the ``keep`` columns), ``license``, ``start``, ``stop``, ``containment``.

    ``start`` and ``stop`` are characters of the original text.  A notice
    counts when at least ``min_containment`` of its distinct five-word shingles
    lie together.  Documents without a notice, null and empty texts give no row.
    """
    notices = notices or NOTICES

    def compute(texts):
        index = kept(("licenses", repr(notices)), lambda: TemplateIndex(notices))
        out: list[list] = [[] for _ in texts]
        for first, _, raws, sizes in chunks(texts):
            buf = np.frombuffer(b"\n".join(raws), np.uint8)
            hashes, starts, ends = shingles(buf)
            opens = np.r_[0, np.cumsum(sizes + 1)]
            owner = np.searchsorted(opens, starts, "right") - 1
            # Shingles that run over the end of a text get a value that no notice has (not 0: it would be every minimum).
            hashes = np.where(np.searchsorted(opens, ends, "left") - 1 == owner, hashes, np.uint64(0x5DEECE66D1234567))
            for name, a, b, share in index.find(hashes, owner, min_containment) if len(hashes) else []:
                doc = int(owner[a])
                raw = raws[doc]
                begin, end = int(starts[a] - opens[doc]), int(ends[b] - opens[doc])
                start = len(raw[:begin].decode("utf-8", "ignore"))
                out[first + doc].append({"license": name, "start": start, "stop": start + len(raw[begin:end].decode("utf-8", "ignore")),
                                         "containment": share})
        return [out]

    found = map_texts(docs, compute, "found array<struct<license string, start int, stop int, containment double>>", text_col, keep)
    return found.select("row", F.inline("found"))
