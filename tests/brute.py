"""Plain-Python restatements of the interval, audio and voice-activity rules, for small inputs."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict


def merge(intervals):
    """intervals: list of (start, end, tie) -> list of (start, end, n) merging strict overlaps."""
    spans = []
    for start, end, _ in sorted(intervals, key=lambda x: (x[0], x[2])):
        if spans and start < spans[-1][1]:
            s, e, n = spans[-1]
            spans[-1] = (s, max(e, end), n + 1)
        else:
            spans.append((start, end, 1))
    return spans


def valid_audio(chunk_rows):
    """chunk_rows: dicts of audio_chunks -> {file_id: (rate, channels, pcm bytes)} for valid files."""
    by_file = defaultdict(dict)
    for r in chunk_rows:
        by_file[r["file_id"]][r["chunk_idx"]] = r
    out = {}
    for fid, chunks in by_file.items():
        def mode(key):
            c = Counter(ch[key] for ch in chunks.values())
            return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        rate, channels = mode("sample_rate"), mode("channels")
        ok = True
        pos = 0
        for k in range(max(chunks) + 1):
            ch = chunks.get(k)
            if ch is None or ch["sample_rate"] != rate or ch["channels"] != channels \
                    or len(ch["pcm"]) % (2 * channels) or ch["start_sample"] != pos:
                ok = False
                break
            pos += len(ch["pcm"]) // (2 * channels)
        if ok:
            out[fid] = (rate, channels, b"".join(bytes(chunks[k]["pcm"]) for k in range(max(chunks) + 1)))
    return out


def timeline(spans, duration_ms):
    """Clamp and place spans: list of (span_idx, start, end, out_start, out_end)."""
    out, pos = [], 0
    for idx, (s, e, _) in enumerate(spans):
        if s >= duration_ms:
            continue
        e = min(e, duration_ms)
        out.append((idx, s, e, pos, pos + e - s))
        pos += e - s
    return out


def slices(placed, rate, channels, pcm):
    """Per placed span: (span_idx, n_samples, bytes)."""
    bpf = 2 * channels
    total = len(pcm) // bpf
    out = []
    for idx, s, e, _, _ in placed:
        f0, f1 = min(s * rate // 1000, total), min(e * rate // 1000, total)
        data = pcm[f0 * bpf:max(f0, f1) * bpf]
        out.append((idx, max(f1 - f0, 0), data))
    return out


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def speech_segments(frames, th=0.5, neg=0.4, min_sil=600, min_speech=500, max_speech=3000, pad=200):
    """frames: list of (start, end, prob or None) of one file -> list of (start, end) segments."""
    distinct = {}
    for s, e, p in frames:
        distinct.setdefault(s, (s, e, 0.0 if p is None else p))
    rows = [distinct[k] for k in sorted(distinct)]
    runs, on, prev_end, cur = [], False, None, None
    for s, e, p in rows:
        if prev_end is not None and s > prev_end:
            if cur:
                runs.append(cur)
                cur = None
            on = False
        if p >= th:
            on = True
        elif p < neg:
            on = False
        if on:
            cur = (cur[0], e) if cur else (s, e)
        elif cur:
            runs.append(cur)
            cur = None
        prev_end = e
    if cur:
        runs.append(cur)
    bridged = []
    for s, e in runs:
        if bridged and s - bridged[-1][1] < min_sil:
            bridged[-1] = (bridged[-1][0], e)
        else:
            bridged.append((s, e))
    kept = [(s, e) for s, e in bridged if e - s >= min_speech]
    pieces = []
    for s, e in kept:
        k = s
        while k < e:
            pieces.append((k, min(k + max_speech, e)))
            k += max_speech
    first, last = rows[0][0], max(r[1] for r in rows)
    out = []
    for i, (s, e) in enumerate(pieces):
        lo = max(s - pad, first)
        if i > 0:
            lo = max(lo, (pieces[i - 1][1] + s) // 2)
        hi = min(e + pad, last)
        if i + 1 < len(pieces):
            hi = min(hi, (e + pieces[i + 1][0]) // 2)
        out.append((lo, hi))
    return out
