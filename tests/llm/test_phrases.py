"""Collocations against plain counting, and against reference SQL over the tables."""

import re
from collections import Counter
from fractions import Fraction

from cuespark.llm import phrases
from cuespark.llm.queries import DOCUMENT_COLLOCATIONS_SQL, document_collocations
from tests.oracle import assert_same_rows


def counted_plainly(rows, max_words, min_count, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", (text or "").lower()):
            words = piece.replace("\t", " ").split(" ")
            words = [w for w in words if w]
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + m])) for i in range(len(words)) for m in range(1, max_words + 1) if i + m <= len(words))
    found = []
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < min_count:
            continue
        longer = [n for (g, q), n in counts.items() if g == lang and n >= min_count and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if any(100 * n >= covered * a for n in longer):
            continue
        cuts = [(Fraction(1000000 * a * a, counts[lang, p[:k]] * counts[lang, p[k:]]).__floor__(), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.append((lang, " ".join(p), a, counts[lang, p[:k]], counts[lang, p[k:]], totals[lang], score))
    return sorted(found)


def test_plain_counts_at_every_length(spark):
    text = "new york city is big. New York\tcity, new york! the end of the day; the end of the road\nend of the day"
    rows = [("en", text)] * 3 + [("en", None), (None, "a a a a a"), ("fr", ""), ("fr", " .,; "), ("en", "the day of new york is the end " * 50)]
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, n int, phrase string").repartition(3)
    for max_words in (2, 3, 4):
        found = phrases.collocations(docs, max_words=max_words, min_count=3, top=1000).collect()
        got = sorted((r.grp, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found)
        assert got == counted_plainly(rows, max_words, 3, 50) and got
    assert phrases.collocations(docs.where("false")).count() == 0


def test_scores_past_64_bits(spark):
    many = 3_000_000_000_000
    windows = spark.createDataFrame([(0, "en", "a", "b", many), (1, "en", "b", "", many)], "bucket int, grp string, w1 string, w2 string, n long")
    found = phrases.rank_phrases(phrases.count_phrases(windows, 2, 10), 2).first()
    assert (found.a, found.score, found.n) == (many, 1_000_000, 2 * many)


def test_documents_against_sql(spark, sf_tiny):
    assert_same_rows(document_collocations(spark, sf_tiny), DOCUMENT_COLLOCATIONS_SQL, sf_tiny)
