"""Proportions of texts in many languages."""

import numpy as np

from cuespark.llm.language import BUCKETS, LanguageModel, trigrams

WORDS = ("the cat sat with them", "le chat dans une maison", "der hund und eine katze", "il gatto nella sua casa", "o kot jest bardzo szybki",
         "en hund og mange fugler")


def test_every_language_of_a_text_has_its_share():
    table = np.full((BUCKETS, len(WORDS)), 0.2)
    for i, text in enumerate(WORDS):
        for _, _, grams, _, _ in trigrams([text]):
            table[:, i] += np.bincount(grams, minlength=BUCKETS) * 50
    model = LanguageModel(tuple("abcdef"), np.log(table / table.sum(axis=0)).astype(np.float32))
    texts = [" ".join(f"{w} " * 20 for w in WORDS[:n]) for n in range(1, 7)]
    together = model.mixtures(texts)
    assert [(m > 0.05).sum() for m in together] == [1, 2, 3, 4, 5, 6]
    assert np.allclose(together, np.concatenate([model.mixtures([t]) for t in texts]))
