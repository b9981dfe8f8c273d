"""The log-bilinear model: normalised probabilities, held-out gain over word frequencies, and counts of rare words."""

import numpy as np
import pytest

from cuespark.llm import logbilinear as model


def test_probabilities_sum_to_one_after_training():
    pick = np.random.default_rng(1)
    units = pick.integers(0, model.UNITS, 5000)
    fitted = model.Model(np.bincount(units, minlength=model.UNITS))
    squares = np.ones_like(fitted.rows)
    for _ in range(3):
        fitted.learn(np.roll(units, 2), np.roll(units, 1), units, squares)
    every = np.arange(model.UNITS)
    for two, one in ((0, 0), (0, 17), (4095, 3)):
        found = fitted.log_probabilities(np.full(model.UNITS, two), np.full(model.UNITS, one), every)
        assert np.isclose((10 ** found).sum(), 1, atol=1e-4)


def test_context_improves_held_out_texts(spark):
    """Two made-up vocabularies that never mix in one text: the words before tell which one comes next."""
    pick = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in pick.integers(0, 60, 200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = model.score_texts(docs.where("doc_id >= 320"), docs.where("doc_id < 320"), rounds=6, share=1).toPandas()
    assert (found["score"] > found["base_score"]).all()
    gain = (found["score"] - found["base_score"]).sum() / found["n_tokens"].sum()
    assert 0.15 < gain < 0.32  # log10(2) is all there is to learn but for the ends; a short training finds over half of it


def test_contexts_stop_at_text_bounds():
    two, one = model.contexts(np.array([5, 6, 7, 0, 0, 8, 0]), np.array([0, 4, 5, 7]))
    assert one.tolist() == [0, 5, 6, 7, 0, 0, 8] and two.tolist() == [0, 0, 5, 6, 0, 0, 0]


def test_base_scores_against_plain_counts(spark):
    docs = spark.createDataFrame([(1, "A b b"), (2, "b c\x0bd"), (3, None), (4, "new B")], "doc_id long, text string")
    found = {r.row.doc_id: r for r in model.score_texts(docs, docs.where("doc_id < 4")).collect()}
    counts, total, distinct = {"a": 1, "b": 3, "c": 1, "d": 1, "": 3}, 9, 5
    for own, words in {1: ["a", "b", "b", ""], 2: ["b", "c", "d", ""], 3: [""], 4: ["new", "b", ""]}.items():
        expected = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert np.isclose(found[own].base_score, expected)
        assert (found[own].n_tokens, found[own].n_known, found[own].train_tokens) == (len(words), sum(w in counts for w in words), total)


def test_every_text_is_learned_from(spark):
    """Each word stands in one text only, so a text left out leaves its words' vectors as they were."""
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(" ".join(words[i:i + 3]),) for i in range(0, 300, 3)], "text string").coalesce(2)
    _, hashes, _, _ = next(model.tokens([" ".join(words)]))
    counts = np.r_[100, np.ones(300), np.zeros(model.UNITS - 301)]
    found = model.train(docs, model.Vocabulary(hashes[:-1], np.ones(300, np.int64), 100), counts)
    assert (found.rows[:301] != model.Model(counts).rows[:301]).any(axis=1).all()
    with pytest.raises(ValueError, match="leave out texts"):
        model.train(docs, None, counts, rounds=2, share=0.25)
