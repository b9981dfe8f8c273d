"""Every corpus operator on nulls, empty texts, repeated rows, clashing column names and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuespark.llm import decontaminate, language, licenses, line_templates, logbilinear, neighbours, toxicity

SCHEMA = "doc_id long, text string, lang string, row string, score double, uid long, tokens string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "r", 0.5, 1, "t") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "Plain words here.", "en"), (2, None, "en"), (3, "", None), (4, "same", "en"), (4, "same", "en"), (None, "no id", "fr"),
            (5, "  \n\n ", "fr"), (6, "12 34 !!", "fr"), (7, "très long " * 20000, "fr"), (8, f"Before, {PASSAGE.upper()}! After.", "en")]
    return frame(spark, rows).repartition(3)


def text_of(found):
    return {(r.row.doc_id, (r.row.text or "")[:9]): r for r in found.collect()}


def test_passages(spark, docs):
    items = spark.createDataFrame([(10, PASSAGE), (11, None), (12, "same"), (12, "same"), (None, "no ID"), (13, "--")], "item_id long, text string")
    for limit in (decontaminate.MAX_ITEM_BYTES, 20):
        found = text_of(decontaminate.find_benchmark_passages(docs, items, max_item_bytes=limit))
        assert len(found) == 9 and {k[0]: r.n_hit for k, r in found.items() if r.n_hit} == {8: 12, 4: 1, None: 2}
        hit = found[8, "Before, O"].passages[0]
        assert found[8, "Before, O"].row.text[hit.start:hit.stop] == PASSAGE.upper() and hit.item_id == "10"
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == 6
    assert decontaminate.drop_contaminated(docs, items.where("false")).count() == 10
    assert decontaminate.drop_contaminated(docs.where("false"), items).count() == 0


def test_recurring_lines(spark, docs):
    line = "Page {} of the printed edition, all rights with the author"
    own = [(i, f"Text number {'abcdefgh'[i]} stands alone\n{line.format(i)}\nshared line", "en") for i in range(5)]
    both = docs.union(frame(spark, own))
    found = line_templates.drop_recurring_lines(both)
    rows = text_of(found)
    assert found.count() == 15 and rows[0, "Text numb"].n_lines == 0
    assert all(rows[i, "Text numb"].row.text == own[i][1].split("\n")[0] for i in range(1, 5))
    assert rows[2, ""].row.text is None and rows[5, "  \n\n "].row.text == "  \n\n "
    assert line_templates.drop_recurring_lines(docs.where("false")).count() == 0


def test_toxicity(spark, docs):
    rows = [(100 + i, " ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for w in "abcdefgh") + f" {'vilest' if i % 2 else 'nicest'} thing", "en") for i in range(80)]
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(80)] + [(1, None), (None, 1), (101, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame(spark, rows), labels)
    assert "vile" in dict(model.weights)
    score = model.probability(model.density(["some vilest thing", "some V1LEST!! thing", "a nicest thing", None, ""]))
    assert (score[:2] > 0.7).all() and (score[2:] < 0.3).all()
    assert model.density(["put it in the trash can"])[0] == 0
    bare = toxicity.fit_toxicity(docs, labels.where("false"))
    left = toxicity.drop_toxic(docs, bare)
    assert left.columns == docs.columns and left.count() == 10
    assert toxicity.drop_toxic(docs.where("false"), bare).count() == 0


def test_languages(spark, docs):
    rows = [(i, ("the cat sat on that thing with them " if i % 2 else "le chat noir est dans une petite maison ") * 5, "en" if i % 2 else "fr")
            for i in range(40)]
    model = language.fit_languages(frame(spark, rows))
    assert model.languages == ("en", "fr")
    mixed = model.mixtures([rows[0][1] + rows[1][1], rows[1][1], "7 7"])
    assert (mixed[0] > 0.3).all() and mixed[1, 0] > 0.95 and mixed[2].sum() == 0
    found = text_of(language.identify_languages(docs, model))
    assert {k[0] for k, r in found.items() if r.lang_pred == "und"} == {2, 3, 5, 6} and len(found) == 9
    empty = language.fit_languages(docs.where("false"))
    assert language.identify_languages(docs, empty).where("lang_pred = 'und' and score = 0").count() == 10


def test_licenses(spark, docs):
    notice = "This code is\nreleased under the MIT license, as is."
    found = licenses.find_licenses(docs.union(frame(spark, [(20, "é " + notice, "en"), (21, " ".join(licenses.NOTICES["MIT"][2].split()[3:]), "en")])))
    got = {r.row.doc_id: (r.license, r.row.text[r.start:r.stop]) for r in found.collect()}
    assert got[20] == ("MIT", "released under the MIT license") and got[21][0] == "MIT" and len(got) == 2
    assert licenses.find_licenses(docs.where("false")).count() == 0


def test_text_scores(spark, docs):
    found = logbilinear.score_texts(docs, docs.where("doc_id < 8"))
    rows = text_of(found)
    assert found.count() == 10 and rows[2, ""].n_tokens == rows[3, ""].n_tokens == 1
    assert all(np.isfinite([r.score, r.base_score]).all() for r in rows.values())
    assert logbilinear.score_texts(docs, docs.where("false")).where("n_known = 0 and train_tokens = 0").count() == 10


def test_neighbours_against_all_pairs(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, 24))
    vectors = centres[pick.integers(0, 20, 900)] + pick.normal(scale=0.3, size=(900, 24))
    vectors[100:110] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1050, [0.0] * 24), (1100, [float("nan")] + [1.0] * 23), (1150, [None] * 24), (1200, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, rows_per_block=300).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(own.vec_id))
    assert found.groupby("query_id").size().tolist() == [5] * 18 and hits >= 0.9 * 90
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
    few = neighbours.nearest(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2 and neighbours.nearest(table.where("false"), F.lit(True)).count() == 0
