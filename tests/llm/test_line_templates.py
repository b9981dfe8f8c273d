"""Which lines count as recurring."""

from cuespark.llm.line_templates import drop_recurring_lines


def left(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r.row.text for r in sorted(drop_recurring_lines(docs, **options).collect(), key=lambda r: r.row.doc_id)]


def test_documents_count_not_occurrences(spark):
    two = ["chorus line\nchorus line\nchorus line", "chorus line\nverse"]
    assert left(spark, two) == two
    assert left(spark, [*two, "chorus line"]) == [two[0], "verse", ""]


def test_lines_that_differ_in_words_stay(spark):
    eight = "we met him there {} {} {} {}"
    drift = [eight.format(*w.split()) for w in ("on a cold night", "on a cold day", "on a warm day", "in a warm day", "under some old bridge")]
    five = [f"my favourite fruit is {w}" for w in ("apple", "pear", "plum", "fig")]
    rows = ["12 | 40 | 7 | 19", "13 | 41 | 8 | 20", "14 | 42 | 9 | 21", "15 | 43 | 10 | 22"]
    for texts in (drift, five, rows):
        assert left(spark, texts) == texts


def test_templates_keep_their_fixed_share(spark):
    line = "this site uses cookies to give {} the best experience on every {} page"
    near = [line.format(a, b) for a, b in (("you", "new"), ("them", "new"), ("us", "old"), ("me", "odd"))]
    assert left(spark, near) == [near[0], "", "", ""]
    assert left(spark, [f"Page {i} of 30" for i in range(4)]) == ["Page 0 of 30", "", "", ""]


def test_two_documents_are_enough_for_long_lines(spark):
    long, short = " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"), "a short line"
    assert left(spark, [f"{long}\n{short}", f"{short}\n{long}\nend"]) == [f"{long}\n{short}", f"{short}\nend"]
