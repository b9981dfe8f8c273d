"""SimHash groups against a comparison of all pairs."""

import random

import pytest

from cuespark.llm.simhash import covering_masks, drop_near_copies, fingerprint, group_near_copies, link_codes


def roots_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_every_pair_within_the_radius_is_hidden_by_some_mask():
    masks = covering_masks(4, list(range(64)))
    pick = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4)))
        assert any(not bits & m for m in masks)


@pytest.mark.parametrize("max_bucket", [65536, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bucket):
    pick = random.Random(2)
    codes = {pick.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:6]:
        for _ in range(40):
            code ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5)))
            codes.add(code)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = link_codes(spark.createDataFrame([(c,) for c in signed], "code long"), 4, max_bucket).collect()
    assert roots_of(found, signed) == roots_of(near, signed)


def test_groups_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base.replace("word7 ", "other ")), (9, None), (8, ""), (7, " \t"), (7, " \t"), (None, base), (1, "alone here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, root string")
    groups = {(r.row.doc_id, r.row.text): r.component_id for r in group_near_copies(docs).collect()}
    assert groups == {(5, base): 3, (3, rows[1][1]): 3, (None, base): 3, (9, None): 7, (8, ""): 7, (7, " \t"): 7, (1, "alone here"): 1}
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 7]
    assert drop_near_copies(docs.where("false")).count() == 0


def test_short_texts_use_all_their_words():
    assert fingerprint(None) == fingerprint("\n") == 0
    assert fingerprint("One two") == fingerprint(" one  TWO ") != fingerprint("two one")
