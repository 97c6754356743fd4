"""Near duplicates: against all pairs of shingle sets, and on odd rows."""

import random
import re

from claimsbook.llm.near_dedup import banding, candidates, group_near_copies, in_blocks, signatures


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and min(len(sets[x]), len(sets[y])) * 100 >= 85 * max(len(sets[x]), len(sets[y])):
                shared = len(sets[x] & sets[y])
                if 100 * shared >= 85 * (len(sets[x]) + len(sets[y]) - shared):
                    a, b = sorted((root(x), root(y)))
                    label[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return words


def test_equals_all_pairs(spark):
    """Made-up texts: families whose members differ by a few words, around the threshold."""
    draw = random.Random(3)
    texts = []
    for family in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 200, 400]))]
        for _ in range(draw.choice([2, 5, 40])):
            base = edited(draw, base, 1) if family % 3 == 0 else base  # chains drift apart
            texts.append(" ".join(edited(draw, base, draw.randrange(0, 1 + len(base) // 50))))
    texts += [None, "", " \n", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d", "same words " * 4000, "same words " * 4001]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, bands string, id long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(docs).collect()}
    assert got == brute_force(rows)


def test_buckets_of_several_blocks(spark, monkeypatch):
    from claimsbook.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(edited(draw, base, 2))) for i in range(40)]
    got = {r.doc_id: r.component_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: c for i, (_, c, _) in brute_force(rows).items()}


def test_large_families_equal_all_pairs(spark, monkeypatch):
    """Families of many blocks: copies of a template, chains, and members of very different sizes."""
    from claimsbook.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK", 6)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(near_dedup, "HUBS", 2)
    draw = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    texts = [edited(draw, base, 1) for _ in range(60)]
    for _ in range(60):
        base = edited(draw, base, 2)
        texts.append(base[: draw.choice([200, 190, 150])])
    draw.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: c for i, (_, c, _) in brute_force(rows).items()}


def test_blocks_that_need_not_meet(spark):
    """Members known to be connected, and sets of very different sizes, share no task."""
    crowd = spark.range(20_000).selectExpr("id", "1L as `group`", "if(id % 2 = 0, 100, 1000) as size", "0 as weight", "id >= 100 as settled")
    dealt = in_blocks(crowd, 0.85)
    tasks = dealt.groupBy("task").count()
    # Each size has 50 open members in one block, and 39 settled blocks that meet only this one.
    assert tasks.count() == 2 * (1 + 39)
    assert dealt.count() == 2 * (9950 + 50 * 40)
    assert tasks.agg({"count": "max"}).first()[0] < 2 * 256 + 100


def test_bands_are_dealt_out_once(spark, monkeypatch, capsys):
    """Also with groups of several blocks, no later step goes back to all bands of all sets."""
    from claimsbook.llm import near_dedup

    steps, stored = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "stored", lambda frame, name: steps.append(frame) or stored(frame, name))
    draw = random.Random(6)
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(edited(draw, base, 2))) for i in range(20)]
    signed = stored(signatures(spark.createDataFrame(rows, "id long, text string"), 5, 0.85), "signatures")
    steps.append(candidates(signed, 0.85))
    capsys.readouterr()
    for frame in steps:
        frame.explain()
    assert capsys.readouterr().out.count("Generate posexplode") == 1


def test_bands_find_links_at_the_threshold():
    assert banding(0.85) == (36, 7)
    for percent in range(30, 100):
        bands, rows = banding(percent / 100)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
