"""Periodic runs, resampling and the two similarity joins against brute-force versions, on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import near_copies, periodic_runs, resampling, shingle_join
from touchline.llm.words import PLAIN, slices

SCHEMA = "doc_id long, text string, n int, score string, rank int, node string, linked string"
WORDS = [f"w{i}" for i in range(2000)]


def table(spark, texts, ids=None):
    """Extra columns have names that the operators use for their own results."""
    rows = [(i, t, 1, "x", 2, "y", "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def changed(base: list[str], edits: int, pick: random.Random) -> str:
    own = list(base)
    for _ in range(edits):
        place, kind = pick.randrange(len(own)), pick.random()
        if kind < 0.6:
            own[place] = pick.choice(WORDS)
        elif kind < 0.8:
            own.insert(place, pick.choice(WORDS))
        else:
            del own[place]
    return " ".join(own)


def least_of_component(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    pick = random.Random(1)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b\ta b a b", "x " * 5000, "A a " * 9]
    for _ in range(300):
        words = []
        for _ in range(pick.randrange(1, 5)):
            unit = [pick.choice(WORDS[: pick.choice([2, 3, 40])]) for _ in range(pick.randrange(1, 40))]
            words += (unit * 9)[: pick.randrange(len(unit) * 8)]
        texts.append(" ".join(words))
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words) if len(words) < 4000 else [(0, 5000, 1)]
        assert sorted(map(tuple, found[i]["runs"])) == runs, text
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert bytes(found[i]["kept"]).decode() == " ".join(w for k, w in enumerate(words) if k not in repeated)
        if runs:
            start, length, period = found[i]["runs"][found[i]["strongest"]]
            assert all(length * p > n * period or (length * p == n * period and (start, period) <= (s, p)) for s, n, p in runs)
    assert periodic_runs.periodic_runs(table(spark, []).limit(0)).count() == 0
    same = periodic_runs.periodic_runs(table(spark, ["b " * 6] * 2, [None, None])).select("runs").collect()
    assert same[0] == same[1]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling(spark):
    pick = random.Random(2)
    texts = [None, "", "?!", "one", "Über ÉCLAIR x1 " * 30, "long word " * 9000, "ab" * 300 + " c"]
    texts += [" ".join(pick.choice(WORDS[:80]).upper() + pick.choice([" ", ",", ""]) for _ in range(pick.randrange(60))) for _ in range(400)]
    ids = [*range(len(texts) - 2), 5, 5]
    target = ["w1 w2 w3", None, "w4 w5-w6"]
    corpus, wanted = (collections.Counter(x for t in group for x in features(t)[1]) for group in (texts, target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())

    def gain(x):
        return math.floor(1000 * math.log((wanted[x] + 1) * (s_all + 10000) / ((corpus[x] + 1) * (t_all + 10000))))

    rows = []
    for i, text in zip(ids, texts):
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    eligible = sorted((-score, i) for i, _, _, score, long in rows if long)
    drawn = eligible[: 25 * len(eligible) // 100]
    got = resampling.resample(table(spark, texts, ids), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == sorted(r[:4] for r in rows)
    ranks = sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"] is not None)
    assert ranks == [(k, *row) for k, row in enumerate(drawn, 1)]
    nothing = table(spark, texts[:1]).limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    assert {r["rank"] for r in resampling.resample(table(spark, ["one", None]), nothing).collect()} == {None}


def shingle_set(text, size):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def copied():
    """Groups of near copies around the threshold, tiny texts that contain each other, and odd texts."""
    pick = random.Random(3)
    texts = [None, "", " ", "one", "ONE", "a b c", "long text " * 5000]
    for length, copies in ((60, 150), (150, 150), (40, 30)):
        base = [pick.choice(WORDS) for _ in range(length)]
        texts += [changed(base, pick.randrange(0, 7), pick) for _ in range(copies)]
    alphabet = [chr(97 + i) for i in range(26)]
    texts += [" ".join(alphabet[pick.randrange(3) : pick.randrange(8, 26)]) for _ in range(200)]
    return texts


def test_shingle_join_is_exact(spark, copied):
    ids = [3 * i for i in range(len(copied))]
    sets = [shingle_set(t, 4) for t in copied]
    links = [
        (ids[i], ids[j])
        for i, x in enumerate(sets)
        for j, y in enumerate(sets[:i])
        if x and y and 100 * len(x & y) >= 85 * len(x | y)
    ]
    want = least_of_component(ids, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.linked_components(table(spark, copied, ids)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in zip(ids, sets)}


def test_shingle_join_of_odd_tables(spark):
    assert shingle_join.linked_components(table(spark, ["a"]).limit(0)).count() == 0
    odd = table(spark, ["a b c d e", "a b c d e", "x y z", "A b c d e", "x y z"], [4, 4, 4, None, 9])
    found = sorted(map(tuple, shingle_join.linked_components(odd).collect()), key=str)
    assert found == [(4, 1, 4), (4, 2, 4), (4, 2, 4), (9, 1, 4), (None, 2, None)]


def weighted(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else collections.Counter()


def test_near_copy_classes_find_most_links(spark, copied):
    """At least nine of ten links join one class, and no class holds documents that no link connects."""
    ids = list(range(len(copied)))
    counts = [weighted(t) for t in copied]
    links = [
        (i, j) for i, x in enumerate(counts) for j, y in enumerate(counts[:i]) if x and y and (x & y).total() >= 0.8 * (x | y).total()
    ]
    exact = least_of_component(ids, links)
    for pivots in (near_copies.PIVOTS, None):
        found = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(table(spark, copied), pivots=pivots).collect()}
        assert sum(found[i] == found[j] for i, j in links) >= 0.9 * len(links)
        assert all(exact[i] == exact[c] for i, c in found.items() if counts[i])


def test_pivots_lose_no_link_of_a_group(spark):
    """A pivot that joins nothing doesn't end the search: the last two documents are near copies."""
    texts = [" ".join(WORDS[100 * i : 100 * i + 50]) for i in (0, 0, 1, 2, 3, 3)]
    members = spark.createDataFrame([(7, i, 10 - i) for i in range(6)], "key long, doc_id long, company long")
    sketches = members.select("doc_id", *[F.lit(0).cast("long").alias(f"s{i}") for i in range(near_copies._SKETCH)])
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = spark.createDataFrame([(1, 0)], "a long, b long")
    for pivots in (1, None):
        found = near_copies._join_classes(members, sketches, known, links, pivots)
        assert {(1, 0), (5, 4)} <= set(map(tuple, found.collect()))


def test_comparisons_grow_with_the_group_and_not_its_square(spark, monkeypatch):
    """Documents just below the threshold to each other: twice as many take about twice the comparisons."""
    compared = []
    real = near_copies._links

    def counted(pairs, texts):
        compared[-1] += pairs.select("a", "b").distinct().count()
        return real(pairs, texts)

    monkeypatch.setattr(near_copies, "_links", counted)
    pick = random.Random(4)
    base = [pick.choice(WORDS) for _ in range(300)]
    texts = [changed(base, 9, pick) for _ in range(600)]
    for size in (300, 600):
        compared.append(0)
        near_copies.near_copy_classes(table(spark, texts[:size])).agg(F.count("*")).collect()
    assert compared[1] < 3 * compared[0] and compared[1] < 600 * 599 / 2 / 4, compared


def test_texts_just_below_the_threshold_are_not_all_compared(spark, monkeypatch):
    """Copies of a source that is not there itself: few pairs are compared whole, and no link is ruled out."""
    compared = []
    real = near_copies._links

    def counted(pairs, texts):
        compared.append(pairs.select("a", "b").distinct().count())
        return real(pairs, texts)

    monkeypatch.setattr(near_copies, "_links", counted)
    pick = random.Random(5)
    base = [pick.choice(WORDS) for _ in range(300)]
    texts = [changed(base, 6, pick) for _ in range(400)]
    near_copies.near_copy_classes(table(spark, texts)).agg(F.count("*")).collect()
    assert sum(compared) < 10 * len(texts), compared


def test_marks_differ_in_no_more_bits_than_shingles():
    pick = random.Random(6)
    base = [pick.choice(WORDS[:20]) for _ in range(200)] + ["again"] * 40
    texts = [changed(base, edits, pick) for edits in range(40)] + ["", "one word"]
    _, words = next(slices(pa.record_batch({"text": texts}), "text", PLAIN, lower=True))
    found = near_copies.marks(near_copies.shingles(words), len(texts))
    counts = [weighted(t) for t in texts]
    for x, one in zip(counts, found):
        for y, other in zip(counts, found):
            differing = sum(int(a ^ b).bit_count() for a, b in zip(one, other))
            assert differing <= (x | y).total() - (x & y).total()
            assert differing % 2 == (x.total() + y.total()) % 2
