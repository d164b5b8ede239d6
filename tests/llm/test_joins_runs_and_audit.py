"""Shingle join, periodic runs and filter audit against plain computations, on made-up texts with odd rows."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from zonal.llm import filter_audit, periodic_runs, shingle_join

DOCS = "doc_id long, text string, lang string, a int, b int, n long, node string, part string"


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def frame(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, lang, 1, 2, 3, "x", "y") for k, t, lang in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    word = lambda: "".join(r.choice("aeiouÉßbcdfgZ") for _ in range(r.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    out = [text(r.randint(3, 160)) for _ in range(60)]
    passage = text(60)
    out += [f"{text(r.randint(2, 90))} {passage} {text(r.randint(2, 90))}" for _ in range(40)]
    base = words_of(text(120))
    for _ in range(90):  # a crowd of near copies, alike in various degrees
        copy = list(base)
        for _ in range(r.randint(0, 8)):
            copy[r.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    short = words_of(text(12))
    out += [" ".join(short[:n]) for n in range(1, 13)]
    out += [out[0]] * 30 + [None, None, "", " \n\t ", "one", text(30_000), "again " * 300, "# $ AB CD " * 30]
    rows = [(k, t, ["en", None, ""][k % 3]) for k, t in enumerate(out)]
    r.shuffle(rows)
    return [*rows, rows[0], rows[5]]


# ------------------------------------------------------------------ shingle join

def plain_components(texts):
    sets = {}
    for doc, text, _ in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            if root[a] != root[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if x == high else x for d, x in root.items()}
    return sorted((d, len(sets[d]), root[d]) for d, *_ in texts)


@pytest.mark.parametrize("crowd, compared", [(24, 1 << 20), (3, 1 << 20), (3, 2000)])
def test_similar_documents_are_joined(spark, texts, monkeypatch, crowd, compared):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    monkeypatch.setattr(shingle_join, "COMPARED_SHINGLES", compared)
    got = shingle_join.similar_documents(frame(spark, texts))
    assert sorted(map(tuple, got.collect())) == plain_components(texts)


def test_join_of_rows_without_ids_and_of_an_empty_table(spark):
    same = "these are six words or more"
    got = shingle_join.similar_documents(frame(spark, [(None, same, "en"), (7, same, "en"), (None, None, "en")]))
    assert sorted(map(tuple, got.collect()), key=repr) == [(7, 2, 7), (None, 0, None), (None, 2, 7)]
    assert shingle_join.similar_documents(frame(spark, [])).collect() == []


def test_every_partner_shares_a_block():
    """Sets as far apart as they may be have equal blocks, however small they are."""
    r = np.random.default_rng(3)
    for _ in range(2000):
        n = int(r.integers(4, 60))
        a = np.unique(r.integers(0, 1 << 63, n).astype(np.uint64))
        apart = n // 9
        b = np.unique(np.concatenate([a[:n - apart], r.integers(0, 1 << 63, apart).astype(np.uint64)]))
        band = int(np.searchsorted(shingle_join.BANDS_ARRAY, n))
        (x, least), (y, _) = (shingle_join.block_keys(s, band) for s in (a, b))
        assert len(np.intersect1d(x, y)) >= least >= 1


# ------------------------------------------------------------------ periodic runs

def plain_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        equal = [words[k] == words[k + p] for k in range(len(words) - p)] + [False]
        start = None
        for k, same in enumerate(equal):
            if same and start is None:
                start = k
            elif not same and start is not None:
                if k - start + p >= max(least, 2 * p):
                    found.setdefault((start, k - start + p), p)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_small_alphabets(spark):
    r = random.Random(1)
    texts = [(0, None, None), (1, "", None), (2, " \n", None), (3, "a " * 40, None), (3, "a " * 40, None), (None, "b c " * 9, None)]
    for k in range(4, 300):
        words = [r.choice("abcdefgh"[:r.choice([1, 2, 3, 8])]) for _ in range(r.choice([1, 12, 40, 90]))]
        start, period = r.randrange(len(words)), r.randint(1, 20)
        texts.append((k, "\n".join(words[:start] + [words[start + (i - start) % period] if start + period <= len(words) else w
                                                    for i, w in enumerate(words) if i >= start]), None))
    got = periodic_runs.periodic_runs(frame(spark, texts), least_length=6).collect()
    want = []
    for doc, text, _ in texts:
        words = words_of(text)
        runs = plain_runs(words, 6)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        want.append((doc, runs, " ".join(kept)))
    assert sorted(((g.doc_id, [tuple(run) for run in g.runs], g.collapsed) for g in got), key=repr) == sorted(want, key=repr)


def test_common_lengths_are_exact():
    r = np.random.default_rng(2)
    for kinds in (1, 2, 30):
        words = np.append(r.integers(0, kinds, 500), kinds)
        words[250:400] = words[50:200]
        a, b = np.sort(r.integers(0, 500, (2, 3000)), axis=0)
        a, b = a[a < b], b[a < b]
        plain = [next(k for k in range(501) if words[x + k] != words[y + k]) for x, y in zip(a, b)]
        assert periodic_runs.CommonLengths(words)(a, b).tolist() == plain


def test_digests_name_the_longest_run(spark):
    rows = frame(spark, [(1, "x y " * 10 + "z " * 20, None), (2, "nothing here", None)])
    one, two = sorted(periodic_runs.run_digests(periodic_runs.periodic_runs(rows)).collect())
    assert tuple(one)[:6] == (1, 2, 0, 20, 2, 10_000) and tuple(two)[:6] == (2, 0, None, None, None, None)


# ------------------------------------------------------------------ filter audit

def plain_audit(texts, labels):
    docs = []
    for doc, text, lang in texts:
        text, words = text or "", words_of(text)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), any(t == text and d < doc for d, t in ((d, t or "") for d, t, _ in texts)))
        docs.append((lang or "", dict(zip("ABCDE", fails)), *labels.get(doc, (False, False))))
    rows, total = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                failing = [d for d in docs if d[0] == part and d[1][f]]
                total[part, f] += len(gone)
                rows[part, order, step] = (len(left), len(gone), len(failing) - len(gone),
                                           sum(sum(d[1].values()) == 1 for d in failing), sum(d[2] for d in gone), sum(d[3] for d in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_of_all_orders(spark, texts):
    labels = {k: (k % 2 == 0, k % 5 == 0) for k in range(0, 200, 3)}
    table = spark.createDataFrame([(k, int(q), int(t)) for k, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.order_effects(filter_audit.failure_counts(frame(spark, texts), table))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == plain_audit(texts, labels)


def test_audit_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.failure_counts(frame(spark, []), none).collect() == []
    rows = [(None, "same", "en"), (None, "same", "en"), (4, "same", "en"), (2, "same", "en")]
    counts = {r.mask: r.n for r in filter_audit.failure_counts(frame(spark, rows), none).collect() if r.n}
    assert counts == {1: 3, 1 + 16: 1}  # only document 4 repeats one with a smaller id
