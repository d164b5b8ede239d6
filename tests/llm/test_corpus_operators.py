"""Every corpus operator against a plain computation, on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.llm import (decontamination, language_model, licenses, packing, quality, sharding, simhash, token_archive,
                       token_scan, url_rules)
from zonal.llm.components import components
from zonal.llm.rans import Codec, shares
from zonal.llm.tokens import text_encoder, word_tokenizer_file
from zonal.session import run_folder
from zonal.sources.files import new_file

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, kept string, limits int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain, copied, nearly copied, null, empty, blank, long, repeated, and a repeated row."""
    r = random.Random(7)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "é", "ß", "Wo"]
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randint(1, 3)))
    text = lambda n: " ".join(word() + r.choice(["", "", ",", "."]) for _ in range(n))
    texts = [text(r.randint(5, 80)) for _ in range(40)]
    near = text(400)
    texts += [texts[0], texts[0], near, near + " end", None, None, "", " \n\t", "one", text(9000),
              "again and again we say this " * 30, "line of words here\n" * 12, "### $$$ %%% " * 20, "\x00 a\x00b"]
    out = [(k, t, "en" if k % 3 else None, "big" if k % 2 else None, "x", "y", k) for k, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], None, None, "x", "y", 99), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def encoded(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(word_tokenizer_file())


def test_words_are_encoded_as_the_tokenizer_does(tokenizer, rows):
    encode = text_encoder(word_tokenizer_file())
    odd = ["Don't, it's 3.5, e.g. x.,y ...,", "Éá, á. ẞİI.  b", "1., #a.", "ΣΑΣ. Σ", "á. b", "\x1c a\x85b"]
    for text in odd + [r[1] for r in rows if r[1]]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == encoded(tokenizer, text)


def test_byte_level_tokenizer_encodes_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces, and a word."
    assert np.frombuffer(text_encoder(path)(text.encode()), "<u4").tolist() == encoded(Tokenizer.from_file(path), text)


@pytest.mark.parametrize("n", [1, 3, 8191, 8192, 8193, 1_200_000])
def test_codec_round_trip(n):
    symbols = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint16)
    code = Codec(shares(np.bincount(symbols, minlength=49_408)))
    assert (code.decode_block(*code.encode(symbols), n) == symbols).all()


def test_archive_returns_all_ids_in_order(spark, docs, none, rows, tokenizer):
    folder = run_folder(spark, "test-archive")
    token_archive.write_archive(docs, folder, word_tokenizer_file(), end_id=1)
    got = token_archive.read_archive(spark, folder).orderBy("start").collect()
    want = Counter((r[0], tuple([*encoded(tokenizer, r[1]), 1])) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    empty = run_folder(spark, "test-archive")
    token_archive.write_archive(none, empty, word_tokenizer_file(), end_id=1)
    assert token_archive.read_archive(spark, empty).count() == 0


def test_packing_places_every_id_once(docs, none, rows, tokenizer):
    got = packing.pack(docs, word_tokenizer_file(), end_id=2, capacity=256).collect()
    pieces, sequences = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc in range(len(rows) - 3):
        if doc != 3:  # that row is there twice
            joined = [i for _, ids in sorted(pieces[doc]) for i in ids]
            assert joined == [*encoded(tokenizer, rows[doc][1]), 2]
    padded = 0
    for places in sequences.values():
        size = 0
        for offset, length in sorted(places):
            assert offset == size
            size += length
        assert size <= 256
        padded += 0 if size & (size - 1) == 0 else 256 - size
    assert padded < 0.03 * sum(r.length for r in got)
    assert packing.pack(none, word_tokenizer_file(), end_id=2).count() == 0


def test_counts_of_text_match_a_plain_count(docs, none, rows):
    got = {r.limits: r for r in quality.with_counts(docs).collect()}
    for doc, text, *_, key in rows[:-3]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[key].n_words, got[key].word_chars, got[key].n_symbols, got[key].n_dup_lines, got[key].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    assert quality.good_documents(none).collect() == []


def test_quality_limits_follow_the_group(spark):
    # Made-up groups: long words are usual in one source and odd in the other.
    rows = [(k, " ".join(f"{'x' * (14 if k % 2 else 4)}{k}{j}" for j in range(30)), "en", f"s{k % 2}") for k in range(600)]
    odd = [(900, " ".join("x" * 30 + str(j) for j in range(30)), "en", "s0"), (901, "$$ ## " * 4 + rows[0][1], "en", "s1"), (902, None, None, None)]
    kept = {r.doc_id for r in quality.good_documents(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(600))


def test_small_groups_are_judged_by_their_own_range(spark):
    # Made-up groups: a small one without spaces between most words, beside a large one with short words.
    text = lambda k, size: " ".join(f"{'x' * size}{k}{j}" for j in range(30))
    rows = [(k, text(k, 4), "en", "a") for k in range(300)] + [(k, text(k, 60), "zh", "b") for k in range(300, 340)] + [(340, text(340, 9), "de", "c")]
    odd = [(900, text(900, 200), "zh", "b")]
    kept = quality.good_documents(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in kept} == set(range(341))


def test_components(spark):
    r = random.Random(1)
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, 500 + k) for k in range(1, 80)] + [(r.randrange(90), r.randrange(90)) for _ in range(60)]
    root = {n: n for e in edges for n in e}
    for _ in range(len(root)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(components(spark.createDataFrame([*edges, (None, 3), (7, 7)], "a long, b long")).collect())
    assert {n: got.get(n, n) for n in root} == root


@pytest.mark.parametrize("largest_bucket", [4096, 2])
def test_near_duplicates_match_all_pairs(spark, none, largest_bucket):
    r = random.Random(3)
    words = [f"w{r.randrange(5000)}" for _ in range(600)]
    texts = [" ".join(words[:k] + ["other"] * (k % 4) + words[k:]) for k in range(0, 600, 12)] + [
        " ".join(f"v{r.randrange(5000)}" for _ in range(50)) for _ in range(60)] + [None, "", " ", "One", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x for x in simhash.near_duplicates(docs, 4, 4, largest_bucket).collect()}
    prints = [got[k].fingerprint % 2**64 for k in range(len(texts))]
    assert prints == [simhash.fingerprint((t or "").encode(), 4) for t in texts]
    root = list(range(len(texts)))
    for _ in range(20):
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert [got[k].component_id for k in range(len(texts))] == root
    assert simhash.near_duplicates(none, 4, 4).count() == 0


def test_fingerprint_bits_are_majorities():
    from xxhash import xxh64_intdigest
    text = "The cat sat ON the mat and the cat sat"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[k:k + 4]), seed=42) for k in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) == want


def test_one_of_each_group_of_copies_stays(docs, rows):
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and ids.count(0) == 1 and 40 not in ids and 41 not in ids and None not in ids


def test_texts_that_share_an_id_are_told_apart(spark):
    r = random.Random(4)
    a, b, c, d = (" ".join(f"w{r.randrange(5000)}" for _ in range(80)) for _ in range(4))
    rows = [(5, a), (9, a), (5, b), (3, b), (5, b), (None, c), (None, c), (None, a), (0, d), (7, None), (7, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted((str(x.doc_id), x.text or "") for x in kept) == sorted(
        [("5", a), ("3", b), ("None", c), ("0", d), ("7", "")])


def test_automaton_finds_every_window():
    r = random.Random(5)
    for trial in range(400):
        letters, window = ("ab", "abcd")[trial % 2], r.randrange(1, 6)
        items = [(str(k), " ".join(r.choice(letters) for _ in range(r.randrange(9))).encode()) for k in range(r.randrange(1, 5))]
        doc = [r.choice(letters + "x").encode() for _ in range(r.randrange(25))]
        spans, found = decontamination.SuffixAutomaton(items, window).search(doc)
        hit, of = set(), set()
        for item, text in items:
            words = text.split()
            n = min(window, len(words))
            for k in range(len(doc) - n + 1 if n else 0):
                if any(doc[k:k + n] == words[j:j + n] for j in range(len(words) - n + 1)):
                    hit |= set(range(k, k + n))
                    of.add(item)
        assert ({k for a, b in spans for k in range(a, b)}, found) == (hit, of)


def test_passages_are_cut_out(spark, docs, none):
    passage = "The quick brown fox jumps over the lazy dog, then sleeps all day"
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (None, "short item"), (1, passage)], "item_id long, text string")
    own = " ".join(f"word{k}" for k in range(40))
    texts = [(1, f"{own} {passage.upper()}. {own}", "a"), (2, passage, "b"), (3, own, "c"), (4, None, "d"), (None, "a short item " + own, "e")]
    table = spark.createDataFrame(texts, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in decontamination.find_passages(table, benchmark).collect()}
    assert found[1].spans == [[40, 53]] and found[1]["items"] == ["1"] and found[3].spans == []
    assert found[None].spans == [[1, 3]] and found[None]["items"] == []
    clean = {r.doc_id: r.text for r in decontamination.without_passages(table, benchmark).collect()}
    assert clean == {1: f"{own} {own}", 3: own, 4: None, None: "a " + own}
    assert decontamination.find_passages(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()
    assert decontamination.without_passages(none, benchmark).count() == 0


@pytest.mark.parametrize("block_words", [1, 1000])
def test_coverage_counts_all_items_together(spark, block_words):
    a, b, own = (" ".join(f"{w}{k}" for k in range(10)) for w in ("a", "b", "own"))
    benchmark = spark.createDataFrame([("1", a), ("2", b)], "item_id string, text string").coalesce(1)
    # Cutting the second item out of document 3 joins the halves of the first.
    halves = f"{own} {own} {own} {a[:14]} {b} {a[15:]}"
    docs = spark.createDataFrame([(1, f"{a} {own} {b}"), (2, f"{a} {own}"), (3, halves)], "doc_id long, text string")
    clean = decontamination.without_passages(docs, benchmark, block_words=block_words).collect()
    assert {r.doc_id: r.text.strip() for r in clean} == {2: own, 3: f"{own} {own} {own}"}


def test_contaminated_documents_equal_a_plain_search(spark, tmp_path):
    r = random.Random(8)
    draw = lambda most: " ".join(r.choice("ABcdé") for _ in range(r.randrange(most)))
    items = [(str(k), draw(16)) for k in range(60)] + [("7", "c; c-c"), ("99", None)]
    texts = [(k, draw(120)) for k in range(50)] + [(50, None), (51, ""), (52, "c c c")]
    documents, benchmark = (spark.createDataFrame(rows, f"{key} {kind}, text string") for rows, key, kind in
                            ((texts, "doc_id", "long"), (items, "item_id", "string")))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {}
    for doc, text in texts:
        words, hit, of = decontamination.normalised_words((text or "").encode()), set(), set()
        for item, passage in items:
            own = decontamination.normalised_words((passage or "").encode())
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
            for k in range(len(words)):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    of.add(item)
        expected[doc] = (len(words), len(hit), len(of), hashlib.sha256(",".join(sorted(of)).encode()).hexdigest(), bool(hit))
    assert {d[0]: d[1:] for d in map(tuple, decontamination.contaminated_documents(spark, str(tmp_path)).collect())} == expected
    whole, parts = ({d.doc_id: (d.spans, d["items"]) for d in decontamination.find_passages(
        documents, benchmark, block_words=n).collect()} for n in (10_000, 40))
    assert whole == parts


def plain_scores(rows):
    """Every row's score by a word-pair model written out plainly."""
    fold = lambda i: 0 if i is None else zlib.crc32(str(i).encode()) % 7
    texts = [(fold(r[0]), [b"", *(r[1] or "").encode().lower().split(), b""]) for r in rows]

    def model(folds):
        own = [t for f, t in texts if f in folds]
        words, pairs = Counter(w for t in own for w in t[1:]), Counter(p for t in own for p in zip(t, t[1:]))
        size = sum(words.values()) + len(words) + 1
        return lambda a, b: ((words[b] + 1) / size, pairs[a, b] / words[a] if words[a] else 0,
                             math.ceil(math.log2(words[a] + 1)))

    fitted, final, weight = model({0, 1, 4, 5, 6}), model({0, 1, 3, 4, 5, 6}), Counter()
    seen = [fitted(*p) for f, t in texts if f == 3 for p in zip(t, t[1:])]
    buckets = range(40)
    weight = [0.5] * 40
    for _ in range(50):
        share = [(k, weight[k] * after / (weight[k] * after + (1 - weight[k]) * alone)) for alone, after, k in seen]
        weight = [(sum(s for k, s in share if k == b) + 1) / (sum(k == b for k, _ in share) + 2) for b in buckets]
    weight[0] = 0
    return [sum(math.log10(weight[k] * after + (1 - weight[k]) * alone) for alone, after, k in
                (final(*p) for p in zip(t, t[1:]))) for _, t in texts]


@pytest.mark.parametrize("sizes", [(), (50, 100)])
def test_scores_match_a_plain_model(docs, none, rows, sizes):
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for r in rows if not held(r[0]) for w in tokens(r[1]))
    total = sum(counts.values())
    got = sorted(language_model.score(docs, *sizes).collect(), key=lambda r: (str(r.doc_id), r.n_tokens))
    want = sorted(((str(r[0]), len(tokens(r[1])), sum(w in counts for w in tokens(r[1])), total, round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(r[1])), 4), held(r[0])), s)
        for r, s in zip(rows, plain_scores(rows)))
    assert [(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4), r.held_out) for r in got] == \
        [w for w, _ in want]
    assert [r.score for r in got] == pytest.approx([s for _, s in want], rel=1e-3)
    assert language_model.score(none, *sizes).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 4)
    for text in (b"", b" ", b"Ab", b"one two  three\nfour ", b"abcdefgh i  j      ", b"      a"):
        parts = list(language_model.pieces(text))
        assert [w for p in parts for w in p[1:]] == [*text.lower().split(), b""]
        assert [p[0] for p in parts] == [b"", *(p[-1] for p in parts[:-1])]


def test_context_helps_on_held_out_texts(spark):
    # Made-up language in which each word decides the next.
    r = random.Random(2)
    texts = []
    for k in range(300):
        at, words = r.randrange(50), []
        for _ in range(60):
            words.append(f"w{at}")
            at = (at * 7 + r.randrange(2)) % 50
        texts.append((k, " ".join(words)))
    held = language_model.score(spark.createDataFrame(texts, "doc_id long, text string")).filter("held_out")
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.4 * base  # both are negative


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_documents_are_found_across_blocks(spark, block_bytes):
    folder, files = run_folder(spark, "test-flat"), {"a.bin": [5, 9, 9, 1, 2, 3, 4, 5, 6, 9], "b.bin": [9, 1, 1, 1, 1], "c.bin": []}
    for name, ids in files.items():
        with new_file(f"{folder}/{name}") as out:
            out.write(np.array(ids, "<u2").tobytes())
    got = token_scan.document_spans(token_scan.token_files(spark, folder), [9], 2, block_bytes).collect()
    assert sorted((r.path[-5:], r.number, r.start, r.n_tokens) for r in got) == [
        ("a.bin", 0, 0, 2), ("a.bin", 1, 2, 1), ("a.bin", 2, 3, 7), ("b.bin", 0, 0, 1), ("b.bin", 1, 1, 4)]


def test_growth_moves_documents_only_into_the_new_shard(spark):
    eight = [(f"r{n // 4}", f"k{n // 2}", n, 1.0 + n % 2) for n in range(8)]
    heavier = [(*s[:3], s[3] * (3 if s[2] == 5 else 1)) for s in eight]
    keys = spark.range(6000).select(sharding.shard_of(F.col("id"), eight).alias("a"),
                                    sharding.shard_of(F.col("id"), [*eight, ("r2", "k9", 8, 1.5)]).alias("b"),
                                    sharding.shard_of(F.col("id"), heavier).alias("c")).collect()
    assert {r.b for r in keys if r.a != r.b} == {8}
    for n, count in Counter(r.a for r in keys).items():
        assert abs(count / 6000 - (1 + n % 2) / 12) < 0.02
    assert all(r.c // 4 == 1 for r in keys if r.a != r.c)  # only the changed region takes keys


def test_slots_have_no_gaps(docs):
    placed = sharding.numbered(docs.select("doc_id", F.lit(1).alias("text_crc32"), F.pmod("doc_id", F.lit(3)).alias("shard")).filter("shard is not null"))
    slots = {}
    for r in placed.collect():
        slots.setdefault(r["shard"], []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_urls_follow_rules_and_aliases(spark):
    link = '<head><link href="{}" rel="canonical"></head>'
    pages = [(1, "http://a.net/es/x", ""), (2, "http://other.org/x", link.format("http://a.net/es/x")), (3, "http://other.org/y", None),
             (4, "HTTP://WWW.Ads.example.com/en/1?q#f", ""), (5, None, None), (6, "nohost", ""), (7, "http://b.com", ""), (3, "http://other.org/y", None),
             (8, "https://www.example.com/en/1", '<meta http-equiv="refresh" content="0; url=http://third.org/z">'), (9, "http://third.org/z/", ""),
             (10, "http://third.org/w", link.format("http://x.net/fr/"))]
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string"), spark.sql(url_rules.CRAWL_RULES_SQL)).collect()}
    assert got == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: ("example.com/en/", "block"), 5: (None, "allow"),
                   6: (None, "allow"), 7: (None, "allow"), 8: ("www.example.com/en/", "allow"), 9: (None, "allow"), 10: (None, "block")}


def test_verdicts_follow_random_links(spark):
    """Against a walk over the links; most targets were not crawled."""
    r = random.Random(12)
    hosts = ["a.net", "www.a.net", "www.net", "m.org", "www.org", "b.org", "x.example.com", "www.example.com", "example.com"]
    address = lambda: f"http://{r.choice(hosts)}/{r.choice(['es', 'fr', 'en', 'de'])}/{r.randrange(12)}"
    pages = [(k, address(), f'<link rel="canonical" href="{address()}">' if k % 3 else "") for k in range(90)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def verdict(url):
        host, path = url[7:].split("/", 1)
        fits = [rule for rule in rules if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith(rule.split("/", 1)[1])]
        return rules[max(fits, key=len)] if fits else None

    usual = lambda url: re.sub(r"^(www|m)\.(?=[^./]+\.)", "", url[7:])
    links = {}
    for _, url, html in pages:
        for target in [url, *re.findall('href="(.*?)"', html)]:
            for a, b in ((url, usual(target)), (target, usual(target))):
                links.setdefault(a, set()).add(b)
                links.setdefault(b, set()).add(a)
    want = {}
    for k, url, _ in pages:
        seen, ahead = {url}, [url]
        while ahead:
            new = links[ahead.pop()] - seen
            seen |= new
            ahead += new
        met = {verdict(u) for u in seen if u.startswith("http")}
        want[k] = verdict(url) or ("block" if "block" in met and "allow" not in met else "allow")
    got = url_rules.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.sql(url_rules.CRAWL_RULES_SQL))
    assert {g.page_id: g.verdict for g in got.collect()} == want and len(set(want.values())) == 2


def test_relative_links_lead_to_pages_of_the_site(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [("http://a.net/es/x", ""), ("http://a.net/home", refresh.format("/es/x")), ("http://a.net/b/c/d", canonical.format("../../es/./x")),
             ("http://a.net", canonical.format("es/x")), ("http://b.org/q", canonical.format("//a.net/es/x")),
             ("http://b.org/mail", canonical.format("mailto:a.net/es/x")), ("http://b.org/es/y", canonical.format("x")), ("http://b.org/top", canonical.format("#es"))]
    got = url_rules.judge(spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string"),
                          spark.sql(url_rules.CRAWL_RULES_SQL)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 1, 2, 3, 4}


def test_queries_tell_pages_apart(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [("http://a.net/es/?p=1&q=2", ""), ("http://b.org/view?id=1", link.format("http://a.net/es/?p=1&amp;q=2")), ("http://b.org/view?id=2", ""),
             ("http://b.org/view?utm_source=mail&id=1#top", ""), ("http://b.org/view", "")]
    got = url_rules.judge(spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string"),
                          spark.sql(url_rules.CRAWL_RULES_SQL)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 1, 3}


def test_licenses(spark):
    texts = {1: "Released under the MIT License.", 2: "See the GNU General Public License, version 3; all rights reserved", 3: None, 4: "",
             5: "mit dem Apache", 6: "SPDX-License-Identifier: Apache-2.0\n" * 300, 7: "CC BY-NC 4.0 cc by", 8: "under the Mozilla Public License 2.0, Mozilla Public License"}
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    labels = {k: {m.label for m in r.matches or []} for k, r in found.items()}
    assert labels == {1: {"mit"}, 2: {"gpl-3.0", "reserved"}, 3: set(), 4: set(), 5: set(), 6: {"apache-2.0"}, 7: {"cc-by-nc", "cc-by"}, 8: {"mpl-2.0", "mpl"}}
    assert len(found[6].matches) == 300 and found[2].n_words == 11 and found[7].base["cc-by"] == [(0, 2), (5, 7)]
    assert 200 < len(licenses.signature_rules())


def test_licenses_are_found_without_their_names(spark):
    spdx = "// SPDX-License-Identifier: "
    texts = {spdx + "MIT": "mit", spdx + "ISC\nint x;": "isc", spdx + "MPL-2.0": "mpl-2.0", spdx + "EPL-2.0": "epl-2.0", spdx + "BSD-3-Clause": "bsd-3-clause",
             spdx + "GPL-3.0-or-later": "gpl-3.0", spdx + "Apache-2.0 OR MIT": "apache-2.0,mit", spdx + "CC-BY-SA-4.0": "cc-by-sa",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
             "Neither the name of the author nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
             "GNU General Public License v3.0": "gpl-3.0", "Apache License v2.0": "apache-2.0", "the GNU GPL version 2": "gpl-2.0",
             "the GNU Lesser General Public License as published by\n * the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
             "This is free and unencumbered software released into the public domain.": "unlicense", "a permission slip, hereby general": ""}
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: ",".join(sorted({m.label for m in r.matches or []})) for r in found} == dict(enumerate(texts.values()))


def test_each_license_has_signatures_of_its_own(spark):
    """Every name and sentence, with its optional parts left out and choices taken first, is found under its label."""
    tables = [line.split(None, 2) for table in (licenses.LICENSES, licenses.RARE_LICENSES, licenses.SENTENCES, licenses.NOTICES)
              for line in table.strip().splitlines()]
    assert len(tables) == len({pattern for _, _, pattern in tables}) >= 200

    def example(pattern):
        pattern = pattern.replace(r"( \S+){1,15}?", " someone").replace(r"qu\S+bec", "québec").replace(r"\d\d", "24").replace("[cs]", "c")
        pattern = re.sub(r" ?\[(.)[^]]*\]", r" \1", pattern)
        while (shorter := re.sub(r"\([^()]*\)(\{0,4\})?[?*]+", "", pattern)) != pattern:
            pattern = shorter
        while (shorter := re.sub(r"\(([^()|]*)(\|[^()]*)?\)", r"\1", pattern)) != pattern:
            pattern = shorter
        return re.sub(r".\?", "", pattern.split("|")[0]).strip()

    texts = [(k, f"see {example(pattern)} here") for k, (_, _, pattern) in enumerate(tables)]
    found = {r.doc_id: {m.label for m in r.matches or []} for r in licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(label, text, found[k]) for (label, _, _), (k, text) in zip(tables, texts) if label not in found[k]] == []
