"""Find and remove passages of benchmark items in training documents.

The items' normalised words are held in a generalised suffix automaton.  Words
of a document are streamed through it; at each word it knows the longest match
that ends there, so matches of a whole window are found in one pass.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import run_folder
from zonal.sources.files import file_system, new_file

WINDOW_WORDS = 10
# Documents with more than this share of benchmark words are dropped as a whole.
LARGEST_COVERAGE = 0.5
# Words in one automaton (about 100 MB); more items are searched block by block.
BLOCK_WORDS = 200_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def normalised_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(NORMALISED).split()


class SuffixAutomaton:
    """All word sequences inside the items, with the items that hold each window.

    An item shorter than a window counts as one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.window, self.number = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = [(item, [self.number.setdefault(w, len(self.number)) for w in normalised_words(text)])
                 for item, text in items]
        for _, words in texts:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self._find_windows(texts)

    def _add(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest sequence followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # known from another item
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _find_windows(self, texts: list[tuple[str | None, list[int]]]) -> None:
        """Note the items at the state of each window, and in each state the windows that end there."""
        at: dict[tuple[int, int], set] = {}
        for item, words in texts:
            size = min(self.window, len(words))
            state = matched = 0
            for k, w in enumerate(words, 1):
                state, matched = self.step(state, matched, w)
                if k >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    matched = size  # the window's own state; longer matches aren't needed
                    at.setdefault((state, size), set()).add(item)
        self.ends: list[tuple] = [()] * len(self.link)
        own: dict[int, list] = {}
        for (state, size), items in at.items():
            own.setdefault(state, []).append((size, frozenset(items)))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[state] = (*own.get(state, ()), *self.ends[self.link[state]])

    def step(self, state: int, matched: int, word: int | None) -> tuple[int, int]:
        """The longest match that ends with ``word``: its state and length."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, matched + 1)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans [first, end) of words inside windows, and the windows' items."""
        spans, items = [], set()
        state = matched = 0
        following, link, length, ends = self.next, self.link, self.length, self.ends
        for at, word in enumerate(map(self.number.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]  # every known word follows the empty match
            matched += 1
            for size, of in ends[state]:
                if size <= matched:
                    items |= of
                    first = at - size
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, items


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Cut out spans of words, each up to the next word that stays."""
    starts = [m.start() for m in re.finditer(rb"[^ ]+", text.translate(NORMALISED))] + [len(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def write_automata(benchmark: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> list[str]:
    """Files of automata that together hold all items (item_id, text), each built by one task.

    Items are dealt by their hash, so an automaton holds about ``block_words``
    words, or those of one longer item.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text is not null")
    words = items.agg(F.sum(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)))).first()[0] or 0
    folder = run_folder(spark, "benchmark")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = [item for batch in batches for item in zip(*(c.to_pylist() for c in batch.columns))]
        if block:
            path = f"{folder}/{uuid.uuid4().hex}"
            with new_file(path) as file:
                pickle.dump(vars(SuffixAutomaton(block, window)), file, pickle.HIGHEST_PROTOCOL)
            yield pa.record_batch({"path": [path]})

    dealt = items.repartition(words // block_words + 1, F.xxhash64("item_id", "text"))
    return sorted(r.path for r in dealt.mapInArrow(build, "path string").collect())


class Passages:
    """Searches texts for the items of all automata, of which it holds one at a time."""

    def __init__(self, files: list[str]):
        self.files, self.held, self.automaton = files or [""], "", SuffixAutomaton([], 1)

    def _load(self, path: str) -> SuffixAutomaton:
        if path != self.held:
            vars(self.automaton).clear()  # free it before the next one is read
            system, at = file_system(path)
            with system.open_input_stream(at) as file:
                vars(self.automaton).update(pickle.load(file))
            self.held = path
        return self.automaton

    def search(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Number of words, merged spans and items of each text."""
        found = [(0, [], set())] * len(texts)
        for path in self.files:
            automaton = self._load(path)
            for k, text in enumerate(texts):
                words = normalised_words(text)
                spans, items = automaton.search(words)
                found[k] = len(words), merged([*found[k][1], *spans]), found[k][2] | items
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` of benchmark words and the ``items`` they come from.

    Spans hold the first word and the one after the last.  Items without an id
    are searched for but not listed.  Each row of a repeated document is listed.
    """
    files = write_automata(benchmark, window, block_words)
    spans_type, items_type = pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(files)
        for batch in batches:
            doc, text = batch.columns
            found = passages.search(text.to_pylist())
            yield pa.record_batch({
                "doc_id": doc, "n_words": pa.array([n for n, _, _ in found], pa.int64()),
                "spans": pa.array([spans for _, spans, _ in found], spans_type),
                "items": pa.array([sorted(items - {None}) for _, _, items in found], items_type)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(run, "doc_id long, n_words long, spans array<array<long>>, items array<string>")


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, joined where they touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(map(tuple, spans)):
        if out and out[-1][1] >= first:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                     largest_coverage: float = LARGEST_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Documents in which they cover more than ``largest_coverage`` of the words are
    dropped.  Cutting is repeated while the joined rest matches any item anew.
    All other columns stay as they are, a null text too.
    """
    at = docs.columns.index("text")
    files = write_automata(benchmark, window, block_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(files)
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            found = passages.search(texts)
            kept = [sum(e - s for s, e in spans) <= largest_coverage * n for n, spans, _ in found]
            matched = {k: spans for k, (_, spans, _) in enumerate(found) if kept[k] and spans}
            while matched:
                for k, spans in matched.items():
                    texts[k] = without_spans(texts[k], spans)
                again = passages.search([texts[k] for k in matched])
                matched = {k: spans for k, (_, spans, _) in zip(matched, again) if spans}
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
