"""Quality rules whose limits follow each language and source.

Every document gets a few counts, and every language and source quantile
sketches of the resulting rates.  A document fails where a rate lies far outside
its own group's usual range, so no limit is tied to one language or site.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import cut_lineage

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stuttered")
# Limits lie this many interquartile ranges beyond the quartiles; the range counts as
# at least the given value, so that a very uniform group doesn't reject slight deviations.
RANGES = 6.0
LEAST_RANGE = {"word_length": 0.8, "symbols_per_word": 0.01, "dup_lines_per_word": 0.015, "repeated_share": 0.03,
               "stuttered_share": 0.03}

# A quartile of n documents is off by about the interquartile range over the root of n.
# Ranges are widened by this many such errors, so small groups are judged more leniently.
ERRORS = 2.0


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW words that occur at least twice in the list."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    window, kinds = ids[:n], len(number)
    for k in range(1, WINDOW):
        if kinds * len(number) >= 1 << 62:
            values, window = np.unique(window, return_inverse=True)
            kinds = len(values)
        window = window * len(number) + ids[k:k + n]
        kinds *= len(number)
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[starts + k] = True
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The COUNTS of one text; words are separated by ASCII white space.

    A stuttered word equals the word before it.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode(errors="replace")),
            sum(text.count(bytes([c])) for c in SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            sum(map(operator.eq, words, words[1:])))


def with_counts(docs: DataFrame, prefix: str = "") -> DataFrame:
    """``docs`` with the COUNTS of ``text`` added, names prefixed; all columns stay."""
    from pyspark.sql.types import LongType, StructField, StructType

    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, *(StructField(prefix + c, LongType()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_counts(t) for t in batch.column(at).cast(pa.binary()).to_pylist()]
            columns = zip(*found) if found else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                names=[*batch.schema.names, *(prefix + c for c in COUNTS)])

    return docs.mapInArrow(run, schema)


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or over a fifth of its words in repeated passages."""
    words = F.col(f"{prefix}n_words")
    return (words < 10) | (F.col(f"{prefix}n_repeat_words") * 100 > words * 20)


def rates(prefix: str = "") -> dict[str, Column]:
    words = F.greatest(F.col(f"{prefix}n_words"), F.lit(1)).cast("double")
    return {"word_length": F.col(f"{prefix}word_chars") / words,
            "symbols_per_word": F.col(f"{prefix}n_symbols") / words,
            "dup_lines_per_word": F.col(f"{prefix}n_dup_lines") / words,
            "repeated_share": F.col(f"{prefix}n_repeat_words") / words,
            "stuttered_share": F.col(f"{prefix}n_stuttered") / words}


def limits(counts: DataFrame) -> DataFrame:
    """Lowest and highest usual rates for each language and source.

    ``counts`` has lang, source and the COUNTS.  Documents that fail the base
    rules don't shape the limits.  Null languages and sources form groups.
    """
    names = list(LEAST_RANGE)
    per_source = cut_lineage(counts.filter(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(r) for r, c in rates().items())))

    quartiles = F.array(F.lit(0.25), F.lit(0.75))
    found = per_source.select("lang", "source", "n", *(F.kll_sketch_get_quantile_double(r, quartiles).alias(r) for r in names))
    wider = RANGES * (1 + ERRORS / F.sqrt("n"))
    room = {r: F.greatest(F.col(r)[1] - F.col(r)[0], F.lit(least)) * wider for r, least in LEAST_RANGE.items()}
    return found.select("lang", "source", F.struct(*(
        F.struct((F.col(r)[0] - room[r]).alias("low"), (F.col(r)[1] + room[r]).alias("high")).alias(r)
        for r in names)).alias("limits"))


def judged(counts: DataFrame, limit: DataFrame, prefix: str = "") -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept`` (prefixed), judged by its group's limits.

    A group none of whose documents pass the base rules has no limits and needs none.
    """
    limit = limit.select(F.col("lang").alias(f"{prefix}_lang"), F.col("source").alias(f"{prefix}_source"),
                         F.col("limits").alias(f"{prefix}_limits"))
    usual = F.lit(True)
    for r, rate in rates(prefix).items():
        usual = usual & rate.between(F.col(f"{prefix}_limits.{r}.low"), F.col(f"{prefix}_limits.{r}.high"))
    return (counts.join(limit, F.col("lang").eqNullSafe(F.col(f"{prefix}_lang"))
                        & F.col("source").eqNullSafe(F.col(f"{prefix}_source")), "left")
            .withColumn(f"{prefix}base_failed", base_failed(prefix))
            .withColumn(f"{prefix}kept", ~base_failed(prefix) & F.coalesce(usual, F.lit(True)))
            .drop(f"{prefix}_lang", f"{prefix}_source", f"{prefix}_limits"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document.  Null texts have no words and fail."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    counts = cut_lineage(with_counts(docs).drop("text"))
    return judged(counts, limits(counts)).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "source")


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, source and any other columns) without those the rules reject."""
    limit = cut_lineage(limits(cut_lineage(with_counts(docs.select("lang", "source", "text")).drop("text"))))
    return judged(with_counts(docs, "quality__"), limit, "quality__") \
        .filter("quality__kept").select(*docs.columns)
