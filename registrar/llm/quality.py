"""Quality rules whose thresholds follow each language and source.

Every document is measured over its whole text. A quantile sketch per language and source
then summarises each measure, and a document is rejected where it lies far above its own
group: beyond the third quartile by ``SPREADS`` times the distance between the quartiles.
Sketches merge, so a group with few documents is judged by its language's sketches
together, or by those of the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from registrar.llm.common import WORD, corpus_table, stored, unused_name

SPREADS = 3
#: Measures and the least distance between quartiles that each is credited with, so that
#: a group of nearly equal documents doesn't reject one for a single symbol.
MEASURES = {"symbol_share": 0.02, "duplicate_line_share": 0.2, "mean_word_chars": 1.5}
#: Groups with fewer documents borrow wider sketches.
LEAST_DOCUMENTS = 100

_WORD = re.compile(WORD)
_SYMBOL = re.compile(r"[#*$%&|<>]")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, lines with a word, those equal to an earlier line,
    and words within 5-word windows that occur twice or more."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    repeated, covered = 0, 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 5 - max(at, covered)
                covered = at + 5
    return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines), len(lines) - len(set(lines)), repeated)


def measured(docs: DataFrame, keep: list[str], counts: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct ``counts`` of its text's counts; a null text has none."""
    whole = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text_to_count"))
    out = docs.select(*keep).schema.add(counts, StructType([StructField(c, LongType()) for c in _COUNTS]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            columns = zip(*map(text_counts, texts), strict=True) if texts else [()] * len(_COUNTS)
            struct = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], [*keep, counts])

    return whole.mapInArrow(count, out)


def _measures(counts: str) -> dict[str, Column]:
    of = lambda c: F.col(f"{counts}.{c}")
    share = lambda a, b: of(a) / F.greatest(of(b), F.lit(1))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "mean_word_chars": share("word_chars", "n_words"),
    }


def thresholds(counted: DataFrame, counts: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """(_lang, _source, limits) with the highest value of each measure that its group allows.

    A task sends one sketch per group and measure, however many documents it has seen."""
    sketches = counted.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(v).alias(m) for m, v in _measures(counts).items())
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    sketches = stored(sketches, "quality_sketches")
    wider = {"by_lang": sketches.groupBy("_lang").agg(*merged), "by_all": sketches.agg(*merged)}
    packed = lambda: F.struct("n", *MEASURES)
    joined = (
        sketches.select("_lang", "_source", packed().alias("own"))
        .join(wider["by_lang"].select(F.col("_lang").alias("_l"), packed().alias("by_lang")), F.col("_lang").eqNullSafe(F.col("_l")))
        .crossJoin(wider["by_all"].select(packed().alias("by_all")))  # one row
    )
    enough = lambda s: F.col(f"{s}.n") >= LEAST_DOCUMENTS
    used = F.when(enough("own"), F.col("own")).when(enough("by_lang"), F.col("by_lang")).otherwise(F.col("by_all"))
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(f"used.{m}"), F.lit(q))
    limit = lambda m, least: quartile(m, 0.75) + SPREADS * F.greatest(quartile(m, 0.75) - quartile(m, 0.25), F.lit(least))
    return joined.select("_lang", "_source", used.alias("used")).select(
        "_lang", "_source", F.struct(*(limit(m, least).alias(m) for m, least in MEASURES.items())).alias("_limits")
    )


def judged(docs: DataFrame, keep: list[str], lang: str = "lang", source: str = "source", text: str = "text") -> tuple[DataFrame, str]:
    """The columns ``keep`` of ``docs`` with a struct of counts, ``base_failed`` and ``kept``, and that column's name.

    A document fails outright with fewer than 10 words, or with over a fifth of its words in
    repeated 5-word windows; a null or empty text therefore fails. Null languages and
    sources form groups of their own. Repeated rows get the same verdict. ``keep`` must
    hold ``lang`` and ``source``.
    """
    name = unused_name(docs, "_quality")
    counted = stored(measured(docs, keep, name, text), "quality_counts")
    n, repeated = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (n < 10) | (100 * repeated > 20 * n)
    within = F.lit(True)
    for m, value in _measures(name).items():
        within &= value <= F.col(f"_limits.{m}")
    limits = thresholds(counted, name, lang, source)
    same = counted[lang].eqNullSafe(F.col("_lang")) & counted[source].eqNullSafe(F.col("_source"))
    verdict = F.col(name).withField("base_failed", failed).withField("kept", ~failed & within)
    return counted.join(limits, same).select(*(counted[c] for c in keep), verdict.alias(name)), name


def judged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = corpus_table(spark, tables_dir, "documents")
    verdicts, q = judged(docs, ["doc_id", "lang", "source"])
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return verdicts.select("doc_id", *(f"{q}.{c}" for c in columns))
