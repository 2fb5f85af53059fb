"""I-Match fingerprints: hashes of a text's telling terms within several random lexicons.

Terms that very many documents hold say little and terms that hardly any holds are often
noise, so only those within a band of inverse document frequency count. Each of
``LEXICONS`` random subsets of that band hashes the text's distinct terms in it, in sorted
order. An edit changes only the hashes of the subsets whose terms it touches. The subsets
come in four tiers of falling density, because a short text has terms only in dense ones
and a long text keeps few terms unchanged but in sparse ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, stored

#: Shares of the documents between which a term's document frequency must lie.
RAREST, COMMONEST = 0.001, 0.05
#: A tier deals the terms to so many cells and uses the first PER_TIER as lexicons.
TIERS = (32, 128, 512, 2048)
PER_TIER = 32
#: Lexicons that must hold terms of either text for a tier to be compared.
ENOUGH = 8
#: Bytes of text that one task lays out in order. Beyond MOST_BUCKETS ranges of keys, whose
#: bounds every task knows, the ranges grow; a task sorts a large one on disk.
BUCKET_BYTES = 8 << 20
MOST_BUCKETS = 5_000


def terms(text: Column) -> Column:
    """Distinct lower-case words of a text, without the empty word."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[\x20\x09-\x0D]+")), "")


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, cells): the terms within the band and the lexicons that each is in.

    A term needs ``RAREST`` of the documents, so there are at most 1 / RAREST times as many
    as a document has distinct terms on average, however large the corpus. The empty term
    stands for a text itself, which therefore keeps a row without any other term."""
    texts = docs.select(terms(F.coalesce(F.col(text), F.lit(""))).alias("terms"))
    total = docs.count()
    found = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    found = found.where(F.col("n").between(RAREST * total, max(COMMONEST * total, 2.0))).select("term")
    cell = lambda i, cells: F.pmod(F.xxhash64("term", F.lit(i)), F.lit(cells))
    inside = F.array(*(F.when(cell(i, n) < PER_TIER, cell(i, n) + i * PER_TIER).cast("int") for i, n in enumerate(TIERS)))
    own = docs.sparkSession.createDataFrame([("", [])], "term string, cells array<int>")
    return stored(found.select("term", F.array_compact(inside).alias("cells")).union(own), "lexicon")


def fingerprinted(texts: DataFrame, band: DataFrame, row: Sequence[str], text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(row, carry, fingerprint) per text; ``row`` names columns that tell the rows apart.

    A fingerprint has eight hexadecimal digits, the lexicon and its hash, for each lexicon
    that holds a term of the text. With no term in the band it hashes all terms as they come
    instead, marked by ``ff`` in place of a lexicon, and without any term it is empty. Equal
    texts have equal fingerprints; a null text counts as empty. Rows equal in ``row`` count as one.
    If ``texts`` is already partitioned by some of ``row``, nothing is shuffled again.
    """
    words = texts.select(*row, *carry, terms(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    every = F.when(F.size("words") > 0, F.substring(F.md5(F.array_join("words", " ")), 1, 24)).alias("every")
    # Hashed once a text: next to the explode it would be hashed again for every word.
    whole = words.select(*row, *carry, every, F.concat(F.array(F.lit("")), "words").alias("words"))
    spread = whole.select(*row, *carry, "every", F.explode("words").alias("term")).join(F.broadcast(band), "term")
    hashed = (
        spread.select(*row, *carry, "term", "every", F.explode_outer("cells").alias("cell"))
        .groupBy(*row, "cell").agg(F.array_sort(F.collect_set("term")).alias("terms"), F.first("every").alias("every"), *(F.first(c).alias(c) for c in carry))
    )
    part = F.when(F.col("cell").isNotNull(), F.concat(F.lpad(F.hex("cell"), 2, "0"), F.substring(F.sha2(F.concat_ws(" ", "terms"), 256), 1, 6)))
    parts = F.lower(F.array_join(F.array_sort(F.collect_list(part)), ""))
    return hashed.groupBy(*row).agg(
        *(F.first(c).alias(c) for c in carry),
        F.coalesce(F.nullif(parts, F.lit("")), F.regexp_replace(F.first("every"), "(.{6})", "ff$1"), F.lit("")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, 0 to 1, on the sparsest tier on which enough lexicons hold terms
    of either text, or else on the densest. Equal fingerprints have 1."""
    parts = lambda f: F.regexp_extract_all(f, F.lit("(.{8})"))
    tier = lambda p, i: F.filter(p, lambda x: F.substring(x, 1, 1).isin(f"{2 * i:x}", f"{2 * i + 1:x}"))
    cells = lambda p: F.transform(p, lambda x: F.substring(x, 1, 2))
    either = [F.size(F.array_union(cells(tier(parts(a), i)), cells(tier(parts(b), i)))) for i in range(len(TIERS))]
    both = [F.size(F.array_intersect(tier(parts(a), i), tier(parts(b), i))) for i in range(len(TIERS))]
    found = F.when(a == b, F.lit(1.0))
    for i in reversed(range(1, len(TIERS))):
        found = found.when(either[i] >= ENOUGH, both[i] / either[i])
    return found.otherwise(both[0] / F.greatest(either[0], F.lit(1)))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(bucket, guest, key, text, next_text) with rows laid out by ``key``, the first after the last.

    Buckets hold about BUCKET_BYTES or more and end with a copy of the next one's first row, marked
    as guest, so each row meets its successor within one task."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = min(MOST_BUCKETS, max(1, -(-size // BUCKET_BYTES)))
    shares = [i / count for i in range(count)]
    firsts = sorted(set(docs.agg(F.percentile_approx(key, shares, 100 * count)).first()[0] or []))
    low = docs.agg(F.min(key)).first()[0]
    firsts = F.array(*map(F.lit, sorted({*firsts, low} - {None}))).cast("array<bigint>")
    own = F.size(F.filter(firsts, lambda x: x <= F.col(key))) - 1
    before = F.when(own > 0, own - 1).otherwise(F.size(firsts) - 1)
    home = F.struct(own.alias("bucket"), F.lit(False).alias("guest"))
    visit = F.when(F.array_contains(firsts, F.col(key)), F.struct(before.alias("bucket"), F.lit(True).alias("guest")))
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(text), F.explode(F.array_compact(F.array(home, visit))).alias("at"))
    following = Window.partitionBy("bucket").orderBy("guest", key)
    return rows.select("at.*", key, text).withColumn("next_text", F.lead(text).over(following))


def fingerprinted_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of the text with its second half replaced by the next
    document's beginning, and how alike they are to each other and to the next document's."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    band = lexicon(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    laid = with_next(docs).withColumn("edited", F.coalesce(edited, F.col("text")))
    versions = F.array(F.struct(F.lit(False).alias("edit"), F.col("text")), F.struct(F.lit(True).alias("edit"), F.col("edited").alias("text")))
    both = laid.select("bucket", "guest", "doc_id", F.explode(F.when(F.col("guest"), F.slice(versions, 1, 1)).otherwise(versions)).alias("v"))
    both = both.select("bucket", "guest", "doc_id", F.col("v.edit"), F.col("v.text"), F.length("v.text").cast("long").alias("n_chars"),
                       F.when(F.col("v.edit"), F.sha2("v.text", 256)).alias("sha256"))
    marked = fingerprinted(both, band, ["bucket", "guest", "doc_id", "edit"], carry=["n_chars", "sha256"])
    of = lambda c, edit: F.max(F.when(F.col("edit") == edit, F.col(c)))
    pairs = marked.groupBy("bucket", "guest", "doc_id").agg(
        of("n_chars", False).alias("n_chars"), of("sha256", True).alias("edited_sha256"),
        of("fingerprint", False).alias("fingerprint"), of("fingerprint", True).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("bucket").orderBy("guest", "doc_id"))
    return pairs.withColumn("_next", F.coalesce(following, F.col("fingerprint"))).where(~F.col("guest")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))
