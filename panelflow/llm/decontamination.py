"""Benchmark passages inside documents, found with DataFrame functions only.

Windows as long as a benchmark item are fingerprinted with SimHash. Fingerprints are cut into one
block more than the radius has bits, so any two within the radius agree in a block, which is what
they are joined on. The weighted similarity of the word shingles then decides exactly.

Moving a window on to the next shingle that it shares with an item never lowers their similarity. So
windows begin at shared shingles only, and only where enough further ones follow within their length.
A window meets the item that it was laid for and no other, so comparisons grow with shared shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import broadcast_if_small, cut_lineage

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Least share of all shingles of a window and an item that both have.
SIMILARITY = 0.8
#: Bits by which fingerprints may differ. Windows of the least similarity differ by 10 bits on average.
RADIUS = 20

_BITS = 64
_SPACE = " \t\n\x0b\f\r"


def words_of(text: str) -> Column:
    """Lower-case words between white space."""
    return F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_SPACE)), "[ \\t\\n\\x0B\\f\\r]+")


def shingles_of(words: str) -> Column:
    """Hash of every run of SHINGLE_WORDS words, in order; none if there are fewer words."""
    last = F.size(words) - SHINGLE_WORDS + 1
    return F.transform(F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
                       lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))


def simhash(shingles: Column) -> Column:
    """64 bits: each says whether more of the shingles have it set than not."""
    def vote(bit: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda total, s: total + (
            F.call_function("shiftright", s, bit).bitwiseAND(F.lit(1)) * 2 - 1).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_BITS - 1)), F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(
        F.when(vote(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))


def _blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint's blocks: radius + 1 of them, each with its number."""
    edges = [k * _BITS // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))))


def _starts(similarity: float) -> Column:
    """Those of the sorted places `shared` at which a window of `n_words` can reach the similarity."""
    size = F.col("n_words") - SHINGLE_WORDS + 1

    def enough(at: Column, k: Column) -> Column:
        both = size + F.least(size, F.col("length") - at)  # windows at the end of a text are shorter
        least = F.greatest(F.ceil(both * (similarity / (1 + similarity)) - 1e-6), F.lit(1)).cast("int")
        return F.get("shared", k + least - 1) < at + size

    return F.filter("shared", enough)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                            radius: int = RADIUS) -> DataFrame:
    """doc_id, item_id, first_word, n_words and similarity of every benchmark item that a document holds.

    `docs` has doc_id and text, `benchmark` item_id and text. Of several windows of a document for
    one item the most similar counts, then the first; each begins with a shingle of an item. Texts that are null or shorter than a
    shingle, and rows with a null id, match nothing. Rows that repeat an id count as one.
    """
    items = cut_lineage(benchmark.filter("item_id IS NOT NULL").select("item_id", words_of("text").alias("words"))
                        .select("item_id", F.size("words").alias("n_words"), shingles_of("words").alias("item"))
                        .filter(F.size("item") > 0))
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", words_of("text").alias("words"))

    known = items.select("item_id", "n_words", F.explode("item").alias("hash")).distinct()
    seen = texts.select("doc_id", (F.size("words") - SHINGLE_WORDS + 1).alias("length"),
                        F.posexplode(shingles_of("words")).alias("at", "hash"))
    shared = (seen.join(broadcast_if_small(cut_lineage(known)), "hash").groupBy("doc_id", "item_id", "n_words")
              .agg(F.min("length").alias("length"), F.sort_array(F.collect_set("at")).alias("shared")))
    laid = cut_lineage(shared.select("doc_id", "item_id", "n_words", F.explode(_starts(similarity)).alias("first_word"))
                       .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n_words", "first_word")).alias("places")))
    # Ids alone find the few documents with windows; only these meet their places, which have no bound.
    held = (texts.join(broadcast_if_small(cut_lineage(laid.select("doc_id"))), "doc_id", "left_semi").join(laid, "doc_id")
            .select("places", "doc_id", shingles_of("words").alias("shingles"))
            .select("doc_id", "shingles", F.explode("places").alias("place"))
            .select("doc_id", "place.*", F.slice(
                "shingles", F.col("place.first_word") + 1, F.col("place.n_words") - SHINGLE_WORDS + 1).alias("window"))
            .filter(F.size("window") > 0))
    prints = cut_lineage(held.withColumn("print", simhash(F.col("window"))))

    item_blocks = (items.withColumn("item_print", simhash(F.col("item")))
                   .select("item_id", "n_words", "item_print", F.explode(_blocks("item_print", radius)).alias("block")))
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    # Fingerprints that agree in several blocks meet in each; the first of these counts.
    first_block = F.get(F.filter(_blocks("differ", radius), lambda block: block["value"] == 0), 0)["number"]
    near = (prints.select("doc_id", "item_id", "n_words", "first_word", "print", "window", F.explode(_blocks("print", radius)).alias("block"))
            .join(broadcast_if_small(cut_lineage(item_blocks)), ["item_id", "n_words", "block"])
            .withColumn("differ", differ).filter((F.bit_count("differ") <= radius) & (F.col("block.number") == first_block)))
    times = lambda shingles, s: F.size(shingles) - F.size(F.array_remove(shingles, s))
    common = F.aggregate(F.array_distinct("item"), F.lit(0), lambda total, s: total + F.least(
        times(F.col("item"), s), times(F.col("window"), s)))
    verified = (near.select("doc_id", "item_id", "n_words", "first_word", "window").join(items, ["item_id", "n_words"])
                .withColumn("common", common)
                .withColumn("similarity", F.col("common") / (F.size("window") + F.size("item") - F.col("common")))
                .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words"))
    return (verified.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity"))
