"""Ready-to-run queries of the text operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.decontamination import find_benchmark_passages
from panelflow.llm.licences import scan_licences
from panelflow.llm.merge_automaton import decode_ids, encode_texts, load_word_tokenizer
from panelflow.llm.near_duplicates import link_near_duplicates
from panelflow.llm.packing import pack_documents
from panelflow.llm.passages import repeated_passages
from panelflow.llm.personal_data import KINDS, find_personal_data, train_tagger
from panelflow.llm.quality import COUNTS, check_quality
from panelflow.llm.resampling import resample
from panelflow.llm.sharding import shuffle_into_shards
from panelflow.llm.tables import documents
from panelflow.llm.toxicity import detect_toxicity, train
from panelflow.llm.vocabulary import load_vocabulary


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur again in the corpus, with the document that has them first."""
    return repeated_passages(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly into 24 shards of equal row counts."""
    shuffled = shuffle_into_shards(documents(spark, folder).select("doc_id", "text"), 24)
    text = F.coalesce("text", F.lit(""))
    return shuffled.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids, one row per piece."""
    pieces = pack_documents(documents(spark, folder), load_vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it."""
    checked = check_quality(documents(spark, folder), load_vocabulary("byte_bpe_multi_50k.tiktoken"))
    return checked.select("doc_id", *COUNTS, "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy")


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    found = scan_licences(documents(spark, folder).select("doc_id", "text"))
    words = F.col("licence_names.word")
    labels = F.array_sort(F.array_distinct("licence_names.label"))
    return found.select(
        "doc_id", F.col("licence_words").alias("n_words"), F.size("licence_names").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join("licence_labels", ",").alias("labels"),
        F.col("licence_score").alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, never serves for training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.filter(~held_out))
    scored = detect_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxic_spans").alias("spans"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as components."""
    return link_near_duplicates(documents(spark, folder), shingle_words=3, similarity=90)


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the place of each."""
    return find_benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the place of every span."""
    docs = documents(spark, folder)
    found = find_personal_data(docs.select("doc_id", "text"), train_tagger(docs))
    order = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    merged = F.array_sort(F.transform(F.concat("pattern_spans", "tagger_spans"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    kinds = F.col("pattern_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"),
                        listed(merged).alias("spans"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    drawn = resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=10, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and decoded again, by length and digest."""
    tokenizer = load_word_tokenizer("word_bpe_49k.json")
    decoded = decode_ids(encode_texts(documents(spark, folder).select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return decoded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
