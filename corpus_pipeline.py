"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before kept and returns them with the same columns; the
last returns token sequences. `run` stores the result of every stage in the shared folder and goes
on from there, so a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.decontamination import find_benchmark_passages
from panelflow.llm.near_duplicates import link_sets, with_set_digest
from panelflow.llm.packing import pack_documents
from panelflow.llm.personal_data import mask_personal_data, train_tagger
from panelflow.llm.tables import broadcast_if_small, cut_lineage, documents
from panelflow.llm.toxicity import detect_toxicity, train
from panelflow.llm.vocabulary import load_vocabulary
from panelflow.sources.storage import scratch_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not among `ids`; rows without one stay."""
    return docs.join(broadcast_if_small(cut_lineage(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, trained on the folder's labels, holds for toxic go."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return detect_toxicity(docs, model).filter("toxicity_score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, directly or through others, the one with the smallest id stays.

    Rows are judged by their texts: of rows that repeat an id, each with a text of its own stays. Rows
    without doc_id stay.
    """
    linked = cut_lineage(link_sets(docs, shingle_words=5, similarity=80).filter("doc_id IS NOT NULL"))
    copies = linked.filter("doc_id != component_id")
    repeated = cut_lineage(linked.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return _without(docs, copies)
    # Of the sets that share a component's smallest id, one stays.
    first = linked.filter("doc_id = component_id AND component IS NOT NULL").groupBy("component").agg(F.min("node").alias("first"))
    staying = (linked.join(repeated, "doc_id", "left_semi").join(first, "component", "left")
               .filter("component IS NULL OR (doc_id = component_id AND node = first)").select("doc_id", F.col("node").alias("_set")))
    several = with_set_digest(docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").select(*docs.columns), 5, "_set")
    judged = several.join(staying.distinct(), ["doc_id", "_set"], "left_semi").dropDuplicates(["doc_id", "_set"])
    return _without(_without(docs, repeated), copies).unionByName(judged.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the folder's benchmark go."""
    return _without(docs, find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data is replaced by its kind; `n_chars`, where there is one, follows the new text."""
    masked = mask_personal_data(docs, train_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as pieces of token sequences."""
    return pack_documents(docs, load_vocabulary("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
