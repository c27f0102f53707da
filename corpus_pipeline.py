"""From raw documents to training sequences: the corpus stages in their order.

Every stage takes the session, the documents that its predecessor kept, and the data folder. All but
the last return documents with the columns they came with. Documents are told apart by id and text:
ids may be null, and different texts may share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.llm.packing import pack_documents
from sitefold.llm.quality_rules import judge_quality
from sitefold.llm.queries import tokenizer_file
from sitefold.llm.repeated_lines import delete_repeated_lines
from sitefold.llm.shingle_join import link_documents
from sitefold.llm.source_mixing import mix_domains
from sitefold.llm.storage import stored, table

# Toxic text gets a small share of all tokens; other text keeps its size.
DOMAINS = {"toxic": "toxic = 1", "other": "toxic = 0"}
SHARES = {"toxic": 0.02, "other": 0.98}


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a hash of id and text."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the fixed and the learned quality rules keep."""
    keyed = _keyed(docs)
    texts = keyed.select(F.col("_row").alias("doc_id"), "text")
    labels = (table(spark, data_dir, "labels").join(keyed.select("doc_id", "_row"), "doc_id")
              .select(F.col("_row").alias("doc_id"), "quality"))
    kept = judge_quality(texts, labels).filter("kept").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(stored(kept, "kept"), "_row", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines and of long lines; one that loses all its lines goes."""
    cleaned = delete_repeated_lines(docs).filter("size(gone) < n_lines or n_lines = 0")
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(renewed[c].alias(c) if c in renewed else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones; one without an id comes last."""
    keyed = _keyed(docs)
    groups = link_documents(keyed, length=5, percent=80, id_column="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (groups.join(keyed.select("_row", "doc_id").distinct(), "_row")
             .groupBy("component_id").agg(F.min_by("_row", order).alias("_row")).select("_row"))
    return keyed.join(stored(first, "first"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target shares of their domains want them."""
    rates = mix_domains(docs, table(spark, data_dir, "labels"), DOMAINS, SHARES, "other")
    copies = rates.filter("copies > 0").select(F.col("key").alias("_row"), "copies").dropDuplicates(["_row"])
    return (_keyed(docs).join(stored(copies, "copies"), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in full training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_each_group),
    ("domain mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
