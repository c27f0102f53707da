"""The corpus operators applied to whole tables: each query takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.llm.article_text import extract_articles
from sitefold.llm.license_templates import NOTICES, find_licenses
from sitefold.llm.manifest import build_manifest, folded, proof_digest, row_digest
from sitefold.llm.packing import pack_documents
from sitefold.llm.personal_data import DIRECT, find_personal_data
from sitefold.llm.phrases import find_phrases
from sitefold.llm.quality_rules import judge_quality
from sitefold.llm.repeated_lines import delete_repeated_lines
from sitefold.llm.repeated_passages import remove_repeats
from sitefold.llm.shingle_join import link_documents
from sitefold.llm.source_mixing import mix_domains
from sitefold.llm.storage import table
from sitefold.llm.url_filter import filter_urls
from sitefold.llm.vector_search import top_products

# Phrases that name a licence or a reservation of rights by themselves.
LICENSE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

ALLOWED_ADDRESSES = ["org/", "com/fr/"]
BLOCKED_ADDRESSES = ["example.org/es/", "example.org/en/1", "com/de/"]

# Kinds of text by their labels, and the share of all tokens that each should have.
DOMAINS = {"toxic": "toxic = 1", "rough": "quality = 0", "clean": "quality = 1"}
SHARES = {"toxic": 0.04, "rough": 0.06, "clean": 0.9}

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the share of its words they cover."""
    found = find_licenses(table(spark, data_dir, "documents"), NOTICES | LICENSE_PHRASES, phrases=list(LICENSE_PHRASES))
    phrases = F.filter("places", lambda p: p["label"].isin(*LICENSE_PHRASES))
    names = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(phrases, lambda p: p["start"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        names(phrases).alias("base_labels"), names(F.col("places")).alias("labels"), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner products, for every twentieth embedding."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the allowed and blocked hosts and paths."""
    return filter_urls(table(spark, data_dir, "pages"), ALLOWED_ADDRESSES, BLOCKED_ADDRESSES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    return (judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return link_documents(table(spark, data_dir, "documents"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that occur anywhere else."""
    return (remove_repeats(table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data and credentials in every document."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    base = [kind.name for kind in DIRECT]
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["kind"].isin("key", "password"))).cast("long").alias("n_secret"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of two and more lines in a row, or of one long line."""
    return (delete_repeated_lines(table(spark, data_dir, "documents"))
            .select("row.doc_id", "n_lines", F.size("gone").cast("long").alias("n_removed"), "gone",
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for nine tenths clean text, with some rough and toxic text."""
    mixed = mix_domains(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), DOMAINS, SHARES, "clean")
    return mixed.select("doc_id", "tokens", *(F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)),
                        "rate", "copies")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by language, and whether each one still proves its root.

    To show that the proofs hold, every seventh document or so is checked with one character more in its
    count than it was listed with.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = table(spark, data_dir, "documents").select(*columns)
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    shown = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, columns)).alias("leaf"),
                         F.when(altered, row_digest(*shown)).alias("_shown"))
    found = build_manifest(leaves, "lang", ["doc_id"])
    found = found.withColumn("folded_root", folded(F.coalesce("_shown", "leaf"), F.col("siblings")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return (extract_articles(table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most surely."""
    return find_phrases(table(spark, data_dir, "documents"), id_column="doc_id")
