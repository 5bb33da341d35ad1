"""Entry points: each job takes ``(spark, data_dir)``, a folder with one Parquet file per
table, applies one operator to a whole table and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from brickyard.llm.license_scan import scan_licenses
from brickyard.llm.main_text import extract_main_text
from brickyard.llm.manifest import fold, merkle_proofs, proof_text, record_digest
from brickyard.llm.mixing import copies_to_take
from brickyard.llm.nearest_vectors import nearest_by_inner_product
from brickyard.llm.packing import pack_documents
from brickyard.llm.personal_data import find_personal_data, learn_spans
from brickyard.llm.quality import judge_quality, learn_quality
from brickyard.llm.similar_vectors import similar_vectors
from brickyard.llm.simhash import near_duplicates
from brickyard.llm.site_trust import Rule, judge_urls
from brickyard.llm.token_counts import count_tokens
from brickyard.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(vectors, F.col("vec_id") % 20 == 0, 20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"), words_per_shingle=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9 or more."""
    found = similar_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return found.withColumnRenamed("id", "vec_id")


#: Weights that the sources of a mix take in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and its source's target."""
    plan = copies_to_take(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def vocabulary_file(name: str) -> str:
    """A file of the folder of public vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"),
                          capacity=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language in that source."""
    documents = _table(spark, data_dir, "documents")
    weights = learn_quality(documents, _table(spark, data_dir, "labels"))
    judged = judge_quality(documents.select("doc_id", "text", "source", "lang"), weights,
                           F.col("source"), F.col("lang"))
    return judged.select("doc_id", "evidence", "prior", "quality", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    found = count_tokens(_table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, of fixed form and announced by learned patterns."""
    documents = _table(spark, data_dir, "documents")
    return find_personal_data(documents, learn_spans(documents)).withColumnRenamed("id", "doc_id")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


#: Sites whose standing is known.  The verdict of all others follows from links.
URL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
             Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    found = scan_licenses(_table(spark, data_dir, "documents"), LICENSE_NAMES, LICENSE_NOTICES)
    return found.select(F.col("id").alias("doc_id"), "n_words", F.col("n_names").alias("n_base"), "first_word",
                        "last_word", F.col("name_labels").alias("base_labels"), "labels", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four principal components of all, with unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"), components=4).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened", "explained", "identity_error")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle root of all documents with each one's proof, checked after a drill that changes every
    seventh document or so."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", record_digest(*fields).alias("leaf"), F.when(tampered, record_digest(*changed)).alias("seen"))
    proofs = merkle_proofs(leaves, "lang", ["doc_id"], "leaf")
    folded = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
                           fold(F.coalesce("seen", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
