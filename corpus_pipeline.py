"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept;
``data_dir`` holds the tables beside the documents.  All but the last return the columns of
``docs``.  ``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.jobs import SOURCE_WEIGHTS, vocabulary_file
from brickyard.llm.mixing import mix_sources
from brickyard.llm.packing import pack_documents
from brickyard.llm.personal_data import hide_personal_data, learn_spans
from brickyard.llm.quality import judge_quality, learn_quality
from brickyard.llm.simhash import keep_one_of_each
from brickyard.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    weights = learn_quality(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    judged = judge_quality(docs, weights, F.col("source"), F.col("lang"))
    return judged.filter(judged[judged.columns[-1]]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates."""
    return keep_one_of_each(docs, words_per_shingle=3, max_bits=2)


def hide_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    hidden = hide_personal_data(docs, learn_spans(docs))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), capacity=1024)


STAGES = [("quality", keep_good), ("near-duplicates", drop_near_duplicates),
          ("personal-data", hide_personal), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
