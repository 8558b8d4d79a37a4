"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes all documents that the stage before it kept:

1. language: documents without a letter go;
2. near duplicates: one document of each group stays;
3. personal data: replaced by consistent stand-ins;
4. mix: documents are dropped or repeated until sources have their weights;
5. packing: texts become token sequences of equal length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import language, mixing, packing, simhash, surrogates
from rankflow.llm.tables import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a letter, as all others have no language.

    A text in a language that the labels do not cover counts as the nearest one
    they do, and stays.  If no document has a label in ``lang``, no language can
    be learned, and every document with a letter stays.
    """
    model = language.learned(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identified(docs, model, docs.columns).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link within four bits."""
    return simhash.one_per_group(docs, shingle_words=4, radius=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return surrogates.without_personal_data(docs, spark.conf.get("rankflow.surrogate.key", "surrogates"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources weigh 5, 2 and 1 in turn; a document is taken up to three times."""
    return mixing.mixed(docs, weights=(5, 2, 1), max_copies=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
