"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder) and gets what the one before it kept;
``run`` writes every stage's result to the shared workspace and reads it back,
so a lost executor costs no more than the stage at work. All stages but the last
return the columns of ``documents``; other columns are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.decontaminate import index_items, leaks
from kpiforge.llm.language import UNDETERMINED, language, train_language_model
from kpiforge.llm.mixing import mix_sources
from kpiforge.llm.near_duplicates import near_duplicate_classes
from kpiforge.llm.text import read_table
from kpiforge.llm.token_files import document_tokens
from kpiforge.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    If no document has a language label, languages can't be told and all stay.
    """
    model = train_language_model(docs)
    return docs.where(language("text", model)["lang"] != UNDETERMINED) if model.members else docs


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Rows that repeat an id count as one document. Rows without an id stay.
    """
    copies = near_duplicate_classes(docs.where("doc_id is not null")).where("class_id <> doc_id").select("doc_id")
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.join(copies, "doc_id", "left_anti").withColumn("__alone", alone).dropDuplicates(["doc_id", "__alone"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    items = read_table(spark, folder, "benchmark")
    return docs.where(F.size(leaks("text", index_items(items), dict(items.dtypes)["item_id"])) == 0)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until sources have their target weights."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write all documents' token ids to files; returns (doc_id, start, n_tokens, ids_crc32) as read back."""
    return document_tokens(spark, folder, docs=docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name)
    return docs
