"""Training corpus from raw documents: five stages, each over all that the one before kept.

Every stage takes the session, its documents and the folder of tables, and returns a
DataFrame that is written and read again before the next stage, so a stopped run loses one
stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import language, tokens
from vecflow.llm.decontamination import find_passages
from vecflow.llm.near_duplicates import near_duplicates
from vecflow.llm.online_packing import pack_documents
from vecflow.llm.surrogates import replace_personal_data, secret_key
from vecflow.session import run_dir

#: A text that no language's model codes in fewer bits than it has is no text of any of them.
RAW_BITS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents have; null and letterless texts go."""
    found = language.identify(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") < RAW_BITS)).select(*docs.columns)


def _keep_one_row_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same where doc_id does not tell all rows apart: rows get numbers, which are written so that they stay."""
    target = run_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(target)
    rows = spark.read.parquet(target)
    groups = near_duplicates(rows.selectExpr("row as doc_id", "doc.text as text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row"))
    kept = rows.join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates; one row of it."""
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _keep_one_row_of_each_group(spark, docs)
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark."""
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("not contaminated").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted anew."""
    hidden = replace_personal_data(docs, secret_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents and their places in training windows."""
    return pack_documents(docs, tokens.read_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result stays in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
