"""From raw documents to token ids: five stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.common import WHITE_SPACE
from chartframe.llm.mixing import mix_sources
from chartframe.llm.pieces import encode_and_decode
from chartframe.llm.quality import fit_quality, grade_texts
from chartframe.llm.queries import document_grades, piece_model
from chartframe.llm.rules import apply_rules, likeness_weights
from chartframe.llm.simhash import drop_near_duplicates
from chartframe.session import fresh_dir
from chartframe.sources.tables import load_table


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that a classifier, fitted on the labelled ones, expects to be good."""
    model = fit_quality(docs, document_grades(spark, base_dir))
    return grade_texts(docs, model).where("selected").select(docs.columns)


def select_by_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and resemble those labelled good."""
    weights = likeness_weights(docs, document_grades(spark, base_dir).where("grade = 2"))
    return apply_rules(docs, weights).where("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents as often as the sources' weights ask for, at most three times."""
    made = mix_sources(docs, F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+"))).where("taken > 0")
    times = F.explode(F.sequence(F.lit(1), F.expr("cast(taken / size as int)"))).alias("time")
    return made.select("*", times).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Subword ids of every document, as little-endian 32-bit numbers, and the text they decode to."""
    return encode_and_decode(docs, piece_model(), keep=["source", "lang"])


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", select_by_rules),
    ("near-duplicates", drop_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept below the shared checkpoint folder."""
    docs = load_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(folder := fresh_dir(spark, "corpus"))
        docs = spark.read.parquet(folder)
    return docs
