"""Corpus preprocessing: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last preserve the input columns, including extra
ones. Any column may contain nulls, rows may be duplicated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.llm.decontamination import drop_contaminated
from shopquay.llm.language import filter_by_language, train_language_model
from shopquay.llm.near_duplicates import drop_near_duplicates
from shopquay.llm.personal_data import redact_personal_data
from shopquay.llm.tokenization import encode_documents, load_standard_vocabulary
from shopquay.sources.files import read_table
from shopquay.workspace import ScratchDir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous or not among the table's labelled languages.

    Null texts and texts without letters are also dropped. Duplicate rows are treated identically.
    """
    return filter_by_language(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates: the document with the lowest id.

    Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. All rows are kept; nulls stay null."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``n_tokens``. A null text has no tokens."""
    encoded = encode_documents(docs, load_standard_vocabulary())
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("identify_language", identify_language),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("redact", redact),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage.

    Losing an executor therefore recomputes at most part of one stage. Only the final output is kept.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _name, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return ScratchDir(spark, last_name).save(last_stage(spark, docs, sf_dir))
