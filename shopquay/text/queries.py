"""Word count queries over the ``documents`` table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopquay.sources.files import read_table, write_and_read
from shopquay.text.words import count_words, find_frequent_words
from shopquay.workspace import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, write the result and read it back."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return write_and_read(count_words(documents), new_scratch_path(spark, "word-count"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with an estimated frequency of at least 0.1%."""
    return find_frequent_words(read_table(spark, data_dir, "documents", spread=True))
