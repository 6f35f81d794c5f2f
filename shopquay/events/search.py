"""Search term frequency analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import evaluate_once
from shopquay.functions.text import words
from shopquay.functions.urls import query_parameter, strict_url_decode

SEARCH_PAGE = "/search?"
SEARCH_PARAMETER = "q"


def count_search_terms(events: DataFrame) -> DataFrame:
    """Return each lowercased search ``word`` with its occurrence count ``n`` and ``user_count``.

    Queries with malformed URL encoding are skipped.
    """
    return (
        events.where(F.col("page_url").startswith(SEARCH_PAGE))
        .select(
            "user_id",
            evaluate_once(query_parameter("page_url", SEARCH_PARAMETER)).alias("q"),
        )
        .select(
            "user_id",
            F.explode(words(F.lower(strict_url_decode(F.col("q"))))).alias("word"),
        )
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("user_count"))
    )
