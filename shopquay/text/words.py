"""Word counting. Text is tokenized on whitespace only, preserving case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.text import words
from shopquay.operators.counting import count_by
from shopquay.operators.sketches import aggregate_sketches

DEFAULT_INVERSE_SUPPORT = 1_000

# With 10 * inverse_support counters, the overestimate is below 0.3 / inverse_support of all words.
_SKETCH_SIZE_FACTOR = 10


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per distinct ``word`` with its occurrence count ``n``."""
    return count_by(_explode_words(documents, text_col), "word", "n")


def find_frequent_words(
    documents: DataFrame,
    text_col: str = "text",
    inverse_support: int = DEFAULT_INVERSE_SUPPORT,
) -> DataFrame:
    """Find the words with a frequency of at least ``1 / inverse_support`` in a single pass.

    Tasks shuffle fixed-size frequent-items sketches instead of their vocabularies. There are no
    false negatives, no word below half the threshold is reported, and ``estimated_count`` never
    underestimates. ``total_words`` is exact.
    """
    sketch_size = F.lit(_SKETCH_SIZE_FACTOR * inverse_support)
    sketch_df = aggregate_sketches(
        _explode_words(documents, text_col),
        [],
        F.call_function("approx_top_k_accumulate", F.col("word"), sketch_size),
        lambda sketch: F.call_function("approx_top_k_combine", sketch, sketch_size),
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return (
        sketch_df.select(F.inline(top_words), "row_count")
        .toDF("word", "estimated_count", "total_words")
        .where(F.col("estimated_count") * inverse_support >= F.col("total_words"))
    )


def _explode_words(documents: DataFrame, text_col: str) -> DataFrame:
    return documents.select(F.explode(words(text_col)).alias("word"))
