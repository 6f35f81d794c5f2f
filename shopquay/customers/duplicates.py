"""Fuzzy matching of customers who signed up more than once under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import record
from shopquay.functions.text import WHITESPACE_PATTERN
from shopquay.operators.groups import collect_small_groups

MIN_PHONE_DIGITS = 7
MAX_CUSTOMERS_PER_PHONE = 50
MAX_NAME_EDIT_DISTANCE = 2


def find_duplicates(
    customers: DataFrame, max_distance: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Return ``id``, ``duplicate_of`` and ``name_distance`` for customers matching an earlier one.

    Customers match if their phone numbers have the same digits and their names, ignoring case and
    whitespace, are within Levenshtein distance ``max_distance``. ``duplicate_of`` is the smallest
    matching id; matches are not transitive. Numbers that are too short or shared by more than 50
    customers are ignored as placeholders. The phone number is the blocking key: each block is
    collected into a single row, and names are compared within it.
    """
    normalized_name = F.regexp_replace(F.lower("name"), WHITESPACE_PATTERN, "")
    candidates = customers.select(
        F.regexp_replace("phone_number", "[^0-9]+", "").alias("phone"),
        record(id=F.col("id"), name=normalized_name).alias("person"),
    ).where(F.length("phone") >= MIN_PHONE_DIGITS)
    phone_blocks = (
        collect_small_groups(candidates, "phone", "person", MAX_CUSTOMERS_PER_PHONE)
        .where(F.size("members") > 1)
        .select(
            F.filter("members", lambda person: person["name"] != "").alias("people")
        )
    )

    def find_first_match(person: Column, index: Column) -> Column:
        candidate_pairs = F.transform(
            F.slice("people", 1, index),
            lambda candidate: record(
                id=person["id"],
                duplicate_of=candidate["id"],
                name_distance=F.levenshtein(
                    person["name"], candidate["name"], max_distance
                ),
            ),
        )
        return F.get(
            F.filter(candidate_pairs, lambda pair: pair["name_distance"] >= 0), 0
        )

    return phone_blocks.select(
        F.inline(F.array_compact(F.transform("people", find_first_match)))
    )
