"""Test duplicate sign-up detection against a reference Levenshtein distance.

All names and phone numbers are synthetic.
"""

import random
from functools import cache

from shopquay.customers.duplicates import find_duplicates
from shopquay.sources.literals import from_rows
from tests.helpers import collect_sorted

SCHEMA = "id long, name string, phone_number string"


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_edit_distance_counts_code_points_not_bytes(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("abéè€😀😁", k=rng.randrange(7))) for _ in range(6_000)
    ]
    rows = [(n, name, f"555-{n // 12:04d}") for n, name in enumerate(names)]
    expected = []
    for n, name in enumerate(names):
        candidates = [
            (n, m, edits(name, names[m]))
            for m in range(n - n % 12, n)
            if name and names[m]
        ]
        expected += [match for match in candidates if match[2] <= 2][:1]
    assert collect_sorted(find_duplicates(from_rows(spark, rows, SCHEMA))) == expected


def test_phone_number_shared_by_over_50_customers_is_a_placeholder(spark):
    rows_at_limit = [(n, "Ann", "5550001") for n in range(50)]
    rows_over_limit = [(100 + n, "Bo" if n else "", "5550002") for n in range(51)]
    duplicates_df = find_duplicates(
        from_rows(spark, rows_at_limit + rows_over_limit, SCHEMA)
    )
    assert collect_sorted(duplicates_df) == [(n, 0, 0) for n in range(1, 50)]
