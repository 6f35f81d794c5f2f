"""Test license notice detection and license inheritance from parent directories."""

import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopquay.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from shopquay.llm.licenses import LicenseMatcher, scan_licenses
from shopquay.llm.texts import TextBatch
from shopquay.sources.literals import from_rows
from tests.helpers import collect_sorted
from tests.llm.corpora import LONG_TEXT, prose

MATCHER = LicenseMatcher()
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def collect_license_matches(spark, files):
    files_df = from_rows(spark, files, "path string, text string")
    return collect_sorted(
        scan_licenses(files_df, carry=[F.lit(0).alias("n")]).drop("n", "cosine")
    )


def test_detects_every_template_in_wrapped_comment():
    for license_id, text in TEMPLATES:
        header = textwrap.indent(textwrap.fill(text, 60), "# ")
        assert MATCHER.notice(f"{header}\n\n{prose(0)}") == (license_id, 1.0), text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This code is released under the MIT licence", "MIT"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
        (f"Copyright 2020 Nobody. All rights reserved.\n{APACHE}", "Apache-2.0"),
        (f"{prose(0)}. All Rights Reserved. {prose(1)}", ALL_RIGHTS_RESERVED),
        (f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under the Imaginary License, Version 2.0.", None),
        ("She lost her driving license under the bridge.", None),
    ],
    ids=range(7),
)
def test_detects_notices_with_varied_wording_and_position(text, expected):
    assert (MATCHER.notice(text) or [None])[0] == expected


def test_detects_notices_in_sliced_batch_when_all_texts_match():
    batch = TextBatch(TextBatch.of([prose(0), MIT, APACHE]).strings.slice(1))
    assert MATCHER.notices(batch) == [("MIT", 1.0), ("Apache-2.0", 1.0)]


def test_nearest_license_file_takes_precedence(spark):
    files = [
        ("r/LICENSE", MIT),
        ("r/a/b/x.py", None),
        ("r/own.py", APACHE),
        ("rr/x.py", ""),
    ]
    files += [
        ("r/v/COPYING.txt", "Ask us."),
        ("./r//v/w/x.py", ""),
        ("r/a/license.py", ""),
    ]
    files += [(None, MIT)]
    assert collect_license_matches(spark, files) == [
        (None, "MIT", "own", None),
        ("./r//v/w/x.py", "NOASSERTION", "inherited", "r/v/COPYING.txt"),
        ("r/LICENSE", "MIT", "own", "r/LICENSE"),
        ("r/a/b/x.py", "MIT", "inherited", "r/LICENSE"),
        ("r/a/license.py", "MIT", "inherited", "r/LICENSE"),
        ("r/own.py", "Apache-2.0", "own", "r/own.py"),
        ("r/v/COPYING.txt", "NOASSERTION", "own", "r/v/COPYING.txt"),
        ("rr/x.py", None, None, None),
    ]


def test_inheritance_matches_longest_prefix_with_skew_and_ties(spark):
    rng = random.Random(0)
    folders = [
        "".join(rng.choices(["a/", "b/", "ab/"], k=rng.randint(0, 4)))
        for _ in range(300)
    ]
    licensed = set(rng.sample(folders, 8)) - {""}
    paths = [
        f"{folder}{n}.txt" for n, folder in enumerate(folders + [min(licensed)] * 200)
    ]
    license_files = [
        (f"{folder}LICENSE{ext}", MIT) for folder in licensed for ext in ("", ".md")
    ]
    actual = {
        row[0]: row[-1]
        for row in collect_license_matches(
            spark, [(path, "") for path in paths] + license_files
        )
    }
    for path in paths:
        nearest = max(filter(path.startswith, licensed), key=len, default=None)
        assert actual[path] == (nearest and f"{nearest}LICENSE.md")


def test_returns_one_result_per_edge_case_row(corpus):
    rows = collect_sorted(scan_licenses(corpus.documents).select("doc_id", "license"))
    assert Counter(rows) == Counter((key, None) for key, _text in corpus.texts)
