"""Tests for license scanning, using brute-force Dice coefficients as the reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from sensorloom.llm import jobs, license_texts
from sensorloom.llm.license_texts import default_templates
from sensorloom.llm.licenses import MIN_DICE, LicenseScanner, with_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import load

SCANNER = LicenseScanner(default_templates(), MIN_DICE)


def scan_licenses(text):
    return [match["license"] for match in SCANNER.scan(pa.array([text]))[0].as_py()]


def dice(passage, template):
    bigrams_a = Counter(pairwise(passage))
    bigrams_b = Counter(pairwise(template))
    return 2 * (bigrams_a & bigrams_b).total() / (bigrams_a.total() + bigrams_b.total())


@pytest.mark.parametrize("least_dice", [0.6, 0.8])
def test_size_bounds_do_not_prune_valid_matches(least_dice):
    rng, outcomes = random.Random(0), set()
    for _ in range(30):
        template = rng.choices("abcd", k=rng.randint(3, 14))
        texts = [rng.choices("abcde", k=rng.randint(0, 30)) for _ in range(8)]
        scanner = LicenseScanner([("t", " ".join(template))], least_dice)
        results = scanner.scan(pa.array([" ".join(text) for text in texts])).to_pylist()
        for text, matches in zip(texts, results):
            spans = combinations(range(len(text)), 2)
            max_dice = max(
                (dice(text[start : end + 1], template) for start, end in spans),
                default=0,
            )
            assert bool(matches) == (max_dice >= least_dice)
            for match in matches:
                passage = text[match["first_word"] : match["last_word"] + 1]
                assert least_dice <= match["dice"] == dice(passage, template)
            outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_each_template_matches_only_its_own_license():
    for name, text in default_templates():
        assert scan_licenses(f"Before it. {text} After it.") == [name], text


def test_detects_reworded_commented_and_combined_licenses():
    reworded = license_texts.MIT.replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE COMPANY"
    )
    assert scan_licenses(reworded.replace("\n", "\n * ")) == ["MIT"]
    combined = f"All rights reserved.\n{license_texts.BSD_3_CLAUSE}\nRELEASED UNDER THE “MIT” LICENCE"
    assert scan_licenses(combined) == [
        "BSD-3-Clause",
        "MIT",
        "LicenseRef-all-rights-reserved",
    ]
    assert (
        scan_licenses("Licensed under the Imaginary License. All rights of the MIT.")
        == []
    )


def test_ordinary_prose_yields_no_candidates():
    text = (
        "The terms of the contract and the following notes are provided to the public. "
        * 50
    )
    assert list(SCANNER.candidates(pa.array([text]))) == []


def test_detects_license_notices_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    license_by_notice = {
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "under the Apache License, Version 2.0.": "Apache-2.0",
        "under the GNU General Public License, version 3.": "GPL-3.0",
        "under the MIT License.": "MIT",
    }
    expected = [
        (
            doc.doc_id,
            next(
                (
                    name
                    for notice, name in license_by_notice.items()
                    if notice in doc.text
                ),
                None,
            ),
        )
        for doc in load(data_dir, "documents")
    ]
    assert_same_rows(
        jobs.scan_licenses(spark, data_dir).select("doc_id", "license"), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 500_000) + " our own terms apply"
    docs = with_conflicting_columns(
        make_docs(spark, [long_text, *EDGE_CASE_TEXTS]), "licenses"
    )
    templates = [
        ("first", "Our own terms apply."),
        ("tied", "our own terms apply"),
        ("empty", ""),
    ]
    actual = (
        with_licenses(docs.union(docs), templates)
        .select("doc_id", "licenses")
        .collect()
    )
    expected = [(0, [("first", 1.0, 500_000, 500_003)])]
    assert_same_rows(
        actual, (expected + [(n + 1, []) for n in range(len(EDGE_CASE_TEXTS))]) * 2
    )
    assert with_licenses(docs, []).filter("size(licenses) > 0").isEmpty()
    assert with_licenses(docs.limit(0)).isEmpty()


def test_tolerates_invalid_utf8(spark):
    # The text deliberately starts with an invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(x'ff41' AS STRING) || ' All rights reserved' AS text")
    assert len(with_licenses(docs).select("licenses").first().licenses) == 1
