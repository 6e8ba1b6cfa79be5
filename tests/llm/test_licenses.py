import re

import pytest

from tests.llm.support import make_df, prose, read_rows
from tests.support import rows
from waxledger.llm import queries
from waxledger.llm.license_notices import NOTICES
from waxledger.llm.licenses import LshConfig, scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_every_template_matches_its_license_at_every_alignment(spark):
    templates = [(name, text) for name, texts in NOTICES.items() for text in texts]
    paddings = [(n_before, n_after) for n_before in range(4) for n_after in (0, 1, 9)]
    cases = [(*template, *padding) for template in templates for padding in paddings]
    docs = [
        (n, f"{prose(n, n_before)} {text} {prose(-n, n_after)}")
        for n, (_, text, n_before, n_after) in enumerate(cases)
    ]
    assert rows(scan_licenses(make_df(spark, docs))) == [
        (n, name, 1.0, n_before, len(split_words(text)))
        for n, (name, text, n_before, _) in enumerate(cases)
    ]


def test_handles_reworded_notices_and_edge_case_rows(spark):
    docs = [
        (
            1,
            "This PROGRAM is licensed under the GNU\nGeneral Public License (version 3)",
        ),
        (2, "Released under the MIT License. All rights reserved."),
        (3, "All rights are reserved, and the license is under the MIT bridge."),
        (4, f"Released under {prose(4, 20)} under the MIT {prose(5, 20)} MIT License"),
        (5, f"{prose(6, 100_000)} all rights reserved"),
        (6, "All rights reserved."),
        (6, "All rights reserved."),
        (7, None),
        (8, ""),
        (9, "reserved"),
        (None, "Licensed under CC BY 4.0."),
    ]
    assert rows(scan_licenses(make_df(spark, docs))) == [
        (None, "CC-BY-4.0", 1.0, 0, 6),
        (1, "GPL-3.0", 9 / 11, 2, 10),
        (2, ALL_RIGHTS_RESERVED, 1.0, 5, 3),
        (2, "MIT", 1.0, 0, 5),
        (5, ALL_RIGHTS_RESERVED, 1.0, 100_000, 3),
        (6, ALL_RIGHTS_RESERVED, 1.0, 0, 3),
    ]


def test_tie_prefers_license_that_sorts_last(spark):
    templates = {"A": ["free for all to use"], "B": ["free for all to use"]}
    matches_df = scan_licenses(make_df(spark, [(1, "Free for all to use!")]), templates)
    assert rows(matches_df, "license") == [("B",)]


@pytest.mark.parametrize("shingles", [1, 2, 3, 50])
def test_band_count_is_minimal_for_target_recall(shingles):
    config = LshConfig()
    miss_prob = (
        1 - (min(shingles, config.piece) / config.window) ** config.rows_per_band
    )
    n_bands = config.bands(shingles)
    assert 1 - miss_prob ** (n_bands - 1) < config.recall <= 1 - miss_prob**n_bands


@pytest.mark.parametrize("templates", [{}, {"A": ["word"]}, {"A": [prose(1, 5000)]}])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(make_df(spark, []), templates)


def test_sample_corpus_matches_substring_search(spark, sample_corpus):
    expected = sorted(
        (doc["doc_id"], name)
        for doc in read_rows(sample_corpus, "documents")
        for name, texts in NOTICES.items()
        for _ in range(sum(map(doc["text"].count, texts)))
    )
    matches_df = queries.license_notices(spark, sample_corpus)
    assert expected and rows(matches_df, "doc_id", "license") == expected
    assert not re.search(
        "Python|Arrow", matches_df._jdf.queryExecution().executedPlan().toString()
    )
