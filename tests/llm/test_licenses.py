"""Test the license scan against a brute-force comparison of every block with every template."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from holdfast.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.queries import license_labels
from tests.llm.support import (
    documents,
    replace_random_words,
    plain_words,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_by_key, collect_sorted_tuples


def reference_matches(text, templates, threshold_tenths):
    bigrams = list(pairwise(plain_words(text)))
    matches = set()
    for label, template_words in (
        (label, plain_words(template)) for label, template in templates
    ):
        template_bigrams, stride = set(pairwise(template_words)), 2 ** math.ceil(
            math.log2(len(template_words))
        )
        for start in range(0, len(bigrams), stride):
            positions = [
                pos
                for pos in range(start, min(start + 2 * stride, len(bigrams)))
                if bigrams[pos] in template_bigrams
            ]
            if 10 * (
                overlap := len({bigrams[pos] for pos in positions})
            ) >= threshold_tenths * len(template_bigrams):
                matches.add(
                    (
                        positions[0],
                        positions[-1] + 2,
                        label,
                        overlap / len(template_bigrams),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_block_filters_have_no_false_negatives(tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(6)]

    def generate_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 7)], k=n_words)
        )

    templates = [(f"t{i}", generate_text(rng.randint(3, 12))) for i in range(12)]
    rows = with_edge_case_rows([generate_text(rng.randint(1, 70)) for _ in range(60)])
    actual = scan_licenses(documents(rows), templates, {}, tenths / 10).collect()
    expected = Counter(
        (doc_id, *reference_matches(text, templates, tenths)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *map(tuple, row.notices)) for row in actual) == expected
    assert any(row.notices for row in actual)


def test_locates_license_names_and_line_wrapped_notices_at_any_offset(spark, tmp_path):
    wrapped_notice = (
        dict(LICENSE_NOTICES)["bsd"]
        .replace(" ", "\n * ")
        .replace("permitted", "allowed")
    )
    texts = [
        "The MIT-License; or APACHE\nlicense, or mit license",
        "submit license, mit licenses, general license, MİT license, mit licenseé",
        f"{generate_prose(1, 40_000)} {wrapped_notice}",
        "General Public License",
        None,
    ]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_labels(spark, str(tmp_path))
    assert collect_by_key(report_df, *report_df.columns) == {
        0: (9, 3, 1, 7, "apache,mit", "apache,mit", 1.0),
        1: (10, 0, None, None, "", "", 0.0),
        2: (len(plain_words(texts[2])), 0, None, None, "", "bsd", 18 / 20),
        3: (3, 1, 0, 0, "gpl", "gpl", 1.0),
        4: (0, 0, None, None, "", "", 0.0),
    }


def test_detects_edited_notices_and_ignores_reordered_words():
    rng, cases = random.Random(0), []
    for seed, (label, template) in enumerate(LICENSE_NOTICES * 4):
        words = plain_words(template)
        notice = replace_random_words(" ".join(words), seed, len(words) // 16).replace(
            " ", rng.choice([" ", "\n * ", "\n// "])
        )
        cases += [
            (
                f"{generate_prose(seed, seed)} {notice} {generate_prose(-seed, 9)}",
                label,
            ),
            (" ".join(words[::-1]), None),
        ]
        cases.append(
            (" ".join(f"{word} {generate_prose(word, 1)}" for word in words), None)
        )
    cases += [
        (
            "The MIT team released a report on drivers under 18 who lost their license.",
            None,
        ),
        ("All seats at the human rights conference are reserved for members.", None),
        (
            "All rights have limits, as the court held when it weighed the rights reserved to the states.",
            None,
        ),
        (
            "Permission is hereby granted, free of charge, to any person who wants to park here.",
            None,
        ),
        (
            "The general public needs a license to fish under the terms of the new law.",
            None,
        ),
    ]
    notices_by_doc = collect_by_key(
        scan_licenses(documents(enumerate(text for text, _ in cases))),
        "doc_id",
        "notices",
    )
    for doc_id, (text, label) in enumerate(cases):
        family_labels = (
            {"creative-commons"}
            if label and "cc by" in " ".join(plain_words(text))
            else set()
        )
        assert {notice.label for notice in notices_by_doc[doc_id]} == {
            label,
            *family_labels,
        } - {None}, text


def test_sample_corpus_matches_brute_force_scan(spark, corpus_folder):
    expected = []
    for doc_id, text in read_sample_rows(corpus_folder, "documents", "doc_id", "text"):
        words = plain_words(text)
        phrases = [
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        ]
        starts = sorted(start for start, phrase in phrases if phrase in LICENSE_NAMES)
        name_labels = {
            LICENSE_NAMES[phrase] for _, phrase in phrases if phrase in LICENSE_NAMES
        }
        labels = [
            ",".join(sorted(label_set))
            for label_set in (
                name_labels,
                name_labels
                | {match[2] for match in reference_matches(text, LICENSE_NOTICES, 8)},
            )
        ]
        start_range = min(starts, default=None), max(starts, default=None)
        expected.append((doc_id, len(words), len(starts), *start_range, *labels))
    assert collect_sorted_tuples(
        license_labels(spark, corpus_folder).drop("score")
    ) == sorted(expected)
    assert any(row[-2] for row in expected) and any(
        row[-1] != row[-2] for row in expected
    )


def test_empty_input_returns_no_rows_and_template_without_words_raises():
    assert scan_licenses(documents([])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents([]), [("blank", "--")], LICENSE_NAMES)
