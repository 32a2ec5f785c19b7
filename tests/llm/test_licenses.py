"""Test license detection against a brute-force sliding-window search for every template."""

import math
import random

import pytest
import regex

from actigrid.llm import queries
from actigrid.llm.license_notices import (
    LICENSE_TEXTS,
    NOTICES,
    SPDX_TAGS,
    LICENSE_TEMPLATES,
)
from actigrid.llm.licenses import Scan, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def make_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(map(" ".join, zip(words, words[1:], words[2:])))


TEMPLATES = [
    (name, make_shingles(text))
    for name, texts in LICENSE_TEMPLATES.items()
    for text in texts
]
TEMPLATE_SHINGLE_SETS = [set(template) for _, template in TEMPLATES]


def find_matching_spans(shingles, template, template_set):
    """Yield (start, end, shared shingle count) for windows with at least 80% containment."""
    window_size = 2 * len(template) - math.ceil(len(template) * 80 / 100)
    if 100 * len(template_set.intersection(shingles)) < 80 * len(template_set):
        return
    for start in (i for i, shingle in enumerate(shingles) if shingle in template_set):
        window = shingles[start : start + window_size]
        if 100 * len(shared := template_set.intersection(window)) >= 80 * len(
            template_set
        ):
            first_positions = dict(
                zip(reversed(window), reversed(range(start, start + len(window))))
            )
            yield start, max(map(first_positions.get, shared)), len(shared)


def brute_force_license_matches(text):
    shingles, matches, best_by_license = make_shingles(text), [], {}
    for (name, template), template_set in zip(TEMPLATES, TEMPLATE_SHINGLE_SETS):
        spans = list(find_matching_spans(shingles, template, template_set))
        next_spans = [*spans[1:], (math.inf, 0, 0)]
        peaks = [
            span
            for span, next_span in zip(spans, next_spans)
            if next_span[0] > span[1] or next_span[2] < span[2]
        ]
        assert max((n for *_, n in peaks), default=0) == max(
            (n for *_, n in spans), default=0
        )
        matches += [
            ((-n, -n / len(template_set)), name, start, end) for start, end, n in peaks
        ]
    for sort_key, name, start, end in sorted(matches):
        if not any(
            other_key < sort_key and other_start <= start and end <= other_end
            for other_key, _, other_start, other_end in matches
        ):
            best_by_license.setdefault(name, (name, -sort_key[1], start))
    return list(best_by_license.values())


def assert_license_matches(result, rows):
    expected = [(row[0], brute_force_license_matches(row[1])) for row in rows]
    actual = result.collect()
    assert sort_rows(
        (r.doc_id, list(map(tuple, r.matches))) for r in actual
    ) == sort_rows(expected)
    for row in actual:
        assert (row.license, row.containment) == (
            row.matches[0][:2] if row.matches else (None, 0)
        )
    return {row.doc_id: row for row in actual}


def test_detects_every_notice_at_any_offset(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    padding_sizes = [(0, 0), (0, 30), (1, 0), (2, 1), (31, 0), (32, 0), (33, 40)]
    cases = [
        (name, f"{prose(text, n_before)}\n * {text.upper()}\n{prose(name, n_after)}")
        for name, text in notices
        for n_before, n_after in padding_sizes
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    results_by_id = assert_license_matches(
        scan_licenses(create_documents_df(spark, rows)), rows
    )
    assert [results_by_id[doc_id].license for doc_id, _ in rows] == [
        name for name, _ in cases
    ]


def test_full_license_outranks_licenses_with_overlapping_text(spark):
    cases = [(name, text) for name, texts in LICENSE_TEXTS.items() for text in texts]
    # The copyright holder and the reworded clause are synthetic.
    modified_bsd = LICENSE_TEXTS["BSD-3-Clause"][0].replace(
        "the copyright holder nor", "Example Ltd or"
    )
    cases.append(
        ("BSD-3-Clause", f"Copyright Example Ltd. All rights reserved.\n{modified_bsd}")
    )
    rows = [
        (n, f"{prose(n, n)}\n{text}\n{prose(name)}")
        for n, (name, text) in enumerate(cases)
    ]
    results_by_id = assert_license_matches(
        scan_licenses(create_documents_df(spark, rows)), rows
    )
    assert [results_by_id[n].license for n, _ in rows] == [name for name, _ in cases]
    *verbatim_scores, modified_score = (results_by_id[n].containment for n, _ in rows)
    assert set(verbatim_scores) == {1} and 0.9 < modified_score < 1
    assert all(len(results_by_id[n].matches) == 1 for n, _ in rows[:-1])


def test_reports_tags_and_notices_unless_nested_in_a_license(spark):
    (gpl,), tag = LICENSE_TEXTS["GPL-3.0"], "// SPDX-License-Identifier:"
    cases = [
        *((f"{tag} {name}\n{prose(name)}", [name]) for name in SPDX_TAGS),
        (f"{tag} GPL-3.0-or-later", ["GPL-3.0"]),
        (f"{tag} LGPL-2.1-only", ["LGPL"]),
        (NOTICES["GPL-3.0"][1], ["GPL-3.0"]),
        (f"{NOTICES['AGPL-3.0'][0]} {prose(0)} {gpl}", ["GPL-3.0", "AGPL-3.0"]),
        (f"{gpl} {prose(0)} {NOTICES['AGPL-3.0'][0]}", ["GPL-3.0", "AGPL-3.0"]),
        (LICENSE_TEXTS["LGPL"][1] + gpl, ["GPL-3.0", "LGPL"]),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    results_by_id = assert_license_matches(
        scan_licenses(create_documents_df(spark, rows)), rows
    )
    actual = [
        [match.license for match in results_by_id[doc_id].matches] for doc_id, _ in rows
    ]
    assert actual == [names for _, names in cases]


def test_handles_modified_notices_and_edge_case_rows(spark):
    # Generate synthetic notices by randomly deleting, replacing and inserting words.
    rng, texts = random.Random(0), []
    for i in range(150):
        words = rng.choice(
            [NOTICES["MIT"][-1], *NOTICES["ISC"], *NOTICES["GPL-3.0"]]
        ).split()
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 2
            )
        texts.append(f"{prose(i, i)} {' '.join(words)} {prose(-i, 9)}")
    texts.append(f"{prose(1, 30_000)} CC BY 4.0 {'All rights reserved. ' * 300}")
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    results_by_id = assert_license_matches(
        scan_licenses(with_conflicting_columns(create_documents_df(spark, rows))), rows
    )
    assert any(0.8 <= row.containment < 1 for row in results_by_id.values())


def test_query_matches_brute_force_without_python_udfs(spark, sample_study):
    result = queries.license_matches(spark, sample_study)
    assert "Python" not in get_executed_plan(result)
    results_by_id = assert_license_matches(
        result, queries.read_documents(spark, sample_study).collect()
    )
    assert len({row.license for row in results_by_id.values()}) >= 5


@pytest.mark.parametrize("n_shingles", [1, 2, 3, 5, 12, 200])
def test_lsh_banding_meets_false_negative_bound(n_shingles):
    config = Scan()
    rows_per_band, n_bands = config.banding(n_shingles)
    assert (
        1 - config.least_similarity(n_shingles) ** rows_per_band
    ) ** n_bands <= config.miss_chance


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(create_documents_df(spark, ["text"]), {"MIT": ["MIT License"]})
