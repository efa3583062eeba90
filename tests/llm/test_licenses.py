"""Test exact and fuzzy license notice matching, including edit distance limits and match spans."""

import random
import re

import pytest

from gaugeboard.llm import queries
from gaugeboard.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan

LICENSE_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def expected_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (n, LICENSE_LABELS[phrase])
        for n in range(len(words))
        for phrase in LICENSE_LABELS
        if (*words[n : n + len(phrase)],) == phrase
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_counts_all_exact_matches(spark, sample_dir, tmp_path):
    texts = [
        "MIT License mit_license,MIT\n\nLICENSE",
        "submit license, mit licenses, émit license, mit license, MİT license",
        "GNU Lesser General Public License; Apache-License",
        "general general public license" + " mit license" * 2000,
    ]
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(texts, -9),
        *make_edge_case_documents(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.license_scan(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report], [expected_report(*row) for row in rows]
    )
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        for row in report
    )
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in report)


def test_fuzzy_matches_report_label_edit_distance_and_span(spark):
    # The misspellings are intentional.
    texts = [
        "Ünï 😀: Released under the MIT Licence.",
        "x. Al rights  reservd! y",
        "Licensed under CC BY-NC 4.0.",
    ]
    scan_results = scan_licenses(
        documents(spark, list(enumerate([*texts, "under the BSD license"])))
    ).collect()
    matches = [
        (match.label, match.edits, texts[row.doc_id][match.start : match.end])
        for row in sorted(scan_results)
        for match in row.matches
        if not match.outdone
    ]
    assert matches == [
        ("mit", 1, "under the MIT Licence"),
        ("all-rights-reserved", 2, "Al rights  reservd"),
        ("cc-by-nc", 0, "Licensed under CC BY-NC"),
    ]


def test_seeded_search_matches_within_edit_limit_and_rejects_beyond_it(spark):
    notice = LicenseNotice("x", "permission is hereby granted", 3)
    rng = random.Random(1)
    letter_positions = [
        position for position, char in enumerate(notice.phrase) if char != " "
    ]

    def make_misspelled_text(n_edits, edit_templates):
        chars = list(notice.phrase)
        for position in rng.sample(letter_positions, n_edits):
            chars[position] = rng.choice(edit_templates).format(chars[position])
        return f"{prose(n_edits, 9)} {''.join(chars)} {prose(edit_templates, 9)}"

    rows = [
        (n % 4, make_misspelled_text(n % 4, ["", "q", "{}q"])) for n in range(400)
    ] + [(4, make_misspelled_text(4, ["q"])) for _ in range(50)]
    for row in scan_licenses(documents(spark, rows), [notice]).collect():
        assert [match.edits <= row.doc_id for match in row.matches] == (
            [True] if row.doc_id <= 3 else []
        )


def test_handles_empty_table_and_rejects_invalid_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for phrase, max_edits in [("MIT License", 0), ("", 0), ("gpl", 2)]:
        with pytest.raises(ValueError):
            LicenseNotice("x", phrase, max_edits)


def test_scan_is_single_pass_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.license_scan(spark, sample_dir))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
