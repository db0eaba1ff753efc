import itertools
import re

from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tallyseq.llm.alignment import longest_increasing_subsequence, patience_alignment
from tallyseq.llm.license_templates import TEMPLATES
from tallyseq.llm.licenses import scan_licenses
from tests.llm.made_up import (
    documents,
    replace_every_nth_word,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

LICENSE_TEXTS = [
    (license_id, re.sub(r"[\[\]]", "", template)) for license_id, template in TEMPLATES
]


@settings(deadline=None, database=None)
@for_all(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_sorted_and_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in itertools.combinations(values, len(subsequence) + 1)
    )


def test_patience_alignment_matches_repeated_words_between_anchors():
    text = "the the cat on the mat and the the dog".split()
    template = "the cat the mat the dog".split()
    assert patience_alignment(text, template) == [
        (0, 0),
        (2, 1),
        (4, 2),
        (5, 3),
        (8, 4),
        (9, 5),
    ]
    assert patience_alignment("cab", "abc") == [(1, 0), (2, 1)]
    assert len(patience_alignment("a" * 2000, "a" * 1500)) == 1500


def test_each_template_matches_only_its_own_license(spark):
    rows = [
        (i, f"{generate_text(i, 30)}\n{license_text.upper()}\n{generate_text(1, i)}")
        for i, (_, license_text) in enumerate(LICENSE_TEXTS)
    ]
    result = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "licenses", "coverage"
    )
    assert result == [
        (i, [license_id], 1) for i, (license_id, _) in enumerate(LICENSE_TEXTS)
    ]


def test_handles_edited_partial_shuffled_and_adjacent_licenses(spark):
    mit_text = LICENSE_TEXTS[0][1]
    notice = "Released under the MIT License. "
    rows = [
        (1, "# " + replace_every_nth_word(mit_text, 12).replace("\n", "\n# ")),
        (2, mit_text[: len(mit_text) // 2]),
        (3, " ".join(sorted(mit_text.split()))),
        (4, "Released under the Zed License, at MIT"),
        (
            5,
            notice * 2
            + "Licensed under the Apache License, Version 2.0. All rights reserved.",
        ),
    ]
    matches = dict(
        collect_sorted_rows(scan_licenses(documents(spark, rows)), "doc_id", "matches")
    )
    assert [match.license for match in matches[1]] == ["MIT"] and 0.88 < matches[1][
        0
    ].coverage < 0.95
    assert matches[2] == matches[3] == matches[4] == []
    assert matches[5] == [
        ("Apache-2.0", 1, 10, 18),
        ("MIT", 1, 0, 5),
        ("MIT", 1, 5, 10),
        ("LicenseRef-All-Rights-Reserved", 1, 18, 21),
    ]


def test_handles_edge_cases_and_ignores_notice_split_across_documents(either_spark):
    rows = [
        *make_edge_case_documents(),
        (90, "All rights"),
        (91, "reserved"),
        (92, generate_text(1, 40_000) + " All rights reserved"),
    ]
    result = scan_licenses(documents(either_spark, rows))
    assert result.count() == len(rows) and collect_sorted_rows(
        result.filter("coverage > 0"), "doc_id"
    ) == [(92,)]
    assert scan_licenses(documents(either_spark, [])).count() == 0
