from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.license_texts import TEMPLATES
from hazecast.llm.licenses import LicenseCatalog, scan_licenses
from hazecast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts, run_sql, generate_text
from tests.support import assert_same_rows

# A synthetic license text of 40 distinct words.
CLAUSES = [f"clause{i}" for i in range(40)]


def get_scan_findings(
    spark, texts, field_name: str, catalog: LicenseCatalog = LicenseCatalog()
) -> list[list[tuple]]:
    scans = evaluate_on_texts(spark, texts, scan_licenses("text", catalog))
    return [[tuple(finding.values()) for finding in scan[field_name]] for scan in scans]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=10), min_size=1, max_size=4),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_and_end_positions_match_brute_force(sequences, stream):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    assert len(automaton.moves) <= 2 * sum(map(len, sequences))
    for end, (state, length) in enumerate(
        automaton.matching_statistics(stream.encode()), 1
    ):
        match_starts = [
            start
            for start in range(end + 1)
            if any(stream[start:end] in sequence for sequence in sequences)
        ]
        assert length == end - match_starts[0]
        positions = [
            (index, offset)
            for index, sequence in enumerate(sequences)
            for offset in range(1, len(sequence) + 1)
        ]
        expected_ends = [
            (index, offset)
            for index, offset in positions
            if sequences[index][:offset].endswith(stream[match_starts[0] : end])
        ]
        assert not length or automaton.ends[state] == expected_ends


def test_finds_overlapping_and_nested_phrases(spark):
    catalog = LicenseCatalog(
        phrases=[("long", "x y x"), ("short", "y x"), ("one", "y")], templates=[]
    )
    [findings] = get_scan_findings(spark, ["X y x-y x z"], "phrases", catalog)
    starts = [finding[:2] for finding in findings]
    assert starts == [
        ("long", 0),
        ("one", 1),
        ("short", 1),
        ("long", 2),
        ("one", 3),
        ("short", 3),
    ]


def test_matches_chain_across_edits_but_not_reordering_or_large_gaps(spark):
    catalog = LicenseCatalog(phrases=[], templates=[("made-up", " ".join(CLAUSES))])
    edited = [
        *CLAUSES[:10],
        "changed",
        *CLAUSES[11:20],
        "two",
        "added",
        *CLAUSES[20:30],
        *CLAUSES[33:],
    ]
    reordered = CLAUSES[20:] + CLAUSES[:20]
    gapped = [*CLAUSES[:20], *["filler"] * 13, *CLAUSES[20:]]
    texts = [["intro", *edited], reordered, gapped, 2 * CLAUSES]
    assert get_scan_findings(spark, list(map(" ".join, texts)), "notices", catalog) == [
        [("made-up", 1, 40, 0.9)],
        [],
        [],
        [("made-up", 0, 40, 1.0), ("made-up", 40, 80, 1.0)],
    ]


def test_detects_all_default_templates_and_notice_after_long_text(spark):
    texts = [
        *(text for _, text in TEMPLATES),
        f"{generate_text(1, 400_000)} Released under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    notices_by_text = get_scan_findings(spark, texts, "notices")
    for (label, _), notices in zip(TEMPLATES, notices_by_text):
        assert (label, 0, 1.0) in [
            (name, start, coverage) for name, start, _, coverage in notices
        ]
    assert notices_by_text[len(TEMPLATES) :] == [
        [("mit", 400_001, 400_005, 1.0)],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_query_matches_reference_sql_and_preserves_base_labels(spark, corpus):
    labelled_rows = queries.license_labels(spark, corpus).collect()
    assert_same_rows(
        [row[:6] for row in labelled_rows], run_sql(corpus, queries.LICENSE_PHRASES_SQL)
    )
    for row in labelled_rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and (
            row.score > 0
        ) == bool(row.labels)
