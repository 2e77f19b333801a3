import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    glob_rule,
    evaluate_url_rules,
    site_rule,
)
from tests.llm.support import evaluate_on_texts, run_sql
from tests.support import assert_same_rows

WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob: str) -> str:
    tokens = re.findall(r"\*+|\\.|.", glob)
    return "".join(
        ".*" if token.startswith("**") else WILDCARDS.get(token, re.escape(token[-1]))
        for token in tokens
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "/", "*", "**", "?", r"\*"]), max_size=6
        ).map("".join),
        max_size=40,
    ),
    st.lists(st.text("aé/*😀", max_size=6), max_size=30),
)
def test_glob_automaton_matches_regex_reference(globs, strings):
    expected = [
        next(
            (
                index
                for index, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), string)
            ),
            -1,
        )
        for string in strings
    ]
    assert list(GlobAutomaton(globs).first_matches(strings)) == expected


def test_state_bits_carry_across_machine_words():
    automaton = GlobAutomaton([f"site{i}.org/*/{'x' * 70}?" for i in range(200)])
    urls = [f"site{i}.org/a/{'x' * 71}" for i in range(201)]
    assert automaton.words > 200 and list(automaton.first_matches(urls)) == [
        *range(200),
        -1,
    ]


def test_rule_precedence_is_first_set_then_longest_then_earliest(spark):
    site_rules = [
        site_rule(BLOCK, "A.org", ""),
        site_rule(ALLOW, "a.org", "/*"),
        site_rule(BLOCK, "a.org", "/*"),
    ]
    result_col = evaluate_url_rules(
        "text", site_rules, [glob_rule(ALLOW, "**.html")], default="review"
    )
    urls = [
        "http://a.org",
        "http://x.a.org/*y",
        "http://a.org/y.html",
        f"http://a.orgx/{'y' * 20_000}.html",
        None,
    ]
    assert [
        tuple(row.values()) for row in evaluate_on_texts(spark, urls, result_col)
    ] == [
        ("a.org", 0, BLOCK),
        ("a.org/*", 0, ALLOW),
        ("a.org", 0, BLOCK),
        ("**.html", 1, ALLOW),
        (None, None, "review"),
    ]


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.url_verdicts(spark, corpus).drop("glob"),
        run_sql(corpus, queries.URL_VERDICTS_SQL),
    )
