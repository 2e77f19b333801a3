import posixpath
from itertools import product

from hazecast.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules, site_rule
from hazecast.llm.urls import normalize_url
from tests.llm.support import evaluate_on_texts

# Maps each input URL to its normalized form. All URLs and credentials are fake test data.
URL_NORMALIZATION_CASES = {
    None: None,
    "": "",
    " no scheme/../%41\n": "no scheme/../%41",
    "HTTP://me:pw@x@Example.COM.:80/a/../%65n#top": "http://example.com/en",
    "https://example.com": "https://example.com/",
    "https://example.com:0443?B=%2f&a=%7e": "https://example.com/?B=%2F&a=~",
    "https://example.com:80/A//b/./": "https://example.com:80/A/b/",
    "http://%45xample.com:/%2e%2E/a%2fb/%zz%4%": "http://example.com/a%2Fb/%zz%4%",
    "http://[::80]/%2541/a@b": "http://[::80]/%2541/a@b",
    "http://É.net/日本/語/..": "http://É.net/日本/",
    f"http://a.org/{'x/../' * 5000}{'y' * 50_000}": f"http://a.org/{'y' * 50_000}",
}


def test_normalize_url_returns_canonical_form_and_is_idempotent(spark):
    normalized_urls = list(URL_NORMALIZATION_CASES.values())
    assert (
        evaluate_on_texts(
            spark, [*URL_NORMALIZATION_CASES, *normalized_urls], normalize_url("text")
        )
        == normalized_urls * 2
    )


def test_path_normalization_matches_posix_normpath(spark):
    paths = [
        f"/top/{'/'.join(segments)}/page"
        for segments in product(["", ".", "..", "...", "é"], repeat=4)
    ]
    actual = evaluate_on_texts(
        spark, [f"http://a.org{path}" for path in paths], normalize_url("text")
    )
    assert actual == [f"http://a.org{posixpath.normpath(path)}" for path in paths]


def test_site_rule_matches_equivalent_urls_but_not_spoofed_host(spark):
    urls = [
        "http://me@a.org/en/",
        "http://a.org.:80/en/",
        "http://a.org/x/../%65n/",
        "http://a.org@b.org/en/",
    ]
    verdict_col = evaluate_url_rules(
        normalize_url("text"), [site_rule(BLOCK, "a.org", "/en/")]
    )["verdict"]
    assert evaluate_on_texts(spark, urls, verdict_col) == [BLOCK, BLOCK, BLOCK, ALLOW]
