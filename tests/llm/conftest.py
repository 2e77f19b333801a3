import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus

# Synthetic URLs, both valid and malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://EXAMPLE.com/en/a?x=://y#z",
    "http://www.example.com/en/",
    "http://a.www.example.com/en/x",
    "http://awww.example.com/en/x",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com/EN/",
    "http://x.org/a.net/es/",
    "http://net/es/\nÄ*",
    "://.net/fr/",
    "http://É.net?/es/",
    "ftp://files.org/tools/setup.exe",
    "http://shop.com/setup.exe",
    "x:///wp-admin/",
]


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    license_notices = "CC-BY cc by by; All Rights\nReserved. all rights éreserved GNU general public license cc"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        license_notices,
        generate_text(1, 9000),
        generate_text(1, 8800),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            dict(doc_id=doc_id, text=text, lang=[None, "xx"][doc_id % 2])
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            dict(doc_id=doc_id, toxic=[None, 0, 1][doc_id % 3]) for doc_id in range(40)
        ],
        benchmark=[dict(item_id=None, text=text) for text in EDGE_CASE_TEXTS],
        pages=[
            dict(page_id=page_id, url=url) for page_id, url in enumerate(EDGE_CASE_URLS)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
