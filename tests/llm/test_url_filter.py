"""All hosts in these tests are fictitious."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from cartlore.llm import url_filter
from cartlore.llm.queries import LISTED_URL_RULES
from cartlore.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_url_rules
from cartlore.plans.limits import BROADCAST_VALUES, INLINE_ITEMS
from cartlore.plans.materialize import checkpoint
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns
from tests.support.frames import make_frame, collect_rows

DEEP_HOST = "a." * 100_000 + "net"
URL_VERDICT_CASES = {
    "http://Shop.COM/x?y#z": ("shop.com", "/x", "com/", ALLOW),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
    "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", BLOCK),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    "http://net/es/://x\ny": ("net", "/es/://x\ny", "net/es/", BLOCK),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
    f"http://{DEEP_HOST}/fr/": (DEEP_HOST, "/fr/", "net/fr/", BLOCK),
    "http://free-spins.org/win": ("free-spins.org", "/win", None, BLOCK),
    "http://free-spins.com/win": ("free-spins.com", "/win", "com/", ALLOW),
    "http://free-maps.org/win": ("free-maps.org", "/win", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def labelled_urls():
    """Yield ``(url, verdict)`` pairs where only hosts with both "free" and "spins" are blocked."""
    rng = random.Random(1)
    for i in range(300):
        domain = (
            f"{rng.choice(['free', 'city'])}-{rng.choice(['spins', 'maps', 'news'])}"
        )
        url = f"https://{domain}.{rng.choice(['org', 'net'])}/{rng.choice(['a', 'b'])}/{i}"
        yield url, BLOCK if domain == "free-spins" and i % 40 else ALLOW


def page_frame(spark, urls):
    return with_clashing_columns(
        make_frame(spark, "url string, host int", [(url, 0) for url in urls])
    )


@pytest.fixture(scope="module")
def listed(spark):
    rules = [tuple(rule.values()) for rule in LISTED_URL_RULES]
    return make_frame(
        spark,
        "verdict string, host string, path string",
        rules * 2 + [(BLOCK, None, "")],
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*labelled_urls(), *labelled_urls(), (None, BLOCK), ("http://a.org/", None)]
    return checkpoint(
        mine_url_rules(make_frame(spark, "url string, verdict string", rows), 0.05)
    )


def test_mined_rules_match_exhaustive_search(mined):
    counts = Counter()
    for url, verdict in labelled_urls():
        *host_words, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted([*(f"host:{word}" for word in host_words), f"path:{path}"])
        for subset in (subset for n in range(5) for subset in combinations(tokens, n)):
            counts.update([(subset, verdict), (subset, None)])
    confidences = {key: n / counts[key[0], None] for key, n in counts.items() if key[1]}
    assert collect_rows(mined) == Counter(
        (tokens, verdict, confidence, counts[tokens, verdict])
        for (tokens, verdict), confidence in confidences.items()
        if tokens and confidence >= 0.9 and counts[tokens, verdict] >= 15
        if all(
            confidence > confidences[subset, verdict]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    )
    assert (("host:free", "host:spins"), BLOCK) in collect_rows(
        mined, "tokens", "verdict"
    )


@pytest.mark.parametrize(
    "lowered", [{}, {BROADCAST_VALUES: 0, INLINE_ITEMS: 0}], ids=["broadcast", "joined"]
)
def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(
    spark, limits, listed, mined, lowered
):
    limits(lowered)
    classified_df = filter_urls(
        page_frame(spark, [*URL_VERDICT_CASES] * 2), listed, mined
    )
    actual = collect_rows(
        classified_df, "url", "host", "path", "rule", "verdict", *CLASHING_COLUMNS
    )
    assert actual == {
        (url, *expected, *["mine"] * len(CLASHING_COLUMNS)): 2
        for url, expected in URL_VERDICT_CASES.items()
    }


def test_long_frequent_url_yields_one_rule_instead_of_one_per_subset(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://spam.org/{path}/{n}", BLOCK) for n in range(10)]
    rows += [(f"http://ham.org/{n}", ALLOW) for n in range(20)]
    rules_df = mine_url_rules(make_frame(spark, "url string, verdict string", rows))
    assert sorted(collect_rows(rules_df.selectExpr("size(tokens)", "verdict"))) == [
        (1, ALLOW),
        (65, BLOCK),
    ]


def test_long_near_duplicate_urls_avoid_exhaustive_search(spark):
    words = [a + b for a in "abcde" for b in "abcdefgh"]
    rows = [
        (f"http://spam.org/?{'&'.join(set(words) - {word})}", BLOCK) for word in words
    ]
    rows += [(f"http://ham.org/{n}", ALLOW) for n in range(20)]
    rules_df = mine_url_rules(
        make_frame(spark, "url string, verdict string", rows), max_tokens=2
    )
    assert collect_rows(rules_df.selectExpr("size(tokens)", "verdict")) == {
        (1, ALLOW): 1,
        (1, BLOCK): 41,
    }


@pytest.mark.parametrize("grown_tokens", [16, 0], ids=["FP-growth", "by size"])
def test_mines_and_applies_five_token_rule(spark, monkeypatch, listed, grown_tokens):
    monkeypatch.setattr(url_filter, "MAX_GROWN_TOKENS", grown_tokens)
    paths = [
        "/".join(words) for size in range(6) for words in combinations("abcde", size)
    ]
    verdicts = {
        f"http://x.org/{path}/": BLOCK if path == paths[-1] else ALLOW for path in paths
    }
    rows = [
        (f"{url}{n}", verdict) for url, verdict in verdicts.items() for n in range(5)
    ]
    rules_df = checkpoint(
        mine_url_rules(make_frame(spark, "url string, verdict string", rows))
    )
    assert collect_rows(rules_df) == {
        (tuple(f"path:{word}" for word in "abcde"), BLOCK, 1.0, 5): 1
    }
    classified_df = filter_urls(page_frame(spark, verdicts), listed, rules_df)
    assert collect_rows(classified_df, "url", "verdict") == Counter(verdicts.items())


def test_long_rules_stop_growing_once_no_token_excludes_a_counterexample(spark):
    words = [a + b for a in "abcde" for b in "abcdefgh"]
    rows = [
        (f"http://spam.org/?{'&'.join(set(words) - {word})}", BLOCK) for word in words
    ]
    rows += [(f"http://spam.org/?{'&'.join(words)}", ALLOW)]
    rows += [(f"http://ham.org/{n}", ALLOW) for n in range(20)]
    rules_df = mine_url_rules(make_frame(spark, "url string, verdict string", rows))
    assert collect_rows(rules_df.selectExpr("size(tokens)", "verdict")) == {
        (1, ALLOW): 1,
        (1, BLOCK): 41,
    }


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]], ids=["no pages", "no labels"])
def test_allows_all_urls_without_training_data(spark, listed, urls):
    classified_df = filter_urls(page_frame(spark, urls), listed.limit(0))
    assert list(collect_rows(classified_df, "verdict")) == [(ALLOW,)] * len(urls)
