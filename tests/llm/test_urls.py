import itertools
import math
import random
import re

import pytest

from starloom.llm.queries import URL_RULES, url_verdicts
from starloom.llm.url_words import segment_name
from starloom.llm.urls import filter_urls
from tests.llm import corpus
from tests.support.compare import collect_rows, read_table_rows

# Synthetic vocabularies for hostnames.
BENIGN_WORDS = (
    "garden recipe library science museum travel weather roads school history".split()
)
SPAM_WORDS = "casino poker bonus lucky spins jackpot".split()
NEUTRAL_WORDS = "best online daily world my example org net www com".split()


@pytest.fixture(scope="module")
def word_counts(spark):
    return spark.createDataFrame(
        [(word, 1000) for word in BENIGN_WORDS + SPAM_WORDS + NEUTRAL_WORDS],
        "word string, count long",
    )


def apply_url_rules(url, rules):
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    rule_fields = (
        dict(rule=longest_rule.host + longest_rule.path, verdict=longest_rule.verdict)
        if longest_rule
        else dict(rule=None)
    )
    return dict(host=host, path=path) | rule_fields


def test_viterbi_finds_optimal_segmentation():
    rng = random.Random(0)
    vocabulary = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("ab", repeat=size)
    ]
    log_probs = {word: -rng.uniform(1, 9) for word in vocabulary}

    def find_best_score(name):
        return max(
            (
                log_probs[word] + find_best_score(name[len(word) :])
                for word in vocabulary
                if name.startswith(word)
            ),
            default=0,
        )

    for name in ("".join(rng.choices("ab", k=9)) for _ in range(50)):
        segments = segment_name(name, log_probs, -99)
        assert "".join(segments) == name and math.isclose(
            sum(map(log_probs.get, segments)), find_best_score(name)
        )
    assert segment_name("qzx" * 20 + "poker", {"poker": -9}, -14) == [
        "qzx" * 20,
        "poker",
    ]


def test_sample_verdicts_match_url_rules(spark, sample_dir):
    rules = spark.sql(URL_RULES).collect()
    rows_by_page_id = {
        row["page_id"]: row for row in collect_rows(url_verdicts(spark, sample_dir))
    }
    for page in read_table_rows(sample_dir, "pages"):
        row = rows_by_page_id.pop(page["page_id"])
        assert row.items() >= apply_url_rules(page["url"], rules).items()
        assert (row["log_odds"] > 0) == bool(
            re.search("casino|bets|adult|ads|spam|pills", row["host"])
        )
    assert not rows_by_page_id


def test_handles_edge_case_urls(spark, word_counts):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "a://b://net/es/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/#x",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
    ]
    urls += ["x://net/fr/"]
    urls += [
        "http://É.example.net/ES/",
        "http://example.com:80/en/",
        "http://planet/es/%ff%\n",
        "http://myroads.org/",
    ]
    urls += [
        "http://" + "a." * 5000 + "net/es/" + "garden" * 5000,
        *["http://bestluckycasino.org/daily%20spins"] * 2,
    ]
    rules_df = spark.sql(URL_RULES)
    pages_df = corpus.with_extra_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "Host",
        "verdict",
        "name",
    )
    actual = collect_rows(filter_urls(pages_df, rules_df, word_counts))
    rules = rules_df.collect()
    corpus.assert_extra_columns_preserved(actual)
    assert sorted((row["url"] for row in actual), key=repr) == sorted(urls, key=repr)
    for row in actual:
        classifier_verdict = dict(
            verdict="block" if "casino" in row["host"] else "allow"
        )
        assert (
            row.items()
            >= (classifier_verdict | apply_url_rules(row["url"], rules)).items()
        )
    assert "best lucky casino org daily spins".split() in [
        row["words"] for row in actual
    ]
    assert (
        filter_urls(
            pages_df.limit(0), rules_df.limit(0), word_counts.limit(0)
        ).collect()
        == []
    )


def test_held_out_urls_are_classified_by_their_words(spark, word_counts):
    rng = random.Random(1)

    def generate_url(topic_words):
        name = "".join(
            rng.sample([*rng.sample(topic_words, 2), rng.choice(NEUTRAL_WORDS)], 3)
        )
        return f"http://{name}.org/{rng.choice(NEUTRAL_WORDS)}"

    labelled_urls = list(
        {
            generate_url(SPAM_WORDS if n % 5 == 0 else BENIGN_WORDS): n % 5 == 0
            for n in range(400)
        }.items()
    )
    splits = labelled_urls[:200], labelled_urls[200:]
    train_df, test_df = (
        spark.createDataFrame(split, "url string, blocked boolean") for split in splits
    )
    predictions = filter_urls(
        test_df, spark.sql(URL_RULES), word_counts, train_df, seed_words=()
    ).collect()
    assert len(predictions) == len(labelled_urls) - 200
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.98 * len(predictions)
