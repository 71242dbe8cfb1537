"""URL filtering with explicit allow and block rules, falling back to a naive Bayes classifier on the URL's words."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.url_words import extract_letter_runs, segment_names
from starloom.plans.joins import broadcast_if_small, join_group_summary
from starloom.plans.lineage import stash
from starloom.plans.steps import add_columns, first_row_per_group, aggregate_by

# Keywords for gambling, adult, advertising, spam and piracy sites. Used to label the corpus if no examples are given.
SEED_WORDS = """
    casino casinos poker bets betting gambling jackpot roulette
    adult porn porno xxx nsfw escorts hentai
    ads adserver popunder clickbait
    spam phishing pills viagra payday
    warez keygen torrents""".split()

# Each class is smoothed with this many pseudo-counts from the pooled word distribution. Add-one smoothing would
# dominate the small blocked class and turn its common words into evidence against that class.
SMOOTHING_WORDS = 100

ADDRESS_COLUMNS = ["host", "path"]
RESULT_COLUMNS = (*ADDRESS_COLUMNS, "rule", "verdict", "log_odds", "words")

HOST_EXPR = f"translate(regexp_extract(url, '://([^/?#]*)', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
PATH_EXPR = "regexp_extract(url, '://[^/?#]*([^?#]*)', 1)"
ADDRESS_EXPRS = (
    f"coalesce({HOST_EXPR}, '') AS host",
    f"coalesce({PATH_EXPR}, '') AS path",
)

# Surrogate key for an address, so that long addresses are not copied into every exploded word row.
ADDRESS_KEY_EXPR = "unhex(md5(host || path))"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    examples: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Assign each page an allow or block verdict based on its `url`.

    `rules` has a host, path and verdict per row; see `match_rules`. If no rule matches, the page is blocked when the
    classifier's `log_odds` are positive; see `classify_addresses`. Returns every input row, including duplicates, with
    host, path, rule, verdict, log_odds and the address's `words`, replacing columns of the same name. A URL
    that is null or lacks :// has an empty host and path. The classifier allows addresses with no words or with
    zero log odds. URLs are never truncated, and empty input produces an empty result.
    """
    rows = pages.drop(*RESULT_COLUMNS).selectExpr("struct(*) AS row", *ADDRESS_EXPRS)
    addresses = stash(rows.select(*ADDRESS_COLUMNS).distinct())
    scored = classify_addresses(addresses, word_counts, examples, seed_words)
    address_results = addresses.join(scored, ADDRESS_COLUMNS, "left").join(
        match_rules(addresses, rules), ADDRESS_COLUMNS, "left"
    )
    return join_group_summary(rows, address_results, ADDRESS_COLUMNS).selectExpr(
        "row.*",
        *ADDRESS_COLUMNS,
        "rule",
        "coalesce(verdict, if(log_odds > 0, 'block', 'allow')) AS verdict",
        "log_odds",
        "coalesce(words, array()) AS words",
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching `rule` and its `verdict` for each address (host, path) that matches a rule.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence; ties prefer the
    longer host, then a block verdict. Rules are joined on host suffixes, so the rule list can be any size.
    """
    domain_rules = rules.selectExpr("host AS domain", "path AS prefix", "verdict")
    n_rules, max_labels = domain_rules.selectExpr(
        "count(*)", r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).first()
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    candidates = addresses.selectExpr(
        *ADDRESS_COLUMNS, f"explode({suffixes_expr}) AS domain"
    )
    matches = candidates.join(
        broadcast_if_small(domain_rules, n_rules), "domain"
    ).filter("startswith(path, prefix)")
    precedence = "length(rule) DESC, length(domain) DESC, verdict DESC"
    return first_row_per_group(
        add_columns(matches, rule="domain || prefix"), ADDRESS_COLUMNS, precedence
    ).select(*ADDRESS_COLUMNS, "rule", "verdict")


def classify_addresses(
    addresses: DataFrame,
    word_counts: DataFrame,
    examples: DataFrame | None,
    seed_words: Sequence[str],
) -> DataFrame:
    """Score addresses (host, path) with multinomial naive Bayes, returning their `words` and `log_odds` of blocking.

    Addresses with no words are omitted. The model is trained on all `examples` (url, blocked). If none are given,
    it is trained on all addresses, labelling those with a seed word as blocked, and so learns which other words
    co-occur with the seed words.
    """
    if examples is None:
        tokenized = tokenize_addresses(addresses, word_counts, seed_words)
        labelled = stash(
            tokenized.withColumn(
                "blocked", F.exists("words", lambda word: word.isin(list(seed_words)))
            )
        )
    else:
        parsed_examples = add_columns(
            examples.selectExpr(*ADDRESS_EXPRS, "blocked"), key=ADDRESS_KEY_EXPR
        )
        tokenized = tokenize_addresses(
            addresses.union(parsed_examples.select(*ADDRESS_COLUMNS)).distinct(),
            word_counts,
            seed_words,
        )
        labelled = stash(
            tokenized.join(
                aggregate_by(parsed_examples, ["key"], blocked="bool_or(blocked)"),
                "key",
                "left",
            )
        )
    # Count each word once per address so that a very long URL from a crawler trap cannot dominate the model.
    word_sets = labelled.selectExpr("key", "blocked", "array_distinct(words) AS words")
    occurrences = word_sets.selectExpr("key", "blocked", "explode(words) AS word")
    n_blocked, n_allowed, n_blocked_words, n_allowed_words = word_sets.selectExpr(
        "count_if(blocked)",
        "count_if(NOT blocked)",
        "coalesce(sum(size(words)) FILTER (WHERE blocked), 0)",
        "coalesce(sum(size(words)) FILTER (WHERE NOT blocked), 0)",
    ).first()

    counts = aggregate_by(
        occurrences.dropna(),
        ["word"],
        in_blocked="count_if(blocked)",
        in_allowed="count_if(NOT blocked)",
    )
    word_weights = add_columns(
        counts,
        _prior=f"{SMOOTHING_WORDS} * (in_blocked + in_allowed) / {max(1, n_blocked_words + n_allowed_words)}",
        weight=f"""ln((in_blocked + _prior) / {n_blocked_words + SMOOTHING_WORDS})
                 - ln((in_allowed + _prior) / {n_allowed_words + SMOOTHING_WORDS})""",
    )
    # Sum as decimals so the result does not depend on row order.
    log_odds_expr = f"{math.log((n_blocked + 1) / (n_allowed + 1))}d + coalesce(sum(cast(weight AS decimal(18, 12))), 0)"
    scores = aggregate_by(
        join_group_summary(occurrences, word_weights, ["word"], "left"),
        ["key"],
        log_odds=log_odds_expr,
    )
    return (
        add_columns(addresses, key=ADDRESS_KEY_EXPR)
        .join(labelled, "key")
        .join(scores, "key")
        .select(*ADDRESS_COLUMNS, "words", "log_odds")
    )


def tokenize_addresses(
    addresses: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return the ordered `words` of the host and percent-decoded path for each address `key` that has any words."""
    letter_runs = extract_letter_runs(
        "host || '/' || coalesce(try_validate_utf8(try_url_decode(path)), path)"
    )
    names = addresses.selectExpr(
        f"{ADDRESS_KEY_EXPR} AS key", f"posexplode({letter_runs}) AS (place, name)"
    )
    segmented = join_group_summary(
        names, segment_names(names, word_counts, known_words), ["name"]
    )
    return aggregate_by(
        segmented,
        ["key"],
        words="flatten(array_sort(collect_list(struct(place, words))).words)",
    )
