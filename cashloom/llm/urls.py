"""Classify URLs with allow and block rules, falling back to a word-based model if none matches.

Host names concatenate words, as in ``cheappills``, so they are segmented first. A multinomial
naive Bayes model then scores the host and path words. The vocabulary and model are kept as
DataFrames and applied with joins, so neither has a size limit.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit, log

from cashloom.functions.expressions import literal, sql_literals, named
from cashloom.llm.documents import ascii_lower
from cashloom.llm.segmentation import MAX_WORD_LENGTH, segment_names
from cashloom.operators.frames import with_pushdown_barrier, join_lookup, union_by_name
from cashloom.session import materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, pharmacy, adult, advertising and spam sites.
BLOCKLIST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
# DNS labels are limited to 63 characters. Longer letter runs are split into chunks of that length.
LETTERS = literal(r"\p{L}{1,63}")
HYPHEN_ADJACENT_WORD = literal(r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)")
MARKUP = literal(r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;")


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model in log odds of blocking: a ``prior`` and a ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``host`` and ``path``.

    Host and path are empty if ``url`` is null or does not contain ``://``.
    """
    return pages.select("page_id", *named(host=_host_expr(), path=_url_part_expr(2)))


def count_page_words(
    pages: DataFrame, seed_words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Build the host segmentation vocabulary: each ``word`` with its page frequency as ``count``.

    Words come from the visible text of ``html`` and from hyphenated hosts; ``seed_words`` get one
    extra count. A page's mentions of its own host are excluded so they do not become words.
    """
    visible_text = f"lower(regexp_replace(coalesce(html, ''), {MARKUP}, ' '))"
    text_words = f"array_except({_extract_letter_runs(visible_text)}, {_extract_letter_runs(_host_expr())})"
    page_words = pages.selectExpr(
        f"explode(array_union({text_words}, regexp_extract_all({_host_expr()}, {HYPHEN_ADJACENT_WORD}, 0))) word"
    )
    seed_df = pages.sparkSession.range(1).selectExpr(
        f"explode({_string_array_literal(seed_words)}) AS word"
    )
    valid_words = union_by_name(page_words, seed_df).where(
        f"length(word) <= {MAX_WORD_LENGTH}"
    )
    return materialize(valid_words.groupBy("word").count())


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with its ``host_words`` and ``path_words``.

    Both are split on non-letter characters. The host's letter runs are then segmented into words,
    once per distinct run.
    """
    letter_runs = (
        urls.select(*named(host_key=_digest("host")), "host")
        .distinct()
        .selectExpr(
            "host_key", f"posexplode({_extract_letter_runs('host')}) AS (place, name)"
        )
    )
    hosts = (
        join_lookup(
            letter_runs, segment_names(letter_runs, word_counts), ["name"], "inner"
        )
        .groupBy("host_key")
        .agg(
            *named(
                host_words="flatten(sort_array(collect_list(struct(place, words))).words)"
            )
        )
    )
    word_cols = named(
        host_words="ifnull(host_words, array())",
        path_words=_extract_letter_runs("lower(path)"),
    )
    distinct_urls = urls.select(
        "host", "path", *named(host_key=_digest("host"))
    ).distinct()
    return materialize(
        join_lookup(distinct_urls, hosts, ["host_key"]).select(
            "host", "path", *word_cols
        )
    )


def label_by_words(
    tokenized: DataFrame, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Add a weak label ``blocked``, true if any host word is in ``blocklist``.

    These labels substitute for ground truth and let the model learn other words such sites use.
    """
    has_blocked_word = expr(
        f"arrays_overlap(host_words, {_string_array_literal(blocklist)})"
    )
    return tokenized.withColumn("blocked", has_blocked_word)


def fit_url_model(labelled: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Fit multinomial naive Bayes on all tokenized URLs whose ``blocked`` is not null.

    If either class has no examples, all weights are zero and only the smoothed prior is used.
    """
    examples = labelled.where("blocked IS NOT NULL")
    count_aggs = named(bad="count_if(blocked)", good="count_if(NOT blocked)")
    n_blocked, n_allowed = examples.agg(*count_aggs).first()
    prior = math.log((n_blocked + 1) / (n_allowed + 1))
    token_counts = materialize(
        _explode_tokens(examples, "blocked").groupBy("token").agg(*count_aggs)
    )
    if not (n_blocked and n_allowed):
        return UrlModel(prior, token_counts.select("token", lit(0.0).alias("weight")))

    def likelihood(count_col: str, total: int | None):
        return (col(count_col) + smoothing) / ((total or 0) + smoothing * vocab_size)

    vocab_size, blocked_total, allowed_total = token_counts.selectExpr(
        "count(*)", "sum(bad)", "sum(good)"
    ).first()
    weight = log(likelihood("bad", blocked_total) / likelihood("good", allowed_total))
    return UrlModel(prior, token_counts.select("token", weight.alias("weight")))


def classify_urls(
    urls: DataFrame, tokenized: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``host_words``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule matches that path prefix on its host and all subdomains. The longest match takes
    precedence, with ties broken by host length. If no rule matches, a URL is blocked when its score
    (the model's probability) exceeds 0.5. Out-of-vocabulary words are ignored, and an empty URL
    gets the prior. Duplicate rows are preserved, and empty input produces an empty result.
    """
    keyed_urls = with_pushdown_barrier(
        tokenized, url_key=_digest("host || '?' || path")
    )
    evidence = (
        join_lookup(
            _explode_tokens(keyed_urls, "url_key"), model.weights, ["token"], "inner"
        ).groupBy("url_key")
        # Sum as decimals so the result does not depend on row order.
        .agg(*named(evidence="double(sum(CAST(weight AS DECIMAL(18, 12))))"))
    )
    log_odds = coalesce("evidence", lit(0.0)) + model.prior
    return (
        join_lookup(
            urls, keyed_urls.join(evidence, "url_key", "left"), ["host", "path"]
        )
        .withColumns(
            {"score": 1 / (1 + exp(-log_odds)), "fit": expr(_longest_match_expr(rules))}
        )
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.rule",
            f"coalesce(fit.verdict, if(score > 0.5, '{BLOCK}', '{ALLOW}')) AS verdict",
            "score",
            "host_words",
        )
    )


def filter_pages(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Fit a vocabulary and model on the pages' ``url`` and ``html``, then run ``classify_urls``.

    Null ``html`` is treated as empty. Other columns are ignored.
    """
    urls = parse_urls(pages)
    tokenized = tokenize_urls(urls, count_page_words(pages, blocklist))
    return classify_urls(
        urls, tokenized, fit_url_model(label_by_words(tokenized, blocklist)), rules
    )


def _longest_match_expr(rules: Mapping[str, str]) -> str:
    cases = ["WHEN false THEN struct('' AS rule, '' AS verdict)"]
    for rule in sorted(
        rules, key=lambda rule: (len(rule), f"{rule}/".index("/")), reverse=True
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        cases.append(
            f"WHEN endswith('.' || host, {literal('.' + host.lower())})"
            f" AND startswith(path, {literal(slash + path)})"
            f" THEN struct({literal(rule)} AS rule, '{rules[rule]}' AS verdict)"
        )
    return f"CASE {' '.join(cases)} END"


def _explode_tokens(tokenized: DataFrame, *keep_cols: str) -> DataFrame:
    return tokenized.selectExpr(
        *keep_cols, "explode(concat(host_words, path_words)) AS token"
    )


def _digest(text_expr: str) -> str:
    """Return SQL for a fixed-size hash key, to avoid repeating a long host or URL for each word."""
    return f"unhex(sha1({text_expr}))"


def _url_part_expr(group: int) -> str:
    return f"regexp_extract(coalesce(url, ''), {HOST_AND_PATH}, {group})"


def _host_expr() -> str:
    return ascii_lower(_url_part_expr(1))


def _extract_letter_runs(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {LETTERS}, 0)"


def _string_array_literal(words: Sequence[str]) -> str:
    return f"CAST(array({sql_literals(words)}) AS ARRAY<STRING>)"
