"""Tests for URL rules, host segmentation and the naive Bayes model. All sites are synthetic."""

import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from cashloom.llm import definitions, queries, urls
from cashloom.llm.segmentation import find_best_segmentation, segment_names
from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import create_test_df

PAGE_SCHEMA = "page_id long, url string, html string"
TOKENIZED_URL_SCHEMA = (
    "host string, path string, host_words array<string>, path_words array<string>"
)


def generate_segmentations(name: str):
    if not name:
        yield []
    for end in range(1, len(name) + 1):
        yield from ([name[:end], *rest] for rest in generate_segmentations(name[end:]))


@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_best_segmentation_maximizes_probability(name, counts):
    def probability(words):
        return math.prod(counts.get(word, 26.0 ** -len(word)) / 2000 for word in words)

    segmentation = find_best_segmentation(name, counts, 2000)
    assert "".join(segmentation) == name
    assert math.isclose(
        probability(segmentation), max(map(probability, generate_segmentations(name)))
    )


def test_segments_names_by_word_frequency(spark):
    counts = {
        "experts": 40,
        "expert": 30,
        "exchange": 40,
        "sex": 5,
        "change": 30,
        "café": 9,
    }
    names = ["expertsexchange", "caféqzxchange", "caféqzxchange", "", None]
    segmented_df = segment_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame(list(counts.items()), "word string, count long"),
    )
    expected = [["café", "qzx", "change"], ["experts", "exchange"]]
    assert sorted(row.words for row in segmented_df.collect()) == expected


def test_scores_match_multinomial_naive_bayes(spark):
    rows = [
        ("a", "/1", ["win", "win", "com"], ["now"], True),
        ("b", "/2", ["news", "com"], ["now"], False),
        ("c", "/3", ["news", "org"], [], False),
        ("d", "/4", ["win", "unseen"], ["news"], None),
    ]
    labelled_df = spark.createDataFrame(
        rows, f"{TOKENIZED_URL_SCHEMA}, blocked boolean"
    )
    counts = {
        label: Counter(
            word for row in rows if row[4] is label for word in row[2] + row[3]
        )
        for label in (True, False)
    }
    vocabulary = counts[True] | counts[False]

    def joint_likelihood(label, prior, words):
        total = counts[label].total() + len(vocabulary)
        known_words = [word for word in words if word in vocabulary]
        return prior * math.prod(
            (counts[label][word] + 1) / total for word in known_words
        )

    odds = [
        joint_likelihood(True, 2, row[2] + row[3])
        / joint_likelihood(False, 3, row[2] + row[3])
        for row in rows
    ]
    model = urls.fit_url_model(labelled_df, smoothing=1)
    pages_df = labelled_df.selectExpr("1 AS page_id", "host", "path")
    classified_df = urls.classify_urls(pages_df, labelled_df, model, {})
    expected = [
        (row[0], x / (1 + x), "block" if x > 1 else "allow")
        for row, x in zip(rows, odds)
    ]
    assert_same_rows(classified_df.select("host", "score", "verdict"), expected)


def test_blocks_concatenated_hosts_even_without_blocklist_word(spark):
    spam_words = ["lucky", "bonus", "jackpot"]
    topics = ["garden", "library", "weather", "museum"]
    blocklisted_names = [
        f"{prefix}{word}"
        for prefix in spam_words
        for word in ("casino", "poker", "bets", "pills")
    ]
    benign_names = [
        f"{prefix}{suffix}" for prefix in topics for suffix in [*topics, "roads"]
    ]
    html = f"<script>var casinopoker;</script><p>{' '.join([*spam_words, *topics])} roads</p>"
    names = [*blocklisted_names, *benign_names, "luckyjackpotbonus"]
    pages = [
        (i, f"https://{name}.test/", f"{html}{name}") for i, name in enumerate(names)
    ]
    predictions = sorted(
        urls.filter_pages(create_test_df(spark, pages, PAGE_SCHEMA), {}).collect()
    )
    assert [row.verdict for row in predictions] == ["block"] * 12 + ["allow"] * 20 + [
        "block"
    ]
    assert predictions[-1].host_words == ["lucky", "jackpot", "bonus", "test"]


def test_predicts_held_out_host_labels_from_segmented_words(spark):
    rng = random.Random(4)
    neutral_words = ["best", "daily", "online", "world", "club", "star"]
    words_by_label = {
        True: [
            "lucky",
            "bonus",
            "jackpot",
            "slots",
            "wager",
            "tablets",
            "loans",
            "prize",
        ],
        False: [
            "garden",
            "library",
            "weather",
            "museum",
            "school",
            "recipes",
            "hiking",
            "maps",
        ],
    }
    hosts = {
        "".join(
            rng.sample([*rng.sample(words, 2), rng.choice(neutral_words)], 3)
        ): blocked
        for blocked, words in rng.choices(list(words_by_label.items()), [1, 3], k=400)
    }
    rows = [
        (page_id, f"{name}.test", f"/{rng.choice(neutral_words)}", blocked)
        for page_id, (name, blocked) in enumerate(hosts.items())
    ]
    sites_df = create_test_df(
        spark, rows, "page_id long, host string, path string, blocked boolean"
    )
    vocabulary = [
        (word, 10)
        for word in [
            *neutral_words,
            *words_by_label[True],
            *words_by_label[False],
            "test",
        ]
    ]
    tokenized_df = urls.tokenize_urls(
        sites_df, create_test_df(spark, vocabulary, "word string, count long")
    )
    train_labels_df = sites_df.where("page_id % 4 > 0").select("host", "blocked")
    model = urls.fit_url_model(tokenized_df.join(train_labels_df, "host", "left"))
    predictions = urls.classify_urls(
        sites_df.where("page_id % 4 = 0"), tokenized_df, model, {}
    ).collect()
    correct_count = sum(
        (row.verdict == "block") == rows[row.page_id][3] for row in predictions
    )
    assert len(predictions) > 80 and correct_count >= 0.98 * len(predictions)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/a?x#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"://{'ab' * 5000}": ("ab" * 5000, "", None, "allow"),
        f"://{'a-' * 50_000}{'/b' * 50_000}": (
            "a-" * 50_000,
            "/b" * 50_000,
            None,
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    classified_df = urls.filter_pages(
        create_test_df(spark, rows, PAGE_SCHEMA), queries.URL_RULES
    )
    expected = [(page_id, *cases[url]) for page_id, url, _ in rows]
    assert_same_rows(classified_df.drop("score", "host_words"), expected)
    assert urls.filter_pages(
        create_test_df(spark, [], PAGE_SCHEMA), queries.URL_RULES
    ).isEmpty()


def test_sample_verdicts_match_sql_definition(spark, sample):
    with connect(sample) as connection:
        expected = connection.sql(definitions.URL_RULE_MATCHES_SQL).fetchall()
    actual = queries.url_verdicts(spark, sample).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        blocklist_verdict = (
            "block" if set(row.host_words) & set(urls.BLOCKLIST_WORDS) else "allow"
        )
        assert row.verdict == queries.URL_RULES.get(row.rule, blocklist_verdict)
