"""Quality rules: repetition within a document, and lines repeated across a host's documents.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host.
It is removed, and documents with little other content are rejected. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from cashloom.functions.expressions import columns, literal, named
from cashloom.llm.documents import (
    WORD_PATTERN,
    pack_row_struct,
    row_key,
    unpack_row_struct,
)
from cashloom.operators.frames import with_pushdown_barrier, join_lookup
from cashloom.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A bottom-k sketch holds the smallest hashes of a text's bigrams. Near-duplicates share most of them.
SKETCH_SIZE = 64
NEAR_DUPLICATE_PERCENT = 80


@dataclass(frozen=True)
class QualityThresholds:
    """A line is removed if it occurs in more than ``max_line_documents`` and more than
    ``max_line_percent`` of its host's documents. Above ``line_documents_ceiling`` documents, it is
    removed regardless of host size. The other percentages are relative to a document's word count.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_line_documents: int = 3
    max_line_percent: float = 1
    max_removed_percent: float = 70
    line_documents_ceiling: int = 9


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text.
    - ``n_repeat_words``: words covered by a repeated n-gram of length ``repeat_window``.
    - ``base_failed``: there are too few words, or too many of them are repeated.
    - ``removed_lines`` (zero-based) and ``n_removed_words``: boilerplate lines and their word count.
    - ``kept``: it passes the base rules and has enough content after boilerplate removal.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers. Identical
    texts count once, so a heavily duplicated page is left to deduplication rather than treated as
    boilerplate. Lines that are frequent only because of near-duplicates are kept in one of them.
    A null text has no words and fails. Null hosts are grouped together. Duplicate rows get identical
    results, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, host, limits).drop("key")


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns and without boilerplate."""
    affected_docs = _apply_quality_rules(docs, host, limits).where(
        "NOT kept OR n_removed_words > 0"
    )
    changes = affected_docs.select("key", "kept", "removed_lines").distinct()
    cleaned_text_sql = """transform(array(split(row.text, '\\n')), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), removed_lines), i -> lines[i]), '\\n'))[0]"""
    joined_docs = join_lookup(
        pack_row_struct(docs, row_key("doc_id", host, "text")), changes, ["key"]
    )
    text = expr(f"if(kept IS NULL, row.text, {cleaned_text_sql})")
    return unpack_row_struct(joined_docs.where("kept IS NOT FALSE"), text=text)


def _apply_quality_rules(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    too_repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    profiles = materialize(
        _profile_documents(docs, host, limits.repeat_window)
    ).withColumns(
        columns(base_failed=f"n_words < {limits.min_words} OR {too_repetitive}")
    )
    lines = (
        profiles.selectExpr("key", "host", "posexplode(lines) AS (number, line)")
        .selectExpr("key", "host", "number", "line.*")
        .where("n_words > 0")
    )
    frequent_lines = materialize(
        join_lookup(
            lines,
            _find_frequent_lines(profiles, lines, limits),
            ["host", "hash"],
            "left_semi",
        )
    ).withColumn("content", col("key.content"))
    removals = (
        join_lookup(
            frequent_lines,
            _find_exempt_lines(profiles, frequent_lines, limits),
            ["content", "hash"],
            "anti",
        )
        .groupBy("key")
        .agg(*named(removed="sort_array(collect_set(struct(number, n_words)))"))
    )
    insufficient_content = (
        f"n_words - n_removed_words < {limits.min_words}"
        f" OR 100 * n_removed_words > {limits.max_removed_percent} * n_words"
    )
    return (
        join_lookup(
            profiles.select("key", *METRIC_COLUMNS, "base_failed"), removals, ["key"]
        )
        .withColumns(
            columns(
                removed_lines="coalesce(removed.number, array())",
                n_removed_words="coalesce(aggregate(removed.n_words, 0L, (sum, n) -> sum + n), 0)",
            )
        )
        .selectExpr(
            "key",
            "key.id AS doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            f"NOT (base_failed OR {insufficient_content}) AS kept",
            "removed_lines",
            "n_removed_words",
        )
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``hash`` of each line above the document frequency thresholds.

    A distinct count also shuffles by the counted value, so a common line does not become a hot key.
    """
    host_counts = profiles.groupBy("host").agg(
        *named(in_host="count(DISTINCT key.content)")
    )
    above_ceiling = f"with_line > {limits.line_documents_ceiling}"
    candidate_lines = (
        lines.groupBy("host", "hash")
        .agg(*named(with_line="count(DISTINCT key.content)"))
        .where(f"{above_ceiling} OR with_line > {limits.max_line_documents}")
    )
    frequent_lines = join_lookup(candidate_lines, host_counts, ["host"], "inner").where(
        f"{above_ceiling} OR 100 * with_line > {limits.max_line_percent} * in_host"
    )
    return frequent_lines.select("host", "hash")


def _find_exempt_lines(
    profiles: DataFrame, frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the ``hash`` of each line that is frequent only because of near-duplicates, and the
    ``content`` key of the canonical text that keeps it.

    The canonical text has the largest proportion of frequent lines, so it is the same for all its
    lines. A text is a near-duplicate if it is mostly frequent lines, or if its sketch is close to
    the canonical text's, as when one word of a long line differs. Near-duplicates must be a majority
    of the line's texts, and counting them once must bring it within ``max_line_documents``.
    """
    lines_by_doc = frequent_lines.groupBy("key").agg(
        *named(lines="collect_set(struct(number, n_words))", hashes="collect_set(hash)")
    )
    valid_docs = profiles.where("NOT base_failed").select(
        "key", "host", "n_words", "sketch"
    )
    doc_lines = (
        join_lookup(valid_docs, lines_by_doc, ["key"], "inner")
        .withColumn("shared", expr("aggregate(lines.n_words, 0L, (sum, n) -> sum + n)"))
        .selectExpr(
            "key", "host", "n_words", "sketch", "shared", "explode(hashes) AS hash"
        )
    )
    is_mostly_shared = f"100 * shared > {limits.max_removed_percent} * n_words"
    # Rank mostly shared texts by shared word count, so an excerpt never outranks the full text.
    rank_sql = f"-if({is_mostly_shared}, shared, shared / n_words)"
    canonical_docs = doc_lines.groupBy("host", "hash").agg(
        *named(keeper=f"min(struct({rank_sql} AS rank, key, sketch))")
    )
    is_similar = f"""100 * size(array_intersect(sketch, keeper.sketch))
        >= {NEAR_DUPLICATE_PERCENT} * greatest(size(sketch), size(keeper.sketch))"""
    return (
        join_lookup(doc_lines, canonical_docs, ["host", "hash"], "inner")
        .select(
            "hash",
            *named(
                content="keeper.key.content",
                own="key.content",
                copy=f"{is_mostly_shared} OR {is_similar}",
            ),
        )
        .distinct()
        .groupBy("content", "hash")
        .agg(*named(copies="count_if(copy)", others="count_if(NOT copy)"))
        .where(
            f"copies > greatest(others, 1) AND others + 1 <= {limits.max_line_documents}"
        )
        .select("content", "hash")
    )


def _profile_documents(docs: DataFrame, host: str, ngram_size: int) -> DataFrame:
    """Compute all features needed by the quality rules in a single pass over each text."""
    texts = docs.select(
        row_key("doc_id", host, "text").alias("key"),
        xxhash64(host).alias("host"),
        coalesce("text", lit("")).alias("text"),
    )
    texts = with_pushdown_barrier(texts, raw_lines="split(text, '\\n')")
    texts = with_pushdown_barrier(
        texts,
        by_line=f"transform(raw_lines, line -> regexp_extract_all(line, {literal(WORD_PATTERN)}, 0))",
    )
    texts = with_pushdown_barrier(
        texts,
        words="flatten(by_line)",
        worded="filter(raw_lines, (line, i) -> size(by_line[i]) > 0)",
    )

    def build_ngrams_sql(array_col: str, template: str) -> str:
        # Inside a lambda, slice would copy the whole array for every n-gram.
        elements = ", ".join(
            f"{array_col}[start + {offset}]" for offset in range(ngram_size)
        )
        starts = f"sequence(0, size(words) - {ngram_size})"
        return f"transform({starts}, start -> {template.format(elements)})"

    texts = with_pushdown_barrier(
        texts, hashes="transform(words, word -> xxhash64(word))"
    )
    ngram_hashes_sql = build_ngrams_sql("hashes", "xxhash64({})")
    texts = with_pushdown_barrier(
        texts, marks=f"if(size(words) < {ngram_size}, array(), {ngram_hashes_sql})"
    )
    # Sort to make duplicate n-grams adjacent. Most texts have no duplicate hashes and skip the sort.
    ngrams_sql = build_ngrams_sql("words", "struct(concat_ws(' ', {}) AS text, start)")
    texts = with_pushdown_barrier(
        texts,
        sorted=f"if(size(array_distinct(marks)) = size(marks), array(), sort_array({ngrams_sql}))",
    )
    texts = with_pushdown_barrier(
        texts,
        starts="""sort_array(filter(sorted, (own, i) ->
            own.text IN (get(sorted, i - 1).text, get(sorted, i + 1).text)).start)""",
    )
    coverage_increments_sql = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {ngram_size}))"
    normalized_line_sql = "regexp_replace(lower(concat_ws(' ', line)), '[0-9]+', '0')"
    bigram_hashes_sql = "transform(hashes, (word, i) -> hash(word, get(hashes, i + 1)))"
    return texts.select(
        "key",
        "host",
        *named(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols=f"bigint(regexp_count(text, {literal(SYMBOL_PATTERN)}))",
            n_dup_lines="bigint(size(worded) - size(array_distinct(worded)))",
            n_repeat_words=f"aggregate({coverage_increments_sql}, 0L, (sum, n) -> sum + n)",
            sketch=f"array_distinct(slice(sort_array({bigram_hashes_sql}), 1, {SKETCH_SIZE}))",
            lines=f"""transform(by_line, line ->
                struct(xxhash64({normalized_line_sql}) AS hash, size(line) AS n_words))""",
        ),
    )
