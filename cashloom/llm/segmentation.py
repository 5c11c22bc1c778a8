"""Segment concatenated names into words using Viterbi search under a unigram model."""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, map_from_entries

from cashloom.functions.expressions import named
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import join_lookup

MAX_WORD_LENGTH = 24
# An out-of-vocabulary word has the probability of a word seen once, divided by this per character.
UNKNOWN_WORD_ALPHABET_SIZE = 26


def find_best_segmentation(
    name: str, word_counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the most probable segmentation of ``name``, given unigram counts and their total."""
    log_total = math.log(max(total_count, 2))
    best_paths = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(max(end - MAX_WORD_LENGTH, 0), end):
            count = word_counts.get(name[start:end])
            log_count = (
                math.log(count)
                if count
                else (start - end) * math.log(UNKNOWN_WORD_ALPHABET_SIZE)
            )
            candidates.append((best_paths[start][0] + log_count - log_total, start))
        best_paths.append(max(candidates))

    words, end = [], len(name)
    while end:
        start = best_paths[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into a ``words`` array.

    ``word_counts`` has one ``count`` per distinct ``word``. It can be arbitrarily large, because
    each name is joined only with the counts of its own substrings.
    """
    total_count = word_counts.select(F.sum("count")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_udf(name_batch: pa.Array, substring_counts: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), substring_counts.to_pylist())
        segmentations = [
            find_best_segmentation(name, dict(counts), total_count)
            for name, counts in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    substrings_expr = f"""array_distinct(flatten(transform(sequence(1, length(name)), start -> transform(
        sequence(1, least(length(name) - start + 1, {MAX_WORD_LENGTH})),
        size -> substr(name, start, size)))))"""
    distinct_names = ship_package_to_executors(
        names.select("name").where("name <> ''").distinct()
    )
    candidates = distinct_names.selectExpr(
        "name", f"explode({substrings_expr}) AS word"
    )
    return (
        join_lookup(candidates, word_counts.select("word", "count"), ["word"])
        .groupBy("name")
        .agg(*named(known="collect_list(if(count > 0, struct(word, count), NULL))"))
        .select("name", segment_udf("name", map_from_entries("known")).alias("words"))
    )
