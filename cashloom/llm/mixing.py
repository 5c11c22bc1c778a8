"""Mix sources according to target weights, in fixed-length blocks of words.

The documents of each source are concatenated in a pseudorandom order and split into blocks.
Every output shard samples how many blocks it takes from each source. The n-th draw from a source is
mapped through a pseudorandom permutation of its block indices, a new one in each epoch, and the
blocks are then joined to their slots by index. Each epoch therefore samples without replacement.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    spark_partition_id,
)

from cashloom.functions.expressions import literal, named
from cashloom.llm import draws
from cashloom.llm.arrays import concat_ranges, hash_uint64
from cashloom.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_row_struct,
    row_key,
    unpack_row_struct,
)
from cashloom.llm.prefix_sums import add_start_offset
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import repartition_for_fanout
from cashloom.operators.ranking import first_per_key
from cashloom.session import materialize

Source = str | None
Weights = Mapping[Source, float]
WeightRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """``share`` is the size of the mix relative to the corpus; ``block_length`` is in words."""

    share: float = 1
    max_epochs: float = 3
    block_length: int = 128
    blocks_per_shard: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A mix stored as positions within the input. Only methods that return text shuffle it.

    ``sized`` has one row per document. ``pieces`` has one row per document, ``shard`` and
    ``slot``: ``n_words`` words starting at ``first_word``, placed at ``offset`` in the block.
    """

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's ``source_size`` and ``target``, and the
        number of words sampled from it (``taken``), including repeats."""
        sampled_counts = self.pieces.groupBy("serial").agg(*named(taken="sum(n_words)"))
        return self.sized.join(sampled_counts, "serial", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: the ``words`` of each ``shard`` and ``slot``, with their
        ``source`` and ``doc_ids``. Only the last block of a source can be partial."""
        return (
            self._with_rows("serial")
            .withColumn("words", regexp_extract_all("row.text", lit(WORD_PATTERN), 0))
            .selectExpr("row.doc_id", "row.source", "words", "inline(uses)")
            .withColumn("words", expr("slice(words, first_word + 1, n_words)"))
            .groupBy("shard", "slot", "source")
            .agg(
                *named(parts="sort_array(collect_list(struct(offset, doc_id, words)))")
            )
            .select("*", *named(words="flatten(parts.words)", doc_ids="parts.doc_id"))
            .drop("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        A fully sampled document is unchanged. Otherwise its text contains the sampled words in
        their original order, with a line break between non-contiguous spans.
        """
        words_sql = f"regexp_extract_all(row.text, {literal(f'{WORD_PATTERN}{WHITESPACE_PATTERN}*')}, 0)"
        follows_gap = (
            "i > 0 AND uses[i - 1].first_word + uses[i - 1].n_words < used.first_word"
        )
        # Inside a lambda, slice would copy the whole word array for every excerpt.
        sampled_words_sql = "transform(sequence(0, used.n_words - 1), step -> words[used.first_word + step])"
        excerpts_sql = f"""transform(array({words_sql}), words -> array_join(transform(uses, (used, i) ->
            if({follows_gap}, '\\n', '') || array_join({sampled_words_sql}, '')), ''))[0]"""
        text = expr(f"if(is_whole, row.text, {excerpts_sql})")
        return unpack_row_struct(self._with_rows("serial", "epoch"), text=text)

    def _with_rows(self, *group_keys: str) -> DataFrame:
        sampled_spans = self.pieces.groupBy("key", *group_keys).agg(
            *named(
                uses="sort_array(collect_list(struct(first_word, n_words, shard, slot, offset)))",
                is_whole="sum(n_words) = max(size)",
            )
        )
        deduplicated_docs = first_per_key(
            pack_row_struct(self.docs, _document_key()), ["key"], ["key.content"]
        )
        return sampled_spans.join(deduplicated_docs, "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights | WeightRule,
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Mix documents by ``source`` so that each source is within half a block of its target (see
    ``compute_source_targets``). The same input and seed give the same mix under any partitioning.

    ``weights`` is a mapping keyed by source, or a function of two columns: the source and its
    zero-based index in code point order, nulls last. Null is treated as a regular source, and
    sources without a weight are excluded. Texts without words are never sampled, and long ones
    span multiple blocks. Duplicate rows count as separate documents. Sources stay in a DataFrame,
    so their cardinality is not limited. Empty input produces an empty mix.
    """
    block_length = settings.block_length
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _document_key().alias("key"),
            monotonically_increasing_id().alias("serial"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    weighted_sources = _add_weights(_compute_source_sizes(doc_sizes), weights)
    sources = materialize(
        ship_package_to_executors(weighted_sources).mapInArrow(
            partial(
                _add_targets,
                level=_compute_words_per_unit_weight(weighted_sources, settings),
                settings=settings,
            ),
            "name string, source_number long, source_size long, target double, quota long",
        )
    )
    docs_with_targets = doc_sizes.join(sources.drop("quota"), expr("source <=> name"))

    nonempty_docs = docs_with_targets.where("size > 0").selectExpr(
        "key",
        "serial",
        "size",
        "source_number",
        f"xxhash64(key, {settings.seed}) AS lot",
    )
    block_start = f"block * {block_length} - start"
    pieces = (
        add_start_offset(
            nonempty_docs, ["source_number"], "size", ["lot", "key", "serial"]
        )
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_length}, (start + size - 1) div {block_length})) AS block",
        )
        .withColumn("first_word", expr(f"int(greatest({block_start}, 0))"))
        .withColumn(
            "n_words",
            expr(f"int(least({block_start} + {block_length}, size)) - first_word"),
        )
        .withColumn("offset", expr(f"int(first_word - ({block_start}))"))
        .drop("lot", "start")
    )

    slots = _build_slots(sources, settings)
    # Force a sort-merge join: Spark underestimates slots from its small input and would broadcast it.
    return Mix(
        docs,
        docs_with_targets,
        slots.hint("merge").join(pieces, ["source_number", "block"]),
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Weights,
    share: float = 1,
    max_epochs: float = 3,
) -> dict[Source, Fraction]:
    """Allocate ``share`` of the total size by weight. Each target is capped at ``max_epochs`` times
    the size of its source, and the excess is redistributed until no target exceeds its cap.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    caps = {source: Fraction(max_epochs) * size for source, size in sizes.items()}
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            caps[source], budget * positive_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _document_key():
    return row_key("doc_id", "source", "text")


def _compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return each source's ``name``, ``source_size`` and index in name order (``source_number``)."""
    totals = doc_sizes.groupBy(col("source").alias("name")).agg(
        *named(source_size="sum(size)")
    )
    sorted_sources = materialize(
        totals.orderBy(asc_nulls_last("name")).withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_offsets = (
        sorted_sources.groupBy("part")
        .agg(*named(n="count(*)", lowest="min(serial)"))
        .selectExpr("part", "sum(n) OVER (ORDER BY part) - n - lowest AS shift")
    )
    return sorted_sources.join(partition_offsets, "part").selectExpr(
        "name", "serial + shift AS source_number", "source_size"
    )


def _add_weights(sources: DataFrame, weights: Weights | WeightRule) -> DataFrame:
    if callable(weights):
        sources = sources.withColumn(
            "weight", weights(col("name"), col("source_number"))
        )
    elif any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        sources = sources.join(weights_df, expr("source <=> name"), "left").drop(
            "source"
        )
    return materialize(
        sources.withColumn("weight", expr("coalesce(double(weight), 0)"))
    )


def _compute_words_per_unit_weight(
    sources: DataFrame, settings: MixSettings
) -> Fraction:
    """Return the words per unit of weight that ``compute_source_targets`` gives uncapped sources.

    Each iteration redistributes the budget left by capped sources, until no more reach their cap.
    """
    # Represent weights as integers times powers of two, so sums are exact and order-independent.
    sources = sources.withColumn(
        "exponent", expr("int(greatest(floor(log2(weight)) - 53, -1074))")
    ).withColumn(
        "units", expr("CAST(bigint(weight / pow(2, exponent)) AS DECIMAL(28))")
    )
    total_size, min_weight = sources.selectExpr(
        "sum(source_size)", "min(weight)"
    ).first()
    if min_weight and min_weight < 0:
        raise ValueError("A weight cannot be negative")
    words_per_weight = Fraction(0)
    max_epochs = Fraction(settings.max_epochs)
    while True:
        is_capped = col("source_size") * float(max_epochs) <= col("weight") * float(
            words_per_weight
        )
        totals = (
            sources.where("weight > 0")
            .groupBy(is_capped.alias("at_limit"), "exponent")
            .agg(*named(size="sum(source_size)", units="sum(units)"))
            .collect()
        )
        capped_words = max_epochs * sum(row.size for row in totals if row.at_limit)
        budget = Fraction(settings.share) * (total_size or 0) - capped_words
        uncapped_totals = (row for row in totals if not row.at_limit)
        uncapped_weight = sum(
            int(row.units) * Fraction(2) ** row.exponent for row in uncapped_totals
        )
        if not uncapped_weight or budget <= words_per_weight * uncapped_weight:
            return words_per_weight
        words_per_weight = budget / uncapped_weight


def _add_targets(
    batches: Iterator[pa.RecordBatch], level: Fraction, settings: MixSettings
) -> Iterator[pa.RecordBatch]:
    max_epochs = Fraction(settings.max_epochs)
    for batch in batches:
        targets, quotas = [], []
        for size, weight in zip(
            batch["source_size"].to_pylist(), batch["weight"].to_pylist()
        ):
            target = min(max_epochs * size, level * Fraction(weight))
            targets.append(float(target))
            quotas.append(_compute_quota(size, target, settings.block_length))
        yield (
            batch.select(["name", "source_number", "source_size"])
            .append_column("target", pa.array(targets, pa.float64()))
            .append_column("quota", pa.array(quotas, pa.int64()))
        )


def _compute_quota(size: int, target: Fraction, block_length: int) -> int:
    """Return the number of draws whose total word count is closest to the target."""
    if not size:
        return 0
    full_epochs, remainder = divmod(target, size)
    floor_blocks = remainder // block_length
    ceil_words = min((floor_blocks + 1) * block_length, size)
    extra_blocks = floor_blocks + (
        ceil_words - remainder < remainder - floor_blocks * block_length
    )
    return full_epochs * -(-size // block_length) + extra_blocks


def _build_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a source, epoch and block to each slot. A task receives only the sources it samples."""
    n_draws = sources.selectExpr("coalesce(sum(quota), 0)").first()[0]
    active_sources = sources.where("quota > 0").selectExpr(
        "source_number",
        "source_size",
        "quota",
        f"xxhash64(source_number, {settings.seed}) AS lot",
    )
    group_assignments = (
        add_start_offset(active_sources, [], "quota", ["lot", "source_number"])
        .select(*active_sources.columns, "start")
        .mapInArrow(
            partial(_assign_sources_to_groups, n_draws=n_draws, settings=settings),
            "source_number long, source_size long, quota long, lot long, start long, group long",
        )
    )
    groups = repartition_for_fanout(group_assignments, ["group"]).groupBy("group")
    shards = groups.applyInArrow(
        lambda group: _sample_shard_counts(group, n_draws, settings),
        "shard long, sources array<long>, sizes array<long>, lots array<long>,"
        " firsts array<long>, counts array<long>",
    )
    return repartition_for_fanout(shards, ["shard"]).mapInArrow(
        partial(_fill_slots, settings=settings),
        "shard long, slot long, source_number long, epoch long, block long",
    )


def _assign_sources_to_groups(
    batches: Iterator[pa.RecordBatch], n_draws: int, settings: MixSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        quotas = batch["quota"].to_numpy()
        starts = batch["start"].to_numpy()
        row_indices, group_ids = draws.get_source_group_pairs(
            quotas, starts, n_draws, settings.blocks_per_shard
        )
        yield batch.take(row_indices).append_column("group", pa.array(group_ids))


def _sample_shard_counts(
    group_sources: pa.Table, n_draws: int, settings: MixSettings
) -> pa.Table:
    source_numbers, sizes, quotas, source_hashes, starts, group_ids = (
        column.to_numpy() for column in group_sources.sort_by("source_number").columns
    )
    shard_batches = []
    for shard, first_draws, counts in draws.iter_shard_counts(
        quotas,
        settings.blocks_per_shard,
        int(group_ids[0]),
        settings.seed,
        starts,
        n_draws,
    ):
        arrays = dict(
            sources=source_numbers,
            sizes=sizes,
            lots=source_hashes,
            firsts=first_draws,
            counts=counts,
        )
        sampled_arrays = {name: [values[counts > 0]] for name, values in arrays.items()}
        shard_batches.append(pa.record_batch({"shard": [shard], **sampled_arrays}))
    return pa.Table.from_batches(shard_batches)


def _fill_slots(
    batches: Iterator[pa.RecordBatch], settings: MixSettings
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))
    )
    for shard in chain.from_iterable(rows):
        counts = np.array(shard["counts"])
        sizes = np.array(shard["sizes"])
        n_full_blocks = sizes // settings.block_length
        n_blocks = -(-sizes // settings.block_length)
        source_hashes = np.array(shard["lots"], np.int64).view(np.uint64)
        source_indices = np.repeat(np.arange(len(counts)), counts)
        epoch, block = np.divmod(
            concat_ranges(np.array(shard["firsts"]), counts), n_blocks[source_indices]
        )
        # A partial block stays last in every epoch, so an incomplete epoch contains only full blocks.
        is_full = block < n_full_blocks[source_indices]
        permutation_keys = hash_uint64(
            source_hashes[source_indices] + epoch.astype(np.uint64)
        )
        block[is_full] = draws.permute(
            block[is_full],
            n_full_blocks[source_indices][is_full],
            permutation_keys[is_full],
        )
        rng = np.random.default_rng([settings.seed, shard["shard"], 1])
        yield pa.record_batch(
            {
                "shard": np.full(len(block), shard["shard"]),
                "slot": rng.permutation(len(block)),
                "source_number": np.array(shard["sources"])[source_indices],
                "epoch": epoch,
                "block": block,
            }
        )
