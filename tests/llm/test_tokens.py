"""Tests for encoding, token files and packing against the tokenizer's full-text output."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashloom.llm import packing, queries
from cashloom.llm.token_files import TokenShard, read_token_files, write_token_files
from cashloom.llm.tokenizer import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
    generate_random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZ7.'é語😀\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_best_fit(lengths, capacity) -> list[int]:
    """Return the sorted sequence fill lengths from naive best-fit-decreasing packing."""
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fill_lengths if fill + length <= capacity]
        if candidates:
            fill_lengths[fill_lengths.index(max(candidates))] += length
        else:
            fill_lengths.append(length)
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(placements) -> list[int]:
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    return sorted(fill_lengths.values())


@settings(max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_vocab = Vocabulary.named("word_bpe_49k.json", end_id=49407)
    text = "Two  Words\nand more"
    expected_ids = (
        Tokenizer.from_file(word_bpe_vocab.file)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert list(word_bpe_vocab.encode(pa.array([text]))[0]) == [*expected_ids, 49407]


def test_token_files_round_trip_edge_cases_in_doc_id_order(
    spark, vocabulary, ids_of, tmp_path
):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        create_test_df(spark, make_edge_case_documents()), output_dir, vocabulary
    )
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    ids_per_doc = [ids_of(row[1]) for row in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), serialize_token_ids(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)
    with pytest.raises(FileExistsError):
        write_token_files(create_test_df(spark, []), output_dir, vocabulary)


def test_shards_concatenate_into_flat_token_array(
    spark, vocabulary, ids_of, tmp_path, with_conf
):
    with_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    texts = [generate_random_text(random.Random(seed), seed) for seed in range(60)]
    docs = create_test_df(spark, make_document_rows(texts)[::-1])
    manifest = sorted(write_token_files(docs, str(tmp_path), vocabulary, 100).collect())
    assert len(manifest) > 8

    # Orphaned files from a failed task attempt are not in the manifest, so they are never read.
    (tmp_path / "shards" / "00000000-000000-lost.tokens").write_bytes(b"\x01")
    assert read_token_files(spark, str(tmp_path)).count() == 60
    paths = [tmp_path / "shards" / f"{entry.shard}.tokens" for entry in manifest]
    all_tokens = np.concatenate([np.memmap(path, "<u2") for path in paths])
    assert list(all_tokens) == [token for text in texts for token in ids_of(text)]
    for entry in manifest:
        shard = TokenShard(str(tmp_path), entry.shard, entry.id_type)
        assert list(shard[0]) == ids_of(texts[entry.document_base])
        assert list(shard.tokens) == list(
            all_tokens[entry.token_base :][: entry.n_tokens]
        )


def test_large_token_ids_use_uint32_and_empty_input_writes_no_shards(
    spark, vocabulary, tmp_path
):
    large_id_vocab = Vocabulary(vocabulary.file, end_id=70_000)
    manifest = write_token_files(
        create_test_df(spark, make_document_rows([""])), f"{tmp_path}/a", large_id_vocab
    )
    assert manifest.first().id_type == "<u4"
    assert read_token_files(spark, f"{tmp_path}/a").first().ids == serialize_token_ids(
        [70_000]
    )
    assert write_token_files(
        create_test_df(spark, []), f"{tmp_path}/b", vocabulary
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/b").isEmpty()


def test_sample_token_index_matches_tokenizer_output(spark, sample, ids_of):
    docs = sorted(queries.read_table(spark, sample, "documents").collect())
    ids_per_doc = [ids_of(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for doc, start, ids in zip(
            docs, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert_same_rows(queries.token_file_index(spark, sample), expected)


@settings(max_examples=300)
@given(st.data(), st.integers(1, 33))
def test_histogram_packing_matches_best_fit_decreasing(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    placements, ranks = [], defaultdict(list)
    for step in packing.pack_best_fit_decreasing(Counter(lengths), capacity):
        for i in range(step.n_pieces):
            sequence_index, position = divmod(i, step.per_sequence)
            offset = step.first_offset + position * step.length
            placements.append(
                (step.first_sequence + sequence_index, offset, step.length)
            )
            ranks[step.length].append(step.first_rank + i)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_contiguous_fill_lengths(placements) == reference_best_fit(
        lengths, capacity
    )


def test_edge_cases_are_chunked_packed_and_assembled_losslessly(
    spark, vocabulary, ids_of
):
    chunks_df = packing.chunk_documents(
        create_test_df(spark, make_edge_case_documents()), vocabulary
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "'x' AS offset", "1 AS key", "2 AS row")
    )
    expected = []
    for doc_id, text, _ in make_edge_case_documents():
        ids = ids_of(text)
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    serialize_token_ids(ids[start:end]),
                )
            )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_document_of_exact_sequence_length_is_not_split(spark, vocabulary):
    docs = create_test_df(spark, make_document_rows([" a" * 1023, " a" * 1024]))
    chunks_df = packing.chunk_documents(docs, vocabulary).drop("ids")
    assert_same_rows(chunks_df, [(0, 0, 0, 1024), (1, 0, 0, 1), (1, 1, 1, 1024)])


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark, vocabulary):
    assert packing.pack_pieces(
        packing.chunk_documents(create_test_df(spark, []), vocabulary)
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            spark.createDataFrame([(9,), (1,)], "length int"), capacity=8
        )


def test_sample_packing_matches_sequential_best_fit(spark, sample):
    rows = queries.packed_sequences(spark, sample).collect()
    fill_lengths = get_contiguous_fill_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fill_lengths == reference_best_fit([row.length for row in rows], 1024)
