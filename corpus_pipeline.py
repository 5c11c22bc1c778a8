"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and its result is materialized as Parquet in the
shared scratch folder before the next stage starts. All stages but the last preserve their input
columns and update ``n_chars`` whenever the text changes.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, struct

from cashloom.llm import mixing, packing, quality, repeats, simhash
from cashloom.llm.documents import unpack_row_struct
from cashloom.llm.queries import read_table, weights_in_turn
from cashloom.llm.tokenizer import Vocabulary
from cashloom.session import build_session, materialize, release
from cashloom.sources.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _recompute_char_counts(quality.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest ``doc_id`` per group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document.

    A document is dropped if this leaves it with no words. Unmodified documents are kept, even if
    empty.
    """
    row_struct = struct("*").withField("text", expr("left(text, 0)")).alias("row")
    deduplicated_docs = repeats.deduplicate_substrings(
        docs.select("doc_id", "text", row_struct)
    )
    filtered_docs = deduplicated_docs.where(r"n_removed = 0 OR text RLIKE '\\S'")
    text_col = expr("if(n_bytes = 0, row.text, text)")
    return _recompute_char_counts(unpack_row_struct(filtered_docs, text=text_col))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 5, 2 and 1, preserving the total word count.

    Each document appears zero to three times under its original ``doc_id``, in full or in part.
    Documents with no words are dropped.
    """
    return _recompute_char_counts(mixing.mix_sources(docs, weights_in_turn).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their token ``ids``, into 1024-token sequences."""
    packed_chunks = packing.pack_pieces(
        packing.chunk_documents(docs, Vocabulary.named())
    )
    return packed_chunks.selectExpr(
        *("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. No documents give no pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in the ``work`` folder and return all outputs by name.

    A restarted job resumes after its last completed stage. A folder whose checkpoints were built
    from different input files, or from earlier versions of them, is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = {}
    store = Store(spark, work)
    content_key = f"stages_of_{_hash_input_files(docs)}"
    n_completed = store.next_number(content_key)
    for stage_index, (name, stage) in enumerate(STAGES):
        if stage_index >= n_completed:
            with store.new_load(content_key) as load:
                load.write(name, stage(spark, docs, sf_dir))
        docs = stage_outputs[name] = store.read(name)
    return stage_outputs


def _hash_input_files(table: DataFrame) -> str:
    """Hash the path, size and modification time of every file that contributes rows to the table."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    file_hashes = table.selectExpr(f"{hash_expr} AS version").distinct()
    return file_hashes.selectExpr("hex(coalesce(bit_xor(version), 0))").first()[0]


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    parser.add_argument(
        "--work", help="folder that keeps each stage, so that a run can resume"
    )
    args = parser.parse_args()
    spark = build_session()
    if args.work:
        *_, packed_chunks = run_with_checkpoints(spark, args.input, args.work).values()
    else:
        packed_chunks = run(spark, args.input)
    packed_chunks.write.parquet(args.output)


if __name__ == "__main__":
    main()
