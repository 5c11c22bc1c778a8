"""Queries that run each operator on a full table in a folder, with production settings.

Large outputs such as texts and token ids are returned as digests. Call the operators for full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, expr, format_string, lit

from cashloom.functions.expressions import sql_literals, named
from cashloom.llm import licenses, mixing, packing, quality, repeats, search, simhash
from cashloom.llm import token_files, toxicity, urls
from cashloom.llm.tokenizer import Vocabulary
from cashloom.session import create_scratch_folder
from cashloom.sources import files

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<table>.parquet``."""
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def weights_in_turn(source: Column, place: Column) -> Column:
    """Assign the weights 5, 2 and 1 round-robin by source index (``place``)."""
    return array(*map(lit, SOURCE_WEIGHTS))[place % len(SOURCE_WEIGHTS)]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mix."""
    return mixing.mix_sources(
        read_table(spark, folder, "documents"), weights_in_turn
    ).usage()


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten matches by inner product for every hundredth embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.find_top_inner_products(
        vectors.where(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), vectors
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    pieces = packing.chunk_documents(
        read_table(spark, folder, "documents"), Vocabulary.named()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and by which rule or score."""
    return urls.filter_pages(read_table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    train_labels = read_table(spark, folder, "labels").where(f"NOT ({IS_HELD_OUT})")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, train_labels)
    ).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "offending"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its removed lines, and whether it is kept."""
    return quality.evaluate_documents(read_table(spark, folder, "documents"))


def token_file_index(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token files to ``output_path`` or a scratch folder; return the index."""
    output_path = output_path or create_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(docs, output_path, Vocabulary.named())
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document of its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, in spans of 50 bytes or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.deduplicate_substrings(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *named(n_spans="bigint(size(spans))", kept_sha256="sha2(kept_bytes, 256)"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and a summary of its exact core license matches."""
    core_phrases = sql_literals(notice.phrase for notice in licenses.CORE_NOTICES)
    notices = licenses.find_notices(read_table(spark, folder, "documents")).withColumn(
        "base",
        expr(
            f"filter(matches, found -> found.edits = 0 AND found.phrase IN ({core_phrases}))"
        ),
    )
    summary_cols = named(
        n_base="bigint(size(base))",
        first_word="array_min(base.word)",
        last_word="array_max(base.word)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(labels, ',')",
    )
    return notices.select("doc_id", "n_words", *summary_cols, "score", "matches")
