"""Queries that run the text operators with production settings on a directory of tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import (
    decontamination,
    language_id,
    licenses,
    mixing,
    pivot_search,
    sentence_dedup,
    sharding,
    simhash,
    token_store,
    warc_reader,
    warc_writer,
)
from stationcast.llm.documents import to_utf8_bytes
from stationcast.sources.tables import table_path
from stationcast.sources.workspace import scratch_path

SOURCE_SIZE_EXPONENT = 0.5
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the closest match and its edit distance."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    best_match = F.get("matches", 0)
    return decontamination.with_matches(
        docs, read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        best_match["item_id"].alias("closest_item"),
        best_match["distance"].alias("edit_distance"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.with_language(docs.drop("lang"), model).drop("text")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting sources by the square root of their size."""
    return mixing.mix_sources(
        read(spark, data_dir, "documents"),
        mixing.temperature_weights(SOURCE_SIZE_EXPONENT),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding by quantized inner product, excluding self-matches."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize("embedding", 64).alias("vector")
    )
    return pivot_search.search_top_k(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, then read them back and return each record's metadata."""
    pages = read(spark, data_dir, "pages")
    output_dir = scratch_path(spark, "archives")
    packages = warc_writer.write_packages(
        pages, output_dir, captured_at=datetime.now(UTC)
    )
    records = warc_reader.read_records(warc_reader.read_index(packages)).withColumns(
        {
            "page_id": F.try_element_at("headers", F.lit("warc-page-id")).cast(
                "bigint"
            ),
            "payload_bytes": F.length("payload").cast("bigint"),
        }
    )
    return warc_reader.resolve_revisits(
        records.drop("headers", "payload"), "page_id", "payload_bytes"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    text_bytes = to_utf8_bytes("text")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    return sharding.assign_shards(docs, 16, F.col("digest"), F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in ``doc_id`` order, then read them back and return their metadata."""
    return store_tokens(
        read(spark, data_dir, "documents"), scratch_path(spark, "tokens"), ["doc_id"]
    )


def store_tokens(docs: DataFrame, output_dir: str, order_by: list[str]) -> DataFrame:
    """Write a token store with the tokenizer in ``$TOKENIZER_DIR``; return document offsets, lengths and checksums."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_tokens(docs, output_dir, tokenizer_path, END_ID, order_by)
    stored = token_store.read_tokens(
        token_store.read_document_index(docs.sparkSession, output_dir), packed=True
    )
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document's text and report how much was removed."""
    return sentence_dedup.remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most restrictive license detected in each document, if any."""
    return licenses.scan_licenses(
        read(spark, data_dir, "documents"), licenses.fit_license_model(spark)
    )
