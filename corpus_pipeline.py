"""Pipeline that converts raw documents into a shuffled stream of training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import decontamination, language_id, mixing, queries, simhash
from stationcast.llm.documents import pack_row_struct, unpack_row_struct
from stationcast.session import build_session
from stationcast.sources.workspace import materialize, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents it cannot identify.

    Null texts, empty texts and texts without letters are dropped. Unlabelled rows are classified too,
    and duplicate rows get the same result. If no row is labelled, every text with a letter is kept.
    """
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the smallest id per group.

    Duplicate rows collapse to one row, as do all texts without words. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including fuzzy matches with up to 10% edited.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Upsampled copies keep their ``doc_id``. A null source is treated as a separate source, and
    duplicate rows get the same random draw.
    """
    packed_df = pack_row_struct(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    return unpack_row_struct(
        mixing.mix_sources(
            packed_df, mixing.temperature_weights(queries.SOURCE_SIZE_EXPONENT)
        )
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids in the shuffled order, and return each row's position in the store and checksum.

    Every copy is written. A null text produces only the end token id, and empty input produces an empty
    store. If ``folder`` is omitted, the store is temporary and is deleted when the application ends.
    """
    return queries.store_tokens(
        docs, folder or scratch_path(spark, "tokens"), order_by=[]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_token_ids(spark, docs, sf_dir, token_folder))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled store of token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("token_folder", help="a new folder for the token store")
    options = parser.parse_args()
    written = run(build_session(), options.data_dir, options.token_folder)
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
