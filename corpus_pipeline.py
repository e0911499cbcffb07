"""Build packed training sequences from raw documents: filter, deduplicate, mask PII and pack.

Each stage takes a session, the previous stage's output, and the corpus folder. All stages but the last
preserve the input columns, regardless of their names or whether they contain nulls. Null text is treated
as empty, long texts are not truncated, and empty input produces empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom import build_session
from orderloom.llm import exact_dedup, packing, pii, quality, queries, simhash
from orderloom.llm.corpus import table, resolve_tokenizer_path
from orderloom.sources import files
from orderloom.sources.scratch import staged, temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score strictly below the threshold, using a classifier trained on the corpus labels."""
    return quality.drop_low_quality(docs, queries.quality_network(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster (four-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any rows."""
    return pii.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence."""
    return packing.with_checksums(
        packing.pack_documents(docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in the corpus folder.

    Each stage's output is written to shared storage and read back, so losing an executor never recomputes an
    earlier stage. Only the final output is retained, until the application ends.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        table(spark, sf_dir, "documents"),
        PIPELINE_STAGES,
    )
    with temporary_folder(spark, "stages") as staging_dir:
        for name, stage in intermediate_stages:
            docs = staged(stage(spark, docs, sf_dir), files.join(staging_dir, name))
        return staged(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    packing.assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
