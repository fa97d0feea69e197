"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return documents with the same columns as their input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.decontamination import decontaminate
from stockwright.llm.documents import read_corpus_table
from stockwright.llm.near_duplicates import drop_near_duplicates
from stockwright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from stockwright.llm.quality import drop_low_quality
from stockwright.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SCANNING_RANKS
from stockwright.llm.secret_scan import redact_secrets
from stockwright.llm.tokenization import tokenizer_path
from stockwright.llm.workspace import workspace
from stockwright.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the ``labels`` table."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table and remove smaller overlaps from the rest."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs, tokenizer_path(SCANNING_RANKS))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its sequence position."""
    chunks = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("secrets", remove_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with workspace(spark, "corpus") as corpus_workspace:
        for stage in upstream_stages:
            docs = corpus_workspace.step(stage(spark, docs, sf_dir))
        return corpus_workspace.result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
