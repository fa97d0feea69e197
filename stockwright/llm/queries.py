"""Corpus processing jobs. Each takes a SparkSession and a directory of input tables.

Depending on the job, the directory must contain: ``documents`` (doc_id, text, lang, source),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding)
or ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.decontamination import find_contamination
from stockwright.llm.documents import read_corpus_table
from stockwright.llm.languages import fit_language_model, identify_languages
from stockwright.llm.main_text import extract_main_text, fit_extractor
from stockwright.llm.near_duplicates import group_near_duplicates
from stockwright.llm.neighbours import find_nearest_neighbours
from stockwright.llm.packing import tokenize_and_split, pack_pieces
from stockwright.llm.passages import mark_repeated_passages
from stockwright.llm.quality import score_quality
from stockwright.llm.secret_scan import BASE_KINDS, find_secrets
from stockwright.llm.token_counts import count_tokens
from stockwright.llm.tokenization import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SCANNING_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
QUERY_ID_MODULUS = 100

_SPANS_AS_TEXT = "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS spans"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, matched items and spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        _SPANS_AS_TEXT,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and report duplication counts per document."""
    return mark_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_repeated > 0 AS has_repeat",
        "n_repeated",
        "n_removed",
        _SPANS_AS_TEXT,
        "text",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates and flag the document to keep in each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of the pattern-based findings."""

    def spans_expr(findings: str) -> str:
        return f"array_join(transform({findings}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_expr(kind: str) -> str:
        return (
            f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_findings = "filter(secrets, s -> s.kind != 'random')"
    return find_secrets(docs, tokenizer_path(SCANNING_RANKS, tokenizer_dir)).selectExpr(
        "doc_id",
        *map(count_expr, BASE_KINDS),
        f"sha2({spans_expr(base_findings)}, 256) AS base_sha256",
        f"{spans_expr('secrets')} AS spans",
        count_expr("random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is held out of training, based on an id hash."""
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS STRING)) % 3 = 1 AS held_out"
    )
    return identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id", "coalesce(held_out, false) AS held_out", "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages)).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it."""
    return score_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a small model's context window."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sized_docs = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return count_tokens(
        sized_docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )
