"""Jobs that run the corpus operators on the tables in a data folder. Each returns a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.llm.corpus import encode_utf8
from gatewright.llm.decontamination import find_contamination
from gatewright.llm.language import identify_languages, train_dictionaries
from gatewright.llm.packing import plan_batches
from gatewright.llm.quality import score_by_perplexity
from gatewright.llm.search import quantize, top_k_by_inner_product
from gatewright.llm.secret_scan import (
    BASE_KINDS,
    EXAMPLE,
    OWNED,
    PLACEHOLDER,
    SPREAD,
    scan_secrets,
)
from gatewright.llm.sharding import assign_shards
from gatewright.llm.simhash import find_near_duplicate_groups
from gatewright.llm.substrings import remove_repeated_passages
from gatewright.llm.tokens import Tokenizer
from gatewright.operators.joins import SparseLookup
from gatewright.sources.folder import DataFolder


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts by kind and by ownership verdict.

    Each document is treated as a repository and its source as the owner. ``spans`` lists all findings
    as kind:start:end, and ``base_sha256`` is the digest of that list for the three base kinds only.
    Spans of base kinds cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, values: list[str]) -> list[Column]:
        return [
            F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def adjust_span_start(finding: Column) -> Column:
        start = F.when(finding.kind.isin(BASE_KINDS), finding.match_start).otherwise(
            finding.start
        )
        return finding.withField("start", start)

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, adjust_span_start))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(
        DataFolder(spark, data_dir)["documents"], repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *count_findings("kind", BASE_KINDS),
        F.sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *count_findings("verdict", [OWNED, SPREAD, EXAMPLE, PLACEHOLDER]),
    )


def length_bucket_batches(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Assign each sequence of up to 4096 tokens a training batch and slot, using 16 optimal length buckets."""
    return plan_batches(
        DataFolder(spark, data_dir)["documents"], Tokenizer(spark, rank_file)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark matches, and summarize the matched items."""
    tables = DataFolder(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        tables["documents"], tables["benchmark"], window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    A document's size is its byte length (0 for null text) plus one separator. The strategy (``law``)
    is byte balancing, which has no stability guarantee when resharding, so ``grown_shard`` is null.
    """
    text_bytes = encode_utf8("text")
    docs = DataFolder(spark, data_dir)["documents"].select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(
        docs, group=F.col("text_hash"), size=F.col("size"), shard_count=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its component (Hamming distance <= 2 per edge)."""
    groups = find_near_duplicate_groups(
        DataFolder(spark, data_dir)["documents"], shingle=3, max_distance=2
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th id, quantized to steps of 1/1024."""
    embeddings = DataFolder(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_by_inner_product(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def perplexity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it ranks in the best 90% for its language.

    The trusted set consists of documents whose labels all agree on good quality and no toxicity.
    """
    tables = DataFolder(spark, data_dir)
    consensus = (
        tables["labels"]
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AND nvl(max(toxic), 0) = 0 AS good"))
    )
    trusted_ids = consensus.where("good AND doc_id IS NOT NULL").select("doc_id")
    trusted_docs = SparseLookup(trusted_ids, ["doc_id"]).join(
        tables["documents"], "left_semi"
    )
    return score_by_perplexity(tables["documents"], trusted_docs).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 25% split is ``held_out`` from training to measure accuracy."""
    docs = DataFolder(spark, data_dir)["documents"]
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_dictionaries(docs.where(~is_held_out))
    ).withColumnRenamed("margin", "score")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        DataFolder(spark, data_dir)["documents"], window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
