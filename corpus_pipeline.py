"""Pipeline that turns raw documents into a training batch plan.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous
stage. All stages except the last preserve their input columns, regardless of name, and all accept
an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatewright.llm.corpus import exclude_documents
from gatewright.llm.decontamination import find_contamination
from gatewright.llm.language import identify_languages, train_dictionaries
from gatewright.llm.packing import plan_batches
from gatewright.llm.secret_scan import redact, scan_secrets
from gatewright.llm.simhash import keep_one_per_group, find_near_duplicate_groups
from gatewright.llm.stages import StageResults
from gatewright.llm.tokens import Tokenizer
from gatewright.sources.folder import DataFolder
from gatewright.sources.scratch import resolve_output_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches two languages about equally well.

    Language dictionaries are trained on the rows that have a ``lang``; with fewer than two
    languages, no text is ambiguous. Duplicate rows are kept or dropped together.
    """
    return exclude_documents(
        docs, identify_languages(docs, train_dictionaries(docs)).where("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest id. Texts without words form one group."""
    return keep_one_per_group(
        docs, find_near_duplicate_groups(docs, shingle=3, max_distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    benchmark = DataFolder(spark, sf_dir)["benchmark"]
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window=10).where("n_hit > 0")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials. No rows are dropped; rows with no secrets or null text are unchanged."""
    return redact(
        docs, scan_secrets(docs, repository="doc_id", owner="source"), length="n_chars"
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a position in a batch; see ``plan_batches``."""
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the folder's ``documents``, checkpointing each result to Parquet.

    Results are stored in ``output_dir`` as ledger tables named after the stages, and a rerun on the
    same input files skips completed stages. Without an ``output_dir``, results are kept only for
    the lifetime of the Spark application.
    """
    data = DataFolder(spark, sf_dir)
    docs = data["documents"]
    results = StageResults(
        resolve_output_folder(spark, output_dir), [docs, data["benchmark"]]
    )
    for name, stage in STAGES:
        docs = results.get(name, partial(stage, spark, docs, sf_dir))
    return docs
