"""Secret scanning that distinguishes real credentials from widely copied examples.

Only built-in Spark functions are used. Candidates are hashed with SHA-256 inside the scanning
task, so no plaintext secret is written to a shuffle file or scratch table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.columns import first_matching_label, unique_column_name
from gatewright.llm.corpus import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    numbered,
)
from gatewright.llm.spans import mask_spans, merged
from gatewright.operators.joins import lookup_join
from gatewright.sources.scratch import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SPREAD = "spread"
OWNED = "owned"


@dataclass(frozen=True)
class Detector:
    """A regex detection rule whose only capture group holds the secret and ends the match.

    If ``cues`` are given, every match must contain one of them. They act as a cheap substring
    prefilter, so the regex is skipped for texts that contain none.
    """

    kind: str
    pattern: str
    min_length: int
    cues: tuple[str, ...] = ()


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        cues=(":", "="),
    ),
    Detector("access", r"(AKIA[A-Z0-9]{12,})", 16, cues=("AKIA",)),
    Detector("hex", r"([0-9a-f]{32,})", 32),
)
# These formats are common in documentation and tutorials, so matches are reported only if they look live.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"((?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]+)",
        24,
        cues=("_", "glpat-", "xox", "AIza"),
    ),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9._~+/=-]+)", 20, cues=("Bearer ",)),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 6, cues=("://",)),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]++)(?=-----END)",
        32,
        cues=("PRIVATE KEY",),
    ),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

# Common placeholder words, and the minimum number of distinct characters in a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|password"
)
_MIN_DISTINCT_CHARS = 5

_FINDING_SCHEMA = "start INT, priority INT, kind STRING, end INT, verdict STRING, repositories BIGINT, owners BIGINT, match_start INT"


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    example_repositories: int = 5,
    example_owners: int = 3,
) -> DataFrame:
    """Return one row per input row with its document key and ``findings``, sorted by start and then detector.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, corpus-wide
    counts of the distinct ``repositories`` and ``owners`` with the same value regardless of kind,
    and the first ``verdict`` that applies:

    - example: appears in at least ``example_repositories`` repositories and ``example_owners`` owners.
    - placeholder: contains a placeholder word or has too few distinct characters.
    - spread: looks like a live credential and appears under multiple owners.
    - owned: looks like a live credential and appears under a single owner.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match,
    which may include a prefix such as the name in an assignment.

    ``repository`` and ``owner`` are column names; null counts as one distinct value in each. Null
    and empty texts have no findings, and long texts are not truncated. Duplicate rows get the same
    findings and do not inflate the counts. Other columns are ignored, and empty input produces
    empty output.
    """
    keyed_docs = select_with_document_key(
        docs, F.col(repository).alias("repository"), F.col(owner).alias("owner")
    )
    matches = F.concat(
        *[
            _extract_matches(detector, i)
            for i, detector in enumerate(BASE_DETECTORS + EXTENDED_DETECTORS)
        ]
    )
    scanned = numbered(
        keyed_docs.withColumn("matches", matches).drop("text"), "secret-matches"
    )

    match_window = Window.partitionBy("row_id", "priority").orderBy("ordinal")
    candidates = materialize(
        scanned.select("row_id", "repository", "owner", F.inline("matches"))
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .where("long_enough")
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "match_start": F.col("end") - F.col("match_length"),
            }
        ),
        "secret-candidates",
    )
    digest_counts = materialize(
        _count_repositories_and_owners(candidates), "secret-holders"
    )
    verdict_rules = {
        EXAMPLE: (F.col("repositories") >= example_repositories)
        & (F.col("owners") >= example_owners),
        PLACEHOLDER: ~F.col("looks_live"),
        SPREAD: F.col("owners") > 1,
    }
    finding = F.struct(
        "start",
        "priority",
        "kind",
        "end",
        "verdict",
        "repositories",
        "owners",
        "match_start",
    )
    findings = (
        lookup_join(
            candidates,
            digest_counts,
            ["digest"],
            load=digest_counts.select("digest", "occurrences"),
        )
        .withColumn("verdict", first_matching_label(verdict_rules, OWNED))
        .where(F.col("kind").isin(BASE_KINDS) | F.col("verdict").isin(SPREAD, OWNED))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    empty_findings = F.array().cast(f"ARRAY<STRUCT<{_FINDING_SCHEMA}>>")
    with_findings = scanned.join(findings, "row_id", "left")
    return with_findings.select(
        *DOCUMENT_KEY, F.coalesce("findings", empty_findings).alias("findings")
    )


def redact(
    docs: DataFrame,
    scan_results: DataFrame,
    *,
    marker: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace the ``spread`` and ``owned`` secrets that ``scan_secrets`` found in ``docs`` with ``marker``.

    Examples and placeholders are not redacted. Overlapping findings share one marker. If ``length``
    names a column, it is set to the new character count for redacted texts. All other values are
    unchanged.
    """
    live_findings = F.filter(
        "findings", lambda finding: finding["verdict"].isin(SPREAD, OWNED)
    )
    spans_col = unique_column_name("_secrets", docs)
    secret_spans = scan_results.select(
        *DOCUMENT_KEY, merged(live_findings).alias(spans_col)
    ).where(F.size(spans_col) > 0)
    has_secrets = F.col(spans_col).isNotNull()
    text = F.col("text")
    text = F.when(has_secrets, mask_spans(text, F.col(spans_col), marker)).otherwise(
        text
    )
    redacted = join_findings(docs, secret_spans, "left").withColumn("text", text)
    if length is not None:
        redacted = redacted.withColumn(
            length, F.when(has_secrets, F.length("text")).otherwise(F.col(length))
        )
    return redacted.drop(spans_col)


def _extract_matches(detector: Detector, priority: int) -> Column:
    """Extract a detector's matches from ``text``. ``advance`` is the distance between consecutive match ends."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )

    def build_match_struct(segment: Column, ordinal: Column) -> Column:
        secret = segment["secret"]
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARS
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(priority).alias("priority"),
            ordinal.alias("ordinal"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            F.length(secret).alias("length"),
            (F.length(secret) >= detector.min_length).alias("long_enough"),
            F.unhex(F.sha2(secret, 256)).alias("digest"),
            (has_enough_distinct_chars & ~secret.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    passes_prefilter = (
        reduce(or_, map(text.contains, detector.cues)) if detector.cues else F.lit(True)
    )
    return F.when(passes_prefilter & text.rlike(detector.pattern), matches).otherwise(
        F.array()
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count repositories, owners and occurrences per digest, aggregating in stages to avoid skew on hot keys."""
    per_repository = candidates.groupBy("digest", "owner", "repository").count()
    per_owner = per_repository.groupBy("digest", "owner").agg(
        F.count("*").alias("held"), F.sum("count").alias("count")
    )
    return per_owner.groupBy("digest").agg(
        F.sum("held").alias("repositories"),
        F.count("*").alias("owners"),
        F.sum("count").alias("occurrences"),
    )
