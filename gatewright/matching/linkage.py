"""Link staged records to published records with different keys, without generating record pairs.

Fields agree if they are equal and non-null. Pairs that agree on a set of fields are counted by
grouping on those fields and multiplying each group's staged and published counts. A record's best
match comes from its highest-weight group that contains a candidate. Both computations are exact
and linear in the number of records, even if a third of them share one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.matching.weights import MatchModel, exact_pattern_counts, fit_model
from gatewright.operators.frames import create_local_dataframe
from gatewright.operators.joins import lookup_join
from gatewright.sources.scratch import materialize

# Limit fan-out: a record that shares a blocking key may be exploded into one row per subset of fields.
MAX_FIELDS = 10

# Groups are keyed by pattern and a 128-bit hash, which is much cheaper to shuffle than the raw values.
_GROUP_COLUMNS = ["high", "low", "pattern"]


class RecordLinker:
    """Probabilistic record linkage between two tables, each with a unique, non-null ``key`` and ``fields``.

    Only pairs that agree on every field of at least one of the ``blocking_keys`` are candidates.
    Pairs with the same ``key`` are self-matches and are excluded.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        published_df: DataFrame,
        key: str,
        fields: Sequence[str],
        blocking_keys: Sequence[Sequence[str]],
    ):
        if len(fields) > MAX_FIELDS:
            raise ValueError(f"At most {MAX_FIELDS} fields can be compared")
        self._key = key
        self._spark = staged_df.sparkSession
        self._bits = {name: 1 << position for position, name in enumerate(fields)}
        self._clues = [
            sum(self._bits[name] for name in blocking_key)
            for blocking_key in blocking_keys
        ]
        self._candidates = [
            p
            for p in range(2 ** len(fields))
            if any(p & mask == mask for mask in self._clues)
        ]

        self._records = materialize(
            self._both_sides(staged_df, published_df), "records"
        )
        self._memberships = self._candidate_memberships()
        self._groups = materialize(_find_candidate_groups(self._memberships), "groups")

    def candidate_pairs(self) -> dict[int, int]:
        """Count the pairs that share a blocking key, by exact agreement pattern."""
        exact_counts = exact_pattern_counts(
            _count_pairs_by_pattern(self._groups, self._candidates), len(self._bits)
        )
        return {pattern: count for pattern, count in exact_counts.items() if count}

    def fit(self) -> MatchModel:
        patterns = [0, *self._bits.values()]
        inclusive_counts = _count_pairs_by_pattern(
            _find_candidate_groups(self._grouped(self._records, patterns)), patterns
        )
        return fit_model(
            self.candidate_pairs(),
            [inclusive_counts[bit] for bit in self._bits.values()],
            inclusive_counts[0],
        )

    def field_weights(self, model: MatchModel) -> DataFrame:
        """Return the fitted m and u probabilities and match weights for each field."""
        column_values = (
            model.m,
            model.u,
            model.agreement_weights,
            model.disagreement_weights,
        )
        schema = "field_name STRING, m DOUBLE, u DOUBLE, agreement_weight DOUBLE, disagreement_weight DOUBLE"
        return create_local_dataframe(
            self._spark, zip(self._bits, *column_values, strict=True), schema
        )

    def best_matches(self, model: MatchModel) -> DataFrame:
        """Return the most probable published match for each staged record that has a candidate."""
        ranked_patterns = [
            pattern
            for _, pattern in sorted(
                zip(model.weights(self._candidates), self._candidates, strict=True)
            )
        ]
        agreeing_fields = [
            ",".join(name for name, bit in self._bits.items() if pattern & bit)
            for pattern in ranked_patterns
        ]
        column_values = (
            ranked_patterns,
            range(len(ranked_patterns)),
            agreeing_fields,
            model.weights(ranked_patterns),
            model.probabilities(ranked_patterns),
        )
        schema = "pattern INT, rank INT, agreeing_fields STRING, match_weight DOUBLE, match_probability DOUBLE"
        pattern_scores_df = F.broadcast(
            create_local_dataframe(
                self._spark, zip(*column_values, strict=True), schema
            )
        )

        candidates_df = lookup_join(
            self._memberships.where("is_staged"), self._groups, _GROUP_COLUMNS
        ).where("published > int(with_own)")
        best_groups = candidates_df.join(pattern_scores_df, "pattern").groupBy("id")
        best_groups = materialize(
            best_groups.agg(
                *[F.max_by(name, "rank").alias(name) for name in _GROUP_COLUMNS]
            ),
            "best",
        )
        # At least one of a group's minimum and maximum keys differs from the staged record's key.
        published_ids_df = (
            lookup_join(
                self._memberships.where("NOT is_staged"),
                best_groups.select(_GROUP_COLUMNS).distinct(),
                _GROUP_COLUMNS,
                "left_semi",
            )
            .groupBy(*_GROUP_COLUMNS)
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        )
        matches_df = lookup_join(best_groups, published_ids_df, _GROUP_COLUMNS).join(
            pattern_scores_df, "pattern"
        )
        published_id_expr = "if(first_id = id, last_id, first_id) AS published_id"
        return matches_df.selectExpr(
            f"id AS {self._key}",
            published_id_expr,
            "agreeing_fields",
            "match_weight",
            "match_probability",
        )

    def _both_sides(self, staged_df: DataFrame, published_df: DataFrame) -> DataFrame:
        """Stack both tables, adding ``is_staged`` and ``own`` (the agreement pattern with the same-key record, if any)."""
        left_df, right_df = (
            df.select(self._key, F.struct(*self._bits))
            for df in (staged_df, published_df)
        )
        joined_df = left_df.toDF("id", "s").join(right_df.toDF("id", "p"), "id", "full")
        self_match_pattern = (
            f"if(s IS NULL OR p IS NULL, NULL, {self._pattern_where('s.{0} = p.{0}')})"
        )
        return (
            joined_df.selectExpr(
                "id", self_match_pattern, "stack(2, true, s, false, p)"
            )
            .toDF("id", "own", "is_staged", "record")
            .dropna(subset=["record"])
            .select("id", "own", "is_staged", "record.*")
        )

    def _candidate_memberships(self) -> DataFrame:
        """Return each candidate record's group memberships, pruning patterns that include an unmatched blocking key."""
        blocks_df = self._grouped(self._records, self._clues)
        shared_df = lookup_join(
            blocks_df,
            materialize(_find_candidate_groups(blocks_df), "clues"),
            _GROUP_COLUMNS,
            "left_semi",
        )
        candidates_df = shared_df.groupBy(*self._records.columns).agg(
            F.bit_or("pattern").alias("shared")
        )
        memberships_df = self._grouped(
            materialize(candidates_df, "suspects"), self._candidates
        )
        blocking_filter = " AND ".join(
            f"(pattern & {mask} != {mask} OR shared & {mask} = {mask})"
            for mask in self._clues
        )
        return memberships_df.where(blocking_filter).select(
            "id", "is_staged", "with_own", *_GROUP_COLUMNS
        )

    def _grouped(self, df: DataFrame, patterns: Sequence[int]) -> DataFrame:
        """Explode each record into one row per pattern whose fields are all non-null, and add the group key."""
        masked_fields = ", ".join(
            f"if(pattern & {bit} > 0, {name}, NULL)" for name, bit in self._bits.items()
        )
        hash_exprs = [
            f"xxhash64({seed}, {masked_fields}) AS {alias}"
            for seed, alias in enumerate(("high", "low"))
        ]
        return (
            df.selectExpr(
                "*", f"explode(array({', '.join(map(str, patterns))})) AS pattern"
            )
            .where(f"pattern & ({self._pattern_where('{0} IS NULL')}) = 0")
            .selectExpr("*", *hash_exprs, "own & pattern <=> pattern AS with_own")
        )

    def _pattern_where(self, condition: str) -> str:
        """Build SQL for the bitmask of fields that satisfy ``condition``, where ``{0}`` is the field placeholder."""
        return " + ".join(
            f"if({condition.format(name)}, {bit}, 0)"
            for name, bit in self._bits.items()
        )


def _find_candidate_groups(memberships_df: DataFrame) -> DataFrame:
    """Return groups containing staged-published pairs with different keys, with ``published`` and ``pairs`` counts."""
    published_count = F.count_if(~F.col("is_staged"))
    total_pairs = F.count_if("is_staged").cast("decimal(18,0)") * published_count.cast(
        "decimal(18,0)"
    )
    pair_count = total_pairs - F.expr("count_if(is_staged AND with_own)")
    return (
        memberships_df.groupBy(*_GROUP_COLUMNS)
        .agg(published_count.alias("published"), pair_count.alias("pairs"))
        .where("pairs > 0")
    )


def _count_pairs_by_pattern(
    groups_df: DataFrame, patterns: Sequence[int]
) -> dict[int, int]:
    """Count the pairs that agree on at least each pattern's fields. Collects one row per pattern to the driver."""
    counts = dict(groups_df.groupBy("pattern").agg(F.sum("pairs")).collect())
    return {pattern: int(counts.get(pattern, 0)) for pattern in patterns}
