"""Case-insensitive substring matching of free text against a prioritised list of patterns."""

import json
import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskframe.config import ID_COL
from riskframe.functions.columns import with_columns_evaluated_once
from riskframe.operators.joins import lookup_join
from riskframe.operators.quantiles import exact_medians
from riskframe.sources.tables import stage

# Maximum number of patterns to inline in one expression; longer lists are matched with a join.
MAX_INLINE_PATTERNS = 200


class PatternLookup:
    """Reusable lookup of patterns ranked by ``priority``. Its size is checked once to choose inline or join matching."""

    def __init__(self, patterns: DataFrame, pattern: str) -> None:
        fields = [name for name in patterns.columns if name != "priority"]
        self.entries = patterns.select(
            F.struct("priority", F.lower(pattern).alias("sought"), *fields).alias(
                "_match"
            )
        )
        head = (
            self.entries.orderBy("_match")
            .select(F.to_json("_match"))
            .take(MAX_INLINE_PATTERNS + 1)
        )
        self.inline = (
            [json.loads(entry) for (entry,) in head]
            if len(head) <= MAX_INLINE_PATTERNS
            else None
        )

    def first_match(self, df: DataFrame, text_col: str, row_id: str) -> DataFrame:
        """Add ``_match``, the first entry by priority found in ``text_col`` (or null), and a ``patterns_matched`` count."""
        lowercased_df = with_columns_evaluated_once(df, {"_folded": F.lower(text_col)})
        if self.inline is None:
            matched_df = lookup_join(
                lowercased_df, self._matches_by_join(lowercased_df), ["_folded"], row_id
            )
            return matched_df.fillna(0, ["patterns_matched"]).drop("_folded")
        conditions = [
            f"contains(_folded, _list[{index}].sought)"
            for index in range(len(self.inline))
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions)
        )
        match_count_sql = (
            " + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0"
        )
        entries_array = F.from_json(
            F.lit(json.dumps(self.inline)),
            ArrayType(self.entries.schema["_match"].dataType),
        )
        matched_df = lowercased_df.withColumn("_list", entries_array).selectExpr(
            "*",
            f"get(_list, CASE WHEN false THEN 0 {when_clauses} END) AS _match",
            f"{match_count_sql} AS patterns_matched",
        )
        return matched_df.drop("_folded", "_list")

    def _matches_by_join(self, lowercased_df: DataFrame) -> DataFrame:
        """Match each distinct text by joining its substrings of every pattern length to the patterns."""
        by_pattern = self.entries.groupBy("_match.sought")
        entries_df = stage(
            by_pattern.agg(F.min("_match").alias("_match"), F.count("*").alias("n"))
        )
        pattern_lengths = entries_df.agg(F.collect_set(F.length("sought"))).scalar()
        start_positions = F.sequence(
            F.lit(1), F.length("_folded") - F.col("length") + 1
        )
        substrings = F.array_distinct(
            F.transform(
                start_positions, lambda start: F.substring("_folded", start, "length")
            )
        )
        texts_df = (
            lowercased_df.select("_folded")
            .distinct()
            .withColumn("lengths", pattern_lengths)
        )
        exploded_df = texts_df.withColumn("length", F.explode("lengths")).filter(
            F.col("length") <= F.length("_folded")
        )
        substrings_df = exploded_df.select(
            "_folded", F.explode(substrings).alias("sought")
        )
        matches_df = lookup_join(
            substrings_df, entries_df, ["sought"], "_folded", "inner"
        )
        return matches_df.groupBy("_folded").agg(
            F.min("_match").alias("_match"),
            F.sum("n").cast("int").alias("patterns_matched"),
        )


class CapacityLookup(PatternLookup):
    """Payload capacity by rocket family. Unmatched families default to the median capacity, truncated to an integer."""

    def __init__(self, patterns: DataFrame) -> None:
        super().__init__(patterns, "pattern")
        if self.inline:
            median = statistics.median(entry["capacity_kg"] for entry in self.inline)
        else:
            median = exact_medians(patterns, ["capacity_kg"])["capacity_kg"]
        self.fallback_kg = None if median is None else int(median)

    def add_to(self, df: DataFrame, row_id: str = ID_COL) -> DataFrame:
        """Add the payload capacity for each row's ``rocket_family``, a known-capacity flag and the matched pattern."""
        capacity_cols = {
            "pattern": F.col("_match.pattern"),
            "payload_capacity_kg": F.coalesce(
                "_match.capacity_kg", F.lit(self.fallback_kg)
            ),
            "payload_capacity_known": F.col("_match").isNotNull(),
        }
        return (
            self.first_match(df, "rocket_family", row_id)
            .withColumns(capacity_cols)
            .drop("_match")
        )


class FacilityLookup(PatternLookup):
    """Known launch facilities, matched by name against a location string."""

    def __init__(self, facilities: DataFrame) -> None:
        super().__init__(facilities, "site_key")

    def add_to(self, df: DataFrame, row_id: str = ID_COL) -> DataFrame:
        """Add ``site_key``, ``lat`` and ``lon`` of the first facility matching ``location``, or nulls if none match."""
        matched_df = self.first_match(df, "location", row_id)
        return matched_df.select(
            *df.columns, "_match.site_key", "_match.lat", "_match.lon"
        )
