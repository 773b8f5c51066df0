"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path. It is trained on a small labelled table and its
weights are inlined as a single SQL literal, so classifying URLs needs neither a Python UDF nor a shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.expressions import let, array_sum
from riskframe.sources.tables import stage

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 2**15
MAX_EXAMPLES = 20_000


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A linear model for the log odds of blocking, with an intercept and one weight per n-gram hash bucket."""

    intercept: float
    weights: tuple[float, ...] = (0.0,)

    def block_probability(self, host: Column, path: Column) -> Column:
        # ``hash`` maps each term to the same bucket that ``HashingTF`` used during training.
        buckets = F.transform(
            _ngram_hashes(host, path),
            lambda term: F.pmod(F.hash(term), F.lit(len(self.weights))),
        )
        weight_sum = let(
            F.from_json(F.lit(json.dumps(self.weights)), "array<double>"),
            lambda weights: array_sum(
                F.transform(buckets, lambda bucket: weights[bucket])
            ),
        )
        return 1 / (1 + F.exp(-(weight_sum + self.intercept)))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def train_url_model(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    blocked: str = "blocked",
    max_examples: int = MAX_EXAMPLES,
    buckets: int = NUM_BUCKETS,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Fit an L2-regularised logistic regression on at most ``max_examples`` labelled URLs, sampled by hash.

    Rows with a null URL or label are dropped, and the rest are deduplicated. If there is only one class,
    the model predicts it for every URL. If there are no labels, it allows every URL.
    """
    deduped_df = (
        labelled_df.select(
            F.col(url).alias("url"), F.col(blocked).cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    sampled_df = deduped_df.orderBy(F.xxhash64("url"), "url", "label").limit(
        max_examples
    )
    terms = _ngram_hashes(extract_host(F.col("url")), extract_path(F.col("url"))).alias(
        "terms"
    )
    train_df = stage(
        sampled_df.repartition(
            labelled_df.sparkSession.sparkContext.defaultParallelism
        ).select("label", terms)
    )
    blocked_rate = train_df.agg(F.avg("label")).first()[0]
    if blocked_rate in (None, 0, 1):
        return UrlModel(math.inf if blocked_rate else -math.inf)
    features_df = HashingTF(
        numFeatures=buckets, inputCol="terms", outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=60, tol=1e-5
    ).fit(features_df)
    return UrlModel(
        model.intercept,
        tuple(round(weight, 6) for weight in model.coefficients.toArray().tolist()),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    page_id: str = "page_id",
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each input row.

    The longest matching rule takes precedence, and ties go to a blocking rule. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability is at least ``threshold``. A URL that is
    null or lacks ``://`` has an empty host and path. IDs may be null or duplicated.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = F.col("host"), F.col("path")
    parsed_df = pages.select(
        F.col(page_id).alias("page_id"),
        extract_host(F.col(url)).alias("host"),
        extract_path(F.col(url)).alias("path"),
    )
    scored_df = parsed_df.withColumns(
        {
            "decided": _best_matching_rule(host, path, rules),
            "block_probability": model.block_probability(host, path),
        }
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("decided.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "decided.rule", verdict, "block_probability"
    )


def _best_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        domain = _ascii_lower(F.lit(f".{rule.host}"))
        is_match = F.concat(F.lit("."), host).endswith(domain) & path.startswith(
            rule.path
        )
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash all character n-grams, treating the same n-gram in the host and the path as distinct terms."""

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        overlapping_pattern = F.lit(f"(?s)(?=(.{{{length}}}))")
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), overlapping_pattern, 1
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part), ngram))

    parts = {"host": host, "path": _ascii_lower(path)}
    return F.concat(
        *(
            hash_ngrams(part, text, length)
            for part, text in parts.items()
            for length in NGRAM_LENGTHS
        )
    )
