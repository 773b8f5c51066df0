"""Finding credentials in texts, by their well-known shapes and by their randomness. Only SQL functions are used.

Any long token that mixes kinds of characters is a candidate, and takes the tests of ``randomness``.
Identifiers, paths and serial numbers fail them; keys do not. What counts as failing is decided over
the whole corpus by the Benjamini-Hochberg procedure, separately for each encoding and each doubling
of length. Among short tokens, where ordinary ones abound, the bar is therefore high, while a long
token among keys is dismissed only on strong evidence.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import randomness
from riskframe.llm.expressions import let, prefix_sums
from riskframe.sources.tables import stage


class SecretPattern(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern``, without those whose ``group`` is under ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(shape.kind for shape in SECRET_PATTERNS), RANDOM_KIND)

MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.05
# P-values are rounded up to this many levels per power of ten, so that a small histogram ranks them all.
_LEVELS_PER_DECADE = 20


def find_secrets(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_token_length: int = MIN_TOKEN_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``spans``, ordered by start and then as in ``KINDS``.

    A span has ``kind``, ``start`` and ``end`` in code points, end exclusive. One of kind ``random``
    also has its ``encoding`` and ``p_value``. Spans of different kinds may overlap, and the tests
    never remove a span of the ``SHAPES``. No secret is stored or shuffled in clear.

    ``false_discovery_rate`` bounds the expected share of truly random tokens among those dismissed.
    A token counts once towards it, however often it is copied, and tied tokens share their fate.
    A null or empty text has no spans. Rows with a repeated or null id are scanned like any other.
    """
    if min_token_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "Tokens need two or more characters, and the false discovery rate lies between 0 and 1"
        )
    content = F.coalesce(F.col(text), F.lit(""))
    scanned = stage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.concat(
                *(_find_pattern_spans(content, shape) for shape in SECRET_PATTERNS)
            ).alias("shaped"),
            F.transform(
                _candidates(content, min_token_length), _score_token_randomness
            ).alias("tokens"),
        )
    )
    bars = _compute_rejection_levels(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )
    passed = F.filter(
        "tokens",
        lambda token: F.coalesce(
            _p_value_level(token.p_value) < bars[token.stratum], F.lit(True)
        ),
    )
    random = F.transform(
        passed,
        lambda token: _build_span(RANDOM_KIND, token, token.encoding, token.p_value),
    )
    ordered = F.sort_array(F.concat("shaped", random))
    return scanned.select(
        "doc_id",
        F.transform(ordered, lambda span: span.dropFields("order")).alias("spans"),
    )


def _build_span(
    kind: str,
    match: Column,
    encoding: Column | None = None,
    p_value: Column | None = None,
) -> Column:
    return F.struct(
        match.start.alias("start"),
        F.lit(SECRET_KINDS.index(kind)).alias("order"),
        match.end.alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(encoding).cast("string").alias("encoding"),
        F.lit(p_value).cast("double").alias("p_value"),
    )


def _find_regex_matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """``start``, ``end`` and ``value`` of each match. Positions follow from the lengths of matches and gaps."""

    def located(value: Column, reach: Column) -> Column:
        end = reach + offset
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(
            values, F.when(F.size(values) > 0, ends).otherwise(F.array()), located
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _find_pattern_spans(text: Column, shape: SecretPattern) -> Column:
    def long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, shape.pattern, shape.group))
            >= shape.min_length
        )

    return F.transform(
        F.filter(_find_regex_matches(text, shape.pattern), long_enough),
        lambda match: _build_span(shape.kind, match),
    )


def _candidates(text: Column, min_length: int) -> Column:
    """Long runs of key characters, and the long runs of letters and digits inside them, with their encodings."""

    def with_inner_runs(run: Column) -> Column:
        inner = _find_regex_matches(
            run.value, f"[A-Za-z0-9]{{{min_length},}}", run.start
        )
        return F.when(
            run.value.rlike("[+/_-]"), F.concat(F.array(run), inner)
        ).otherwise(F.array(run))

    def is_candidate(run: Column) -> Column:
        mixed = (
            run.value.rlike("[0-9]") & run.value.rlike("[A-Za-z]")
        ) | run.value.rlike("[a-z][A-Z]")
        return run.encoding.isNotNull() & mixed

    runs = F.flatten(
        F.transform(
            _find_regex_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"),
            with_inner_runs,
        )
    )
    encoded = F.transform(
        runs,
        lambda run: run.withField("encoding", randomness.detect_encoding(run.value)),
    )
    return F.filter(encoded, is_candidate)


def _score_token_randomness(token: Column) -> Column:
    return F.struct(
        token.start.alias("start"),
        token.end.alias("end"),
        token.encoding.alias("encoding"),
        F.concat_ws("/", token.encoding, F.length(F.bin(F.length(token.value)))).alias(
            "stratum"
        ),
        F.xxhash64(token.value).alias("fingerprint"),
        randomness.combined_p_value(token.value, token.encoding).alias("p_value"),
    )


def _p_value_level(p_value: Column) -> Column:
    return F.floor(
        -F.log10(F.greatest(p_value, F.lit(randomness.MIN_P_VALUE)))
        * _LEVELS_PER_DECADE
    )


def _compute_rejection_levels(tokens: DataFrame, false_discovery_rate: float) -> Column:
    """A map from stratum to the level from which its tokens are dismissed. There are at most 8 * 31 strata."""
    distinct = tokens.select(
        "stratum", "fingerprint", _p_value_level(F.col("p_value")).alias("level")
    ).distinct()
    stratum = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(stratum)
    ranked = (
        distinct.groupBy("stratum", "level")
        .count()
        .withColumn("rank_share", rank_share)
    )
    p_value = F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE)
    bars = (
        ranked.filter(p_value <= false_discovery_rate * F.col("rank_share"))
        .groupBy("stratum")
        .agg(F.min("level"))
    )
    return F.create_map(*(F.lit(part) for bar in bars.collect() for part in bar)).cast(
        "map<string, bigint>"
    )
