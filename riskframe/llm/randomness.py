"""Statistical randomness tests for tokens, implemented as column expressions.

Each test's null hypothesis is that the token's characters are drawn uniformly and independently
from the alphabet of its encoding. A small p-value is evidence that the token is not random.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.expressions import let, array_sum

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
MIN_P_VALUE = 1e-30


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    conditions = {
        name: token.rlike(f"^[{re.escape(alphabet)}]++\\z")
        for name, alphabet in ALPHABETS.items()
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def p_values(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values: ``symbols``, ``classes``, ``runs`` and ``serial``. Requires at least two characters."""
    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def compute_p_values(alphabet: Column) -> Column:
        return let(
            _z_scores(token, alphabet),
            lambda scores: F.struct(
                _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_p_value(scores).alias("runs"),
                _serial_correlation_p_value(scores).alias("serial"),
            ),
        )

    return let(alphabets[encoding], compute_p_values)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the four p-values using Fisher's method with Brown's correction for dependent tests.

    The runs and serial tests are correlated, so 3/4 of Fisher's statistic is roughly chi-squared with 6 degrees of freedom.
    """

    def compute_half_statistic(results: Column) -> Column:
        log_p_values = [
            F.log(F.greatest(results[name], F.lit(MIN_P_VALUE)))
            for name in ("symbols", "classes", "runs", "serial")
        ]
        return -0.75 * sum(log_p_values)

    return let(
        let(p_values(token, encoding), compute_half_statistic),
        lambda x: F.exp(-x) * (1 + x + x * x / 2),
    )


def _z_scores(token: Column, alphabet: Column) -> Column:
    """Standardize each character's alphabet position so that uniform characters have mean 0 and variance 1."""
    size = F.length(alphabet)
    mean = (size + 1) / 2
    stddev = F.sqrt((size * size - 1) / 12)
    return F.transform(
        F.split(token, ""),
        lambda symbol: (F.position(symbol, alphabet) - mean) / stddev,
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test that all characters of the alphabet are equally frequent."""
    length = F.octet_length(token)
    size = F.octet_length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.octet_length(F.replace(token, symbol)),
    )
    squared_counts = F.transform(counts, lambda count: count**2)
    return _chi_squared_tail(
        array_sum(squared_counts) * size / length - length, size - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes (uppercase, lowercase, other). Pooling suits short tokens."""

    def class_frequency(text: Column, exclude_pattern: str) -> Column:
        return F.octet_length(
            F.regexp_replace(text, exclude_pattern, "")
        ) / F.octet_length(text)

    cells = F.array(
        *(
            F.struct(
                class_frequency(token, exclude_pattern).alias("seen"),
                class_frequency(alphabet, exclude_pattern).alias("expected"),
            )
            for exclude_pattern in ("[^A-Z]+", "[^a-z]+", "[A-Za-z]+")
        )
    )

    def compute_p_value(valid_cells: Column) -> Column:
        terms = F.transform(
            valid_cells, lambda cell: (cell.seen - cell.expected) ** 2 / cell.expected
        )
        return _chi_squared_tail(
            F.octet_length(token) * array_sum(terms), F.size(valid_cells) - 1
        )

    return let(F.filter(cells, lambda cell: cell.expected > 0), compute_p_value)


def _runs_p_value(scores: Column) -> Column:
    """Test the number of runs above and below the alphabet's midpoint. Each adjacent pair starts a run with probability 1/2."""
    num_pairs = F.size(scores) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(scores), lambda product: product < 0)
    )
    return 2 * _normal_tail(F.abs(2.0 * sign_changes - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_p_value(scores: Column) -> Column:
    """Test for serial correlation between adjacent characters."""
    return 2 * _normal_tail(
        F.abs(array_sum(_adjacent_products(scores))) / F.sqrt(F.size(scores) - 1)
    )


def _adjacent_products(scores: Column) -> Column:
    num_pairs = F.size(scores) - 1
    return F.zip_with(
        F.slice(scores, 1, num_pairs),
        F.slice(scores, 2, num_pairs),
        lambda left, right: left * right,
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(score: Column) -> Column:
    """Approximate the standard normal upper tail probability with Abramowitz and Stegun formula 26.2.16."""

    def compute_tail(z: Column) -> Column:
        polynomial = let(
            1 / (1 + 0.33267 * F.abs(z)),
            lambda t: t * (0.4361836 + t * (-0.1201676 + t * 0.9372980)),
        )
        tail_probability = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
        return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(score, compute_tail)
