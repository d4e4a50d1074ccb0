"""Statistical randomness tests for short strings, implemented as column expressions.

The null hypothesis of every test is that the symbols were drawn independently and uniformly from
the alphabet of the string's encoding, as they are in a generated key.
"""

import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.llm.columns import let

# Common key encodings, smallest alphabet first. Symbols are listed in order of digit value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
ALL_SYMBOLS = ascii_uppercase + ascii_lowercase + digits + "+/-_"

_CHAR_CLASS_PATTERNS = ["[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]"]


def infer_alphabet(value: Column) -> Column:
    """Return the smallest alphabet that contains every symbol in the string.

    Single-case alphabets only match strings with both a letter and a digit. A plain word or number
    is therefore tested against base62, where it is clearly non-random.
    """
    has_letter_and_digit = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    candidates = [
        F.when(
            value.rlike(f"^[{re.escape(symbols)}]+$")
            & (has_letter_and_digit | (len(symbols) >= 62)),
            symbols,
        )
        for symbols in ALPHABETS.values()
    ]
    return F.coalesce(*candidates, F.lit(ALL_SYMBOLS))


def log_p_value(value: Column) -> Column:
    """Return the combined log p-value for a string of two or more symbols from ``ALL_SYMBOLS``.

    Uses Fisher's method to combine four tests: chi-squared uniformity of symbols and of character
    classes, runs above and below the alphabet's midpoint, and serial correlation.
    """

    def sum_log_p_values(alphabet: Column) -> Column:
        size = F.length(alphabet)
        mean = (size + 1) / 2
        stddev = F.sqrt((size * size - 1) / 12)
        z_scores = F.transform(
            F.split(value, ""), lambda s: (F.instr(alphabet, s) - mean) / stddev
        )
        independence_log_p = let(
            z_scores, lambda z: _runs(z) + _serial_correlation_log_p(z)
        )
        return (
            _symbol_uniformity_log_p(value, alphabet)
            + _class_uniformity_log_p(value, alphabet)
            + independence_log_p
        )

    # Log survival function of the chi-squared distribution with eight degrees of freedom, at 2x.
    return let(
        -let(infer_alphabet(value), sum_log_p_values),
        lambda x: F.log(1 + x + x**2 / 2 + x**3 / 6) - x,
    )


def _symbol_uniformity_log_p(value: Column, alphabet: Column) -> Column:
    length, size = F.length(value), F.length(alphabet)
    squared_deviations = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(value, symbol)) - length / size)
        ** 2,
    )
    return _log_chi_squared_tail(
        _array_sum(squared_deviations) * size / length, size - 1
    )


def _class_uniformity_log_p(value: Column, alphabet: Column) -> Column:
    """Test character class counts, which retains power when per-symbol counts are too sparse."""
    statistic, n_classes = F.lit(0.0), F.lit(0)
    for pattern in map(F.lit, _CHAR_CLASS_PATTERNS):
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(value)
        )
        deviation = F.try_divide(
            (F.regexp_count(value, pattern) - expected) ** 2, expected
        )
        statistic += F.coalesce(deviation, F.lit(0.0))
        n_classes += F.rlike(alphabet, pattern).cast("int")
    return _log_chi_squared_tail(statistic, n_classes - 1)


def _runs(z_scores: Column) -> Column:
    """Return the runs test log p-value.

    Under the null hypothesis, each adjacent pair independently ends a run with probability 0.5.
    """
    return _two_sided_log_p(
        F.transform(_adjacent_products(z_scores), lambda x: F.signum(x))
    )


def _serial_correlation_log_p(z_scores: Column) -> Column:
    return _two_sided_log_p(_adjacent_products(z_scores))


def _adjacent_products(z_scores: Column) -> Column:
    return F.transform(
        F.slice(z_scores, 2, F.size(z_scores) - 1), lambda x, i: x * z_scores[i]
    )


def _two_sided_log_p(terms: Column) -> Column:
    """Return the two-sided log p-value of a sum of uncorrelated terms with mean 0, variance 1."""
    z = let(terms, lambda values: F.abs(_array_sum(values)) / F.sqrt(F.size(values)))
    return F.least(F.log(F.lit(2.0)) + _log_normal_tail(z), F.lit(0.0))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transformation."""
    z = let(
        dof, lambda k: (F.cbrt(statistic / k) - 1 + 2 / (9 * k)) / F.sqrt(2 / (9 * k))
    )
    return _log_normal_tail(z)


def _log_normal_tail(z: Column) -> Column:
    def log_survival(x: Column) -> Column:
        # Abramowitz and Stegun formula 26.2.16, accurate to 1e-5; 0.9189 is log(sqrt(2 pi)).
        t = 1 / (1 + 0.33267 * F.abs(x))
        series = reduce(
            lambda acc, coef: (acc + coef) * t, (0.937298, -0.1201676, 0.4361836), 0
        )
        log_upper_tail = F.log(series) - x * x / 2 - 0.9189385
        return F.when(x >= 0, log_upper_tail).otherwise(F.log1p(-F.exp(log_upper_tail)))

    return let(z, log_survival)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
