"""Telling random strings from ordinary ones, in column expressions alone.

A token is read in the smallest alphabet that holds it and put to three tests, each of which gives
a standard normal score if its symbols are uniform and independent. Words, names and paths drift
away from zero with the square root of their length. So passing the tests is strong evidence for a
long token and none for a short one, and false discoveries are controlled on that footing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    btrim,
    cbrt,
    exp,
    get,
    greatest,
    instr,
    lit,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from quoteloom.functions.arrays import bind_once, total


@dataclass(frozen=True)
class Encoding:
    """An alphabet in the classes whose runs are counted.

    Ordinary strings of n such symbols lie at least ``drift`` times the root of n from randomness.
    """

    name: str
    classes: tuple[str, ...]
    drift: float


# Smaller alphabets come first. Plain numbers and words look nearly random, hence their low drift.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789"), 0.25),
    Encoding("hex", (digits, "abcdef"), 0.9),
    Encoding("upper_hex", (digits, "ABCDEF"), 0.9),
    Encoding("lower_case", (ascii_lowercase[:13], ascii_lowercase[13:]), 0.25),
    Encoding("upper_case", (ascii_uppercase[:13], ascii_uppercase[13:]), 0.25),
    Encoding("base32", ("234567", ascii_uppercase), 0.8),
    Encoding("base36", (digits, ascii_lowercase), 0.8),
    Encoding("upper_base36", (digits, ascii_uppercase), 0.8),
    Encoding("letters", (ascii_uppercase, ascii_lowercase), 0.7),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), 0.95),
    Encoding("base64", ("+/" + digits, ascii_uppercase, ascii_lowercase), 0.95),
    Encoding("base64url", ("-_" + digits, ascii_uppercase, ascii_lowercase), 0.95),
)

# Three standard normal scores lie further than this from zero about once in ten million times.
_NON_RANDOM_THRESHOLD = 6.0


def randomness_tests(token: Column) -> Column:
    """The ``encoding``, the scores ``uniformity``, ``runs`` and ``serial``, and the ``expected`` drift.

    The token needs two symbols or more. The result is null if no encoding holds it.
    """

    def battery(encoding: Column) -> Column:
        values = transform(
            split(token, ""), lambda symbol: instr(encoding["alphabet"], symbol) - 1
        )
        scores = struct(
            encoding["name"].alias("encoding"),
            _uniformity_score(token, encoding["alphabet"]).alias("uniformity"),
            bind_once(values, lambda symbols: _runs(symbols, encoding)).alias("runs"),
            bind_once(
                values,
                lambda symbols: _serial_correlation_score(
                    symbols, F.length(encoding["alphabet"])
                ),
            ).alias("serial"),
            (encoding["drift"] * sqrt(F.length(token))).alias("expected"),
        )
        return when(encoding.isNotNull(), scores)

    return bind_once(_detect_encoding(token), battery)


def filter_random_candidates(candidates: Column, false_discovery_rate: float) -> Column:
    """Those of an array of structs whose ``value`` is shown to be random.

    A p-value bounds the chance that an ordinary string of that length and encoding comes so close to
    randomness. Candidates too short to ever be significant do not count as tests (Tarone), and the
    others go through the Benjamini-Hochberg procedure.
    """

    def p_value(tests: Column) -> Column:
        distance = sqrt(
            tests["uniformity"] ** 2 + tests["runs"] ** 2 + tests["serial"] ** 2
        )
        chance = when(
            distance < _NON_RANDOM_THRESHOLD, _normal_cdf(distance - tests["expected"])
        )
        return when(
            _normal_cdf(-tests["expected"]) <= false_discovery_rate,
            chance.otherwise(1.0),
        )

    def cut_off(ascending: Column) -> Column:
        step = false_discovery_rate / greatest(F.size(ascending), lit(1))
        return array_max(F.filter(ascending, lambda p, place: p <= (place + 1) * step))

    def discoveries(p_values: Column) -> Column:
        limit = bind_once(sort_array(array_compact(p_values)), cut_off)
        return bind_once(
            limit,
            lambda most: F.filter(candidates, lambda _, place: p_values[place] <= most),
        )

    return bind_once(
        transform(
            candidates, lambda one: bind_once(randomness_tests(one["value"]), p_value)
        ),
        discoveries,
    )


def _detect_encoding(token: Column) -> Column:
    def described(encoding: Encoding) -> Column:
        alphabet = "".join(encoding.classes)
        shares = [len(members) / len(alphabet) for members in encoding.classes]
        two_alike, three_alike = (
            sum(share**power for share in shares) for power in (2, 3)
        )
        fields = {
            "name": encoding.name,
            "alphabet": alphabet,
            "classes": "".join(
                str(place) * len(members)
                for place, members in enumerate(encoding.classes)
            ),
            "drift": encoding.drift,
            "change_mean": 1 - two_alike,
            "change_variance": two_alike * (1 - two_alike)
            + 2 * (three_alike - two_alike**2),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    encodings = array(*map(described, ENCODINGS))
    return get(F.filter(encodings, lambda one: btrim(token, one["alphabet"]) == ""), 0)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared statistic of the symbol counts, made normal by a cube root (Wilson-Hilferty)."""
    length, size = F.length(token), F.length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda symbol: length - F.length(replace(token, symbol))
    )
    chi_squared = (
        size * total(transform(counts, lambda count: count**2)) / length - length
    )
    variance = 2 / (9 * (size - 1))
    return (cbrt(chi_squared / (size - 1)) - 1 + variance) / sqrt(variance)


def _runs(symbols: Column, encoding: Column) -> Column:
    """How far the number of runs of one class, such as digits or capitals, lies from its expectation."""

    def changes(one: Column, other: Column) -> Column:
        first, second = (
            substring(encoding["classes"], symbol + 1, 1) for symbol in (one, other)
        )
        return (first != second).cast("double") - encoding["change_mean"]

    return _normalized_adjacent_sum(symbols, changes) / sqrt(
        encoding["change_variance"]
    )


def _serial_correlation_score(symbols: Column, size: Column) -> Column:
    """The correlation of neighbouring symbols about the mean and variance of a uniform alphabet."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    return (
        _normalized_adjacent_sum(
            symbols, lambda one, other: (one - mean) * (other - mean)
        )
        / variance
    )


def _normalized_adjacent_sum(
    symbols: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """The sum of ``term`` over all neighbouring pairs, divided by the root of their number."""
    pairs = F.size(symbols) - 1
    return total(
        zip_with(F.slice(symbols, 1, pairs), F.slice(symbols, 2, pairs), term)
    ) / sqrt(pairs)


def _normal_cdf(score: Column) -> Column:
    """A logistic approximation with an error below 0.0002 (Bowling et al., 2009)."""
    return bind_once(score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3)))
