"""Detect and redact secrets using regex patterns and randomness tests, without Python UDFs or shuffles."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from quoteloom.functions.arrays import bind_once
from quoteloom.llm.arrays import prefix_scan
from quoteloom.llm.corpus import text_or_empty
from quoteloom.llm.randomness import filter_random_candidates

# kind -> (regex, capture group of the secret, minimum secret length). The group must end the pattern.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"


def find_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``stop``, in code points.

    Each regex in ``PATTERNS`` is applied independently, giving leftmost non-overlapping matches; those that are
    too short are dropped. Every run of at least ``min_length`` token characters is also tested for randomness
    and reported as ``random`` if it is significant among the candidates in the same document. Findings of
    different kinds may overlap. They are sorted by start, then by kind. Null and empty texts have no findings.
    An ``assign`` finding covers the assigned value; with ``whole_matches`` it starts at the preceding key name.

    Each row is scanned in full and independently, so duplicate rows get the same findings and empty input
    gives empty output. Input columns are preserved, except that an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(min_length, false_discovery_rate, whole_matches)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each span of ``text`` detected by ``find_secrets`` with ``mask``. Null text stays null."""

    def redact(secrets: Column) -> Column:
        return when(
            size(secrets) > 0, _mask_spans(col("text"), secrets, mask)
        ).otherwise(col("text"))

    return docs.withColumn(
        "text", bind_once(_find_secret_spans(min_length, false_discovery_rate), redact)
    )


def _find_secret_spans(
    min_length: int, false_discovery_rate: float, whole_matches: bool = False
) -> Column:
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be at least 2 and false_discovery_rate between 0 and 1"
        )
    tokens = _find_regex_matches(
        text_or_empty(),
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}",
        0,
        min_length,
    )
    spans_by_kind = {
        kind: _find_regex_matches(text_or_empty(), *rule, whole_matches)
        for kind, rule in PATTERNS.items()
    }
    spans_by_kind[RANDOM_KIND] = bind_once(
        tokens,
        lambda candidates: filter_random_candidates(candidates, false_discovery_rate),
    )

    def to_sortable_spans(kind_index: int, kind: str) -> Column:
        kind_fields = lit(kind_index).alias("turn"), lit(kind).alias("kind")
        return transform(
            spans_by_kind[kind],
            lambda span: F.struct(
                *_select_fields(span, "start"),
                *kind_fields,
                *_select_fields(span, "stop"),
            ),
        )

    sorted_spans = sort_array(
        concat(
            *(
                to_sortable_spans(kind_index, kind)
                for kind_index, kind in enumerate(spans_by_kind)
            )
        )
    )
    return transform(
        sorted_spans,
        lambda span: F.struct(*_select_fields(span, "kind", "start", "stop")),
    )


def _find_regex_matches(
    text: Column, pattern: str, group: int, min_length: int, whole_matches: bool = False
) -> Column:
    """Return the capture group's ``start``, ``stop`` and ``value`` for each match.

    Offsets are cumulative sums of match and gap lengths. With ``whole_matches`` they cover the full match.
    """

    def with_size(match: Column, value: Column) -> Column:
        return F.struct(
            length(match if whole_matches else value).alias("size"),
            value.alias("value"),
        )

    def to_span(stop: Column, capture: Column) -> Column:
        return F.struct(
            (stop - capture["size"]).alias("start"),
            stop.alias("stop"),
            *_select_fields(capture, "value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        stops = prefix_scan(offset_deltas, lambda acc, x: acc + x)
        spans = zip_with(stops, zip_with(matches, values, with_size), to_span)
        valid_spans = F.filter(spans, lambda span: length(span["value"]) >= min_length)
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text between the spans with ``mask``. Uses fixed-width UTF-32 so that slicing needs no scan."""
    starts = array_prepend(
        prefix_scan(spans["stop"], lambda acc, x: greatest(acc, x)), 0
    )
    stops = array_append(spans["start"], length(text))
    all_gaps = zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("at"), (stop - start).alias("size")),
    )
    gaps = F.filter(
        all_gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == size(spans))
    )

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substring(utf32_bytes, 4 * gap["at"] + 1, 4 * gap["size"])
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return array_join(transform(gaps, extract_gap), mask)

    return bind_once(encode(make_valid_utf8(text), "UTF-32"), join_gaps)


def _select_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
