"""Match lexicons of words, phrases and stems, and mine them from labelled texts.

Terms are lower-case letters. A stem ends in ``*`` and matches any word with that prefix. A ``**`` stem
requires two distinct matching words, which separates a family of insults from a single false positive.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, when

from quoteloom.llm.batches import map_rows

_WORD = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = (4, 5, 6, 7)
# Texts with more distinct words than this are down-weighted, as they contain many terms by chance.
_FULL_WEIGHT_WORDS = 256
# A text counts as evidence for a stem once per distinct matching word, up to this limit.
_MAX_WORDS_PER_STEM = 4
_CANDIDATES_PER_TEXT = 3
# Keep a candidate if at least this fraction of the texts containing it are positive and vote for it.
_MIN_SUPPORT = 0.1


def build_term_matcher(terms: Sequence[str]) -> Callable[[str], list[int]]:
    """Build a function that returns the sorted, distinct indices of the ``terms`` found in a text."""
    if not terms:
        return lambda text: []
    automaton = ahocorasick.Automaton()
    for index, term in enumerate(terms):
        pattern = f" {term.rstrip('*')}" if is_stem(term) else f" {term} "
        automaton.add_word(pattern, [*automaton.get(pattern, []), index])
    automaton.make_automaton()

    def match_terms(text: str) -> list[int]:
        padded_text = " ".join(["", *_tokenize(text), ""])
        matches = {
            (index, padded_text[end : padded_text.index(" ", end)])
            for end, indices in automaton.iter(padded_text)
            for index in indices
        }
        match_counts = Counter(index for index, _ in matches)
        return sorted(
            index
            for index, count in match_counts.items()
            if count >= terms[index].count("*")
        )

    return match_terms


def is_stem(term: str) -> bool:
    return term.endswith("*")


def mine_terms(
    examples: DataFrame,
    max_terms: int,
    min_precision: float = 0.6,
    min_llr: float = 6.0,
) -> list[str]:
    """Return up to ``max_terms`` words and stems that predict a high ``label``, most predictive first.

    A candidate's texts must have a mean label of at least ``min_precision`` and a log-likelihood ratio of
    at least ``min_llr`` against the base rate. Each text then votes for its top few words and its top few
    stems of each length. This filters out benign words that merely occur in a heavily duplicated positive text.
    """

    def extract_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label in rows:
            words = set(_tokenize(text))
            weight = _FULL_WEIGHT_WORDS / max(len(words), _FULL_WEIGHT_WORDS)
            yield from ((word, label, weight) for word in words)
            stems = Counter(
                word[:size]
                for size in _STEM_LENGTHS
                for word in words
                if len(word) >= size
            )
            for stem, count in stems.items():
                yield f"{stem}*", label, weight
                if count > 1:
                    yield f"{stem}**", label, weight * min(count, _MAX_WORDS_PER_STEM)

    base_rate = (
        examples.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    terms = map_rows(
        examples.select("text", "label"),
        extract_terms,
        "term string, label double, weight float",
    )
    term_stats = terms.groupBy("term").agg(
        F.count("*").alias("texts"),
        F.sum("weight").alias("weight"),
        avg("label").alias("precision"),
    )
    precision = col("precision")
    llr = col("weight") * (
        _kl_divergence_term(precision, base_rate)
        + _kl_divergence_term(1 - precision, 1 - base_rate)
    )
    precise_terms = term_stats.filter(
        (col("texts") > 1) & (precision >= max(min_precision, base_rate))
    )
    significant_terms = precise_terms.filter(llr >= min_llr)
    ranked = significant_terms.orderBy(F.round(llr, 6).desc(), "term").limit(
        16 * max_terms
    )
    candidates = [row.term for row in ranked.collect()]

    def vote_for_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        match_terms = build_term_matcher(candidates)
        for text, label in rows:
            group_counts = Counter()
            for index in match_terms(text):
                term = candidates[index]
                group_key = is_stem(term) and (len(term), term.count("*"))
                group_counts[group_key] += 1
                yield index, (
                    label if group_counts[group_key] <= _CANDIDATES_PER_TEXT else 0.0
                )

    votes = map_rows(
        examples.select("text", "label"), vote_for_terms, "position int, support double"
    )
    mean_support = votes.groupBy("position").agg(avg("support").alias("share"))
    selected = (
        mean_support.filter(col("share") >= _MIN_SUPPORT)
        .orderBy("position")
        .limit(max_terms)
    )
    return [candidates[row.position] for row in selected.collect()]


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())
