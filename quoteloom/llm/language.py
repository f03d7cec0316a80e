"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-grams.
Viterbi decoding then finds the best label sequence over all words, with a penalty for each
language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.llm.batches import annotate, sum_vectors_by_group
from quoteloom.llm.characters import CodePointBatch, runs
from quoteloom.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to _OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = _OTHER_SCRIPT + 1
_MAX_NGRAM_ORDER = 4
_HASH_BITS = 18
_NUM_HASH_BUCKETS = 2**_HASH_BITS
_UNSEEN_SHARE = 0.01
# In nats. The cap prevents a single unusual name or typo from outweighing the language switch penalty.
_MAX_EVIDENCE_PER_WORD = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A hashed character n-gram model. Uses 1 MB per language, regardless of corpus size."""

    languages: list[str]
    log_probabilities: np.ndarray  # shape (language, n-gram hash bucket)
    written_in: np.ndarray  # shape (script, language)


def fit_language_model(
    docs: DataFrame, min_script_share: float = 0.05
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all documents with a non-null ``lang``.

    A language is a candidate for each script that accounts for at least ``min_script_share`` of its letters.
    Languages whose documents contain no letters are omitted.
    """
    counts = sum_vectors_by_group(
        docs.filter(col("lang").isNotNull()), col("lang"), _count_ngrams_and_scripts
    ).toArrow()
    groups = counts["group"].combine_chunks().dictionary_encode()
    languages = groups.dictionary.to_pylist()
    matrix = np.zeros((len(languages), _NUM_HASH_BUCKETS + _COMBINING_MARK))
    matrix[groups.indices.to_numpy(), counts["slot"].to_numpy()] = counts[
        "total"
    ].to_numpy()
    order = sorted(
        range(len(languages)), key=lambda row: (-matrix[row].sum(), languages[row])
    )
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(matrix[order], [_NUM_HASH_BUCKETS])
    )
    smoothed = (1 - _UNSEEN_SHARE) * ngram_probs + _UNSEEN_SHARE / _NUM_HASH_BUCKETS
    return LanguageModel(
        [languages[row] for row in order],
        np.log(smoothed).astype(np.float32),
        script_shares.T >= min_script_share,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from the text alone without a shuffle.

    Each span has a ``lang``, a ``start`` and an exclusive ``stop`` in code points. ``lang_pred`` is the
    language covering the most letters, and ``score`` is its share of the letters times its confidence.
    Ties and scripts with no candidate language resolve to the language with the most training text.
    Null text, text without letters or an empty model yields ``und``, a score of 0 and no spans.

    Each row is labelled independently on its full text, so duplicate rows get identical results. Empty
    input yields empty output. Input columns are preserved unless they share a name with an output column.
    """
    return annotate(
        docs,
        lambda texts: _identify_batch(texts, model, switch_penalty),
        "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, stop: long>>",
    )


class _WordBatch:
    """A batch of texts tokenised into words, where a word is a run of letters in the same script."""

    def __init__(self, texts: list[str]):
        self.characters = CodePointBatch(texts)
        scripts = self.characters.mapped(_get_script_id, np.uint8)
        is_mark = scripts == _COMBINING_MARK
        mark_starts, mark_stops = runs(is_mark)
        scripts[is_mark] = np.repeat(scripts[mark_starts - 1], mark_stops - mark_starts)
        self.starts, self.stops = runs(scripts)
        self.scripts = scripts[self.starts]
        self._letters = self.characters.lower_case() * (scripts > 0)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets of the n-grams ending at each letter or word end, and each word's first column."""
        in_word = self._letters > 0
        end_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        buckets = np.empty((_MAX_NGRAM_ORDER, len(end_positions)), np.int32)
        context = np.zeros_like(self._letters)
        for order in range(_MAX_NGRAM_ORDER):
            hashes = (context + self._letters) * 0x9E3779B1
            buckets[order] = hashes[end_positions] >> (32 - _HASH_BITS)
            context = np.roll(
                np.where(in_word, hashes ^ (hashes >> 15), (order + 1) << 24), 1
            )
        return buckets, np.searchsorted(end_positions, self.starts)


def _get_script_id(char: str) -> int:
    """Return the script ID, or 0 for a non-letter. Combining marks later inherit the preceding script."""
    if not char.isalpha():
        return _COMBINING_MARK if unicodedata.category(char).startswith("M") else 0
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= ord(char) <= last for first, last in blocks):
            return script_id
    return _OTHER_SCRIPT


def _count_ngrams_and_scripts(texts: list[str]) -> np.ndarray:
    """Return the n-gram count per hash bucket, followed by the letter count per script."""
    words = _WordBatch(texts)
    ngram_counts = sum(
        np.bincount(buckets, minlength=_NUM_HASH_BUCKETS)
        for buckets in words.grams()[0]
    )
    letter_counts = np.bincount(
        words.scripts, words.stops - words.starts, minlength=_COMBINING_MARK
    )
    return np.concatenate([ngram_counts, letter_counts.astype(np.int64)])


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its maximum; -inf on a script mismatch."""
    buckets, word_offsets = words.grams()
    candidates = model.written_in[words.scripts]
    scores = np.zeros(candidates.shape, np.float32)
    for language in np.flatnonzero(candidates.any(axis=0)):
        log_probs = sum(
            model.log_probabilities[language].take(order_buckets)
            for order_buckets in buckets
        )
        scores[:, language] = (
            np.add.reduceat(log_probs, word_offsets) / _MAX_NGRAM_ORDER
        )
    scores[~candidates] = -np.inf
    scores[~candidates.any(axis=1)] = 0
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(candidates, np.maximum(scores, -_MAX_EVIDENCE_PER_WORD), scores)


def _identify_batch(
    texts: list[str], model: LanguageModel, switch_penalty: float
) -> Iterator[tuple]:
    undetermined = UNDETERMINED, 0.0, []
    if not model.languages:
        yield from [undetermined] * len(texts)
        return
    words = _WordBatch(texts)
    scores = _score_words(words, model)
    bounds = np.searchsorted(words.starts, words.characters.offsets)
    paths = viterbi_decode(scores, np.diff(bounds), switch_penalty)
    for offset, doc_slice in zip(
        words.characters.offsets, map(slice, bounds, bounds[1:])
    ):
        word_spans = words.starts[doc_slice] - offset, words.stops[doc_slice] - offset
        yield (
            _build_prediction(model, paths[doc_slice], scores[doc_slice], *word_spans)
            if doc_slice.stop > doc_slice.start
            else undetermined
        )


def _build_prediction(
    model: LanguageModel,
    path: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple:
    letter_counts = np.bincount(path, stops - starts)
    top_lang = letter_counts.argmax()
    log_likelihoods = scores[path == top_lang].sum(axis=0, dtype=np.float64)
    odds = np.exp(log_likelihoods - log_likelihoods.max())
    spans = [
        (model.languages[path[begin]], starts[begin], stops[end - 1])
        for begin, end in zip(*runs(path + 1))
    ]
    return (
        model.languages[top_lang],
        letter_counts[top_lang] / letter_counts.sum() * odds[top_lang] / odds.sum(),
        spans,
    )
