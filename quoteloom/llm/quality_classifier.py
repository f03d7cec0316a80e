"""Document quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Terms are the words with the highest document frequency, plus token shapes: which character classes
a token contains, and whether it repeats the previous token or an earlier bigram. Shapes let all-caps
text, keyword lists and repetitive text cluster regardless of language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from quoteloom.llm.batches import annotate, sum_vectors_by_group
from quoteloom.llm.characters import CodePointBatch, combined, runs, span_hashes
from quoteloom.llm.corpus import sample_labelled_documents

# A token's shape is the bitwise OR of these flags.
_LOWER, _UPPER, _DIGIT, _PAUSE, _EXCLAMATION, _ENCLOSURE, _SYMBOL = (
    1 << bit for bit in range(7)
)
_REPEAT, _STUTTER = 128, 256
# Slot 0 counts documents, the next slots count token shapes, and the rest count hashed words.
_FORM_HASH_BUCKETS = 512
_NUM_HASH_BUCKETS = 2**18
_BLOCK_ROWS = 256

# Neighbours are weighted by similarity to this power, so a few close examples outweigh many distant ones.
SHARPNESS = 6


@dataclass(frozen=True)
class Vocabulary:
    slots: np.ndarray
    inverse_frequencies: np.ndarray

    def weigh(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield blocks of L2-normalized TF-IDF vectors, using square-root term frequencies."""
        n_columns = len(self.slots) + 1
        column_by_slot = np.full(_NUM_HASH_BUCKETS, n_columns - 1)
        column_by_slot[self.slots] = np.arange(n_columns - 1)
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = texts[start : start + _BLOCK_ROWS]
            text_indices, slots = _extract_terms(block)
            counts = np.bincount(
                text_indices * n_columns + column_by_slot[slots],
                minlength=len(block) * n_columns,
            )
            yield _l2_normalize(
                np.sqrt(counts.reshape(-1, n_columns)[:, :-1])
                * self.inverse_frequencies
            )


@dataclass(frozen=True)
class QualityModel:
    vocabulary: Vocabulary
    axes: np.ndarray  # shape (n_terms, n_components)
    examples: np.ndarray  # shape (n_examples, n_components), with L2-normalized rows
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_words: int = 1024,
    n_components: int = 64,
) -> QualityModel:
    """Fit an LSA model to labelled documents; ``labels`` has ``doc_id`` and a ``label`` of 0 or 1.

    Document frequencies are computed over all of ``docs``. The projection and the k-NN examples come from
    at most ``max_examples`` labelled texts (see ``sample_labelled_documents``), which bounds the amount
    of data collected and broadcast.
    """
    vocabulary = _build_vocabulary(docs, max_words)

    def vectorize_texts(texts: list[str]) -> Iterator[tuple]:
        return (
            (vector,)
            for block in vocabulary.weigh(texts)
            for vector in block.astype(np.float32)
        )

    sample = annotate(
        sample_labelled_documents(docs, labels, max_examples),
        vectorize_texts,
        "terms array<float>",
    )
    table = sample.select("terms", "label").toArrow()
    vectors = (
        table["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(vocabulary.slots))
    )
    blocks = np.array_split(vectors, len(vectors) // _BLOCK_ROWS + 1)
    eigenvalues, axes = np.linalg.eigh(
        sum(block.T.astype(np.float64) @ block for block in blocks)
    )
    axes = axes[:, eigenvalues > 1e-9][:, -n_components:].copy()
    examples = _l2_normalize(np.concatenate([block @ axes for block in blocks]))
    return QualityModel(vocabulary, axes, examples, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, k: int = 15) -> DataFrame:
    """Add ``score``, the mean label of the ``k`` nearest examples, weighted by cosine similarity.

    Every text is compared with every example, and all ties for the k-th neighbour are included. A text with
    no similar examples, such as a null or empty one, gets the mean label, or 0.5 if the model has no examples.

    Rows are scored independently on their full text, without a shuffle. Duplicate rows get the same score,
    and empty input gives empty output. Input columns are preserved, but an existing ``score`` is replaced.
    """
    vocabulary, axes = model.vocabulary, model.axes
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (model.examples, model.labels)
    )

    def score_texts(texts: list[str]) -> Iterator[tuple]:
        for block in vocabulary.weigh(texts):
            yield from zip(
                predict_knn(_l2_normalize(block @ axes), *broadcast_examples.value, k)
            )

    return annotate(docs, score_texts, "score double")


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each unit vector's ``k`` nearest examples."""
    if not len(labels):
        return np.full(len(vectors), 0.5)
    # Round to float32 so that identical examples tie regardless of their position in the matrix product.
    similarities = (vectors @ examples.T).astype(np.float32)
    kth = max(len(labels) - k, 0)
    thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1e-6)
    rows, columns = np.nonzero(similarities >= thresholds)
    weights = similarities[rows, columns].astype(np.float64) ** SHARPNESS
    weight_sums = np.bincount(rows, weights, len(vectors))
    weighted_votes = np.bincount(rows, weights * labels[columns], len(vectors))
    return np.divide(
        weighted_votes,
        weight_sums,
        out=np.full(len(vectors), labels.mean()),
        where=weight_sums > 0,
    )


def _build_vocabulary(docs: DataFrame, max_words: int) -> Vocabulary:
    frequencies = sum_vectors_by_group(docs, lit("all"), _document_frequencies)
    ranked_terms = frequencies.orderBy(
        col("slot") >= _FORM_HASH_BUCKETS, desc("total"), "slot"
    )
    table = ranked_terms.limit(_FORM_HASH_BUCKETS + max_words).toArrow()
    slots = table["slot"].to_numpy()
    doc_counts = table["total"].to_numpy()
    in_vocabulary = (slots > 0) & (np.cumsum(slots >= _FORM_HASH_BUCKETS) <= max_words)
    return Vocabulary(
        slots[in_vocabulary],
        np.log1p(doc_counts.max(initial=0) / doc_counts[in_vocabulary]),
    )


def _document_frequencies(texts: list[str]) -> np.ndarray:
    text_indices, slots = _extract_terms(texts)
    pairs = np.sort(text_indices * _NUM_HASH_BUCKETS + slots)
    frequencies = np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % _NUM_HASH_BUCKETS,
        minlength=_NUM_HASH_BUCKETS,
    )
    frequencies[0] = len(texts)
    return frequencies


def _extract_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature slot of every term occurrence."""
    characters = CodePointBatch(texts)
    char_classes = characters.mapped(_classify_character, np.uint16)
    token_spans = runs(char_classes > 0)
    word_spans = runs(char_classes & (_LOWER | _UPPER) > 0)
    starts, stops = np.concatenate([token_spans, word_spans], axis=1)
    text_indices = characters.text_at(starts)
    hashes = span_hashes(characters.lower_case(), starts, stops)
    token_hashes, word_hashes = np.split(hashes, [len(token_spans[0])])

    token_keys = combined(
        token_hashes, text_indices[: len(token_hashes)].astype(np.uint64)
    )
    token_shapes = np.bitwise_or.reduceat(char_classes, token_spans[0]) | _REPEAT
    _, first_seen = np.unique(
        combined(np.pad(token_keys, (1, 0))[:-1], token_keys), return_index=True
    )
    token_shapes[first_seen] ^= _REPEAT
    token_shapes[1:][token_keys[1:] == token_keys[:-1]] |= _STUTTER
    word_slots = _FORM_HASH_BUCKETS + (
        word_hashes % (_NUM_HASH_BUCKETS - _FORM_HASH_BUCKETS)
    ).astype(np.int64)
    return text_indices, np.concatenate([token_shapes, word_slots])


def _classify_character(character: str) -> int:
    if character.isspace():
        return 0
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    for punctuation, char_class in (
        (".,;:。，、", _PAUSE),
        ("!?¡¿", _EXCLAMATION),
        ("\"'()-«»“”‘’–—", _ENCLOSURE),
    ):
        if character in punctuation:
            return char_class
    return _SYMBOL


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9)
