"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams, of all lengths
up to a limit, that both contain (Ionescu, Popescu and Cahill, "Can characters reveal your native language?",
2014). It is normalised so that k(x, x) = 1. The Nyström method approximates the regression using a small set
of landmark texts (Williams and Seeger, 2001), and a one-vs-rest regression is fitted for each language.

N-grams are identified by 57-bit hashes. All of a text's n-grams are counted and matched against those of the
landmarks, so kernel values are comparable across text lengths and alphabets.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from costloom.llm.sampling import sample_labelled_docs
from costloom.llm.texts import (
    code_points,
    extend_hash,
    map_texts,
    iter_text_slices,
    make_struct_array,
)

UNKNOWN_LANGUAGE = "und"

_MAX_NGRAM_LENGTH = 4
_RIDGE_PENALTY = 0.1

# Inverse softmax temperature. Regression targets are 0 and 1, and a margin of 0.1 corresponds to odds of e to 1.
_SHARPNESS = 10.0

# Each training text is augmented with an excerpt of up to this length, so that short texts have landmarks too.
_EXCERPT_CHARS = 120

# Maximum length of a landmark excerpt, which bounds the model size.
_LANDMARK_CHARS = 2048

# A block of the presence matrix has at most 128 rows, so the row index fits in the low bits of a hash.
_BLOCK_BYTES = 128 * 1024
_LEAST_BYTES_PER_ROW = 1024
_ROW_MASK = np.uint64(127)
_CHARS_AT_ONCE, _CELLS_AT_ONCE = 1 << 19, 1 << 16


class NgramMatrix(NamedTuple):
    """A `weights` matrix with one row per hash in `ngrams`, which is sorted in ascending order."""

    ngrams: np.ndarray
    weights: np.ndarray


def _hash_distinct_ngrams(block: pa.Array) -> np.ndarray:
    """Return the sorted hashes of each text's distinct n-grams, with the text's row index packed into the low bits."""
    padded = [f" {text.lower()} " for text in block.to_pylist()]
    all_symbols = code_points("".join(padded))
    all_rows = np.repeat(np.arange(len(block), dtype=np.uint8), list(map(len, padded)))
    chunk_hashes = []
    for start in range(0, len(all_symbols) + 1, _CHARS_AT_ONCE):
        symbols, rows = (
            array[start : start + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH]
            for array in (all_symbols, all_rows)
        )
        hashes = np.zeros(len(symbols) + 1, np.uint64)
        cells = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = extend_hash(hashes[:-1], symbols[offset:])
            cells.append(
                (hashes & ~_ROW_MASK | rows[offset:])[
                    rows[: len(hashes)] == rows[offset:]
                ]
            )
        chunk_hashes.append(_sorted_unique(cells))
    return chunk_hashes[0] if len(chunk_hashes) == 1 else _sorted_unique(chunk_hashes)


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[_is_first_occurrence(values)]


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def compute_kernel(texts: pa.Array, matrix: NgramMatrix) -> np.ndarray:
    """Multiply the texts' L2-normalised n-gram presence vectors by `matrix`."""
    return _compute_kernels_and_sizes(texts, matrix)[0]


def _compute_kernels_and_sizes(
    texts: pa.Array, matrix: NgramMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kernel values and the number of distinct n-grams for each text.

    Texts are multiplied in blocks, using only the matrix rows whose n-grams occur in the block.
    """
    blocks = []
    for block in iter_text_slices(texts, _BLOCK_BYTES, _LEAST_BYTES_PER_ROW):
        hashes = _hash_distinct_ngrams(block)
        products = np.zeros((len(block), matrix.weights.shape[1]))
        sizes = np.zeros(len(block))
        for start in range(0, len(hashes), _CELLS_AT_ONCE):
            cells = hashes[start : start + _CELLS_AT_ONCE]
            rows = (cells & _ROW_MASK).view(np.int64)
            ngrams = cells & ~_ROW_MASK
            is_first = _is_first_occurrence(ngrams)
            indices = np.searchsorted(matrix.ngrams[:-1], ngrams[is_first])
            is_known = matrix.ngrams[indices] == ngrams[is_first]
            presence = np.zeros((len(indices), len(block)), np.float32)
            presence[np.cumsum(is_first) - 1, rows] = 1
            products += presence.T @ (
                matrix.weights[indices] * is_known[:, None].astype(np.float32)
            )
            sizes += np.bincount(rows, minlength=len(block))
        blocks.append((products / np.sqrt(sizes)[:, None], sizes))
    return tuple(map(np.concatenate, zip(*blocks)))


def _build_ngram_matrix(texts: pa.Array) -> NgramMatrix:
    """Build a boolean n-gram presence matrix with one column per text."""
    hashes_by_text = [
        _hash_distinct_ngrams(texts[i : i + 1]) for i in range(len(texts))
    ]
    ngrams = _sorted_unique(hashes_by_text)
    presence = np.zeros((len(ngrams), len(texts)), bool)
    for column, hashes in enumerate(hashes_by_text):
        presence[np.searchsorted(ngrams, hashes), column] = True
    return NgramMatrix(ngrams, presence)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier that stores, per language, the sum of the landmarks' presence vectors weighted by dual coefficients.

    The kernel with that sum equals the weighted sum of the kernels with the landmarks, at a fraction of the cost.
    """

    languages: tuple[str, ...]
    weighted_landmarks: NgramMatrix | None

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely `language` and a `score` from 0 to 1.

        The score is a softmax over the regression outputs, so a text unlike any training language scores about
        1 / len(languages). Ties go to the language that sorts first. The result is `und` with score 0 if the text
        is null or has no letters, or if the model is empty. Long texts are not truncated.
        """
        return map_texts(text, self.predict, "language string, score double")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts)
            outputs, sizes = (
                column[has_letter]
                for column in _compute_kernels_and_sizes(texts, self.weighted_landmarks)
            )
            predictions[has_letter] = outputs.argmax(axis=1)
            # Compensate for texts with more n-grams than all landmarks combined, whose length alone shrinks the kernels.
            sharpness = (
                _SHARPNESS
                * np.sqrt(np.maximum(sizes / len(self.weighted_landmarks.ngrams), 1))[
                    :, None
                ]
            )
            scores[has_letter] = 1 / np.exp(
                sharpness * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return make_struct_array(
            language=pa.array([*self.languages, UNKNOWN_LANGUAGE]).take(predictions),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 12 << 20,
    n_landmarks: int = 256,
) -> LanguageModel:
    """Train a language classifier on a sample of `docs` (doc_id, text, lang).

    The sample is class-balanced and holds at most `max_rows` untruncated texts totalling at most `max_bytes`.
    Rows with nulls and texts without letters are excluded.
    """
    sample = sample_labelled_docs(docs, docs, "lang", max_rows, max_bytes)
    sample = sample.filter(_has_letter(sample["text"]))
    return train(sample["text"].to_pylist(), sample["label"].to_pylist(), n_landmarks)


def train(texts: list[str], labels: list[str], n_landmarks: int) -> LanguageModel:
    if not texts:
        return LanguageModel((), None)
    rng = np.random.default_rng(0)
    examples = texts + [
        _sample_excerpt(text, rng.integers(_EXCERPT_CHARS // 8, _EXCERPT_CHARS), rng)
        for text in texts
    ]
    landmark_indices = rng.permutation(len(examples))[:n_landmarks]
    landmarks = [
        _sample_excerpt(examples[i], _LANDMARK_CHARS, rng) for i in landmark_indices
    ]
    return fit_kernel_ridge(pa.array(examples), labels * 2, pa.array(landmarks))


def fit_kernel_ridge(
    examples: pa.Array,
    labels: list[str],
    landmark_texts: pa.Array,
    ridge: float = _RIDGE_PENALTY,
) -> LanguageModel:
    """Solve the ridge regressions for all languages at once, in the subspace spanned by the landmarks."""
    languages, classes = np.unique(labels, return_inverse=True)
    landmarks = _build_ngram_matrix(landmark_texts)
    norms = np.sqrt(landmarks.weights.sum(axis=0))
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel(landmark_texts, landmarks) / norms
    )
    # Duplicate landmarks make the kernel matrix rank-deficient, so drop near-zero eigenvalues.
    is_nonzero = eigenvalues > 1e-4
    whitening = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]) / norms[:, None]
    )
    features = compute_kernel(examples, landmarks) @ whitening
    targets = np.eye(len(languages))[classes]
    solution = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    dual_coefs = (whitening @ solution).astype(np.float32)
    weights = [
        rows @ dual_coefs
        for rows in np.array_split(
            landmarks.weights, len(landmarks.ngrams) // _CELLS_AT_ONCE + 1
        )
    ]
    return LanguageModel(
        tuple(languages.tolist()),
        NgramMatrix(landmarks.ngrams, np.concatenate(weights)),
    )


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _sample_excerpt(text: str, length: int, rng: np.random.Generator) -> str:
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]
