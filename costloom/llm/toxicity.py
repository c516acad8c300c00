"""Toxicity scoring with a bag-of-subword-embeddings classifier.

A word's embedding is the mean of its hashed character n-gram embeddings, so an unseen misspelling shares most
of its embedding with the intended word. A passage's embedding is the mean over its words, and a linear softmax
layer maps it to a probability. The embeddings and the softmax layer are trained jointly (Joulin et al., "Bag
of tricks for efficient text classification", 2017; Bojanowski et al., "Enriching word vectors with subword
information", 2017).

A text is scored by max pooling over its passages. These are sliding windows that cover the whole text, so
abusive content is not diluted by averaging over a long text. The maximum scores at three window widths are
summed: narrow windows detect short toxic spans, and wide ones accumulate milder words spread across the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from costloom.llm.sampling import sample_labelled_docs
from costloom.llm.texts import (
    sizes_to_offsets,
    extend_hash,
    high_bits,
    map_texts,
    offsets_to_segment_ids,
    expand_ranges,
    split_words,
)

TOXICITY_THRESHOLD = 0.7

_NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 20
_DIMENSIONS = 8
_BLOCK_CHARS = 1 << 18
_HALF_PASSAGE_LENGTHS = (16, 64, 256)

_STEPS = 100
_LEARNING_RATE = 2.0
_WEIGHT_DECAY = 1e-3

# Each subword's counts are smoothed with a prior of this many neutral texts, and must exceed this log odds ratio.
_PRIOR_TEXTS = 30
_MIN_LOG_ODDS = 0.5


class _Passages:
    """Fixed-width sliding windows over the words of each text, with 50% overlap.

    Incomplete passages are padded with zero vectors, so a word's weight does not depend on the text length.
    Wider passages have lower-variance means and are weighted by the square root of their width.
    """

    def __init__(self, word_offsets: np.ndarray, stride: int):
        self.word_share = (stride / _HALF_PASSAGE_LENGTHS[0]) ** 0.5 / (2 * stride)
        self.bounds = sizes_to_offsets(
            np.maximum(-(-np.diff(word_offsets) // stride), 2) - 1
        )
        self.texts = text_indices = offsets_to_segment_ids(self.bounds)
        self.starts = (
            word_offsets[text_indices]
            + (np.arange(len(text_indices)) - self.bounds[text_indices]) * stride
        )
        self.stops = np.minimum(
            self.starts + 2 * stride, word_offsets[text_indices + 1]
        )

    def worst(self, prefix_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given prefix sums of word scores, return each text's maximum weighted mean and its passage index."""
        sums = prefix_sums[self.stops] - prefix_sums[self.starts]
        max_sums = np.maximum.reduceat(sums, self.bounds[:-1])
        max_indices = np.flatnonzero(sums == max_sums[self.texts])
        return (
            max_sums * self.word_share,
            max_indices[np.searchsorted(max_indices, self.bounds[:-1])],
        )


class _SubwordBags:
    """Maps texts to passages, passages to words, and distinct words to subword hash buckets."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.utf8_lower(texts))
        dict_encoded = words.values.dictionary_encode()
        self.word_ids = dict_encoded.indices.to_numpy()
        self.n_distinct = len(dict_encoded.dictionary)
        distinct_words = dict_encoded.dictionary.cast(pa.large_string()).to_pylist()
        self.subword_owners, self.buckets, self.counts = _hash_subwords(distinct_words)
        self.word_weights = 1 / np.bincount(self.subword_owners, self.counts)
        self.widths = [
            _Passages(words.bounds, stride) for stride in _HALF_PASSAGE_LENGTHS
        ]

    def keep_buckets(self, bucket_mask: np.ndarray) -> np.ndarray:
        """Keep only subwords in the selected buckets, reindex those buckets from 0, and return their original ids."""
        subword_mask = bucket_mask[self.buckets]
        self.subword_owners, self.buckets = (
            self.subword_owners[subword_mask],
            (np.cumsum(bucket_mask) - 1)[self.buckets[subword_mask]],
        )
        self.counts = None if self.counts is None else self.counts[subword_mask]
        return np.flatnonzero(bucket_mask)

    def worst_passages(
        self, bucket_values: np.ndarray
    ) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        """Average bucket values per passage. Return each text's sum of per-width maxima and their passage indices."""
        word_sums = np.bincount(
            self.subword_owners,
            self._counted(bucket_values[self.buckets]),
            self.n_distinct,
        )
        word_values = word_sums * self.word_weights
        # Fixed-point sums are exact, so a text's score does not depend on the other texts in the batch.
        prefix_sums = sizes_to_offsets(
            np.rint(word_values * 2**25).astype(np.int64)[self.word_ids]
        )
        means, top_passages = zip(
            *(passages.worst(prefix_sums) for passages in self.widths)
        )
        return sum(means) / 2**25, top_passages

    def spread(
        self,
        text_values: np.ndarray,
        top_passages: Sequence[np.ndarray],
        n_buckets: int,
    ) -> np.ndarray:
        """Backpropagate each text's value to the buckets of its top passages (the transpose of the averaging)."""
        word_values = np.zeros(self.n_distinct)
        for passages, top_indices in zip(self.widths, top_passages):
            sizes = passages.stops[top_indices] - passages.starts[top_indices]
            word_ids = self.word_ids[expand_ranges(passages.starts[top_indices], sizes)]
            word_values += np.bincount(
                word_ids,
                np.repeat(text_values * passages.word_share, sizes),
                self.n_distinct,
            )
        subword_values = (word_values * self.word_weights)[self.subword_owners]
        return np.bincount(self.buckets, self._counted(subword_values), n_buckets)

    def _counted(self, subword_values: np.ndarray) -> np.ndarray:
        return subword_values if self.counts is None else subword_values * self.counts


def _hash_subwords(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Add boundary markers to each word and hash its character n-grams. Return word indices, buckets and counts.

    The n-grams of a very long word are aggregated block by block, so it has at most one entry per bucket.
    If there is no such word, every count is 1 and None is returned for the counts.
    """
    word_indices, buckets = _hash_ngrams(
        [f"<{word}>" if len(word) <= _BLOCK_CHARS else "" for word in words]
    )
    if max(map(len, words), default=0) <= _BLOCK_CHARS:
        return word_indices, buckets, None
    results = [(word_indices, buckets, np.ones(len(word_indices)))]
    overlap = _NGRAM_LENGTHS[-1] - 1
    for word_idx, padded_word in (
        (i, f"<{word}>") for i, word in enumerate(words) if len(word) > _BLOCK_CHARS
    ):
        counts = np.zeros(1 << _BUCKET_BITS)
        for start in range(0, len(padded_word), _BLOCK_CHARS):
            block = padded_word[start : start + _BLOCK_CHARS + overlap]
            # Subtract n-grams that lie entirely in the overlap, since the next block counts them.
            in_overlap, buckets = _hash_ngrams([block, block[_BLOCK_CHARS:]])
            counts += np.bincount(buckets, 1 - 2 * in_overlap, len(counts))
        used_buckets = np.flatnonzero(counts)
        results.append(
            (np.full(len(used_buckets), word_idx), used_buckets, counts[used_buckets])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _hash_ngrams(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the source string index and hash bucket of every character n-gram."""
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    string_indices = offsets_to_segment_ids(
        sizes_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings)))
    )
    hashes = extend_hash(np.uint64(0), codepoints)
    results = []
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = extend_hash(hashes[:-1], codepoints[length - 1 :])
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                string_indices[: len(hashes)] == string_indices[length - 1 :]
            )
            results.append(
                (
                    string_indices[valid_starts],
                    high_bits(hashes[valid_starts], _BUCKET_BITS),
                )
            )
    return tuple(map(np.concatenate, zip(*results)))


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the toxic class's softmax probability from the difference between the toxic and clean logits."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for `buckets` (all other buckets are zero) and a softmax layer with one column per class.

    The model size is bounded by the number of buckets, regardless of the training data.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null, empty and wordless texts get the bias-only score."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        # The layer is linear, so it can be applied to the embeddings before they are averaged.
        margins = np.zeros(1 << _BUCKET_BITS)
        margins[self.buckets] = np.diff(self.embeddings @ self.weights).ravel()
        return _toxic_probability(
            _SubwordBags(texts).worst_passages(margins)[0] + np.diff(self.bias)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic), where any nonzero label means toxic.

    Training uses a class-balanced sample of at most `max_rows` untruncated texts and `max_bytes` in total. Rows with
    nulls are excluded. If there are no toxic examples, the model scores everything near 0.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows, max_bytes)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy() != 0)


def train(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Jointly fit the embeddings and softmax with AdaGrad, minimizing cross-entropy on each text's top passages."""
    weights = np.random.default_rng(0).normal(size=(_DIMENSIONS, 2))
    if not is_toxic.any():
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros((0, _DIMENSIONS)),
            weights,
            np.array([10.0, 0.0]),
        )
    bags = _SubwordBags(texts)
    relevance = _compute_bucket_relevance(texts, is_toxic)
    buckets = bags.keep_buckets(relevance > 0)
    embeddings = np.zeros((len(buckets), _DIMENSIONS))
    bias = np.zeros(2)
    learning_rates = (
        _LEARNING_RATE * relevance[buckets, None],
        _LEARNING_RATE,
        _LEARNING_RATE,
    )
    grad_sq_sums, contrast = [1e-12] * 3, np.array([-1.0, 1.0])
    for _ in range(_STEPS):
        direction = weights @ contrast
        margins, top_passages = bags.worst_passages(embeddings @ direction)
        errors = _toxic_probability(margins + bias @ contrast) - is_toxic
        bucket_errors = bags.spread(errors, top_passages, len(buckets))
        gradients = (
            np.outer(bucket_errors, direction) + _WEIGHT_DECAY * embeddings,
            np.outer(bucket_errors @ embeddings, contrast) + _WEIGHT_DECAY * weights,
            errors.sum() * contrast,
        )
        grad_sq_sums = [
            acc + np.square(grad).sum(-1, keepdims=True)
            for acc, grad in zip(grad_sq_sums, gradients)
        ]
        for param, rate, grad, grad_sq_sum in zip(
            (embeddings, weights, bias), learning_rates, gradients, grad_sq_sums
        ):
            param -= rate * grad / np.sqrt(grad_sq_sum)
    return ToxicityModel(buckets, embeddings, weights, bias)


def _compute_bucket_relevance(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Score how strongly each bucket is associated with toxic texts. The score scales the bucket's learning rate.

    Nearly all words in a toxic text are harmless. With a uniform learning rate, the model would overfit to those
    instead of learning the few that matter. Buckets without a positive score keep a zero embedding.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    for i, label in enumerate(is_toxic):
        counts[int(label), _SubwordBags(texts[i : i + 1]).buckets] += 1
    toxic_prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    clean_counts = counts[0] + _PRIOR_TEXTS * (1 - toxic_prior)
    toxic_counts = counts[1] + _PRIOR_TEXTS * toxic_prior
    return (
        np.log(toxic_counts / clean_counts * (1 - toxic_prior) / toxic_prior)
        - _MIN_LOG_ODDS
    )
