"""Training and scoring for a text classifier over sliding windows of word and character features.

A text's logit is the maximum over its windows. Labels apply to whole texts (multiple-instance
learning), so training alternates between selecting each text's top window and fitting on those.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from earshot.kernels.arrays import concat_ranges
from earshot.llm.kernels import recurrent
from earshot.llm.kernels.memory import release_unused_memory
from earshot.llm.kernels.recurrent import Weights
from earshot.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    sizes_to_offsets,
    splitmix64,
)

WINDOW, STRIDE = 32, 24

_N_HIDDEN, _N_EMBEDDED = 12, 4
_EMBEDDING_BITS, _EVIDENCE_BITS = 16, 18
_TABLES = ("word_embedding", "character_embedding")
_WINDOWS_PER_STEP = 64
_WINDOWS_PER_PASS = 512
_WORDS_PER_PASS = 20_000


class SubwordHashes:
    """Hashes of the trigram and the prefix ending at each byte of each vocabulary word."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        data = np.frombuffer(b" ".join([b" ", *vocabulary, b""]), np.uint8).astype(
            np.uint64
        )
        self.sizes = np.diff(np.flatnonzero(data[1:] == ord(" ")))
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        positions = concat_ranges(0, self.sizes).astype(np.uint64)
        trigrams = (
            data[2:] | data[1:-1] << 8 | np.where(positions > 0, data[:-2], 0) << 16
        )
        self.trigram_rows = _embedding_indices(splitmix64(trigrams), _EMBEDDING_BITS)
        byte_hashes = splitmix64(data[2:] | positions << 8)
        sums = np.cumsum(byte_hashes)
        self.prefixes = sums - np.repeat((sums - byte_hashes)[self.starts], self.sizes)
        # The last prefix includes the trailing space, so it identifies the whole word.
        self._ends = self.starts + self.sizes - 1
        self.word_rows = _embedding_indices(self.prefixes[self._ends], _EMBEDDING_BITS)

    def inputs(self, model: Weights) -> np.ndarray:
        """Return per-word features: word and mean trigram embeddings, evidence and a bias term."""
        trigram_embeddings = model["character_embedding"].take(
            self.trigram_rows, axis=0
        )
        rows = _embedding_indices(self.prefixes, _EVIDENCE_BITS)
        evidence = model["evidence"][rows] * (
            model["evidence_keys"][rows] == self.prefixes
        )
        columns = [
            model["word_embedding"].take(self.word_rows, axis=0),
            np.add.reduceat(trigram_embeddings, self.starts) / self.sizes[:, None],
            evidence[self._ends],
            np.maximum.reduceat(evidence, self.starts),
            np.ones(len(self.sizes)),
        ]
        return np.column_stack(columns).astype(np.float32)


class Windows:
    """Sliding windows over a batch of texts. Every word falls in one or two windows."""

    def __init__(self, texts: list[bytes]) -> None:
        lowercased = [text.decode().lower().encode() for text in texts]
        self.words = words = TokenizedBatch(lowercased, NOT_ALPHANUMERIC)
        counts = -(-np.maximum(words.sizes - WINDOW, 0) // STRIDE) + (words.sizes > 0)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self._starts = words.first[self.owners] + STRIDE * concat_ranges(0, counts)
        self._text_ends = (words.first + words.sizes)[self.owners]

    def spellings(self) -> Iterator[SubwordHashes]:
        vocabulary = self.words.vocabulary
        starts = range(0, max(len(vocabulary), 1), _WORDS_PER_PASS)
        return (
            SubwordHashes(vocabulary[start : start + _WORDS_PER_PASS])
            for start in starts
        )

    def word_ids(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id at each time step of the given windows, and a validity mask."""
        positions = self._starts[indices] + np.arange(WINDOW)[:, None]
        return (
            self.words.ids.take(positions, mode="clip"),
            positions < self._text_ends[indices],
        )

    def logits(self, model: Weights) -> np.ndarray:
        inputs = np.concatenate([chunk.inputs(model) for chunk in self.spellings()])
        logits = np.empty(len(self.owners))
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            ids, mask = self.word_ids(batch)
            batch_inputs = inputs.take(ids, axis=0).mT
            logits[batch] = recurrent.forward(model, batch_inputs, np.float32(mask))
        return logits

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that have the maximum value within their text."""
        max_per_text = np.full(len(self.words.sizes), -np.inf)
        np.maximum.at(max_per_text, self.owners, values.astype(np.float64))
        return values == max_per_text[self.owners]


def score(model: Weights, texts: list[bytes]) -> dict:
    """Return each text's ``score`` (0 if it has no words) and ``n_windows``."""
    windows = Windows(texts)
    scores = np.zeros(len(texts))
    np.maximum.at(scores, windows.owners, recurrent.sigmoid(windows.logits(model)))
    return {
        "score": scores,
        "n_windows": np.bincount(windows.owners, minlength=len(texts)),
    }


def train(texts: list[bytes], labels: list[bool], n_steps: int, seed: int) -> Weights:
    """Fit a model. If no toxic text contains words, the model scores every text as harmless."""
    rng = np.random.default_rng(seed)
    model = recurrent.init_weights(2 * _N_EMBEDDED + 3, _N_HIDDEN, rng) | {
        "word_embedding": np.zeros((2**_EMBEDDING_BITS, _N_EMBEDDED), np.float32),
        "character_embedding": np.zeros((2**_EMBEDDING_BITS, _N_EMBEDDED), np.float32),
    }
    windows = Windows(texts)
    labels = np.array(labels, np.bool_)
    release_unused_memory()
    evidence, loo_toxic, loo_harmless = _evidence(windows, labels)
    is_toxic = labels[windows.owners]
    if not is_toxic.any():
        return model | evidence | {"bias": np.float32([-20])}

    # The network is untrained in the first round, so rank windows by their maximum word evidence.
    word_scores = np.concatenate(
        [s.inputs(model | loo_harmless)[:, -2] for s in windows.spellings()]
    )
    ids, mask = windows.word_ids(slice(None))
    window_scores = (word_scores[ids] * mask).max(axis=0) + rng.random(
        len(is_toxic)
    ) / 100
    optimiser = _Optimiser(model, (loo_toxic, loo_harmless))
    was_top = False
    for start_step, end_step in pairwise(n_steps * i // 3 for i in range(4)):
        window_scores = (
            windows.logits(model | loo_harmless) if start_step else window_scores
        )
        was_top |= windows.worst(window_scores)
        ranked = np.argsort(window_scores, stable=True)
        toxic = ranked[(was_top & is_toxic)[ranked]]
        harmless = ranked[~is_toxic[ranked]]
        # Labels are noisy, so drop the lowest-scoring 10% of the toxic windows.
        pools = [toxic[len(toxic) // 10 :], harmless[99 * len(harmless) // 100 :]]
        pools += [harmless[was_top[harmless]], harmless]
        for step in range(start_step, end_step):
            samples = [
                rng.choice(pool, _WINDOWS_PER_STEP // 4) for pool in pools if len(pool)
            ]
            batch = np.concatenate(samples)
            optimiser.step(windows, batch, is_toxic[batch], 1 - step / n_steps)
    return model | evidence


def _evidence(windows: Windows, labels: np.ndarray) -> Iterator[Weights]:
    """Yield hash tables of log-count ratios for the prefixes over-represented in toxic texts.

    These ratios (Wang and Manning, ACL 2012) are effective with only a few dozen labels. A word is
    counted only where both of its bigrams are new, so duplicates and boilerplate add no evidence.
    The first table is for inference. The other two are leave-one-out (LOO) tables for toxic and
    harmless training texts, which keep the network from overfitting to leaked labels.
    """
    words = windows.words
    has_new_context = _has_new_neighbours(words.hashes())
    ids = words.ids[has_new_context]
    is_toxic = labels[words.owners()[has_new_context]]
    prior_odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)

    hashes, counts = map(
        np.concatenate, zip(*_prefix_counts(words.vocabulary, ids[is_toxic]))
    )
    prefixes, inverse = np.unique(hashes, return_inverse=True)
    toxic = np.bincount(inverse, counts)
    prefixes = prefixes[toxic > 2]
    toxic = toxic[toxic > 2]
    harmless = np.zeros(len(prefixes))
    for hashes, counts in _prefix_counts(words.vocabulary, ids[~is_toxic]):
        _, prefix_idx, chunk_idx = np.intersect1d(
            prefixes, hashes, assume_unique=True, return_indices=True
        )
        harmless[prefix_idx] += counts[chunk_idx]

    for n_toxic, n_harmless in (
        (toxic, harmless),
        (toxic - 1, harmless),
        (toxic, harmless - 1),
    ):
        ratios = (n_toxic - 1.5 * np.sqrt(n_toxic)) / (
            n_harmless.clip(0) * prior_odds + 0.3
        )
        significant = np.argsort(ratios, stable=True)[(ratios <= 1).sum() :]
        keys, values = (
            np.zeros(2**_EVIDENCE_BITS, dtype) for dtype in (np.uint64, np.float32)
        )
        rows = _embedding_indices(prefixes[significant], _EVIDENCE_BITS)
        keys[rows], values[rows] = prefixes[significant], 0.5 * np.log(
            ratios[significant]
        )
        yield {"evidence_keys": keys, "evidence": values}


def _has_new_neighbours(hashes: np.ndarray) -> np.ndarray:
    is_new = np.zeros(len(hashes), np.bool_)
    is_new[
        np.unique(splitmix64(hashes) + np.roll(hashes, -1), return_index=True)[1]
    ] = True
    return is_new & np.roll(is_new, 1)


def _prefix_counts(vocabulary: list[bytes], ids: np.ndarray) -> Iterator[tuple]:
    """Yield the distinct prefix hashes of the words in ``ids`` and their counts, in chunks."""
    counts = np.bincount(ids)
    for chunk in np.array_split(
        np.flatnonzero(counts), 1 + len(counts) // _WORDS_PER_PASS
    ):
        subwords = SubwordHashes([vocabulary[word_id] for word_id in chunk])
        prefixes, inverse = np.unique(subwords.prefixes, return_inverse=True)
        yield prefixes, np.bincount(inverse, np.repeat(counts[chunk], subwords.sizes))


def _embedding_indices(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> (64 - n_bits)).astype(np.intp)


class _Optimiser:
    """Adam for the network weights; plain SGD for embeddings, to avoid memorising rare words."""

    def __init__(self, model: Weights, evidence: tuple[Weights, Weights]) -> None:
        self._model = model
        self._evidence = evidence
        self._n_steps = 0
        self._network = {
            name: value for name, value in model.items() if name not in _TABLES
        }
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in self._network.items()
        }

    def step(
        self, windows: Windows, batch: np.ndarray, is_toxic: np.ndarray, lr_scale: float
    ) -> None:
        ids, mask = windows.word_ids(batch)
        unique_ids, ids = np.unique(ids, return_inverse=True)
        subwords = SubwordHashes(
            [windows.words.vocabulary[word_id] for word_id in unique_ids]
        )
        inputs_by_label = [
            subwords.inputs(self._model | table)[ids].mT for table in self._evidence
        ]
        inputs = np.where(is_toxic, *inputs_by_label)
        tape = {}
        logits = recurrent.forward(self._network, inputs, np.float32(mask), tape)
        d_logits = (recurrent.sigmoid(logits) - is_toxic) / len(batch)
        d_weights, d_inputs = recurrent.compute_gradients(
            self._network, inputs, tape, d_logits
        )

        self._n_steps += 1
        lr = (
            0.02
            * lr_scale
            * np.sqrt(1 - 0.99**self._n_steps)
            / (1 - 0.9**self._n_steps)
        )
        for name, gradient in d_weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._network[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)

        d_words = np.zeros((len(unique_ids), inputs.shape[1]), np.float32)
        np.add.at(d_words, ids, d_inputs.mT * 0.1 * lr_scale)
        d_embedding, d_characters, _ = np.split(
            d_words, [_N_EMBEDDED, 2 * _N_EMBEDDED], axis=1
        )
        d_characters /= subwords.sizes[:, None]
        d_trigrams = np.repeat(d_characters, subwords.sizes, axis=0)
        np.subtract.at(self._model["word_embedding"], subwords.word_rows, d_embedding)
        np.subtract.at(
            self._model["character_embedding"], subwords.trigram_rows, d_trigrams
        )
