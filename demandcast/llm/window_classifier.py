"""Training and applying a recurrent classifier of texts that gives each its worst window's score.

Labels belong to whole texts, though a few words may earn them. Each epoch therefore scores all
windows of the sample and trains on every text's highest, which in a positive text is the passage
that matters and in a negative one the passage most easily mistaken.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from demandcast.llm import recurrent
from demandcast.llm.arrays import lengths_to_offsets, concat_ranges
from demandcast.llm.window_inputs import WindowedTexts, embed, init_embeddings
from demandcast.llm.words import iter_text_slices

_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ClassifierConfig:
    """The network's shape and its training schedule.

    ``input_noise`` keeps the network from magnifying faint differences between embeddings.
    ``label_noise`` is the share of labels assumed wrong, which it then need not explain.
    """

    window_words: int = 32
    stride_words: int = 24
    vocabulary_size: int = 8192
    embedding_width: int = 8
    hidden_width: int = 8
    epochs: int = 3
    steps_per_epoch: int = 80
    windows_per_step: int = 128
    network_rate: float = 0.02
    embedding_rate: float = 0.2
    input_noise: float = 0.2
    label_noise: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.stride_words <= self.window_words or self.embedding_width < 2:
            raise ValueError(
                "windows must leave no gaps, and embeddings need two coordinates"
            )


@dataclass(frozen=True)
class WindowClassifier:
    """A trained model. Its size depends on its settings alone, and it travels with the tasks."""

    settings: ClassifierConfig
    vocabulary: np.ndarray
    embeddings: np.ndarray
    network: recurrent.Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text of valid UTF-8, the highest probability among all its windows."""
        highest, settings = [np.empty(0)], self.settings
        for rows in iter_text_slices(texts):
            part = WindowedTexts(
                texts[rows], settings.window_words, settings.stride_words
            )
            part.look_up(self.vocabulary)
            highest.append(
                np.maximum.reduceat(self.window_logits(part), part.window_bounds[:-1])
            )
        return recurrent.sigmoid(np.concatenate(highest))

    def window_logits(self, texts: WindowedTexts) -> np.ndarray:
        """The log odds of every window."""
        vectors = embed(
            self.embeddings, texts.features, texts.owners, texts.padding + 1
        )
        found = []
        for start in range(0, texts.window_bounds[-1], _WINDOW_BATCH_SIZE):
            inputs = vectors.take(
                texts.windows(slice(start, start + _WINDOW_BATCH_SIZE)), axis=0
            )
            found.append(
                recurrent.compute_logits(self.network, inputs.transpose(0, 2, 1))
            )
        return np.concatenate(found)


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, settings: ClassifierConfig
) -> WindowClassifier:
    """Train on texts labelled 0 or 1.

    Without texts of both labels there is nothing to learn. The model then gives every text the
    same score: a high one if it saw only label 1, and otherwise a low one.
    """
    random = np.random.default_rng(settings.seed)
    width = settings.embedding_width
    network = recurrent.init_network(width, settings.hidden_width, random)
    if labels.all() or not labels.any():
        network["output_bias"] += 3 if labels.any() else -3
        return WindowClassifier(
            settings, np.empty(0, np.uint64), np.empty((0, width)), network
        )

    parts, counts = [], []
    for rows in iter_text_slices(texts):
        parts.append(
            WindowedTexts(texts[rows], settings.window_words, settings.stride_words)
        )
        counts.append(parts[-1].feature_counts(labels[rows]))
    vocabulary, embeddings = init_embeddings(counts, settings.vocabulary_size, width)
    for part in parts:
        part.look_up(vocabulary)

    model = WindowClassifier(settings, vocabulary, embeddings, network)
    optimiser = recurrent.Adam(network, settings.network_rate)
    # Both labels are drawn equally often, however rare one of them is.
    chances = 0.5 / np.bincount(labels)[labels]
    for epoch in range(settings.epochs):
        examples = _TrainingExamples(
            parts, [_select_top_windows(model, part, epoch) for part in parts]
        )
        for _ in range(settings.steps_per_epoch):
            drawn = random.choice(len(labels), settings.windows_per_step, p=chances)
            _train_step(
                model, optimiser, random, *examples.features(drawn), labels[drawn]
            )
    return model


def _select_top_windows(
    model: WindowClassifier, texts: WindowedTexts, epoch: int
) -> np.ndarray:
    """Each text's highest window. Before any training, the starting embeddings decide."""
    if epoch:
        scores = model.window_logits(texts)
    else:
        vectors = embed(
            model.embeddings[:, :2], texts.features, texts.owners, texts.padding + 1
        )
        scores = vectors.sum(axis=1)[texts.windows(slice(None))].max(axis=0)
    sizes = np.diff(texts.window_bounds)
    return np.lexsort([-scores, np.repeat(np.arange(len(sizes)), sizes)])[
        texts.window_bounds[:-1]
    ]


class _TrainingExamples:
    """One window of each text, as the features at each of its places."""

    def __init__(self, parts: list[WindowedTexts], chosen: list[np.ndarray]):
        features, counts = [], []
        for part, which in zip(parts, chosen):
            words = part.windows(which).T
            by_word = part.features[np.argsort(part.owners, kind="stable")]
            bounds = lengths_to_offsets(
                np.bincount(part.owners, minlength=part.padding + 1)
            )
            counts.append(np.diff(bounds)[words])
            features.append(
                by_word[concat_ranges(bounds[words].ravel(), counts[-1].ravel())]
            )
        self._features = np.concatenate(features)
        self._counts = np.concatenate(counts)
        self._starts = lengths_to_offsets(self._counts.ravel())[:-1].reshape(
            self._counts.shape
        )

    def features(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features in these texts' windows, and the place of each, counted time by time."""
        starts = self._starts[texts].T.ravel()
        counts = self._counts[texts].T.ravel()
        return self._features[concat_ranges(starts, counts)], np.repeat(
            np.arange(len(counts)), counts
        )


def _train_step(
    model: WindowClassifier,
    optimiser: recurrent.Adam,
    random: np.random.Generator,
    features: np.ndarray,
    places: np.ndarray,
    labels: np.ndarray,
) -> None:
    settings = model.settings
    labels = labels.astype(np.float32)
    vectors = embed(
        model.embeddings, features, places, settings.window_words * len(labels)
    )
    vectors += settings.input_noise * random.standard_normal(vectors.shape, np.float32)
    inputs = vectors.reshape(settings.window_words, len(labels), -1).transpose(0, 2, 1)
    by_network, by_inputs = recurrent.compute_gradients(
        model.network, inputs, labels, settings.label_noise
    )
    optimiser.step(by_network)
    by_vectors = by_inputs.transpose(0, 2, 1).reshape(vectors.shape)
    by_embeddings = embed(by_vectors, places, features, len(model.embeddings))
    # Plain descent, since an adaptive rate would let rare features memorise single texts.
    model.embeddings[:] -= settings.embedding_rate * by_embeddings
