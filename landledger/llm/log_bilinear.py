"""A fixed-vocabulary log-bilinear language model trained with noise-contrastive estimation (NCE).

Following Mnih and Hinton (2007), the embeddings of the context tokens are combined into a predicted
embedding using one matrix per position, and each token is scored by its dot product with that
prediction. The output layer is class-factored as in Baltescu and Blunsom (2015): it predicts a
class, then a token within that class. Training contrasts both predictions with a few noise samples
(Mnih and Teh, 2012) and skips normalisation. Scoring normalises both exactly, using two small
matrix products.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from landledger.llm.averaging import parameter_views
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_NOISE_SLOTS = 2048
_SCORING_BATCH_SIZE = 1024
_MIN_PROBABILITY = 1e-30


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. The model size is independent of the corpus.

    Attributes:
        classes: Number of output classes, and also the number of tokens per class.
        dimensions: Embedding size.
        context: Number of preceding tokens used for each prediction.
        noise_draws: Number of noise samples per positive example.
        learning_rate: AdaGrad learning rate.
    """

    classes: int = 96
    dimensions: int = 16
    context: int = 3
    noise_draws: int = 3
    learning_rate: float = 0.15

    @property
    def symbols(self) -> int:
        return self.classes**2

    @property
    def shapes(self) -> tuple[tuple[int, int], ...]:
        """Shapes of the input embeddings, position matrices, and output embeddings with biases."""
        dim = self.dimensions
        n_outputs = self.symbols + self.classes
        return (self.symbols, dim), (self.context * dim, dim), (n_outputs, dim + 1)

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialise small random embeddings and position matrices that average the context."""
        size = sum(rows * columns for rows, columns in self.shapes)
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        _, position_weights, output_weights = parameter_views(parameters, *self.shapes)
        position_weights[:] = (
            np.tile(np.eye(self.dimensions), (self.context, 1)) / self.context
        )
        output_weights[:, -1] = 0
        return parameters


def _scatter_add_rows(
    row_indices: np.ndarray, columns: Iterable[np.ndarray], out: np.ndarray
) -> None:
    for out_column, column in zip(out.T, columns):
        np.add.at(out_column, row_indices, column.ravel())


class LogBilinear:
    """A log-bilinear model backed by a flat parameter array, which `learn` updates in place.

    Scores are offsets from the unigram distribution given by ``unigram_weights``, so an untrained
    model performs about as well as a unigram model. Output rows are normalised in groups: one for
    the tokens of each class, followed by one for the classes themselves.
    """

    def __init__(
        self,
        architecture: Architecture,
        unigram_weights: np.ndarray,
        parameters: np.ndarray,
    ) -> None:
        self._design = architecture
        self._parameters = parameters
        self._inputs, self._positions, self._outputs = parameter_views(
            parameters, *architecture.shapes
        )
        self._squares = np.full_like(parameters, 0.1)
        member_weights = (
            unigram_weights.reshape(architecture.classes, -1).T + _MIN_PROBABILITY
        )
        probs = np.vstack((member_weights, member_weights.sum(axis=1)))
        probs /= probs.sum(axis=1, keepdims=True)
        self._priors = np.log(probs).astype(np.float32)

        # Sample noise from a per-group lookup table in which every row has at least one slot.
        cumulative_extra_slots = np.round(
            probs.cumsum(axis=1) * (_NOISE_SLOTS - architecture.classes)
        )
        slot_counts = 1 + np.diff(cumulative_extra_slots, prepend=0).astype(int).ravel()
        self._noise = np.repeat(np.arange(probs.size), slot_counts)
        noise_rates = architecture.noise_draws * slot_counts / _NOISE_SLOTS
        self._log_odds = (self._priors.ravel() - np.log(noise_rates)).astype(np.float32)

    def _predict(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        contexts = tokens[positions[:, None] - np.arange(1, self._design.context + 1)]
        embeddings = self._inputs.take(contexts, axis=0).reshape(len(positions), -1)
        predicted = np.ones((len(positions), self._design.dimensions + 1), np.float32)
        predicted[:, :-1] = embeddings @ self._positions
        return contexts, embeddings, predicted

    def learn(
        self, tokens: np.ndarray, positions: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad step on the tokens at the given positions."""
        n_classes = self._design.classes
        n_samples = self._design.noise_draws
        contexts, embeddings, predicted = self._predict(tokens, positions)
        member_ids, class_ids = np.divmod(tokens[positions], n_classes)
        groups = np.stack((class_ids, np.full_like(class_ids, n_classes)))
        positive_rows = groups * n_classes + np.stack((member_ids, class_ids))
        noise_slots = groups * _NOISE_SLOTS + rng.integers(
            _NOISE_SLOTS, size=(n_samples, *groups.shape)
        )
        rows = np.vstack((positive_rows, *self._noise[noise_slots]))

        candidates = self._outputs.take(rows, axis=0)
        log_odds = np.einsum("ktd,td->kt", candidates, predicted) + self._log_odds[rows]
        errors = 0.5 + 0.5 * np.tanh(0.5 * log_odds)
        errors[: len(positive_rows)] -= 1
        predicted_grad = np.einsum("kt,ktd->td", errors, candidates)[:, :-1]

        gradient = np.zeros_like(self._parameters)
        input_grad, position_grad, output_grad = parameter_views(
            gradient, *self._design.shapes
        )
        _scatter_add_rows(
            rows.ravel(),
            (errors * column for column in predicted.T.copy()),
            output_grad,
        )
        context_grad = (self._positions @ predicted_grad.T).reshape(
            self._design.context, -1, len(positions)
        )
        _scatter_add_rows(contexts.T.ravel(), context_grad.swapaxes(0, 1), input_grad)
        position_grad[:] = embeddings.T @ predicted_grad
        self._squares += gradient * gradient
        # The position matrices contribute to every prediction, so scale down their updates.
        position_grad *= 0.1
        self._parameters -= (
            self._design.learning_rate * gradient / np.sqrt(self._squares)
        )

    def _log_softmax(
        self, group: int, predicted: np.ndarray, targets: np.ndarray | int
    ) -> np.ndarray:
        n_classes = self._design.classes
        logits = (
            self._outputs[group * n_classes : (group + 1) * n_classes] @ predicted.T
        )
        logits += self._priors[group][:, None]
        logits -= logits.max(axis=0)
        target_logits = logits[targets, np.arange(len(predicted))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log-probability of the token at each given position."""
        n_classes = self._design.classes
        member_ids, class_ids = np.divmod(tokens[positions], n_classes)
        order = np.argsort(class_ids.astype(np.int16), kind="stable")
        indices_by_class = np.split(order, np.cumsum(np.bincount(class_ids))[:-1])
        log_probs = np.empty(len(positions))
        for class_id, indices in enumerate(indices_by_class):
            for start in range(0, len(indices), _SCORING_BATCH_SIZE):
                batch = indices[start : start + _SCORING_BATCH_SIZE]
                predicted = self._predict(tokens, positions[batch])[2]
                class_log_probs = self._log_softmax(n_classes, predicted, class_id)
                log_probs[batch] = class_log_probs + self._log_softmax(
                    class_id, predicted, member_ids[batch]
                )
        return log_probs
