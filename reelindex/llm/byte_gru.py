"""A bidirectional GRU for per-byte classification, implemented in numpy.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). The gates and the
candidate state use softsign, x / (1 + |x|), which numpy computes several times faster than a sigmoid or tanh.

A batch is a symbol matrix of shape (step, sequence). Activations also keep the sequence axis last, so that each gate
is contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np

from reelindex.llm.training import Network

# Padding symbol appended to sequences. Its embedding is zero, so it leaves the zero initial state unchanged.
PAD = 256


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _run(
    embedding: np.ndarray,
    recurrent: np.ndarray,
    symbols: np.ndarray,
    cache: list | None,
) -> np.ndarray:
    """Return one direction's hidden state at each step, appending activations for backpropagation to ``cache``."""
    hidden_size = recurrent.shape[1]
    states = np.empty((len(symbols), hidden_size, symbols.shape[1]), recurrent.dtype)
    state = np.zeros_like(states[0])
    for step, row in enumerate(symbols):
        inputs = embedding.take(row, axis=1, mode="clip")
        hidden_proj = recurrent @ state
        gates = inputs[: 2 * hidden_size]
        candidate = inputs[2 * hidden_size :]
        gates += hidden_proj[: 2 * hidden_size]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[:hidden_size] * hidden_proj[2 * hidden_size :]
        _softsign(candidate)
        if cache is not None:
            cache.append((state, gates, candidate, hidden_proj[2 * hidden_size :]))
        state = np.add(
            state, gates[hidden_size:] * (candidate - state), out=states[step]
        )
    return states


def _run_back(
    recurrent: np.ndarray, symbols: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Backpropagate through time and return the gradients of one direction's embedding and recurrent weights."""
    hidden_size = recurrent.shape[1]
    d_inputs = np.empty((3 * hidden_size, *symbols.shape), recurrent.dtype)
    d_recurrent, d_state = np.zeros_like(recurrent), 0
    for step in reversed(range(len(symbols))):
        prev_state, gates, candidate, hidden_proj = cache[step]
        reset = gates[:hidden_size]
        update = gates[hidden_size:]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
        d_gates = np.concatenate(
            [d_candidate * hidden_proj, d_state * (candidate - prev_state)]
        )
        d_gates *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
        d_inputs[:, step] = np.concatenate([d_gates, d_candidate])
        d_hidden_proj = np.concatenate([d_gates, d_candidate * reset])
        d_recurrent += d_hidden_proj @ prev_state.T
        d_state = d_state * (1 - update) + recurrent.T @ d_hidden_proj
    d_embedding = np.stack(
        [np.bincount(symbols.ravel(), row.ravel(), PAD + 1) for row in d_inputs]
    )
    d_embedding[:, PAD] = 0
    return d_embedding.astype(recurrent.dtype), d_recurrent


@dataclass(frozen=True)
class ByteGru(Network):
    """GRU weights. Axis 0 is the direction, except in ``bias``. Gate rows are ordered reset, update, candidate."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        embedding = rng.normal(0, 0.1, (2, 3 * hidden_size, PAD + 1))
        embedding[..., PAD] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size))
        output = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (
                    embedding,
                    recurrent,
                    output,
                    np.zeros((num_classes, 1)),
                )
            )
        )

    def _forward(
        self, symbols: np.ndarray, caches: tuple
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        fwd_states = _run(self.embedding[0], self.recurrent[0], symbols, caches[0])
        bwd_states = _run(
            self.embedding[1], self.recurrent[1], symbols[::-1], caches[1]
        )[::-1]
        scores = self.output[0] @ fwd_states
        scores += self.output[1] @ bwd_states
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores, (fwd_states, bwd_states)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (step, class, sequence), with zeros at padded positions."""
        return self._forward(symbols, (None, None))[0]

    def gradients(
        self,
        symbols: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1,
    ) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy over unpadded positions, given a label and weight per sequence."""
        caches = ([], [])
        d_scores, states = self._forward(symbols, caches)
        d_scores[:, labels, np.arange(len(labels))] -= symbols != PAD
        d_scores *= sample_weight / np.count_nonzero(symbols != PAD)
        fwd_grads = _run_back(
            self.recurrent[0], symbols, caches[0], self.output[0].T @ d_scores
        )
        bwd_grads = _run_back(
            self.recurrent[1],
            symbols[::-1],
            caches[1],
            (self.output[1].T @ d_scores)[::-1],
        )
        d_output = np.stack(
            [
                (d_scores @ direction.transpose(0, 2, 1)).sum(axis=0)
                for direction in states
            ]
        )
        return [
            *map(np.stack, zip(fwd_grads, bwd_grads, strict=True)),
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
        ]
