"""A character-level bidirectional LSTM with a conditional random field (CRF) output layer, implemented in numpy.

See Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). The input and forget gates are
coupled, which costs no accuracy (Greff et al., "LSTM: A Search Space Odyssey", 2017) and keeps the cell state in
[-1, 1]. Gates use a hard sigmoid and the candidate uses a hard tanh, which numpy computes ten times as fast as tanh.

A batch is a symbol matrix of shape (step, sequence). Both directions are computed in the same loop, with the backward
direction reading the reversed sequences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelindex.llm import crf
from reelindex.llm.training import Network

VOCAB_SIZE = 256
EMBEDDING_SIZE = 8
# Sequences per forward pass, sized so that the activations fit in one core's CPU cache.
SEQUENCES_PER_PASS = 1024
_GATE_SLOPE = 0.25


class _CellState(NamedTuple):
    """Activations after one step, of shape (direction, unit, sequence). ``gates`` adds a leading axis in ``cell`` order."""

    gates: np.ndarray
    memory: np.ndarray
    state: np.ndarray


def _previous_states(states: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(states[:1]), states[:-1]])


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


@dataclass(frozen=True)
class CharLstm(Network):
    """BiLSTM-CRF weights.

    cell: per direction, maps (hidden state, embedding, 1) to the input gate, output gate and candidate
    output: per direction, maps the hidden state to tag scores
    """

    embedding: np.ndarray
    cell: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_tags: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "CharLstm":
        """Initialize random weights. Digits share an initial embedding, as do letters, to generalize to rare ones."""
        characters = [
            chr(symbol) if symbol < 0x80 else "a" for symbol in range(VOCAB_SIZE)
        ]
        canonical_ids = [
            ord("0" if char.isdigit() else "a" if char.isalpha() else char)
            for char in characters
        ]
        embedding = rng.normal(0, 1, (EMBEDDING_SIZE, VOCAB_SIZE))[:, canonical_ids]
        cell = rng.normal(
            0,
            0.5 * (hidden_size + EMBEDDING_SIZE) ** -0.5,
            (2, 3 * hidden_size, hidden_size + EMBEDDING_SIZE + 1),
        )
        cell[:, :hidden_size, -1] = np.linspace(1, -1.7, hidden_size)
        output = rng.normal(0, hidden_size**-0.5, (2, num_tags, hidden_size))
        return cls(
            *(
                w.astype(dtype)
                for w in (
                    embedding,
                    cell,
                    output,
                    np.zeros((num_tags, 1)),
                    np.zeros((num_tags, num_tags)),
                )
            )
        )

    def _run(self, symbols: np.ndarray) -> Iterator[_CellState]:
        """Yield the activations after each step. Buffers are reused because allocation costs as much as the step."""
        hidden_size = self.output.shape[2]
        batch_size = symbols.shape[1]
        dtype = self.cell.dtype
        gate_weights = self.cell.reshape(2, 3, hidden_size, -1).swapaxes(0, 1).copy()
        gate_weights[:2] *= _GATE_SLOPE
        gate_weights[:2, ..., -1] += 0.5
        inputs = np.zeros((2, self.cell.shape[2], batch_size), dtype)
        gates = np.empty((3, 2, hidden_size, batch_size), dtype)
        inputs[:, -1] = 1
        (input_gate, output_gate, candidate), sigmoids, state = (
            gates,
            gates[:2],
            inputs[:, :hidden_size],
        )
        memory, delta = np.zeros_like(sigmoids)
        for fwd_symbols, bwd_symbols in zip(symbols, symbols[::-1], strict=True):
            self.embedding.take(
                fwd_symbols, axis=1, out=inputs[0, hidden_size:-1], mode="clip"
            )
            self.embedding.take(
                bwd_symbols, axis=1, out=inputs[1, hidden_size:-1], mode="clip"
            )
            np.matmul(gate_weights, inputs, out=gates)
            sigmoids.clip(0, 1, out=sigmoids)
            np.subtract(candidate.clip(-1, 1, out=candidate), memory, out=delta)
            memory += np.multiply(input_gate, delta, out=delta)
            yield _CellState(gates, memory, np.multiply(output_gate, memory, out=state))

    def _run_back(self, cache: _CellState, d_states: np.ndarray) -> np.ndarray:
        """Backpropagate through time and return the gate pre-activation gradients, in the layout of ``cell``."""
        input_gate, output_gate, candidate = cache.gates.swapaxes(0, 1)
        gate_operands = [
            (input_gate, candidate - _previous_states(cache.memory)),
            (output_gate, cache.memory),
        ]
        local_grads = [
            _GATE_SLOPE * operand * ((0 < gate) & (gate < 1))
            for gate, operand in gate_operands
        ]
        d_gates = np.concatenate(
            [*local_grads, input_gate * (np.abs(candidate) < 1)], axis=2
        )
        recurrent = np.ascontiguousarray(
            self.cell[:, :, : self.output.shape[2]].swapaxes(1, 2)
        )
        forget_gate = 1 - input_gate
        d_state = 0
        d_memory = 0
        for step in reversed(range(len(d_states))):
            d_state = d_state + d_states[step]
            d_memory = d_memory + d_state * output_gate[step]
            d_gates[step] *= np.concatenate([d_memory, d_state, d_memory], axis=1)
            d_state = recurrent @ d_gates[step]
            d_memory = d_memory * forget_gate[step]
        return d_gates

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (step, tag, sequence)."""
        scores = np.full((len(symbols), len(self.bias), symbols.shape[1]), self.bias)
        num_passes = math.ceil(symbols.shape[1] / SEQUENCES_PER_PASS)
        for chunk, chunk_scores in zip(
            *(
                np.array_split(array, num_passes, axis=-1)
                for array in (symbols, scores)
            ),
            strict=True
        ):
            logits = np.empty((2, *chunk_scores.shape[1:]), chunk_scores.dtype)
            for step, activations in enumerate(self._run(chunk)):
                np.matmul(self.output, activations.state, out=logits)
                chunk_scores[step] += logits[0]
                chunk_scores[-1 - step] += logits[1]
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the negative log-likelihood of ``tags``, normalized by the total sequence length."""
        steps = [
            [array.copy() for array in activations]
            for activations in self._run(symbols)
        ]
        cache = _CellState(*map(np.stack, zip(*steps, strict=True)))
        logits = self.output @ cache.state
        scores = logits[:, 0] + logits[::-1, 1] + self.bias
        d_scores, d_transitions = crf.likelihood_gradients(
            scores, self.transitions, tags
        )
        d_output = (_stack_bidirectional(d_scores) @ cache.state.swapaxes(2, 3)).sum(
            axis=0
        )
        d_gates = self._run_back(
            cache, self.output.swapaxes(1, 2) @ _stack_bidirectional(d_scores)
        )

        embedded = _stack_bidirectional(
            self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        )
        inputs = np.concatenate(
            [_previous_states(cache.state), embedded, np.ones_like(embedded[:, :, :1])],
            axis=2,
        )
        d_cell = (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0)
        d_embedded = self.cell[:, :, -1 - EMBEDDING_SIZE : -1].swapaxes(1, 2) @ d_gates
        d_embedded = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
        d_embedding = np.array(
            [
                np.bincount(symbols.ravel(), row.ravel(), VOCAB_SIZE)
                for row in d_embedded
            ],
            d_cell.dtype,
        )
        gradients = [
            d_embedding,
            d_cell,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]
        return [gradient / symbols.size for gradient in gradients]
