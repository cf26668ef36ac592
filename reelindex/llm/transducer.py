"""Store the n-gram counts of one shard or range as a minimal acyclic transducer.

The transducer is deterministic. Each arc consumes one word and outputs the count of the prefix consumed so far. It
is built from sorted n-grams as in Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata"
(2000): an n-gram only adds arcs beyond its common prefix with the previous one, and a state whose arcs are already
in the register is replaced by the registered state. Each step is vectorized over all states at the same depth.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelindex.llm.arrays import (
    to_binary_array,
    is_member,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from reelindex.llm.texts import Texts

# Padding label for n-grams shorter than the maximum length.
NO_LABEL = -1
_ARC = np.dtype([("label", "<i4"), ("target", "<i4"), ("weight", "<i8")])
_LABEL_BITS = 32
_LABEL_UPPER_BOUND = 2 ** (_LABEL_BITS - 1)
_HEADER_FORMAT = "<3Q"


class _Layer(NamedTuple):
    """The states at one depth. State ``i`` has outgoing arcs ``arcs[offsets[i] : offsets[i + 1]]``, sorted by label."""

    offsets: np.ndarray
    arcs: np.ndarray


class _Level(NamedTuple):
    """One trie level: equal-length paths in lexicographic order, each stored as its parent index and last arc."""

    parent: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def _split_by_sizes(values: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    return np.split(values, counts_to_offsets(sizes)[1:-1])


def _pack_sort_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack (state, label) pairs into order-preserving int64 keys."""
    return (states.astype(np.int64) << _LABEL_BITS) + labels


def _column_order(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the label columns lexicographically, packing as many rows as fit into each key."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    bound = 1
    for labels in ngrams - NO_LABEL:
        digits = np.cumsum(np.bincount(labels, minlength=1) > 0)
        if bound * (radix := int(digits[-1]) + 1) >= 2**63:
            keys, bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * radix + digits[labels]
        bound = bound * radix
    return np.argsort(keys)


def dictionary_encode(*columns: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a sorted dictionary of the columns' distinct byte strings, and each column as indices (labels) into it."""
    encoded = pa.concat_arrays(
        [column.cast(pa.large_binary()) for column in columns]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(len(order))
    return encoded.dictionary.take(order), _split_by_sizes(
        labels[encoded.indices.to_numpy()], list(map(len, columns))
    )


@dataclass(frozen=True)
class CountTransducer:
    """An n-gram count transducer. Labels index into the sorted ``symbols``, and arcs connect consecutive layers."""

    symbols: pa.Array
    layers: tuple[_Layer, ...]

    @classmethod
    def count(cls, symbols: pa.Array, ngrams: np.ndarray) -> "CountTransducer":
        """Count n-grams and all their prefixes. Each column of ``ngrams`` holds the labels of one occurrence."""
        ngrams = ngrams.take(_column_order(ngrams), axis=1)
        levels = []
        parents = np.zeros(ngrams.shape[1], np.int64)
        is_new_prefix = np.arange(ngrams.shape[1]) == 0
        for labels in ngrams:
            is_new_prefix[1:] |= labels[1:] != labels[:-1]
            adds_arc = is_new_prefix & (labels != NO_LABEL)
            weights = np.diff(np.flatnonzero(is_new_prefix), append=len(labels))[
                adds_arc[is_new_prefix]
            ]
            levels.append(_Level(parents[adds_arc], labels[adds_arc], weights))
            parents = np.cumsum(adds_arc) - 1
        return cls._minimal(symbols, levels)

    @classmethod
    def union(cls, transducers: Sequence["CountTransducer"]) -> "CountTransducer":
        """Merge transducers into one that accepts all their n-grams and outputs the summed counts."""
        symbols, label_maps = dictionary_encode(
            *(transducer.symbols for transducer in transducers)
        )
        levels = []
        parent_maps = [np.zeros(1, np.int64)] * len(transducers)
        for input_levels in zip(
            *(transducer._unfolded() for transducer in transducers), strict=True
        ):
            inputs = zip(input_levels, parent_maps, label_maps, strict=True)
            keys = [
                _pack_sort_keys(parents[level.parent], labels[level.label])
                for level, parents, labels in inputs
            ]
            unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            weights = np.zeros(len(unique_keys), np.int64)
            np.add.at(
                weights,
                inverse,
                np.concatenate([level.weight for level in input_levels]),
            )
            levels.append(
                _Level(
                    unique_keys >> _LABEL_BITS, unique_keys.astype(np.int32), weights
                )
            )
            parent_maps = _split_by_sizes(inverse, list(map(len, keys)))
        return cls._minimal(symbols, levels)

    def compose(self, counts: "CountTransducer") -> "CountTransducer":
        """Return this automaton's paths with weights from ``counts``, or 0 from the first unmatched arc onward."""
        _, (own_labels, other_labels) = dictionary_encode(self.symbols, counts.symbols)
        levels, states = [], np.zeros(1, np.int64)
        empty_layer = _Layer(np.zeros(1, np.int64), np.empty(0, _ARC))
        for level, layer in zip_longest(
            self._unfolded(), counts.layers[: len(self.layers)], fillvalue=empty_layer
        ):
            keys = _pack_sort_keys(
                counts_to_group_ids(np.diff(layer.offsets)),
                other_labels[layer.arcs["label"]],
            )
            lookup_keys = _pack_sort_keys(states[level.parent], own_labels[level.label])
            has_match = is_member(lookup_keys, keys)
            matched_arcs = layer.arcs.take(
                np.searchsorted(keys, lookup_keys[has_match])
            )
            states = np.full(len(lookup_keys), -1)
            weights = np.zeros(len(lookup_keys), np.int64)
            states[has_match], weights[has_match] = (
                matched_arcs["target"],
                matched_arcs["weight"],
            )
            levels.append(level._replace(weight=weights))
        return self._minimal(self.symbols, levels)

    def at_least(self, min_count: int) -> "CountTransducer":
        """Prune n-grams below ``min_count``. None is more frequent than its prefix, so the rest stay connected."""
        levels, new_indices = [], np.zeros(1, np.int64)
        for parent, label, weight in self._unfolded():
            is_frequent = weight >= min_count
            levels.append(
                _Level(
                    new_indices[parent[is_frequent]],
                    label[is_frequent],
                    weight[is_frequent],
                )
            )
            new_indices = np.cumsum(is_frequent) - 1
        return self._minimal(self.symbols, levels)

    def split(
        self, boundaries: Sequence[pa.Array]
    ) -> Iterator[tuple[int, "CountTransducer"]]:
        """Range-partition at sorted boundary n-grams (one column per word), yielding non-empty partitions with ids.

        A partition holds the paths after its lower boundary up to its upper one, plus the lower boundary's prefixes.
        It therefore contains every prefix of each of its paths, with their full counts.
        """
        _, (own_labels, *boundary_labels) = dictionary_encode(self.symbols, *boundaries)
        levels, slices_by_level = self._unfolded(), []
        starts = np.zeros(len(boundaries[0]), np.int64)
        on_path = np.ones(len(boundaries[0]), bool)
        for level, labels in zip_longest(
            levels, boundary_labels, fillvalue=_LABEL_UPPER_BOUND
        ):
            keys = _pack_sort_keys(level.parent, own_labels[level.label])
            lookup_keys = _pack_sort_keys(starts, np.where(on_path, labels, -1))
            starts = np.searchsorted(keys, lookup_keys)
            stops = np.searchsorted(keys, lookup_keys, side="right")
            on_path = stops > starts
            slices_by_level.append(map(slice, [0, *starts], [*stops, len(keys)]))
        for partition_id, spans in enumerate(zip(*slices_by_level, strict=True)):
            if spans[0].start < spans[0].stop:
                level_spans = zip(
                    levels, spans, [0, *(span.start for span in spans)], strict=False
                )
                partition = [
                    _Level(lvl.parent[span] - base, lvl.label[span], lvl.weight[span])
                    for lvl, span, base in level_spans
                ]
                yield partition_id, self._minimal(self.symbols, partition)

    def paths(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels and counts along all paths of ``length`` arcs, one path per column."""
        labels, weights, indices = [], [], slice(None)
        for level in reversed(self._unfolded()[:length]):
            labels.insert(0, level.label[indices])
            weights.insert(0, level.weight[indices])
            indices = level.parent[indices]
        return np.stack(labels), np.stack(weights)

    def to_bytes(self) -> bytes:
        """Serialize with zstd compression. Integers are byte-shuffled first because most high-order bytes are 0."""
        symbols = Texts.of(self.symbols)
        columns = [np.diff(symbols.offsets)]
        for offsets, arcs in self.layers:
            columns += [np.diff(offsets), *(arcs[name] for name in _ARC.names)]
        values = np.concatenate([list(map(len, columns)), *columns], dtype="<i8")
        data = (
            values.view(np.uint8).reshape(-1, 8).tobytes("F") + symbols.data.tobytes()
        )
        return struct.pack(
            _HEADER_FORMAT, len(data), len(values), len(columns)
        ) + pa.compress(data, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CountTransducer":
        size, n_values, n_columns = struct.unpack_from(_HEADER_FORMAT, serialized)
        data = np.frombuffer(
            pa.decompress(serialized[struct.calcsize(_HEADER_FORMAT) :], size, "zstd"),
            np.uint8,
        )
        values = np.frombuffer(data[: 8 * n_values].reshape(8, -1).tobytes("F"), "<i8")
        symbol_sizes, *columns = _split_by_sizes(values[n_columns:], values[:n_columns])
        layers = [
            _Layer(counts_to_offsets(sizes), _build_arcs(*fields))
            for sizes, *fields in batched(columns, 1 + len(_ARC))
        ]
        return cls(
            to_binary_array(
                data[8 * n_values :].copy(), counts_to_offsets(symbol_sizes)
            ),
            tuple(layers),
        )

    def _unfolded(self) -> list[_Level]:
        """Expand the transducer into a trie of all its paths."""
        levels, states = [], np.zeros(1, np.int64)
        for offsets, arcs in self.layers:
            out_degrees = np.diff(offsets)[states]
            out_arcs = arcs.take(ranges(offsets[states], out_degrees))
            levels.append(
                _Level(
                    counts_to_group_ids(out_degrees),
                    out_arcs["label"],
                    out_arcs["weight"],
                )
            )
            states = out_arcs["target"]
        return levels

    @classmethod
    def _minimal(cls, symbols: pa.Array, levels: Sequence[_Level]) -> "CountTransducer":
        """Minimize a trie by merging equivalent states bottom-up, and drop unused symbols."""
        is_used = np.zeros(len(symbols), bool)
        label_map = np.empty(len(symbols), np.int32)
        for level in levels:
            is_used[level.label] = True
        used_labels = np.flatnonzero(is_used)
        label_map[used_labels] = np.arange(len(used_labels))

        layers, targets = [], 0
        for level, n_states in reversed(
            list(
                zip(levels, [1, *(len(level.label) for level in levels)], strict=False)
            )
        ):
            arcs = _build_arcs(label_map[level.label], targets, level.weight)
            offsets = _ARC.itemsize * counts_to_offsets(
                np.bincount(level.parent, minlength=n_states)
            )
            encoded = to_binary_array(arcs.view(np.uint8), offsets).dictionary_encode()
            register = Texts.of(encoded.dictionary)
            targets = encoded.indices.to_numpy()
            distinct_arcs = register.data[: register.offsets[-1]].view(_ARC)
            layers.insert(0, _Layer(register.offsets // _ARC.itemsize, distinct_arcs))
        return cls(symbols.take(used_labels), tuple(layers))


def _build_arcs(
    labels: np.ndarray, targets: np.ndarray | int, weights: np.ndarray
) -> np.ndarray:
    arcs = np.empty(len(labels), _ARC)
    arcs["label"], arcs["target"], arcs["weight"] = labels, targets, weights
    return arcs
