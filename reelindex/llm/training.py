"""Train a small NumPy network in Spark tasks on the full text of a bounded sample of documents.

Examples are partitioned into shards of bounded size. The network is first warmed up on one shard. Replicas then each
train on a separate shard and their weights are averaged, repeating until all shards are processed (McDonald, Hall and
Mann, "Distributed Training Strategies for the Structured Perceptron", 2010). Only weights are collected to the driver,
and they are independent of row order and cluster size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets
from reelindex.llm.corpus import store
from reelindex.llm.tasks import Columns, map_buckets
from reelindex.runtime import ensure_parallelism

STEPS_PER_SHARD = 128
REPLICAS = 32
# Replicas start at this fraction of the learning rate so their weights stay close enough to be averaged.
_REPLICA_RATE = 0.2
_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The model trains for ``epochs`` passes over the full text of at most ``max_documents`` documents. It first runs
    ``warm_up_steps`` steps on a subset, so that it also learns from a small sample.
    """

    max_documents: int = 8192
    hidden: int = 8
    epochs: int = 1
    warm_up_steps: int = 200
    batch_size: int = 96
    learning_rate: float = 0.05
    seed: int = 0


class Network:
    """Base class for dataclasses whose fields are all weight arrays. ``gradients`` must return one array per field."""

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def flattened(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for weights in self.weights()])

    def with_weights(self, flat: np.ndarray) -> Self:
        """Return a network of the same shape, built from a copy of the given ``flattened`` weights."""
        parts = zip(
            np.split(flat, counts_to_offsets([w.size for w in self.weights()])[1:-1]),
            self.weights(),
            strict=True,
        )
        return type(self)(
            *(
                part.reshape(template.shape).astype(template.dtype)
                for part, template in parts
            )
        )


def sample_documents(
    documents: DataFrame, stratum: Column, config: TrainingConfig
) -> DataFrame:
    """Return a stratified sample of at most ``max_documents`` distinct rows, balanced across ``stratum`` values.

    Sampling is hash-based, so it is independent of ids and row order.
    """
    sampling_key = (
        F.pmod(F.xxhash64(F.lit(config.seed), *documents.columns), F.lit(2**53)) / 2**53
    )
    keys = store(
        ensure_parallelism(documents)
        .select(stratum.alias("stratum"), sampling_key.alias("draw"))
        .distinct()
    )
    stratum_counts = store(keys.groupBy("stratum").count())
    ranked = keys.join(stratum_counts, "stratum").withColumn(
        "rank", F.col("draw") * F.col("count")
    )
    candidates = ranked.filter(
        F.col("rank") < config.max_documents / max(1, stratum_counts.count())
    )
    sampled = (
        candidates.orderBy("rank", "draw")
        .limit(config.max_documents)
        .select(F.col("draw").alias("chosen"))
    )
    return store(
        documents.join(
            F.broadcast(sampled), sampling_key == sampled["chosen"], "left_semi"
        ).distinct()
    )


def example_sampling_keys(
    document_hashes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Derive each example's ``draw`` key from its document hash and index. Identical examples get different keys."""
    return mix64(
        document_hashes.view(np.uint64) + indices.astype(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)


def _run_adam_steps(
    network: Network, batches: Iterator[tuple], learning_rates: np.ndarray
) -> None:
    """Update the network in place with one Adam step per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network.weights()] for _ in range(2)
    )
    for step, batch in enumerate(islice(batches, len(learning_rates)), 1):
        gradients = network.gradients(*batch)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        step_size = (
            learning_rates[step - 1]
            * (1 - _ADAM_DECAYS[1] ** step) ** 0.5
            / (1 - _ADAM_DECAYS[0] ** step)
        )
        for weights, gradient, m, v in zip(
            network.weights(), gradients, first_moments, second_moments, strict=True
        ):
            gradient /= max(1, norm / _MAX_GRADIENT_NORM)
            m += (1 - _ADAM_DECAYS[0]) * (gradient - m)
            v += (1 - _ADAM_DECAYS[1]) * (np.square(gradient) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def fit[Model: Network](
    network: Model,
    examples: DataFrame,
    collate_fn: Callable[[pa.Table, np.random.Generator], tuple],
    config: TrainingConfig,
) -> Model:
    """Train the network on ``examples``: small rows with a random ``draw`` key, e.g. from ``example_sampling_keys``.

    ``collate_fn`` converts a batch of rows into the arguments of the network's ``gradients`` method.
    """
    examples = store(examples)
    n_shards = math.ceil(examples.count() / (STEPS_PER_SHARD * config.batch_size))

    def train_round(
        model: Model,
        shard_ids: range,
        steps: int | None,
        lr_range: tuple[float, float],
        round_num: int,
    ) -> Model:
        def train_replica(shard: pa.Table) -> Columns:
            rng = np.random.default_rng(
                [config.seed, round_num, shard["bucket"][0].as_py()]
            )
            shard, steps_per_pass = shard.sort_by("draw").combine_chunks(), math.ceil(
                len(shard) / config.batch_size
            )

            def iter_batches() -> Iterator[tuple]:
                while True:
                    for row_indices in np.array_split(
                        rng.permutation(len(shard)), steps_per_pass
                    ):
                        yield collate_fn(shard.take(row_indices), rng)

            replica = model.with_weights(model.flattened())
            _run_adam_steps(
                replica,
                iter_batches(),
                config.learning_rate
                * np.linspace(*lr_range, steps or steps_per_pass, False),
            )
            return [shard["bucket"][:1].to_numpy(), [replica.flattened()]]

        bucket = (F.pmod("draw", F.lit(n_shards)) - shard_ids.start).cast("int")
        bucketed = examples.withColumn("bucket", bucket).filter(
            F.col("bucket").between(0, len(shard_ids) - 1)
        )
        replicas = map_buckets(
            bucketed, len(shard_ids), train_replica, "bucket int, weights array<float>"
        ).collect()
        return model.with_weights(
            np.mean([replica.weights for replica in sorted(replicas)], axis=0)
        )

    rounds = [
        range(start, min(start + REPLICAS, n_shards))
        for start in range(0, n_shards, REPLICAS)
    ] * config.epochs
    if n_shards and config.warm_up_steps:
        network = train_round(
            network, range(1), config.warm_up_steps, (1, _REPLICA_RATE), 0
        )
    lr_factors = np.linspace(_REPLICA_RATE, 0, len(rounds) + 1)
    for round_num, shard_ids in enumerate(rounds, 1):
        network = train_round(
            network,
            shard_ids,
            None,
            (lr_factors[round_num - 1], lr_factors[round_num]),
            round_num,
        )
    return network
