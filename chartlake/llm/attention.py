"""Single-layer causal self-attention in NumPy, run by each task on its partition of the windows.

A window holds ``overlap`` context symbols and ``stride`` symbols that each predict the next one.
Windows advance by the stride, so every symbol is predicted exactly once. The output layer is a
two-level hierarchical softmax, first over symbol groups and then within the group, which is exactly
normalised at a fraction of the cost of a full softmax.
"""

from dataclasses import dataclass
from itertools import repeat
from math import prod

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chartlake.llm.texts import lengths_to_offsets, offsets_to_parent_indices

# Attention logits are clipped to this magnitude so that exp() neither overflows nor underflows.
LOGIT_LIMIT = 20.0
# Exponentiated logits within this factor of 1 can be safely divided by one another in float32.
ODDS_LIMIT = 2.0**60
ADAM_BETAS = 0.9, 0.99
# Matrix products are computed in blocks that fit in the CPU cache. This does not affect results.
BLOCK_WINDOWS = 128
BLOCK_POSITIONS = 1900


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions. The vocabulary has ``groups**2`` symbols; the next id is used for padding."""

    # Embedding dimension; must be even.
    width: int = 16
    stride: int = 16
    overlap: int = 8
    groups: int = 32

    @property
    def symbols(self) -> int:
        return self.groups**2

    @property
    def context(self) -> int:
        return self.overlap + self.stride

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the texts delimited by ``offsets``, and each window's text index.

        Texts are padded on both sides so that no window spans two texts.
        """
        window_counts = -(-np.diff(offsets) // self.stride)
        left_pad = self.overlap + 1
        padded_offsets = lengths_to_offsets(window_counts * self.stride + left_pad)
        padded = np.full(padded_offsets[-1] + self.context + 1, self.symbols, np.uint16)
        for dest, start, end in zip(
            padded_offsets + left_pad, offsets[:-1], offsets[1:]
        ):
            padded[dest : dest + end - start] = symbols[start:end]
        text_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        window_starts = (
            np.arange(len(text_indices)) * self.stride + text_indices * left_pad
        )
        return (
            sliding_window_view(padded, self.context + 1)[window_starts],
            text_indices,
        )


class Network:
    """Named views into a single ``flat`` vector of weights or gradients.

    With a single head, the key projection folds into ``query``, and ``value`` can be applied after
    the weighted average. ``bias`` is a relative position bias with one entry per distance. ``output``
    holds the within-group weights of each group, followed by the weights that predict the group.
    """

    def __init__(self, config: ModelConfig, flat: np.ndarray | None = None):
        width, groups = config.width, config.groups
        proj_shape = (width, width)
        output_shape = (groups + 1, groups, width)
        shapes = [
            (config.symbols + 1, width),
            proj_shape,
            proj_shape,
            (config.context,),
            output_shape,
        ]
        ends = np.cumsum([prod(shape) for shape in shapes])
        self.shape = config
        # An unpickled array carries a copy of its dtype, which makes np.add.at 25 times slower.
        self.flat = np.zeros(ends[-1], np.float32 if flat is None else flat.dtype.type)
        self.flat[:] = 0 if flat is None else flat
        views = map(np.reshape, np.split(self.flat, ends[:-1]), shapes)
        self.embedding, self.query, self.value, self.bias, self.output = views
        self.distances = np.arange(config.overlap, config.context)[:, None] - np.arange(
            config.context
        )
        self.embedding_pairs = np.arange(self.embedding.size // 2).reshape(
            -1, width // 2
        )
        # A matmul with ones sums short rows several times faster than ``sum`` plus broadcasting.
        self.ones = np.ones((config.context, width), self.flat.dtype)

    @classmethod
    def initial(cls, config: ModelConfig, priors: np.ndarray, seed: int) -> "Network":
        """Initialise small random weights that predict each symbol at about its prior probability."""
        network = cls(config)
        priors = priors.reshape(config.groups, config.groups)
        network.flat[:] = np.random.default_rng(seed).normal(0, 0.1, len(network.flat))
        logits = np.log(np.vstack([priors, priors.sum(axis=1)]))
        network.embedding[:, 0] = 1
        network.output[:, :, 0] = logits - logits.mean(axis=1, keepdims=True)
        return network


class ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation."""

    def __init__(self, network: Network, windows: np.ndarray):
        self._net, config = network, network.shape
        hidden = np.empty(
            (len(windows), config.stride, config.width), network.flat.dtype
        )
        self._blocks = [
            slice(i, i + BLOCK_WINDOWS) for i in range(0, len(windows), BLOCK_WINDOWS)
        ]
        inputs = windows[:, :-1].astype(np.intp)
        causal_mask = network.distances >= 0
        exp_bias = (
            np.exp(network.bias.clip(-LOGIT_LIMIT, LOGIT_LIMIT)[network.distances])
            * causal_mask
        )
        self._attended = [
            _AttentionLayer(network, exp_bias, inputs[b], hidden[b])
            for b in self._blocks
        ]
        targets = windows[:, -config.stride :].ravel()
        self._predicted = _HierarchicalSoftmax(
            network, hidden.reshape(-1, config.width), targets
        )

    def log_probabilities(self) -> np.ndarray:
        """Return each target's natural log probability, one row per window, with 0 for padding."""
        return self._predicted.log_probabilities().reshape(-1, self._net.shape.stride)

    def backward(self, grads: Network) -> None:
        """Write the gradient of the summed negative log-likelihood to ``grads``, consuming the pass."""
        config = self._net.shape
        grads.flat[:] = 0
        d_hidden = self._predicted.backward(grads).reshape(
            -1, config.stride, config.width
        )
        for layer, block in zip(self._attended, self._blocks):
            layer.backward(d_hidden[block].reshape(-1, config.width), grads)


class _AttentionLayer:
    """Causal self-attention with a residual connection. Writes its output to ``hidden`` in place."""

    def __init__(
        self, net: Network, exp_bias: np.ndarray, inputs: np.ndarray, hidden: np.ndarray
    ):
        self._net = net
        self._inputs = inputs
        config = net.shape
        self._seen = net.embedding.take(inputs, axis=0)
        self._own = self._seen[:, config.overlap :].reshape(-1, config.width)
        self._queries = (self._own @ net.query).reshape(hidden.shape)
        self._keys = np.ascontiguousarray(self._seen.mT)
        attention = self._attention = self._queries @ self._keys
        np.exp(attention.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=attention), out=attention)
        attention *= exp_bias
        self._totals = attention.reshape(-1, config.context) @ net.ones
        self._mean = (attention @ self._seen).reshape(-1, config.width)
        self._mean /= self._totals
        np.add(self._mean @ net.value, self._own, out=hidden.reshape(-1, config.width))

    def backward(self, d_hidden: np.ndarray, grads: Network) -> None:
        net, config = self._net, self._net.shape
        grads.value += self._mean.T @ d_hidden
        d_sum = d_hidden @ net.value.T.copy()
        d_sum /= self._totals
        baseline = (d_sum * self._mean) @ net.ones.reshape(config.width, config.context)
        d_sum = d_sum.reshape(self._queries.shape)
        d_logits = d_sum @ self._keys
        d_logits -= baseline.reshape(d_logits.shape)
        d_logits *= self._attention
        d_logits_sum = np.ones(len(d_logits), d_logits.dtype) @ d_logits.reshape(
            len(d_logits), -1
        )
        grads.bias += np.bincount(abs(net.distances).ravel(), d_logits_sum)
        d_queries = (d_logits @ self._seen).reshape(-1, config.width)
        grads.query += self._own.T @ d_queries
        d_hidden += d_queries @ net.query.T.copy()
        d_embed = self._attention.mT @ d_sum
        d_embed += d_logits.mT @ self._queries
        d_embed[:, config.overlap :] += d_hidden.reshape(d_sum.shape)
        # View adjacent floats as complex numbers so that the scatter-add handles two at a time.
        indices = net.embedding_pairs.take(self._inputs, axis=0)
        pair_dtype = f"c{2 * d_embed.itemsize}"
        np.add.at(
            grads.embedding.ravel().view(pair_dtype),
            indices.ravel(),
            d_embed.ravel().view(pair_dtype),
        )


class _HierarchicalSoftmax:
    """Two-level softmax at each position: over all groups, then over the target group's symbols."""

    def __init__(self, net: Network, hidden: np.ndarray, targets: np.ndarray):
        self._net = net
        self._positions = len(targets)
        groups = net.shape.groups
        # Sort by target so that each group's positions are contiguous and padding comes last.
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        bounds = targets.searchsorted(
            np.arange(groups + 1, dtype=targets.dtype) * groups
        ).tolist()
        num_valid = bounds[-1]
        self._order = order[:num_valid]
        self._hidden = hidden.take(order[:num_valid], axis=0)
        self._odds = np.empty((2, num_valid, groups), hidden.dtype)
        # Spans are (output head, level, start, end). Level 0 predicts the group, level 1 the symbol.
        spans = [
            (groups, 0, 0, num_valid),
            *zip(range(groups), repeat(1), bounds, bounds[1:]),
        ]
        self._blocks = [
            (head, level, slice(offset, min(offset + BLOCK_POSITIONS, end)))
            for head, level, start, end in spans
            for offset in range(start, end, BLOCK_POSITIONS)
        ]
        heads = np.ascontiguousarray(net.output.mT)
        for head, level, rows in self._blocks:
            np.matmul(self._hidden[rows], heads[head], self._odds[level, rows])
        with np.errstate(over="ignore", invalid="ignore"):
            np.exp(self._odds, out=self._odds)
            self._totals = self._odds.reshape(-1, groups) @ np.ones(
                groups, hidden.dtype
            )
        target_groups = targets[:num_valid] // groups
        self._chosen = np.arange(0, self._odds.size, groups)
        self._chosen += np.concatenate(
            [target_groups, targets[:num_valid] - target_groups * groups]
        )
        may_underflow = self._odds.take(self._chosen) < 1 / ODDS_LIMIT
        self._extreme = np.flatnonzero(may_underflow | (self._totals > ODDS_LIMIT))
        self._extreme_logs = self._rescale(target_groups) if len(self._extreme) else 0.0

    def _rescale(self, target_groups: np.ndarray) -> np.ndarray:
        """Recompute unstable rows with the max logit subtracted and return their log probabilities.

        Highly repetitive text can make the network this confident. Other rows skip the slow max.
        """
        groups = self._net.shape.groups
        unstable = self._extreme
        levels, rows = np.divmod(unstable, len(target_groups))
        heads = self._net.output[np.where(levels, target_groups[rows], groups)]
        logits = (heads @ self._hidden[rows, :, None])[:, :, 0]
        logits -= logits.max(axis=1, keepdims=True)
        # The lower bound is negligible in the sum and keeps values out of the slow subnormal range.
        exp_logits = np.exp(np.maximum(logits, -2 * LOGIT_LIMIT))
        self._odds.reshape(-1, groups)[unstable], self._totals[unstable] = (
            exp_logits,
            exp_logits.sum(axis=1),
        )
        target_logits = logits[
            np.arange(len(unstable)), self._chosen[unstable] % groups
        ]
        return target_logits - np.log(self._totals[unstable])

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.zeros(self._positions)
        level_log_probs = np.log(self._odds.take(self._chosen) / self._totals)
        level_log_probs[self._extreme] = self._extreme_logs
        log_probs[self._order] = level_log_probs.reshape(2, -1).sum(axis=0)
        return log_probs

    def backward(self, grads: Network) -> np.ndarray:
        d_logits = self._odds
        d_logits *= (1 / self._totals).reshape(2, -1, 1)
        d_logits.ravel()[self._chosen] -= 1
        # Padding positions read their gradient from an extra row of zeros at the end.
        d_sorted = np.empty(
            (2, len(self._order) + 1, self._net.shape.width), d_logits.dtype
        )
        d_sorted[:, -1] = 0
        for head, level, rows in self._blocks:
            d_block = d_logits[level, rows]
            np.matmul(d_block, self._net.output[head], d_sorted[level, rows])
            grads.output[head] += d_block.T @ self._hidden[rows]
        d_sorted[0] += d_sorted[1]
        inverse_order = np.full(self._positions, len(self._order))
        inverse_order[self._order] = np.arange(len(self._order))
        return d_sorted[0].take(inverse_order, axis=0)


class AdamTrainer:
    """Trains a network with the Adam optimiser, starting from the given weights."""

    def __init__(self, config: ModelConfig, weights: np.ndarray, rate: float):
        self.network = Network(config, weights)
        self._slopes = Network(config)
        self._rate = rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, windows: np.ndarray) -> None:
        ForwardPass(self.network, windows).backward(self._slopes)
        grad, (beta1, beta2) = self._slopes.flat, ADAM_BETAS
        self._steps += 1
        # The epsilons keep the moment estimates of unused weights out of the slow subnormal range.
        self._mean += (1 - beta1) * (grad - self._mean) + 1e-20
        self._square += (1 - beta2) * (grad * grad - self._square) + 1e-8
        step_size = (
            self._rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        self.network.flat -= step_size * self._mean / np.sqrt(self._square)
