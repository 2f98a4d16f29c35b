"""Bit-level text prediction by logistic mixing of hashed contexts (Mahoney, 2005).

A *window* is a byte and its preceding context bytes, packed into one integer. The byte's eight bit predictions depend
only on its window, so identical windows are deduplicated for counting, training and scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from authrisk.llm.batches import lengths_to_offsets, mix64

# Context length of each predictor in bytes. Every context also includes the preceding bits of the current byte.
ORDERS = (0, 1, 2, 3, 4)
WINDOW_BITS = 8 * (max(ORDERS) + 1)

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and the start-of-text padding.
_BOUNDARY_BYTE = b"\xff"

_PRIOR_COUNT = 0.25
_CONFIDENCE_LEVELS = 8
_NUM_MIXER_CONTEXTS = 8 * _CONFIDENCE_LEVELS
_NUM_INPUTS = len(ORDERS) + 1
_LOGIT_LIMIT = 12
_NUM_KNOTS = 2 * _LOGIT_LIMIT + 2
_MIXER_RATE, _REFINER_RATE = 0.06, 0.03
_WINDOWS_PER_STEP = 256
_WINDOWS_PER_PASS = 4096


def extract_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a window for every byte and end-of-text marker, and the number of windows per text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    pad_size = max(ORDERS)
    buffer = b"".join(
        [
            bytes(7),
            *(
                part
                for text in encoded
                for part in (_BOUNDARY_BYTE * pad_size, text, _BOUNDARY_BYTE)
            ),
        ]
    )
    window_counts = np.array([len(text) + 1 for text in encoded])
    is_target = np.ones(len(buffer) - 7, bool)
    is_target[
        lengths_to_offsets(window_counts + pad_size)[:-1, None] + np.arange(pad_size)
    ] = False
    windows = np.ndarray(len(is_target), ">u8", buffer, strides=1).astype(np.uint64)[
        is_target
    ]
    windows &= 2**WINDOW_BITS - 1
    return windows, window_counts


@dataclass(frozen=True)
class Bits:
    """The eight target bits of each window in a batch, with their contexts.

    Attributes:
        values: The bit values, most significant first.
        nodes: The preceding bits of the same byte, prefixed with a 1.
        slots: The hash table slot of each bit's context, per order.
    """

    values: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, table_size: int) -> "Bits":
        """Hash each window's contexts to table slots. `table_size` must be a power of two."""
        prefixed_bytes = (windows & 255 | 256).view(np.int64)[:, None]
        nodes = prefixed_bytes >> np.arange(8, 0, -1)
        contexts = np.array(
            [windows >> 8 & 256**order - 1 | 256**order for order in ORDERS]
        )
        slots = mix64(contexts).view(np.int64)[:, :, None] + nodes & table_size - 1
        return cls(prefixed_bytes >> np.arange(7, -1, -1) & 1, nodes, slots)


@dataclass(frozen=True)
class _Prediction:
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    towards_next: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """A model that mixes bit predictors with gated weights and refines the result with an adaptive probability map.

    Attributes:
        counts: The number of 0s and 1s observed for each context slot. Their log odds are the mixer's inputs.
        weights: The input weights and bias for each gate. A gate combines the bit's position in its byte with the
            frequency of the longest context, so long contexts are weighted according to their evidence.
        corrections: The adaptive probability map: an offset to the mixed log odds for each node and integer logit.
    """

    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> "ContextMixer":
        """Create a model with uniform predictor weights and zero corrections."""
        weights = np.full(
            (_NUM_INPUTS, _NUM_MIXER_CONTEXTS), 1 / len(ORDERS), np.float32
        )
        weights[-1] = 0
        return cls(counts, weights, np.zeros(256 * _NUM_KNOTS, np.float32))

    def parameters(self) -> np.ndarray:
        """Return the weights and corrections as one flat vector."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def with_parameters(self, parameters: np.ndarray) -> "ContextMixer":
        """Return a model with the same counts and the given `parameters`."""
        weights, corrections = np.split(
            parameters.astype(np.float32), [self.weights.size]
        )
        return ContextMixer(
            self.counts, weights.reshape(self.weights.shape), corrections
        )

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each window."""
        lengths = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            bits = Bits.of(windows[batch], len(self.counts))
            error_logits = self._predict(bits).refined * (
                1 - 2 * bits.values.astype(np.float32)
            )
            lengths[batch] = np.log1p(np.exp(error_logits)).sum(
                axis=1, dtype=np.float64
            ) / np.log(2)
        return lengths

    def learn(self, windows: np.ndarray, occurrences: np.ndarray) -> None:
        """Update the weights and corrections in place, with one AdaGrad step per mini-batch.

        The windows must already be included in `counts`. Predictions use leave-one-out counts, so a context that
        occurs only in the current example is treated as unseen, as it would be in held-out text.
        """
        weight_sq_grads = np.ones(self.weights.shape)
        correction_sq_grads = np.ones(self.corrections.shape)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            bits = Bits.of(windows[batch], len(self.counts))
            pred = self._predict(bits, leave_one_out=True)
            probs = (1 / (1 + np.exp(-logit)) for logit in (pred.mixed, pred.refined))
            mixed_error, refined_error = (
                occurrences[batch, None] * (bits.values - prob) for prob in probs
            )
            gates, knots = pred.gates.ravel(), pred.knots.ravel()
            grads = [
                np.bincount(gates, (mixed_error * x).ravel(), _NUM_MIXER_CONTEXTS)
                for x in (*pred.inputs, 1)
            ]
            _adagrad_step(self.weights, weight_sq_grads, np.array(grads), _MIXER_RATE)
            knot_errors = np.concatenate(
                [
                    refined_error * (1 - pred.towards_next),
                    refined_error * pred.towards_next,
                ]
            )
            grads = np.bincount(
                np.concatenate([knots, knots + 1]),
                knot_errors.ravel(),
                len(self.corrections),
            )
            _adagrad_step(self.corrections, correction_sq_grads, grads, _REFINER_RATE)

    def _predict(self, bits: Bits, leave_one_out: bool = False) -> _Prediction:
        slot_counts = self.counts.take(bits.slots, axis=0)
        zeros = slot_counts[..., 0]
        ones = slot_counts[..., 1]
        if leave_one_out:
            zeros = zeros - (bits.values == 0)
            ones = ones - (bits.values == 1)
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        confidence = np.minimum(
            np.ceil(np.log2(1 + zeros[-1] + ones[-1]) / 2), _CONFIDENCE_LEVELS - 1
        )
        gates = confidence.astype(np.intp) * 8 + np.arange(8)

        weights = self.weights.take(gates, axis=1)
        mixed = np.clip(
            (weights[:-1] * inputs).sum(axis=0) + weights[-1],
            -_LOGIT_LIMIT,
            _LOGIT_LIMIT,
        )
        logit_floor = np.floor(mixed)
        knots = bits.nodes * _NUM_KNOTS + logit_floor.astype(np.intp) + _LOGIT_LIMIT
        fraction = mixed - logit_floor
        lower = self.corrections.take(knots)
        upper = self.corrections.take(knots + 1)
        return _Prediction(
            inputs,
            gates,
            mixed,
            knots,
            fraction,
            mixed + lower + (upper - lower) * fraction,
        )


def _adagrad_step(
    parameters: np.ndarray,
    sum_sq_grads: np.ndarray,
    grads: np.ndarray,
    learning_rate: float,
) -> None:
    sum_sq_grads += grads**2
    parameters += learning_rate * grads / np.sqrt(sum_sq_grads)
