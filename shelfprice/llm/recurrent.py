"""A gated recurrent network over word classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 24
PASSES = 12
STEPS = 32  # words between two updates in training, and between two sums in scoring


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1)[:, None]
    logits -= np.log(np.exp(logits).sum(1))[:, None]
    return logits


@dataclass
class ClassNetwork:
    """Predicts each word's class from all classes before it; class 0 stands at a document's ends.

    ``inputs`` holds what each class adds to the two gates and the new state,
    ``recurrent`` what the state adds, ``output`` and ``bias`` the softmax.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def step(self, previous: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        own, carried = self.inputs[previous], state @ self.recurrent
        gates = _sigmoid(own[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
        return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN:]

    def log_likelihood(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each document's classes; ``classes`` holds them one after another.

        All documents go forward together, a word at a time, the longest first,
        so those that have ended drop off.  The state passes from one window of
        words to the next until the document ends.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, falling = starts[order], -lengths[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), np.float32)
        previous = np.zeros(len(order), np.int64)
        longest = int(lengths.max(initial=0))
        for low in range(0, longest, STEPS):
            states, targets, owners = [], [], []
            for t in range(low, min(low + STEPS, longest)):
                going = int(np.searchsorted(falling, -t))
                states.append(state[:going])
                targets.append(classes[starts[:going] + t].astype(np.int64))
                owners.append(np.arange(going))
                previous = targets[-1]
                state = self.step(previous, state[:going])[0]
            states, targets, owners = map(np.concatenate, (states, targets, owners))
            for part in range(0, len(states), 16_384):
                rows = slice(part, part + 16_384)
                chance = _log_softmax(states[rows] @ self.output + self.bias)
                total += np.bincount(owners[rows], chance[np.arange(len(chance)), targets[rows]], len(total))
        result = np.zeros(len(order))
        result[order] = total
        return result


    def values(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([x.ravel() for x in self.values()])

    def with_weights(self, flat: np.ndarray) -> ClassNetwork:
        """A network of the same shape with the weights of ``flat``."""
        ends = np.cumsum([x.size for x in self.values()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        return ClassNetwork(*[part.reshape(x.shape) for part, x in zip(parts, self.values(), strict=True)])


def start_network(classes: np.ndarray, kinds: int, updates: int = 800, streams: int = 64, seed: int = 0) -> ClassNetwork:
    """A new network trained on ``classes``: documents laid end to end, each closed by class 0.

    Short texts are read ``PASSES`` times at most, so the network doesn't learn them by heart.
    """
    random = np.random.default_rng(seed)
    counts = np.bincount(classes, minlength=kinds) + 1.0

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 0.15, shape).astype(np.float32)

    net = ClassNetwork(start(kinds, 3 * HIDDEN), start(HIDDEN, 3 * HIDDEN), start(HIDDEN, kinds),
                       np.log(counts / counts.sum()).astype(np.float32))
    return train_further(net, classes, min(updates, 1 + PASSES * (len(classes) // streams) // STEPS), streams, 0.01)


def train_further(start: ClassNetwork, classes: np.ndarray, updates: int, streams: int, rate: float) -> ClassNetwork:
    """Truncated backpropagation through time from ``start`` on, in ``streams`` places of the text at once."""
    net = start.with_weights(start.flat())
    length = len(classes) // streams
    if length < 2:
        return net
    text = classes[:length * streams].reshape(streams, length).T
    values = net.values()
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    state, low = np.zeros((streams, HIDDEN), np.float32), 0
    for update in range(1, updates + 1):
        target = text[low:low + STEPS].astype(np.int64)
        passed = []
        for now in target:
            after, *gates = net.step(now, state)
            going = (now != 0)[:, None]  # the next document begins with an empty state
            passed.append((state, *gates, now, going))
            state = after * going
        before = np.concatenate([x[0] for x in passed])
        wanted = np.concatenate(target)
        error = before @ net.output + net.bias
        error -= error.max(1)[:, None]
        np.exp(error, out=error)
        error /= error.sum(1)[:, None]
        error[np.arange(len(error)), wanted] -= 1
        error /= len(error)
        slopes = [np.zeros_like(net.inputs), np.zeros_like(net.recurrent), before.T @ error, error.sum(0)]
        from_output = (error @ net.output.T).reshape(len(target), streams, HIDDEN)
        back, by_input = np.zeros((streams, HIDDEN), np.float32), [None] * len(target)
        for i in range(len(target) - 1, -1, -1):
            old, keep, reset, new, carried, now, going = passed[i]
            back = back * going
            fresh = back * (1 - keep) * (1 - new * new)
            gates = np.concatenate([back * (old - new) * keep * (1 - keep),
                                    fresh * carried * reset * (1 - reset)], axis=1)
            by_input[i] = np.concatenate([gates, fresh], axis=1)
            through = np.concatenate([gates, fresh * reset], axis=1)
            slopes[1] += old.T @ through
            back = back * keep + through @ net.recurrent.T + from_output[i]
        order = np.argsort(wanted.astype(np.uint8), kind="stable")
        found, first = np.unique(wanted[order], return_index=True)
        slopes[0][found] = np.add.reduceat(np.concatenate(by_input)[order], first)
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        for value, slope, (first, second) in zip(values, slopes, moments, strict=True):
            slope = slope * min(1.0, 1.0 / (size + 1e-9))
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            value -= rate * (1 - update / (updates + 1)) * (first / (1 - 0.9**update)) / (
                np.sqrt(second / (1 - 0.999**update)) + 1e-8)
        low += STEPS
        if low >= length:
            state, low = np.zeros_like(state), 0
    return net
