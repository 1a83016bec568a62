"""A small causal self-attention model over classes of subwords, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Tokens scored by one window; as many before them are its context.
WINDOW = 16
#: Classes of subwords, and the width of their queries, keys and values.
CLASSES, WIDTH = 64, 8
#: Windows taken together.
TOGETHER = 64

SHAPES = {"query": (CLASSES, WIDTH), "key": (CLASSES, WIDTH), "value": (CLASSES, WIDTH), "distance": (2 * WINDOW,),
          "out": (WIDTH, CLASSES), "pair": (CLASSES, CLASSES)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())

_BACK = np.arange(WINDOW)[:, None] + WINDOW - np.arange(2 * WINDOW)
_EYE, _ONES = np.eye(CLASSES, dtype=np.float32), np.ones((CLASSES, 1), np.float32)


def grown(x: np.ndarray) -> np.ndarray:
    """A positive function close to exp, read off the bits of floating-point numbers: straight lines between powers of two."""
    bits = x * np.float32(12102203.2)
    bits += np.float32(1064866805)
    return np.clip(bits, np.float32(0), np.float32(2.1e9), out=bits).astype(np.int32).view(np.float32)


def matrices(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of a vector of SIZE weights."""
    found, at = {}, 0
    for name, shape in SHAPES.items():
        found[name] = weights[at:at + int(np.prod(shape))].reshape(shape)
        at += found[name].size
    return found


def first_weights(frequency: np.ndarray) -> np.ndarray:
    """Weights to start from: small random ones, and classes as likely as they are frequent."""
    weights = np.random.default_rng(11).normal(0, 0.3, SIZE).astype(np.float32)
    own = matrices(weights)
    own["distance"][:] = 0
    own["out"] *= 0.1
    own["pair"][:] = np.log(frequency + 1e-6)
    return weights


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start in a stream of documents, and whether each is its document's first.

    ``starts`` are the documents' places, with the end of the stream last. Windows
    begin with their document, so a text's score does not depend on its neighbours.
    """
    counts = -(-np.diff(starts) // WINDOW)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts[:-1], counts) + number * WINDOW, number == 0


def _batches(stream: np.ndarray, at: np.ndarray, fresh: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Classes before each position of the windows and their contexts, the classes to predict, and which windows have no context."""
    padded = np.concatenate([np.zeros(WINDOW + 1, stream.dtype), stream, np.zeros(WINDOW, stream.dtype)])
    for k in range(0, len(at), TOGETHER):
        places = at[k:k + TOGETHER, None] + np.arange(2 * WINDOW)
        yield padded[places], padded[places[:, WINDOW:] + 1], fresh[k:k + TOGETHER]


class Pass:
    """The model's answers for some windows, with what is needed to learn from them."""

    def __init__(self, own: dict[str, np.ndarray], near: np.ndarray, fresh: np.ndarray):
        self.own, self.near, self.asking = own, near, near[:, WINDOW:]
        # Keys, values and a one, which makes the last column of the weighted sum the total weight.
        read = np.hstack([own["key"], own["value"], _ONES]).take(near, axis=0)
        self.q, self.k, self.v = own["query"].take(self.asking, axis=0), read[..., :WIDTH], read[..., WIDTH:]
        self.weight = grown(self.q @ self.k.transpose(0, 2, 1))
        self.weight *= np.where(_BACK >= 0, grown(own["distance"])[np.abs(_BACK)], np.float32(0))
        self.weight[fresh, :, :WINDOW] = 0
        found = self.weight @ self.v
        self.total = found[..., WIDTH:] + np.float32(1e-9)
        self.found = found[..., :WIDTH] / self.total
        scores = self.found.reshape(-1, WIDTH) @ own["out"]
        scores += own["pair"].take(self.asking.ravel(), axis=0)
        self.likely = grown(scores)
        self.all = self.likely @ _ONES

    def probability(self, wanted: np.ndarray) -> np.ndarray:
        return self.likely[np.arange(len(wanted)), wanted] / self.all[:, 0]

    def gradient(self, wanted: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Of the mean negative log probability of the wanted classes, over the positions that count."""
        result, share = np.zeros(SIZE, np.float32), (counted / max(1, counted.sum())).astype(np.float32)
        to, error = matrices(result), self.likely * (share[:, None] / self.all)
        error[np.arange(len(wanted)), wanted] -= share
        asking, near = _EYE.take(self.asking.ravel(), axis=0), _EYE.take(self.near.ravel(), axis=0)
        to["out"][:], to["pair"][:] = self.found.reshape(-1, WIDTH).T @ error, asking.T @ error
        back = (error @ self.own["out"].T).reshape(self.found.shape) / self.total
        # With the last column, the mean slope of each position comes off in the same product.
        slope = np.concatenate([back, -(back * self.found).sum(-1, keepdims=True)], axis=-1) @ self.v.transpose(0, 2, 1)
        slope *= self.weight
        heard = np.concatenate([slope.transpose(0, 2, 1) @ self.q, self.weight.transpose(0, 2, 1) @ back], axis=-1)
        both = near.T @ heard.reshape(-1, 2 * WIDTH)
        to["key"][:], to["value"][:] = both[:, :WIDTH], both[:, WIDTH:]
        to["query"][:] = asking.T @ (slope @ self.k).reshape(-1, WIDTH)
        to["distance"][:] = np.bincount(np.abs(_BACK).ravel(), slope.sum(0).ravel(), 2 * WINDOW)[:2 * WINDOW]
        return result


class Learner:
    """Adam steps over the windows of one task."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.steps = weights.copy(), rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def learn(self, stream: np.ndarray, at: np.ndarray, fresh: np.ndarray, ends: np.ndarray) -> None:
        """``ends`` says where each window's document ends; positions after it are not learned."""
        own, inside = matrices(self.weights), at[:, None] + np.arange(WINDOW) < ends[:, None]
        for k, (near, wanted, first) in enumerate(_batches(stream, at, fresh)):
            counted = inside[k * TOGETHER:(k + 1) * TOGETHER].ravel()
            gradient = Pass(own, near, first).gradient(wanted.ravel(), counted)
            self.steps += 1
            self.mean += np.float32(0.1) * (gradient - self.mean)
            self.square += np.float32(0.01) * (gradient * gradient - self.square)
            size = np.sqrt(self.square / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-6)
            self.weights -= np.float32(self.rate / (1 - 0.9 ** self.steps)) * self.mean / size


def log_probabilities(weights: np.ndarray, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log probability of each class in a stream of documents, given those before it in its document."""
    own, (at, fresh) = matrices(weights), windows(starts)
    result = np.zeros(len(stream) + WINDOW, np.float32)
    for k, (near, wanted, first) in enumerate(_batches(stream, at, fresh)):
        places = at[k * TOGETHER:(k + 1) * TOGETHER, None] + np.arange(WINDOW)
        # Windows come in order, so what one says past its document's end is replaced by the next.
        result[places.ravel()] = Pass(own, near, first).probability(wanted.ravel())
    return np.log(result[:len(stream)])
