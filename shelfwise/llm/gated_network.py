"""A small bidirectional gated recurrent network over words, in numpy.

A word enters as a vector of its own (one shared by all words outside the
vocabulary) beside the mean of vectors for its hashed character triples, so a
misspelt or unseen word still says something.  Gated recurrent units read a
window of words in both directions, attention weighs their states, and a linear
layer gives the window's logit.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.words import TextSlice

WINDOW, STEP = 24, 16
WORD_SIZE, CHAR_SIZE, STATES = 8, 8, 12
TRIPLES = 1 << 12


class WordTable:
    """The distinct words of some texts: vocabulary index, and character triples
    (those of word ``i`` are ``triples[edges[i]:edges[i + 1]]``)."""

    def __init__(self, part: TextSlice, vocabulary: np.ndarray):
        """``part`` must have been scanned with folded case; ``word`` then gives
        each of its words as a row of this table."""
        hashes, first, self.word = np.unique(part.word_hash, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        self.ids = np.where(known, at + 1, 0)
        start, sizes = part.start[first], part.end[first] - part.start[first]
        self.edges = np.concatenate([[0], np.cumsum(sizes)])
        at = spans(start, sizes)
        data = part.data.astype(np.int64)
        data += 32 * ((data >= 65) & (data <= 90))
        here = data[at]
        before, after = np.zeros_like(here), np.zeros_like(here)
        before[1:], after[:-1] = here[:-1], here[1:]
        before[self.edges[:-1]] = after[self.edges[1:] - 1] = 0
        self.triples = (before * 7919 + here * 104729 + after * 1299709) % TRIPLES


def spans(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` for ``sizes[i]`` members, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + sizes, sizes)


def windows(n_words: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over whole texts that have words: the text of each,
    and its words' indexes, -1 beyond the text's end."""
    count = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(n_words)), count)
    offset = spans(np.zeros(len(count), np.int64), count) * STEP
    at = offset[:, None] + np.arange(WINDOW)
    return text, np.where(at < n_words[text][:, None], first_word[text][:, None] + at, -1)


class GatedNetwork:
    def __init__(self, vocabulary: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.vocabulary = vocabulary
        self.shift = 0.0
        size = WORD_SIZE + CHAR_SIZE
        self.weights = {
            "words": normal(len(vocabulary) + 1, WORD_SIZE, scale=0.3),
            "triples": normal(TRIPLES, CHAR_SIZE, scale=0.3),
            "inputs": normal(2, size, 3 * STATES, scale=size**-0.5),
            "states": normal(2, STATES, 3 * STATES, scale=STATES**-0.5),
            "bias": np.zeros((2, 1, 3 * STATES), np.float32),
            "attention": normal(2 * STATES, scale=0.3),
            "output": normal(2 * STATES, scale=0.3),
            "offset": np.zeros(1, np.float32),
        }

    def word_vectors(self, table: WordTable, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of words, their character triples, and how many."""
        rows = np.arange(len(table.ids)) if rows is None else rows
        sizes = table.edges[rows + 1] - table.edges[rows]
        triples = table.triples[spans(table.edges[rows], sizes)]
        starts = np.cumsum(sizes) - sizes
        chars = np.add.reduceat(self.weights["triples"][triples], starts) / sizes[:, None].astype(np.float32)
        return np.concatenate([self.weights["words"][table.ids[rows]], chars], axis=1), triples, sizes

    def logits(self, gates: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Logit of each window; ``gates`` come from :meth:`gate_inputs`."""
        return self._forward(gates, words)[0]

    def gate_inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates in either direction; the last row
        stands for no word."""
        vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        return vectors @ self.weights["inputs"] + self.weights["bias"]

    def _forward(self, gates: np.ndarray, words: np.ndarray):
        w, n = self.weights, len(words)
        state, states, steps = np.zeros((2, n, STATES), np.float32), np.empty((WINDOW, 2, n, STATES), np.float32), []
        for t in range(WINDOW):
            given = np.stack([gates[0][words[:, t]], gates[1][words[:, WINDOW - 1 - t]]])
            recalled = state @ w["states"]
            both = np.tanh((given[..., : 2 * STATES] + recalled[..., : 2 * STATES]) * 0.5) * 0.5 + 0.5
            keep, reset = both[..., :STATES], both[..., STATES:]
            fresh = np.tanh(given[..., 2 * STATES :] + reset * recalled[..., 2 * STATES :])
            steps.append((keep, reset, fresh, recalled[..., 2 * STATES :]))
            state = states[t] = fresh + keep * (state - fresh)
        read = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        weight = read @ w["attention"]
        weight[words.T < 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        context = np.einsum("tn,tns->ns", weight, read)
        return context @ w["output"] + w["offset"][0], (states, steps, read, weight, context)

    def gradients(self, table: WordTable, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss of windows of table rows."""
        w = self.weights
        rows, local = np.unique(words, return_inverse=True)
        local = local.reshape(words.shape)
        if rows[0] < 0:
            rows, local = rows[1:], local - 1
        vectors, triples, sizes = self.word_vectors(table, rows)
        logits, (states, steps, read, weight, context) = self._forward(self.gate_inputs(vectors), local)
        error = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
        slopes = {"output": error @ context, "offset": error.sum(keepdims=True)}
        to_context = error[:, None] * w["output"]
        to_weight = np.einsum("tns,ns->tn", read, to_context)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
        slopes["attention"] = np.einsum("tn,tns->s", to_weight, read)
        to_read = weight[..., None] * to_context + to_weight[..., None] * w["attention"]
        to_states = np.stack([to_read[:, :, :STATES], to_read[::-1, :, STATES:]], axis=1)

        to_gates = np.zeros((2, len(rows) + 1, 3 * STATES), np.float32)
        slopes["states"] = np.zeros_like(w["states"])
        passed = np.zeros_like(states[0])
        for t in reversed(range(WINDOW)):
            keep, reset, fresh, recalled = steps[t]
            before = states[t - 1] if t else np.zeros_like(fresh)
            passed = passed + to_states[t]
            to_fresh = passed * (1 - keep) * (1 - fresh**2)
            to_keep = passed * (before - fresh) * keep * (1 - keep)
            to_reset = to_fresh * recalled * reset * (1 - reset)
            to_recalled = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=2)
            slopes["states"] += before.transpose(0, 2, 1) @ to_recalled
            passed = passed * keep + to_recalled @ w["states"].transpose(0, 2, 1)
            given = np.concatenate([to_keep, to_reset, to_fresh], axis=2)
            np.add.at(to_gates[0], local[:, t], given[0])
            np.add.at(to_gates[1], local[:, WINDOW - 1 - t], given[1])
        slopes["bias"] = to_gates.sum(axis=1, keepdims=True)
        to_gates = to_gates[:, :-1]
        slopes["inputs"] = vectors.T @ to_gates
        to_vectors = (to_gates @ w["inputs"].transpose(0, 2, 1)).sum(axis=0)
        slopes["words"], slopes["triples"] = np.zeros_like(w["words"]), np.zeros_like(w["triples"])
        np.add.at(slopes["words"], table.ids[rows], to_vectors[:, :WORD_SIZE])
        np.add.at(slopes["triples"], triples, np.repeat(to_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0).astype(np.float32))
        return slopes


class Adam:
    """Gradient descent with a step size for every weight."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = {k: np.zeros_like(x) for k, x in weights.items()}
        self.square = {k: np.zeros_like(x) for k, x in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.n += 1
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.01 * (slope**2 - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.99**self.n)) + 1e-8
            self.weights[k] -= self.rate * self.mean[k] / (1 - 0.9**self.n) / scale
