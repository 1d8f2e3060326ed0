"""A small causal self-attention model in numpy: training steps and windowed scoring.

It reads a text as the sequence of its subwords and gives the probability of
each from the subwords before it. Those that begin a word have the lower
numbers, and frequent ones come first among either kind; classes of
neighbouring numbers split the choice among all of them in two.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

WIDTH = 32
WINDOW = 64
CONTEXT = 16  # positions that a window repeats from the one before it
BLOCK = 256  # windows that are computed at once
CLASSES = 128  # a class has at most one part in this many of all texts' subwords, or is a single one
MOST_IN_CLASS = 512
GROUP = 32  # windows whose attention fits into a core's cache
ROWS = 512  # positions whose scores of all classes do
HEADS = ("query", "key", "value", "own")
HIDDEN = np.where(np.tri(WINDOW, dtype=bool), np.float32(0), np.float32(-1e9))
APART = np.abs(np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)))

Weights = dict[str, np.ndarray]


def class_starts(counts: np.ndarray, border: int = 0) -> np.ndarray:
    """First subword of each class, and the end of the last; no class has subwords on both sides of ``border``."""
    shares = np.cumsum(counts + 1.0) * CLASSES / (counts + 1.0).sum()
    starts = [0]
    while starts[-1] < len(counts):
        done = shares[starts[-1] - 1] if starts[-1] else 0
        end = int(np.searchsorted(shares, done + 1, side="right"))
        most = border if starts[-1] < border else len(counts)
        starts.append(min(most, max(end, starts[-1] + 1), starts[-1] + MOST_IN_CLASS))
    return np.array(starts)


def first_weights(counts: np.ndarray, border: int = 0) -> Weights:
    """Weights before training: small fixed random numbers, and the subwords' shares."""
    draw, starts = np.random.default_rng(7), class_starts(counts, border)
    shapes = {"piece": (len(counts), WIDTH), "out": (len(counts), WIDTH), "kind": (len(starts) - 1, WIDTH)}
    shapes |= dict.fromkeys(HEADS, (WIDTH, WIDTH))
    made = {k: draw.normal(0, 0.1 if k in ("out", "kind") else 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
    made["out_bias"] = np.log(counts + 1.0).astype(np.float32)
    made["kind_bias"] = np.log(np.add.reduceat(counts + 1.0, starts[:-1]) / (counts + 1.0).sum()).astype(np.float32)
    made["near"] = (-0.05 * np.arange(WINDOW)).astype(np.float32)
    return made


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences that lie one after the other: first position, length, positions to score from.

    Every position is scored in exactly one window, with at least ``CONTEXT``
    positions before it unless the sequence starts there.
    """
    step = WINDOW - CONTEXT
    each = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
    owner = np.repeat(np.arange(len(sizes)), each)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    starts = np.cumsum(sizes) - sizes
    return starts[owner] + nth * step, np.minimum(WINDOW, sizes[owner] - nth * step), np.where(nth, CONTEXT, 0)


def _blocks(pieces: np.ndarray, sizes: np.ndarray, start: int, most: int = BLOCK):
    """For some windows at a time: the subword before each position, which positions count, and where these are."""
    before = np.concatenate([[start], pieces[:-1]])
    before[np.cumsum(sizes) - sizes] = start
    first, length, scored = windows(sizes)
    order = np.argsort(length, kind="stable")  # short windows together need few steps
    for i in range(0, len(first), most):
        own = order[i : i + most]
        steps = np.arange(length[own].max())
        at = np.minimum(first[own, None] + steps, len(pieces) - 1)
        counted = (steps >= scored[own, None]) & (steps < length[own, None])
        yield before[at], counted, at[counted]


def _groups(counted: np.ndarray):
    """(windows, first position that counts): those that begin a text, and the others, some at a time."""
    begins = counted[:, 0]
    for low, rows in ((0, np.flatnonzero(begins)), (CONTEXT, np.flatnonzero(~begins))):
        for i in range(0, len(rows), GROUP):
            yield rows[i : i + GROUP], low


def _joined(weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """What makes a vector's question to the others, and the hidden state from what attention brings and the vector."""
    return weights["query"] @ weights["key"].T, np.concatenate([weights["value"], weights["own"]])


def attend(weights: Weights, joined: tuple[np.ndarray, np.ndarray], seen: np.ndarray, low: int) -> tuple[np.ndarray, ...]:
    """Vectors, these turned, their questions, the odds of attention, their sums, what goes into the hidden state, and it.

    All but the first two are for positions from ``low`` on; each sees itself and those before it.
    """
    n, (asking, into) = seen.shape[1], joined
    piece = weights["piece"].take(seen, axis=0)
    across = np.ascontiguousarray(piece.transpose(0, 2, 1))  # small products are twice as fast with it
    both = np.empty((len(seen), n - low, 2 * WIDTH), np.float32)
    both[:, :, WIDTH:] = piece[:, low:]
    flat, brought = both.reshape(-1, 2 * WIDTH), both[:, :, :WIDTH]
    asked = (flat[:, WIDTH:] @ asking).reshape(brought.shape)
    odds = asked @ across
    odds += (weights["near"][APART[:n, :n]] + HIDDEN[:n, :n])[low:]
    odds, total = _powers(odds)
    np.matmul(odds, piece, out=brought)
    brought /= total[:, :, None]
    state = flat @ into
    return piece, across, asked, odds, total, both, np.tanh(state, out=state).reshape(brought.shape)


def _powers(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """e to the power of each score, and the sum of each row; rows are shifted first, in place, if a sum needs that."""
    ones = np.ones(scores.shape[-1], np.float32)
    with np.errstate(over="ignore"):
        odds = np.exp(scores)
        total = odds @ ones
    if not (total.min() > 1e-15 and total.max() < 1e15):
        scores -= scores.max(axis=-1, keepdims=True)
        odds = np.exp(scores)
        total = odds @ ones
    return odds, total


def _guess(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of the chosen column in each row, the odds of all columns, and each row's sum of them."""
    odds, total = _powers(scores)
    return scores[np.arange(len(chosen)), chosen] - np.log(total), odds, total


def _slopes(scores: np.ndarray, chosen: np.ndarray, scale: np.float32) -> np.ndarray:
    """How the mean loss changes with each score."""
    odds, total = _powers(scores)
    odds *= (scale / total)[:, None]
    odds[np.arange(len(chosen)), chosen] -= scale
    return odds


def _with_one(rows: np.ndarray) -> np.ndarray:
    """The rows with a last column of ones, which a bias is multiplied by."""
    return np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)


def _with_bias(weights: Weights, name: str) -> np.ndarray:
    return np.concatenate([weights[name], weights[name + "_bias"][:, None]], axis=1)


def _by_class(starts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, int, int]]]:
    """The rows in the order of their classes, and (rows in that order, first subword, end) of each with several subwords."""
    order = np.argsort(kinds.astype(np.uint16), kind="stable")
    ends = np.cumsum(np.bincount(kinds, minlength=len(starts) - 1)).tolist()
    parts = zip([0, *ends], ends, starts.tolist(), starts[1:].tolist())
    return order, [(slice(a, b), low, high) for a, b, low, high in parts if b > a and high - low > 1]


def log_probability(
    weights: Weights, starts: np.ndarray, pieces: np.ndarray, sizes: np.ndarray, start: int, border: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each subword in its sequence, and that of any subword below ``border`` in its place.

    ``start`` stands before the first subword.
    """
    out, below = np.empty(len(pieces)), np.empty(len(pieces))
    lower = (starts[:-1] < border).astype(np.float32)
    joined, kind, last = _joined(weights), _with_bias(weights, "kind").T, _with_bias(weights, "out")
    kind_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for seen, counted, place in _blocks(pieces, sizes, start, 4 * BLOCK):
        hidden = np.empty((*seen.shape, WIDTH), np.float32)
        for rows, low in _groups(counted):
            hidden[rows, low:] = attend(weights, joined, seen[rows], low)[-1]
        state, wanted = _with_one(hidden.reshape(-1, WIDTH).take(np.flatnonzero(counted), axis=0)), pieces[place]
        kinds, found = kind_of[wanted], np.empty(len(place), np.float32)
        for i in range(0, len(place), ROWS):
            part = slice(i, i + ROWS)
            found[part], odds, total = _guess(state[part] @ kind, kinds[part])
            below[place[part]] = np.log(np.maximum(odds @ lower / total, np.float32(1e-30)))
        order, classes = _by_class(starts, kinds)
        state, wanted, found = state.take(order, axis=0), wanted[order], found[order]
        for rows, low, high in classes:
            found[rows] += _guess(state[rows] @ last[low:high].T, wanted[rows] - low)[0]
        out[place[order]] = found
    return out / np.log(10), below / np.log(10)


def word_log_probability(
    weights: Weights, starts: np.ndarray, pieces: np.ndarray, begins: np.ndarray, words: np.ndarray, start: int, border: int
) -> np.ndarray:
    """log10 probability of each word after those before it; over all words that may follow, they add up to one.

    ``begins`` holds each word's first subword, all of them below ``border``, and
    ``words`` how many words each text has; its last one is the end. A word's first
    subword is chosen among those that begin words. Its last is followed by another
    beginning, which makes it a word and not the first part of a longer one.
    """
    sizes = np.diff(begins[np.cumsum(words) - words], append=len(pieces))
    logs, begun = log_probability(weights, starts, pieces, sizes, start, border)
    over = np.append(begun[begins[1:]], 0)
    over[np.cumsum(words) - 1] = 0  # nothing follows the end
    return np.add.reduceat(logs, begins) - begun[begins] + over


def train(
    weights: Weights, starts: np.ndarray, pieces: np.ndarray, sizes: np.ndarray, start: int, rate: float, state: Weights
) -> None:
    """One pass of gradient steps over all windows, in place; ``state`` keeps the sums of squared gradients."""

    def move(name: str, slope: np.ndarray, at: slice | np.ndarray = slice(None)) -> None:
        if name not in state:
            state[name] = np.full_like(weights[name], 1e-8)
        squares = state[name][at] + slope * slope
        state[name][at] = squares
        weights[name][at] -= rate * slope / np.sqrt(squares)

    kind_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for seen, counted, place in _blocks(pieces, sizes, start):
        joined, hidden = _joined(weights), np.zeros((*seen.shape, WIDTH), np.float32)
        groups = [(rows, low, attend(weights, joined, seen[rows], low)) for rows, low in _groups(counted)]
        for rows, low, made in groups:
            hidden[rows, low:] = made[-1]
        kinds = kind_of[pieces[place]]
        order, classes = _by_class(starts, kinds)
        at = np.flatnonzero(counted)[order]
        own, wanted, kinds = _with_one(hidden.reshape(-1, WIDTH).take(at, axis=0)), pieces[place[order]], kinds[order]
        down, scale = np.empty((len(at), WIDTH), np.float32), np.float32(1 / len(at))
        kind, slope = _with_bias(weights, "kind"), 0
        for i in range(0, len(at), ROWS):
            part = slice(i, i + ROWS)
            guess = _slopes(own[part] @ kind.T, kinds[part], scale)
            down[part] = guess @ weights["kind"]
            slope = slope + guess.T @ own[part]
        move("kind", slope[:, :-1])
        move("kind_bias", slope[:, -1])
        for rows, low, high in classes:
            last = weights["out"][low:high]
            guess = _slopes(own[rows, :-1] @ last.T + weights["out_bias"][low:high], wanted[rows] - low, scale)
            down[rows] += guess @ last
            slope = guess.T @ own[rows]
            move("out", slope[:, :-1], slice(low, high))
            move("out_bias", slope[:, -1], slice(low, high))
        down *= 1 - own[:, :-1] ** 2
        from_row = np.full(counted.size, len(at))  # the row of zeros for positions that do not count
        from_row[at] = np.arange(len(at))
        back = np.concatenate([down, np.zeros((1, WIDTH), np.float32)]).take(from_row, axis=0).reshape(hidden.shape)
        _move_attention(weights, joined, seen, back, groups, move)


def _move_attention(weights: Weights, joined: tuple, seen: np.ndarray, back: np.ndarray, groups: list, move: Callable) -> None:
    """The step of all weights below the hidden state, from how the loss changes with what goes into it."""
    n, near, slopes, ids, (asking, into) = seen.shape[1], np.zeros(WINDOW), [], [], joined
    turned, below = np.zeros_like(asking), np.zeros_like(into)
    for rows, low, (piece, across, asked, odds, total, both, _) in groups:
        down, flat = back[rows, low:].reshape(-1, WIDTH), both.reshape(-1, 2 * WIDTH)
        below += flat.T @ down
        under = (down @ into.T).reshape(both.shape)
        wanted = under[:, :, :WIDTH] / total[:, :, None]
        pull = wanted @ across
        pull -= np.einsum("wik,wik->wi", wanted, both[:, :, :WIDTH])[:, :, None]
        pull *= odds
        slope = pull.transpose(0, 2, 1) @ asked
        slope += odds.transpose(0, 2, 1) @ wanted
        asks = (pull @ piece).reshape(-1, WIDTH)
        turned += flat[:, WIDTH:].T @ asks
        slope[:, low:] += (asks @ asking.T).reshape(asked.shape)
        slope[:, low:] += under[:, :, WIDTH:]
        near += np.bincount(APART[low:n, :n].ravel(), pull.sum(axis=0).ravel(), WINDOW)
        slopes.append(slope.reshape(-1, WIDTH))
        ids.append(seen[rows].ravel())
    for name, slope in zip(HEADS, (turned @ weights["key"], turned.T @ weights["query"], below[:WIDTH], below[WIDTH:])):
        move(name, slope)
    move("near", near.astype(np.float32))
    ids = np.concatenate(ids)
    order = np.argsort(ids, kind="stable")
    ids, first = np.unique(ids[order], return_index=True)
    move("piece", np.add.reduceat(np.concatenate(slopes).take(order, axis=0), first), ids)
