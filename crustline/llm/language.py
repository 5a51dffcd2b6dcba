"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each white-space separated word, lower-cased, forwards and
backwards, with fresh states at its ends, and labels every byte position.  A
document's probabilities are the mean over all its letter positions.  Since
states never cross white space, a word's result depends on the word alone and
a worker computes it once.  Training is backpropagation through time in numpy
on a bounded sample of documents.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.llm.words import text_blocks, worker_memo

UNDETERMINED = "und"
# Longer words are read in pieces of this many bytes.
PIECE_BYTES = 32
WEIGHTS = ("x_f", "h_f", "b_f", "x_b", "h_b", "b_b", "out_f", "out_b", "bias")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(classes: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"x": (256, 3 * hidden), "h": (hidden, 3 * hidden), "b": (hidden,), "out": (hidden, classes), "bias": (classes,)}
    scale = {"x": 0.3, "h": hidden**-0.5, "b": 0.0, "out": hidden**-0.5, "bias": 0.0}
    kinds = {name: name.split("_")[0] for name in WEIGHTS}
    return {name: (rng.normal(size=shapes[k]) * scale[k]).astype(np.float32) for name, k in kinds.items()}


def _read(w: dict, side: str, letters: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each of the positions of ``letters`` (words x positions), read in order."""
    x, u, b = w[f"x_{side}"], w[f"h_{side}"], w[f"b_{side}"]
    n = u.shape[0]
    h = np.zeros((len(letters), n), u.dtype)
    states, steps = [], []
    for column in letters.T:
        xs, hs = x[column], h @ u
        gates = _sigmoid(xs[:, : 2 * n] + hs[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        inner = hs[:, 2 * n :] + b
        new = np.tanh(xs[:, 2 * n :] + reset * inner)
        if keep:
            steps.append((column, h, update, reset, inner, new))
        h = new + update * (h - new)
        states.append(h)
    return np.stack(states), steps


def _labels(w: dict, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Class probabilities of every position (positions x words x classes)."""
    scores = forward @ w["out_f"] + backward @ w["out_b"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def position_probabilities(w: dict, letters: np.ndarray) -> np.ndarray:
    return _labels(w, _read(w, "f", letters)[0], _read(w, "b", letters[:, ::-1])[0][::-1])


def loss_and_gradients(w: dict, letters: np.ndarray, mask: np.ndarray, classes: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over the masked positions, and its gradients through time."""
    forward, steps_f = _read(w, "f", letters, keep=True)
    backward, steps_b = _read(w, "b", letters[:, ::-1], keep=True)
    backward = backward[::-1]
    p = _labels(w, forward, backward)
    weight = mask.T / max(mask.sum(), 1)
    rows = np.arange(len(classes))
    loss = -float((np.log(p[:, rows, classes] + 1e-12) * weight).sum())
    d = p.copy()
    d[:, rows, classes] -= 1
    d = (d * weight[:, :, None]).astype(forward.dtype)
    grads = {name: np.zeros_like(v) for name, v in w.items()}
    grads["bias"] = d.sum(axis=(0, 1))
    for side, states, steps in (("f", forward, steps_f), ("b", backward, steps_b)):
        grads[f"out_{side}"] = np.einsum("twh,twc->hc", states, d)
        d_states = d @ w[f"out_{side}"].T
        if side == "b":
            d_states = d_states[::-1]
        u, d_h = w[f"h_{side}"], 0.0
        for (column, h, update, reset, inner, new), own in zip(reversed(steps), d_states[::-1]):
            d_h = d_h + own
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            np.add.at(grads[f"x_{side}"], column, d_x)
            grads[f"h_{side}"] += h.T @ d_u
            grads[f"b_{side}"] += (d_new * reset).sum(axis=0)
            d_h = d_h * update + d_u @ u.T
    return loss, grads


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE_BYTES] for i in range(0, len(word), PIECE_BYTES)]


def letter_mask(word: bytes) -> bytes:
    """One byte per byte of the word: 1 inside a letter, else 0."""
    if word.isascii():
        return bytes(97 <= c <= 122 or 65 <= c <= 90 for c in word)
    return b"".join((b"\1" if c.isalpha() else b"\0") * len(c.encode()) for c in word.decode(errors="replace"))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of piece: the words' indexes, their bytes and their letter masks."""
    groups: dict[int, tuple[list, list, list]] = defaultdict(lambda: ([], [], []))
    for i, word in enumerate(words):
        for piece, mask in zip(_pieces(word), _pieces(letter_mask(word))):
            index, text, masks = groups[len(piece)]
            index.append(i)
            text.append(piece)
            masks.append(mask)
    for length, (index, text, masks) in groups.items():
        to_matrix = lambda parts: np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)
        yield np.array(index), to_matrix(text), to_matrix(masks)


def word_evidence(w: dict, words: list[bytes]) -> np.ndarray:
    """Per word the sums of its letter positions' probabilities, then the number of those positions."""
    out = np.zeros((len(words), len(w["bias"]) + 1), np.float32)
    for index, letters, masks in _by_length(words):
        for at in range(0, len(index), 4096):
            part = slice(at, at + 4096)
            p = position_probabilities(w, letters[part])
            sums = np.einsum("twc,wt->wc", p, masks[part].astype(np.float32))
            np.add.at(out, index[part], np.column_stack([sums, masks[part].sum(axis=1)]))
    return out


def sample_by_language(documents: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` (lang, text) of each language, chosen by a hash of ``doc_id``."""
    named = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r.n for r in named.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = named.where(place < F.try_element_at(share, F.col("lang")) * (1 << 32))
    return sorted((r.lang, r.text) for r in chosen.select("lang", "text").collect())


def train(examples: list[tuple[str, str]], hidden: int = 16, steps: int = 500, batch: int = 512, seed: int = 7) -> tuple[list[str], dict]:
    """Languages in order and the weights, learned from (lang, text) pairs.

    Batches hold words of one length, drawn as often as the sample has
    letters in words of that length, with every language alike.
    """
    languages = sorted({lang for lang, _ in examples})
    w = new_weights(len(languages), hidden, seed)
    words: dict[str, Counter] = {lang: Counter() for lang in languages}
    for lang, text in examples:
        words[lang].update(text.lower().encode().split())
    by_length: dict[int, list] = defaultdict(list)
    for i, lang in enumerate(languages):
        total = sum(words[lang].values()) or 1
        known = list(words[lang])
        uses = np.array([words[lang][x] for x in known]) / total
        for index, letters, masks in _by_length(known):
            by_length[letters.shape[1]].append((letters, masks, uses[index], np.full(len(index), i)))
    groups = [tuple(map(np.concatenate, zip(*parts))) for parts in by_length.values()]
    if len(languages) < 2 or not groups:
        return languages, w
    chances = np.array([(uses * masks.sum(axis=1)).sum() for _, masks, uses, _ in groups]) + 1e-12
    rng = np.random.default_rng(seed)
    cumulated = [np.cumsum(uses) / uses.sum() for _, _, uses, _ in groups]
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        g = rng.choice(len(groups), p=chances / chances.sum())
        letters, masks, _, classes = groups[g]
        drawn = np.minimum(np.searchsorted(cumulated[g], rng.random(batch)), len(letters) - 1)
        _, grads = loss_and_gradients(w, letters[drawn], masks[drawn].astype(np.float32), classes[drawn])
        rate = 0.01 * (1 - step / (steps + 1)) + 1e-4
        for k, grad in grads.items():  # Adam
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.01 * (grad * grad - square[k])
            correction = mean[k] / (1 - 0.9**step), np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
            w[k] -= (rate * correction[0] / correction[1]).astype(np.float32)
    return languages, w


def _labeller(languages: list[str], weights: dict):
    """A function from a block of texts to its languages and scores; made inside the task that uses it."""
    key = hashlib.sha256(pickle.dumps((languages, weights))).hexdigest()

    def evidence(words: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(words), 50_000):
            yield from (row.tobytes() for row in word_evidence(weights, words[at : at + 50_000]))

    memo = worker_memo(key, evidence)

    def label(texts: list[bytes]) -> tuple[list[str], list[float]]:
        if not languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        words = [t.decode(errors="replace").lower().encode().split() for t in texts]
        memo.learn(words)
        names, scores = [], []
        for own in words:
            found = np.frombuffer(b"".join(map(memo.__getitem__, own)), np.float32)
            total = found.reshape(-1, len(languages) + 1).sum(axis=0, dtype=float)
            letters = total[-1]
            best = int(np.argmax(total[:-1])) if letters else -1
            names.append(languages[best] if best >= 0 else UNDETERMINED)
            scores.append(min(1.0, float(total[best]) / float(letters)) if best >= 0 else 0.0)
        return names, scores

    return label


def identify_languages(documents: DataFrame, languages: list[str], weights: dict) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when no language was learned.  Equal probabilities go to the
    first language in alphabetical order.  Repeated rows stay repeated; other
    columns are ignored.
    """

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labeller(languages, weights)
        for rows, texts in text_blocks(batches):
            names, scores = label(texts)
            columns = [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def with_known_language(documents: DataFrame, languages: list[str], weights: dict) -> DataFrame:
    """The rows of ``documents``, all columns, whose language can be told; ``und`` texts go."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labeller(languages, weights)
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array([name != UNDETERMINED for name in label(texts)[0]]))

    return documents.mapInArrow(keep, documents.schema)
