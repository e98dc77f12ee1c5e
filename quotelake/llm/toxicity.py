"""Toxicity score of whole texts, by a bidirectional gated recurrent network over overlapping windows.

A word enters as the sum of an embedding of itself and of its leading and final characters, so unseen
forms of a known word are recognised. The network reads windows of ``WINDOW`` words in both directions,
pools the states by attention and gives a logit; a text's score is that of its worst window, calibrated
on the training documents. Windows start every ``STRIDE`` words and cover the whole text.

Labels hold for documents, not windows. Training therefore starts from all windows of toxic documents
and then keeps only those that the network itself finds worst, against the worst of clean documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import as_bytes

WINDOW, STRIDE = 16, 8
BUCKETS, WIDTH, HIDDEN = 1 << 14, 12, 8
MARKS = b".,;:!?*#$%&|<>()[]{}\"'"
#: Words whose inputs a task remembers at most.
MEMORY = 300_000
#: Labelled documents that the network is trained on at most, half of them toxic if there are enough.
SAMPLE = 4000

Model = dict[str, np.ndarray]


def word_inputs(word: bytes) -> list[int]:
    """Buckets of a word and of its first 3 to 7 and last 4 bytes."""
    w = word.strip(MARKS)
    parts = [b"=" + w, *(b"^" + w[:k] for k in range(3, 8)), b"$" + w[-4:]]
    return [xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts]


def windows_of(n: int) -> np.ndarray:
    """First word of every window of a text of n words; the last window ends with the text."""
    starts = np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)
    return np.minimum(starts, max(0, n - WINDOW))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(x: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States of a gated recurrent unit over projected inputs x (steps, windows, 3 * hidden)."""
    k = u.shape[0]
    h, states, steps = np.zeros((x.shape[1], k), np.float32), np.empty((*x.shape[:2], k), np.float32), []
    for t in range(len(x)):
        a = h @ u
        gates = _sigmoid(x[t, :, : 2 * k] + a[:, : 2 * k])
        z, r, m = gates[:, :k], gates[:, k:], a[:, 2 * k :]
        new = np.tanh(x[t, :, 2 * k :] + r * m)
        steps.append((h, z, r, m, new))
        h = states[t] = new + z * (h - new)
    return states, steps


def _read_back(d_states: np.ndarray, steps: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of u, from those of the states."""
    d_x, d_u, carry = np.empty((*d_states.shape[:2], u.shape[1]), np.float32), np.zeros_like(u), 0.0
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, m, new = steps[t]
        d = d_states[t] + carry
        d_new = d * (1 - z) * (1 - new * new)
        d_z, d_r = d * (h - new) * z * (1 - z), d_new * m * r * (1 - r)
        d_a = np.concatenate([d_z, d_r, d_new * r], 1)
        d_x[t] = np.concatenate([d_z, d_r, d_new], 1)
        d_u += h.T @ d_a
        carry = d * z + d_a @ u.T
    return d_x, d_u


def logits(model: Model, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logit of every window from projected inputs (steps, windows, 6 * hidden)."""
    k = 3 * HIDDEN
    forth, steps_f = _read(x[:, :, :k], model["forth"])
    back, steps_b = _read(x[::-1, :, k:], model["back"])
    states = np.concatenate([forth, back[::-1]], 2)
    e = states @ model["attend"]
    share = np.exp(e - e.max(0))
    share /= share.sum(0)
    pooled = (share[:, :, None] * states).sum(0)
    return pooled @ model["out"] + model["bias"][0], (states, share, pooled, steps_f, steps_b)


def _gradients(model: Model, x: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[Model, np.ndarray]:
    logit, (states, share, pooled, steps_f, steps_b) = logits(model, x)
    d = ((_sigmoid(logit) - target) * weight / len(target)).astype(np.float32)
    d_pooled = d[:, None] * model["out"]
    d_share = (states * d_pooled).sum(2)
    d_e = share * (d_share - (share * d_share).sum(0))
    d_states = share[:, :, None] * d_pooled + d_e[:, :, None] * model["attend"]
    d_xf, d_forth = _read_back(d_states[:, :, :HIDDEN], steps_f, model["forth"])
    d_xb, d_back = _read_back(d_states[::-1, :, HIDDEN:], steps_b, model["back"])
    change = {
        "forth": d_forth, "back": d_back, "attend": np.einsum("tb,tbk->k", d_e, states),
        "out": pooled.T @ d, "bias": d.sum(keepdims=True),
    }
    return change, np.concatenate([d_xf, d_xb[::-1]], 2)


def project(model: Model, inputs: np.ndarray) -> np.ndarray:
    """Network inputs of words given by their buckets."""
    return model["embed"][inputs].sum(1) @ model["project"] + model["shift"]


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 10, seed: int = 7) -> Model:
    """Network and calibration fitted to documents labelled 1 (toxic) or 0."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = {
        "embed": draw(BUCKETS, WIDTH) * 0.2, "project": draw(WIDTH, 6 * HIDDEN), "shift": np.zeros(6 * HIDDEN, np.float32),
        "forth": draw(HIDDEN, 3 * HIDDEN), "back": draw(HIDDEN, 3 * HIDDEN), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
        "bias": np.full(1, -1, np.float32), "scale": np.array([1.0, 0.0]),
    }
    if not len(texts) or toxic.min() == toxic.max():
        return model | {"scale": np.array([0.0, -2.0])}
    known: dict[bytes, int] = {b"": 0}
    blocks, owner = [], []
    for i, t in enumerate(texts):
        words = np.array([known.setdefault(w, len(known)) for w in t.lower().split()] + [0] * WINDOW, np.int32)
        blocks.append(words[windows_of(len(words) - WINDOW)[:, None] + np.arange(WINDOW)])
        owner.append(np.full(len(blocks[-1]), i))
    blocks, owner = np.concatenate(blocks), np.concatenate(owner)
    inputs = np.array([word_inputs(w) for w in known])
    label = toxic[owner]
    first = np.searchsorted(owner, np.arange(len(texts)))
    past = {k: np.zeros_like(v) + 1e-8 for k, v in model.items()}
    score = rng.random(len(blocks))

    def step(name: str, change: np.ndarray, at: object = slice(None)) -> None:
        past[name][at] += change * change
        model[name][at] -= 0.1 * change / np.sqrt(past[name][at])

    for n in range(rounds):
        # the worst windows of every document, fewer as the network learns; and others at random
        order = np.lexsort((-score, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - first[owner[order]]
        top = rank < (16 if n < 3 else 3)
        pick = np.concatenate([np.flatnonzero(top), rng.permutation(np.flatnonzero(~top & (label == 0)))[: top.sum() // 2]])
        rng.shuffle(pick)
        balance = np.where(label[pick] == 1, 0.5 / max(1e-9, label[pick].mean()), 0.5 / max(1e-9, 1 - label[pick].mean()))
        for s in range(0, len(pick), 256):
            chosen = pick[s : s + 256]
            unique, place = np.unique(blocks[chosen].T, return_inverse=True)
            place = place.reshape(WINDOW, len(chosen))
            change, d_x = _gradients(model, project(model, inputs[unique])[place], label[chosen], balance[s : s + 256])
            d_words = np.zeros((len(unique), 6 * HIDDEN), np.float32)
            np.add.at(d_words, place.ravel(), d_x.reshape(-1, 6 * HIDDEN))
            embedded = model["embed"][inputs[unique]].sum(1)
            buckets, where = np.unique(inputs[unique], return_inverse=True)
            d_embed = np.zeros((len(buckets), WIDTH), np.float32)
            np.add.at(d_embed, where.ravel(), np.repeat(d_words @ model["project"].T, inputs.shape[1], 0))
            step("embed", d_embed, buckets)
            for name, c in {**change, "project": embedded.T @ d_words, "shift": d_words.sum(0)}.items():
                step(name, c)
        if n >= 2:
            x = project(model, inputs)
            score = np.concatenate([logits(model, x[blocks[s : s + 4096].T])[0] for s in range(0, len(blocks), 4096)])
    worst = np.maximum.reduceat(score, first)
    return model | {"scale": _calibrated(worst, toxic)}


def _calibrated(worst: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Slope and shift that turn a document's worst logit into a probability (Newton's method)."""
    x, w = np.stack([worst, np.ones(len(worst))], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = _sigmoid(np.clip(x @ w, -30, 30))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), x.T @ (p - toxic) + 0.5 * (w - [1, 0]))
    return w if w[0] > 0 else np.array([1.0, 0.0])


class _Words(dict):
    """Number of every word seen; new ones are listed."""

    def __init__(self) -> None:
        super().__init__({b"": 0})
        self.new = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


def toxicity(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of whole texts; null and empty texts are scored as one blank window."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, x = _Words(), np.empty((0, 6 * HIDDEN), np.float32)

        def scored(texts: list[bytes]) -> np.ndarray:
            nonlocal words, x
            if len(words) > MEMORY:
                words, x = _Words(), x[:0]
            blocks, first, n = [], [], 0
            for t in texts:
                found = t.lower().split()
                ids = np.zeros(max(len(found), WINDOW), np.int32)
                ids[: len(found)] = np.fromiter(map(words.__getitem__, found), np.int32, len(found))
                blocks.append(ids[windows_of(len(found))[:, None] + np.arange(WINDOW)])
                first.append(n)
                n += len(blocks[-1])
            if words.new:
                x = np.concatenate([x, project(model, np.array([word_inputs(w) for w in words.new]))])
                words.new = []
            blocks = np.concatenate(blocks)
            found = [logits(model, x[blocks[s : s + 2048].T])[0] for s in range(0, len(blocks), 2048)]
            slope, shift = model["scale"]
            return _sigmoid(np.clip(slope * np.maximum.reduceat(np.concatenate(found), first) + shift, -30, 30))

        for batch in batches:
            out, texts, size = [np.empty(0)], [], 0
            for t in as_bytes(batch):
                texts.append(t)
                size += len(t)
                if size > 1 << 20:
                    out.append(scored(texts))
                    texts, size = [], 0
            yield pa.array(np.concatenate([*out, scored(texts)] if texts else out), pa.float64())

    return F.arrow_udf(run, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Network trained on at most ``sample`` labelled documents, drawn by the hash of their id.

    ``labels`` has doc_id and toxic (1 or 0; anything else is ignored).
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(sample // 2).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(sample // 2)
    )
    found = docs.join(F.broadcast(drawn), "doc_id").where("text IS NOT NULL").select("text", "toxic").orderBy(F.xxhash64("text"))
    rows = found.toPandas()
    return train([t.encode() for t in rows["text"]], rows["toxic"].to_numpy(np.float32))
