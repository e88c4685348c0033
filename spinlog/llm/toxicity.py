"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel of two words counts the runs of three and four characters they
share in order, each worth less the more it is stretched by characters in
between, so that an insult with letters inserted or left out stays close to
the plain one. The machine is a Nyström approximation: every word is mapped to
its kernel values with a few hundred landmark words, whitened, and separated
there by a linear machine. As landmarks are sums of weighted subsequences, the
trained machine folds into one weight per subsequence, which scores a word
without visiting the landmarks.

A sentence is as toxic as its worst word, and a text as its worst sentence.
Labelled texts do not say which of their sentences is toxic, so training looks
for witnesses: words whose character runs toxic sentences use and clean ones
avoid, and words that too many toxic sentences and no clean ones use for chance
to explain it, even if clean words share their stem. All words of clean
sentences are counterexamples, the hardest of them found by scoring them with
the machine and training again.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.llm.text import WordHasher, shingles

TOXIC = 0.3  # scores from here on call a text toxic
DECAY = 0.5
SPAN = 6  # the longest stretch of a shared subsequence
WINDOW = 16  # longer words are read in overlapping windows of so many characters
LETTER_BITS = 6
START = "^"  # stands before the first letter of a word
SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def _letter_codes() -> np.ndarray:
    """A number from 1 to 63 for every character; Latin letters and digits have their own."""
    codes = np.arange(0x110000) % 26 + 38
    for number, letter in enumerate("abcdefghijklmnopqrstuvwxyz0123456789" + START, 1):
        codes[ord(letter)] = number
    return codes


LETTER_CODES = _letter_codes()


def units(text: str) -> set[str]:
    """Distinct lower-case words of a text, and letters spelled out one by one as words."""
    text = text.lower()
    return {*text.split(), *("".join(x.split()) for x in SPELLED.findall(text))}


def windows(word: str) -> list[str]:
    """The letters and digits of a word, after a start mark, in overlapping windows."""
    kept = START + (word if word.isalnum() else "".join(filter(str.isalnum, word)))
    return [kept[at : at + WINDOW] for at in range(0, max(1, len(kept) - WINDOW // 2), WINDOW // 2)]


def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Character places of all subsequences of a word, unused ones -1, and their worth."""
    chosen = [c for n in (3, 4) for c in combinations(range(length), n) if c[-1] - c[0] < SPAN]
    places = np.array([(*c, -1) if len(c) == 3 else c for c in chosen], np.int64).reshape(-1, 4)
    return places, np.array([DECAY ** (c[-1] - c[0] + 1 - len(c)) for c in chosen], np.float32)


PLACES = [_places(length) for length in range(WINDOW + 1)]


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(numbers of words, features, values) by word length; values of a word have norm 1.

    Features of a word that occur twice are listed twice. Words of less than
    three letters are left out.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        if length < 4:  # a start mark and two letters say too little
            continue
        places, worth = PLACES[length]
        for numbers in np.array_split(mine := np.flatnonzero(lengths == length), len(mine) // 4_000 + 1):
            joined = "".join([words[i] for i in numbers]).encode("utf-32-le")
            codes = LETTER_CODES[np.frombuffer(joined, np.uint32)].reshape(-1, length)
            codes = np.concatenate([codes, np.zeros((len(codes), 1), np.int64)], axis=1)
            features = codes[:, places[:, 0]]
            for at in range(1, 4):
                features = (features << LETTER_BITS) | codes[:, places[:, at]]
            order = np.argsort(features, axis=1)
            ranked = np.take_along_axis(features, order, 1)
            first = np.ones(ranked.shape, bool)
            first[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
            begins = np.flatnonzero(first)
            sums = np.add.reduceat(worth[order].ravel(), begins)
            norm = np.sqrt(np.bincount(begins // ranked.shape[1], sums**2, len(numbers)))
            yield numbers, features, worth / norm[:, None].astype(np.float32)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words (rows) with landmarks (columns)."""
    parts = [(np.broadcast_to(n[:, None], f.shape).ravel(), f.ravel(), v.ravel()) for n, f, v in subsequences(landmarks)]
    numbers, features, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    known, where = np.unique(features, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)  # the last row is for other features
    np.add.at(table, (where, numbers), values)
    result = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, features, values in subsequences(words):
        found = np.searchsorted(known, features).clip(max=len(known) - 1)
        found[known[found] != features] = len(known)
        for at in range(0, len(rows), 256):
            shared = np.take(table, found[at : at + 256], axis=0)
            result[rows[at : at + 256]] = np.matmul(values[at : at + 256, None, :], shared)[:, 0]
    return result


@dataclass
class Machine:
    """A weight per subsequence and a bias; positive values are toxic."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    sharpness: float = 3.0

    def scorer(self, windowed: bool = False) -> Callable[[list[str]], np.ndarray]:
        """A function from words to their values, the worst window counting.

        With ``windowed``, the words are windows already.
        """
        table = np.zeros(1 << (4 * LETTER_BITS), np.float32)
        table[self.features] = self.weights

        def score(words: list[str]) -> np.ndarray:
            pieces = [[w] if windowed else windows(w) for w in words]
            flat = np.zeros(sum(map(len, pieces)), np.float32)
            for rows, features, values in subsequences([x for p in pieces for x in p]):
                flat[rows] = (table[features] * values).sum(axis=1)
            begins = np.cumsum([0, *map(len, pieces[:-1])]) if pieces else np.zeros(0, int)
            return np.maximum.reduceat(flat, begins) + self.bias if len(flat) else flat

        return score


def separate(points: np.ndarray, signs: np.ndarray, costs: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    points = np.concatenate([points, np.ones((len(points), 1), np.float32)], axis=1)
    weights = np.zeros(points.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    inside: np.ndarray | None = None
    for _ in range(30):
        now = signs * (points @ weights) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        x, c = points[inside], costs[inside]
        weights = np.linalg.solve((x * c[:, None]).T @ x + np.diag(penalty), x.T @ (c * signs[inside]))
    return weights[:-1], float(weights[-1])


def stretched(word: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> list[str]:
    """A window with one letter inserted at each place inside the word."""
    longer = [word[:at] + letters[(at * 7 + len(word)) % len(letters)] + word[at:] for at in range(2, len(word))]
    return [x[:WINDOW] for x in longer]


def letter_runs(piece: str) -> set[str]:
    """All runs of four to six characters."""
    return {piece[at : at + n] for n in (4, 5, 6) for at in range(len(piece) - n + 1)}


def fewest_uses(toxic: np.ndarray, clean: np.ndarray, share: float) -> float:
    """How many toxic texts must use a word that no clean one uses.

    With so many, chance explains at most a twentieth of such words. ``toxic``
    and ``clean`` count the texts by word, ``share`` is the toxic part of all uses.
    """
    alone = np.bincount(toxic[clean == 0], minlength=1)
    every = np.bincount(toxic + clean, minlength=len(alone))
    by_chance = (every * share ** np.arange(len(every)))[::-1].cumsum()[::-1][: len(alone)]
    sure = np.flatnonzero(by_chance[2:] < 0.05 * alone[::-1].cumsum()[::-1][2:])
    return float(sure[0] + 2) if len(sure) else math.inf


def train_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int = 256, ridge: float = 0.05) -> Machine:
    """A machine from the numbers of toxic and of clean texts that use each word.

    Without witnesses the machine calls nothing toxic.
    """
    seen: dict[str, tuple[int, int]] = {}
    for word, bad, good in zip(words, toxic.tolist(), clean.tolist(), strict=True):
        for piece in windows(word):
            if len(piece) >= 3:
                before = seen.get(piece, (0, 0))
                seen[piece] = (before[0] + bad, before[1] + good)
    total = max(1, int(toxic.sum() + clean.sum()))
    # How surely chance alone would have put a run into some clean text.
    chance = -np.log(max(int(toxic.sum()), 1) / (total + 1))
    uses: Counter[str] = Counter()
    for piece, (bad, _) in seen.items():
        if bad:
            uses.update(dict.fromkeys(letter_runs(piece), bad))
    marks = {run: bad for run, bad in uses.items() if bad * chance > 12}
    uses.clear()
    for piece, (_, good) in seen.items():
        if good:
            for run in marks.keys() & letter_runs(piece):
                uses[run] += good
    marks = {run: bad for run, bad in marks.items() if uses[run] * 50 <= bad}
    # Words of a text with many near copies are rarer than what unrelated toxic texts share.
    least = 0.03 * max(marks.values(), default=0)
    marks = {run for run, bad in marks.items() if bad >= least}
    # A word may be an insult though clean words share its stem.
    least = max(least, fewest_uses(*np.array(list(seen.values()), np.int64).reshape(-1, 2).T, math.exp(-chance)))
    witness = [p for p, (bad, good) in seen.items() if bad and not good and (bad >= least or not marks.isdisjoint(letter_runs(p)))]
    if not witness:
        return Machine(np.zeros(0, np.int64), np.zeros(0, np.float32), -1.0)
    witness.sort(key=lambda p: (-seen[p][0], p))
    others = sorted(p for p, (bad, good) in seen.items() if good)
    random = np.random.default_rng(5)
    picked = random.permutation(len(others))
    hard = [others[i] for i in picked[:2000]]
    best = witness[:1000]
    bad = [*best, *(x for w in best[:200] if len(w) >= 6 for x in stretched(w)[::2])]
    basis = [*best[: landmarks // 2], *hard[: landmarks // 8]]
    machine = None
    for _ in range(5):
        values, vectors = np.linalg.eigh(kernel(basis, basis).astype(float))
        kept = values > 1e-4 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        points = (kernel([*bad, *hard], basis) @ whiten).astype(np.float32)
        signs = np.repeat([1.0, -1.0], [len(bad), len(hard)])
        # A word costs as much as the texts that use it, clean ones twice.
        costs = [*(float(seen.get(w, (1, 0))[0]) for w in bad), *(2.0 * seen[w][1] for w in hard)]
        weights, bias = separate(points, signs, np.array(costs), ridge)
        parts = [(f.ravel(), (v * (whiten @ weights)[n][:, None]).ravel()) for n, f, v in subsequences(basis)]
        features, where = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
        machine = Machine(features, np.bincount(where, np.concatenate([v for _, v in parts])).astype(np.float32), bias)
        score = machine.scorer(windowed=True)
        found = np.concatenate([score(others[at : at + 50_000]) for at in range(0, len(others), 50_000)])
        known = set(hard)
        worst = [others[i] for i in np.argsort(-found)[:1500] if found[i] > -0.9]
        new = [w for w in worst if w not in known]
        if not new and found.max(initial=-1) < -0.3:
            break
        hard = [*hard, *new]
        landmarked = set(basis)
        basis = [*basis, *[w for w in worst if w not in landmarked][: landmarks // 8]]
    return machine


@F.arrow_udf(T.LongType())
def least_shingle(texts: pa.Array) -> pa.Array:
    """The least hash of a run of five words, which near copies mostly share."""
    hasher = WordHasher()
    found = (shingles(hasher(np.frombuffer((t.as_py() or "").encode(), np.uint8)), 5) for t in texts)
    return pa.array([int(x.min().view(np.int64)) if len(x) else None for x in found], pa.int64())


def word_use(docs: DataFrame, text: str, toxic: str) -> DataFrame:
    """(word, toxic, clean): how many texts of either label use each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = (Counter(), Counter())
        for batch in batches:
            for value, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                uses[bool(label)].update(units(value.as_py() or ""))
        words = list(uses[0] | uses[1])
        columns = [pa.array(words, pa.string()), *[pa.array([uses[k][w] for w in words], pa.int64()) for k in (1, 0)]]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "clean"])

    found = docs.select(F.col(text), F.col(toxic)).mapInArrow(count, "word string, toxic long, clean long")
    return found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most_labels: int = 12_000) -> Machine:
    """A machine from at most ``most_labels`` labelled documents, picked by a hash of their key.

    Labels that are null or contradict each other are left out. The sample
    alone decides the size of what is broadcast and trained on the driver.
    """
    agreed = labels.groupBy(F.col(key).alias("__key")).agg(F.min(toxic).alias("__toxic"), F.max(toxic).alias("__most"))
    chosen = agreed.filter("__toxic = __most and __key is not null").orderBy(F.xxhash64("__key"), "__key").limit(most_labels)
    sample = docs.select(F.col(key).alias("__id"), F.col(text).alias("__text")).join(
        F.broadcast(chosen.select("__key", "__toxic")), F.col("__id") == F.col("__key")
    )
    # Copies would make the rare words of a copied toxic text look like marks.
    first = F.min(F.struct("__id", "__text", "__toxic")).alias("r")
    apart = sample.groupBy(least_shingle("__text").alias("__least")).agg(first).select("r.*")
    found = word_use(apart, "__text", "__toxic").toArrow().sort_by("word")
    words, toxic_uses, clean_uses = (found[c] for c in ("word", "toxic", "clean"))
    del found
    return train_machine(words.to_pylist(), toxic_uses.to_numpy(), clean_uses.to_numpy())


def toxicity(text: Column, machine: Machine, remembered: int = 150_000) -> Column:
    """A score from 0 to 1 for every whole text, higher if it is likelier toxic.

    Null, empty and wordless texts get the score of a text without insults.
    Words scored before are looked up in a table of up to about ``remembered``.
    """
    known: dict[str, float] = {}
    tools: list = []

    def score(texts: pa.Array) -> pa.Array:
        tools or tools.append(machine.scorer())
        result = np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            sets = [units(x.as_py() or "") for x in texts[at : at + 256]]
            if len(known) > remembered:
                known.clear()
            if new := list(set().union(*sets).difference(known)):
                known.update(zip(new, tools[0](new).tolist(), strict=True))
            result[at : at + len(sets)] = [max(map(known.__getitem__, s), default=machine.bias) for s in sets]
        return pa.array(1 / (1 + np.exp(-machine.sharpness * result)))

    return F.arrow_udf(score, T.DoubleType())(text)
