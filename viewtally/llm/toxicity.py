"""Toxic documents by a string-kernel support vector machine.

Two words are alike if they share character triples in order, with gaps: an
insult keeps most of its triples when characters are inserted, left out or
separated by marks.  A support vector machine is trained on the words of
labelled sentences, with the kernel approximated by landmark words (Nyström).
Tables of triples, made from the trained machine, bound the decision value a word
can reach.  Words that cannot reach a positive one are clean; all others are
compared with the landmarks.
A document is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.batches import add_results

#: Labelled documents learnt from, at most; the rest of the corpus is only scored.
MAX_TOXIC, MAX_CLEAN, MAX_TRAINING_BYTES = 1200, 3600, 30_000

#: Symbols: 0 between words, letters 1 to 26, digits 27, other characters by the last byte of their UTF-8 form.
_SYMBOLS = 64
_DIGIT = 27
#: Stands for any character in a landmark; its triples count for nothing, and no text has it.
_ANY = 28
_DROPPED = 255


def _symbol(byte: int) -> int:
    if byte == 32 or 9 <= byte <= 13:
        return 0
    if chr(byte).isascii() and chr(byte).isalpha():
        return (byte | 32) - 96
    if 48 <= byte <= 57:
        return _DIGIT
    return 32 + (byte & 31) if 128 <= byte < 192 else _DROPPED


_SYMBOL = np.array([_symbol(b) for b in range(256)], np.uint8)

#: Places of a triple's second and third character after its first, and what each gap costs.
_TRIPLES = [(a, b) for b in range(2, 5) for a in range(1, b)]
_DECAY = 0.6
_LONGEST = 24
_LENGTH_NORM = np.sqrt([max(1e-9, sum(_DECAY ** (2 * (b - 2)) * max(0, n + 2 - b) for _, b in _TRIPLES))
                        for n in range(_LONGEST + 1)])
_SHORTEST = 3

#: Decision value of words that the bound settles, and the least of all others.
FLOOR = -2.0
#: Words whose values a worker remembers before it starts anew.
KNOWN_WORDS = 200_000

_SENTENCE_END = re.compile(rb"[.!?\n]+\s*")

MAX_LANDMARKS = 384
#: Groups of landmarks whose words share a bound, at most, and how alike two leaders of groups may be.
MAX_GROUPS = 24
SAME_GROUP = 0.3
MAX_NEGATIVES = 8_000
#: Clean words, those most like toxic ones, that each round of the training looks through.
MAX_LIKELY = 50_000
#: Altered forms with two more characters are landmarks for words up to this length; longer ones stay like themselves.
LONGEST_ALTERED = 6
#: Altered forms are learnt of words at least this common beside the most common toxic one: of a rare word it is
#: too uncertain that it is toxic itself, and clean words are like its altered forms.
LEAST_COMMON = 0.25
ROUNDS = 3


class Words(NamedTuple):
    """Symbols of some texts, and where their words lie."""

    symbols: np.ndarray
    breaks: np.ndarray  # places of the breaks around words; word k lies between breaks k and k + 1
    first_word: np.ndarray  # of each text


def words_of(texts: list[bytes]) -> Words:
    """Words of the texts.  Marks inside words are dropped, and single letters in a row form one word."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]  # of the break before each text
    symbols = _SYMBOL[raw]
    keep = symbols != _DROPPED
    text_start = np.zeros(len(raw), bool)
    text_start[starts] = True
    symbols, text_start = symbols[keep], text_start[keep]
    gap = symbols == 0
    again = gap & np.r_[False, gap[:-1]] & ~text_start
    symbols, text_start = symbols[~again], text_start[~again]
    breaks = np.flatnonzero(symbols == 0)
    single = np.diff(breaks) == 2
    joined = np.zeros(len(symbols), bool)
    joined[breaks[1:-1][single[:-1] & single[1:]]] = True
    joined &= ~text_start
    symbols, text_start = symbols[~joined], text_start[~joined]
    breaks = np.flatnonzero(symbols == 0)
    return Words(symbols, breaks, np.searchsorted(breaks, np.flatnonzero(text_start)))


def _triples(words: Words):
    """(place, code, weight) of the triples, by kind; none reaches beyond a word and its two breaks."""
    symbols = words.symbols.astype(np.int32)
    ends = np.repeat(words.breaks[1:], np.diff(words.breaks))
    for a, b in _TRIPLES:
        at = np.flatnonzero(np.arange(len(ends)) + b <= ends)
        yield at, (symbols[at] * _SYMBOLS + symbols[at + a]) * _SYMBOLS + symbols[at + b], _DECAY ** (b - 2)


def _joined(words: list[bytes]) -> Words:
    """Single words, given by their symbols, as one text."""
    return Words(np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8), np.cumsum([0] + [len(w) + 1 for w in words]),
                 np.zeros(1, int))


def table_sums(words: Words, *tables: np.ndarray) -> list[np.ndarray]:
    """For each word and table, the sum of the table's values over the word's triples."""
    totals = [np.zeros(len(words.symbols)) for _ in tables]
    for at, code, weight in _triples(words):
        for total, table in zip(totals, tables):
            total[at] += weight * table[code]
    lengths = np.diff(words.breaks) - 1
    norm = _LENGTH_NORM[np.minimum(lengths, _LONGEST)]
    return [np.where(lengths >= _SHORTEST, np.add.reduceat(total, words.breaks[:-1]) / norm, 0.0) for total in totals]


class Landmarks(NamedTuple):
    """Landmark words as the weights of their triples: a row for each code, a column for each landmark."""

    codes: np.ndarray
    weights: np.ndarray


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of all triples, scaled so that a word is about 1 like itself."""
    joined = _joined(words)
    owner = np.repeat(np.arange(len(words)), np.diff(joined.breaks))
    open_place, parts = joined.symbols == _ANY, []
    for (a, b), (at, code, weight) in zip(_TRIPLES, _triples(joined)):
        known = ~(open_place[at] | open_place[at + a] | open_place[at + b])
        parts.append((owner[at[known]], code[known], np.full(known.sum(), weight)))
    owner, code, weight = (np.concatenate(x) for x in zip(*parts))
    norm = np.minimum(np.sqrt(np.bincount(owner, weight ** 2, len(words))), _LENGTH_NORM[-1])
    return owner, code, weight / norm[owner]


def landmarks_of(words: list[bytes]) -> Landmarks:
    owner, code, weight = _features(words)
    codes, place = np.unique(code, return_inverse=True)
    weights = np.zeros((len(codes), len(words)))
    np.add.at(weights, (place, owner), weight)
    return Landmarks(codes, weights)


def likeness(words: list[bytes], landmarks: Landmarks) -> np.ndarray:
    """How alike words and landmarks are: about 1 for the same word, 0 without a common triple."""
    values = np.zeros((len(words), landmarks.weights.shape[1]), np.float32)
    table = landmarks.weights.astype(np.float32)
    for at in range(0, len(words), 1000):
        owner, code, weight = _features(words[at:at + 1000])
        place = np.minimum(np.searchsorted(landmarks.codes, code), len(landmarks.codes) - 1)
        hit = np.flatnonzero(landmarks.codes[place] == code)
        if not len(hit):
            continue
        hit = hit[np.argsort(owner[hit], kind="stable")]
        first = np.flatnonzero(np.r_[True, np.diff(owner[hit]) > 0])
        values[at + owner[hit[first]]] = np.add.reduceat(table[place[hit]] * weight[hit, None].astype(np.float32), first)
    return values


def kernel(words: list[bytes], landmarks: Landmarks) -> np.ndarray:
    """Kernel values between words and landmarks.  The cube lets a close likeness to one landmark outweigh many faint ones."""
    return np.minimum(likeness(words, landmarks), 1) ** 3  # a word of one repeated letter would exceed 1


def kindred(landmarks: Landmarks, weights: np.ndarray) -> Landmarks:
    """Groups of landmarks that speak for toxicity and are alike: of each triple the largest weight in each group,
    then the sum of its weights times those of the landmarks."""
    speaks = np.flatnonzero(weights > 0)
    alike = landmarks.weights[:, speaks].T @ landmarks.weights[:, speaks]
    leaders: list[int] = []
    for one in range(len(speaks)):
        if len(leaders) < MAX_GROUPS and (not leaders or alike[one, leaders].max() < SAME_GROUP):
            leaders.append(one)
    group = alike[:, leaders].argmax(axis=1) if leaders else np.empty(0, int)
    members = [speaks[group == g] for g in range(len(leaders))]
    columns = [landmarks.weights[:, m].max(axis=1) for m in members] + [landmarks.weights[:, m] @ weights[m] for m in members]
    return Landmarks(landmarks.codes, np.array(columns).reshape(len(columns), len(landmarks.codes)).T)


def decide(words: list[bytes], landmarks: Landmarks, weights: np.ndarray) -> np.ndarray:
    """Decision value of each word without the bias, a part of the words at a time."""
    return np.concatenate([np.empty(0), *(kernel(words[at:at + 5000], landmarks) @ weights for at in range(0, len(words), 5000))])


def _separate(points: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights, the last one the bias, of a linear support vector machine with squared hinge loss."""
    points = np.c_[points, np.ones(len(points))]
    weights = np.zeros(points.shape[1])
    ridge = np.eye(points.shape[1])
    ridge[-1, -1] = 1e-3
    loss = lambda w: w @ ridge @ w + costs @ np.maximum(0, 1 - signs * (points @ w)) ** 2
    for _ in range(30):
        inside = signs * (points @ weights) < 1
        active, cost = points[inside], costs[inside]
        new = np.linalg.solve(ridge + (active.T * cost) @ active, (active.T * cost) @ signs[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        step, least = 1.0, loss(weights)
        while step > 1e-3 and loss(weights + step * (new - weights)) > least:  # a whole step can lead away
            step /= 2
        weights = weights + step * (new - weights)
    return weights


class Model(NamedTuple):
    """The machine, and the log odds of a text for each unit of its most toxic word's decision value."""

    landmarks: Landmarks | None
    largest: np.ndarray  # of each triple, its largest weight in a landmark that speaks for toxicity
    pull: np.ndarray  # of each triple, the sum of its weights in those landmarks times theirs
    groups: Landmarks | None  # the same two values within each group of landmarks that are alike
    weights: np.ndarray  # of the landmarks
    bias: float
    slope: float

    def may_be_toxic(self, words: Words) -> np.ndarray:
        """False for words that cannot have a positive decision value.

        A sum of weighted cubes is at most the weighted sum times the square of the largest likeness.
        """
        likeness, pull = table_sums(words, self.largest, self.pull)
        return np.minimum(likeness, 1) ** 2 * pull + self.bias > -1e-3

    def close_to_toxic(self, words: list[bytes]) -> np.ndarray:
        """The same for single words, by a closer bound: the sum of the bounds of all groups of landmarks."""
        largest, pull = np.split(likeness(words, self.groups), 2, axis=1)
        return (np.minimum(largest, 1) ** 2 * pull).sum(axis=1) + self.bias > -1e-3

    def values(self, words: list[bytes]) -> np.ndarray:
        """Decision values of single words, FLOOR for those that cannot have a positive one."""
        values = np.full(len(words), FLOOR)
        close = np.flatnonzero(self.close_to_toxic(words))
        values[close] = np.maximum(decide([words[k] for k in close], self.landmarks, self.weights) + self.bias, FLOOR)
        return values

    def text_values(self, texts: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        """Decision value of the most toxic word of each text, FLOOR if none can be toxic.

        ``known`` keeps the values of words met before.
        """
        words = words_of(texts)
        values = np.full(len(words.breaks), FLOOR)
        at = np.flatnonzero(self.may_be_toxic(words))
        symbols = words.symbols.tobytes()
        names = [symbols[a + 1:b] for a, b in zip(words.breaks[at].tolist(), words.breaks[at + 1].tolist())]
        new = [name for name in set(names) if name not in known]
        if new:
            if len(known) > KNOWN_WORDS:
                known.clear()
                new = list(set(names))
            known.update(zip(new, self.values(new).tolist()))
        values[at] = [known[name] for name in names]
        return np.maximum.reduceat(values, words.first_word)

    def score(self, texts: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if self.landmarks is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-self.slope * self.text_values(texts, known)))


def _with_digit(word: bytes) -> list[bytes]:
    """The word with a digit in place of each inner character."""
    return [word[:at] + bytes([_DIGIT]) + word[at + 1:] for at in range(1, len(word) - 1)]


def _with_two(word: bytes, one: int, other: int) -> list[bytes]:
    """The word with two characters inserted, at every pair of inner places."""
    return [word[:a] + bytes([one]) + word[a:b] + bytes([other]) + word[b:] for a, b in combinations(range(1, len(word)), 2)]


def _variants(word: bytes) -> list[bytes]:
    """The word with a digit, with one character inserted and with two."""
    letter = lambda at: 1 + (7 * at + len(word)) % 26
    one = [word[:at] + bytes([letter(at)]) + word[at:] for at in range(1, len(word))]
    return [*_with_digit(word), *one, *(v for k in (1, 2) for v in _with_two(word[:_LONGEST], letter(k), letter(k + 5))[:40])]


def train(texts: list[bytes], labels: list[int]) -> Model:
    """Learn from labelled texts.

    A sentence has the label of its text, which says only that some word there
    is toxic.  Words of clean sentences are certainly clean; at first those
    words count as toxic that stand in too many different sentences of toxic
    texts, and in no clean one, to be there by chance.  Copied sentences count
    once.  Each round adds the clean words that the last one found most toxic.
    Every fourth text is left out and sets how fast probabilities
    rise with scores.  Without texts of both labels nothing is toxic.
    """
    nothing = Model(None, np.zeros(1), np.zeros(1), None, np.zeros(1), 0.0, 1.0)
    clean_words, toxic_words, met, totals = Counter(), Counter(), set(), Counter()
    for text, label in (pair for n, pair in enumerate(zip(texts, labels)) if n % 4):
        sentences = _SENTENCE_END.split(text)
        words = words_of(sentences)
        totals[label] += 1
        names = words.symbols.tobytes().split(b"\0")[1:-1]
        if label:
            sentence = np.searchsorted(words.first_word, np.arange(len(names)), "right") - 1
            places = {name: (name, sentences[k]) for name, k in zip(reversed(names), sentence[::-1])}
            toxic_words.update(name for name, place in places.items() if place not in met)
            met.update(places.values())
        else:
            clean_words.update(dict.fromkeys(names, 1))  # in their order, so that equal input trains equal machines
    if not totals[0] or not totals[1]:
        return nothing
    clean = [w for w, _ in clean_words.most_common() if len(w) >= _SHORTEST]
    suspects = {w: n for w, n in toxic_words.items() if w not in clean_words and len(w) >= _SHORTEST}
    by_chance = np.log(totals[1] / (totals[0] + totals[1]))
    enough = np.log(1e-5) / by_chance
    toxic = [w for w, n in suspects.items() if n >= enough] or [w for w, n in suspects.items() if n >= 0.2 * totals[1]]
    if not toxic or not clean:
        return nothing
    rest = clean[:: 1 + len(clean) // MAX_NEGATIVES]
    toxic.sort(key=lambda w: (-suspects[w], w))
    table, whole = np.zeros(_SYMBOLS ** 3), landmarks_of(toxic[: MAX_LANDMARKS // 2])
    table[whole.codes] = whole.weights.max(axis=1)
    likely = [clean[i] for i in np.argsort(-table_sums(_joined(clean), table)[0], kind="stable")[:MAX_LIKELY]]
    common = [w for w in toxic if suspects[w] >= LEAST_COMMON * suspects[toxic[0]]]
    altered = [v for w in sorted(common, key=len) for v in
               [*_with_digit(w), *(_with_two(w, _ANY, _ANY) if len(w) <= LONGEST_ALTERED else [])]]
    first = [*toxic[: MAX_LANDMARKS // 2], *altered][: MAX_LANDMARKS * 3 // 4]
    variants = [v for w in common for v in _variants(w) if v not in clean_words]
    for _ in range(ROUNDS):
        chosen = first + rest[: MAX_LANDMARKS - len(first)]
        landmarks = landmarks_of(chosen)
        spread, axes = np.linalg.eigh(kernel(chosen, landmarks))
        axes = axes[:, spread > 1e-4] / np.sqrt(spread[spread > 1e-4])
        signs = np.repeat([1.0, -1.0], [len(toxic) + len(variants), len(rest)])
        costs = np.repeat([1000.0, 200.0, 1000.0], [len(toxic), len(variants), len(rest)])
        found = _separate(kernel([*toxic, *variants, *rest], landmarks) @ axes, signs, costs)
        weights, bias = axes @ found[:-1], found[-1]
        # The clean words most like toxic ones come in for the next round.
        hard = np.argsort(-decide(likely, landmarks, weights), kind="stable")[: MAX_NEGATIVES // 2]
        rest = list(dict.fromkeys([*(likely[i] for i in hard), *rest]))[:MAX_NEGATIVES]
    largest, pull = np.zeros(_SYMBOLS ** 3), np.zeros(_SYMBOLS ** 3)
    largest[landmarks.codes] = landmarks.weights[:, weights > 0].max(axis=1, initial=0.0)
    pull[landmarks.codes] = landmarks.weights @ np.maximum(weights, 0)
    model = Model(landmarks, largest, pull, kindred(landmarks, weights), weights, bias, 1.0)
    held = [(text, label) for n, (text, label) in enumerate(zip(texts, labels)) if not n % 4]
    return model._replace(slope=_fit_odds(model.text_values([text for text, _ in held], {}), np.array([label for _, label in held])))


def _fit_odds(scores: np.ndarray, labels: np.ndarray) -> float:
    """Logistic regression of the labels on the scores, kept from certainty by one more text of each label.

    It has no offset: a text is more likely toxic than not exactly if the machine says so of a word.
    """
    x = np.r_[scores.clip(FLOOR, -FLOOR), 1.0, -1.0]
    y, slope = np.r_[labels, 1.0, 0.0], 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-slope * x))
        slope += np.clip((x @ (y - p) - 0.01 * slope) / (x * x @ (p * (1 - p)) + 0.01), -2, 2)
    return max(float(slope), 0.1)


def is_held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for testing: a fifth of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the labelled documents that are not held out, in an order set by their ids."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sample = (known.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC)
              .union(known.where("toxic = 0").orderBy(*order).limit(MAX_CLEAN))
              .select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("_toxic")))
    rows = (documents.where(F.octet_length("text") <= MAX_TRAINING_BYTES)
            .join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
            .select("_labelled", "_toxic", F.col("text").cast("binary").alias("_text")).collect())
    rows.sort(key=lambda r: (r["_labelled"] * 0x9E3779B97F4A7C15 % (1 << 64), bytes(r["_text"])))
    return train([bytes(r["_text"]) for r in rows], [r["_toxic"] for r in rows])


_KNOWN: dict[float, dict[bytes, float]] = {}


def _known_words(model: Model) -> dict[bytes, float]:
    """Values that this worker process already has for the model."""
    name = hash(model.weights.tobytes())
    if name not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[name] = {}
    return _KNOWN[name]


def score(spark: SparkSession, documents: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``score``, 0 to 1, of every whole text; null and empty texts score near 0."""
    shared = spark.sparkContext.broadcast(model)

    def work(texts: pa.Array) -> list[pa.Array]:
        found, part, size, known = [np.empty(0)], [], 0, _known_words(shared.value)
        for text in texts.to_pylist():
            part.append(text or b"")
            size += len(part[-1])
            if size > 1 << 20:
                found.append(shared.value.score(part, known))
                part, size = [], 0
        if part:
            found.append(shared.value.score(part, known))
        return [pa.array(np.concatenate(found))]

    return add_results(documents, keep, F.col("text").cast("binary"),
                       T.StructType([T.StructField("score", T.DoubleType())]), work)
