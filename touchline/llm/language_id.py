"""Language of documents, by family first and then within the family.

Close languages share most letter sequences, so one model for all of them spends
its weights on telling families apart.  Here a linear support vector machine for
each family picks the family, and the machines for each two of its languages
vote on the language.  Features are hashed sequences of three bytes of the
lower-cased letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import labelled_sample
from touchline.llm.words import SLICE_BYTES, text_bytes
from touchline.session import ship_package

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

BUCKETS = 1 << 15
# Training documents of each language.
PER_LANGUAGE = 1500

#: The value for texts without any letter.
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def rivals(languages: list[str]) -> list[tuple[int, int]]:
    """Places of each two languages of one family."""
    return [(a, b) for a, b in combinations(range(len(languages)), 2) if family(languages[a]) == family(languages[b])]


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed three-byte sequences, and where those of each document start and end."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    row = 0
    while row < len(texts):
        last = min(len(texts), max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1))
        part = bounds[row : last + 1] - bounds[row] + 2 * np.arange(last - row + 1)
        # Two blanks after each document keep sequences from running into the next one.
        data = np.full(part[-1], 32, dtype=np.uint32)
        size = np.diff(bounds[row : last + 1])
        data[np.arange(size.sum()) + 2 * np.repeat(np.arange(len(size)), size)] = _LETTERS[raw[bounds[row] : bounds[last]]]
        key = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        yield (key * np.uint32(0x9E3779B1)) >> np.uint32(17), np.minimum(part, len(key))
        row = last


@dataclass
class LanguageModel:
    """Weights by bucket: a column for each family, then one for each two ``rivals``."""

    families: list[str]
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clear the choice was, from 0 to 1.

        A model that has learnt no language knows none.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        margins = [np.zeros((0, len(self.bias)))]
        for keys, bounds in grams(texts):
            sums = [np.diff(np.append(0, np.cumsum(column[keys], dtype=np.float64))[bounds]) for column in self.weights.T]
            margins.append(np.stack(sums, axis=1) * SCALE / np.maximum(np.diff(bounds), 1)[:, None] + self.bias)
        margin, n = np.concatenate(margins), len(self.families)
        branch = margin[:, :n].argmax(axis=1)
        member = np.array([[family(x) == name for x in self.languages] for name in self.families])
        shape = len(margin), len(self.languages)
        votes, total, lead = np.zeros(shape), np.zeros(shape), np.full(shape, np.inf)
        for (a, b), own in zip(rivals(self.languages), margin[:, n:].T):
            for x, ahead, won in ((a, own, own >= 0), (b, -own, own < 0)):
                votes[:, x] += won
                total[:, x] += ahead
                lead[:, x] = np.minimum(lead[:, x], 2 * ahead)
        # Between equal numbers of votes the margins decide; they add less than half a vote.
        best = np.where(member[branch], votes + total / (1 + 2 * np.abs(total)), -np.inf).argmax(axis=1)
        score = _clearness(margin[:, :n]) * _logistic(lead[np.arange(len(best)), best])
        letters = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        return [self.languages[b] if some else UNKNOWN for b, some in zip(best, letters)], np.where(letters, score, 0.0)


# Shares of sequences are small; scaled, a typical document has length 1.
SCALE = 12.0


def _logistic(lead: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * lead, -50, 50)))


def _clearness(margin: np.ndarray) -> np.ndarray:
    """Logistic function of the lead of the best column over the next."""
    if margin.shape[1] == 1:
        return np.ones(len(margin))
    top = np.partition(margin, -2, axis=1)
    return _logistic(top[:, -1] - top[:, -2])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 5, seed: int = 7) -> LanguageModel:
    """Train all machines together by stochastic subgradient steps on the hinge loss.

    The machine for two languages learns only from documents in one of them.
    """
    languages = sorted(set(labels))
    families = sorted(set(map(family, languages)))
    pairs = rivals(languages)
    target = {
        x: np.array([1 if family(x) == f else -1 for f in families] + [(k == a) - (k == b) for a, b in pairs])
        for k, x in enumerate(languages)
    }
    weights, bias = np.zeros((BUCKETS, len(families) + len(pairs))), np.zeros(len(families) + len(pairs))
    random, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            step += 1
            keys, shares = rows[i]
            wanted = target[labels[i]]
            wrong = wanted * (shares @ weights[keys] + bias) < 1
            change = wanted * wrong / np.sqrt(step)
            weights[keys] += shares[:, None] * change * 4
            bias += 0.05 * change
    return LanguageModel(families, languages, weights.astype(np.float32), bias)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language.

    ``docs`` has doc_id, text and lang; rows with a null lang are left out.
    Only counts of sequences, not texts, come to the driver.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for keys, bounds in grams(batch.column("text")):
                for a, b in zip(bounds, bounds[1:]):
                    own, counts = np.unique(keys[a:b], return_counts=True)
                    found.append((own, counts * SCALE / max(b - a, 1)))
            lists = [pa.array([x[0] for x in found], pa.list_(pa.int32())), pa.array([x[1] for x in found], pa.list_(pa.float32()))]
            yield pa.record_batch([batch.column("label"), *lists], names=["label", "keys", "shares"])

    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    found = sample.mapInArrow(run, "label string, keys array<int>, shares array<float>").toArrow()
    rows = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(found["keys"], found["shares"])]
    return fit(rows, found["label"].to_pylist())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``; ``und`` and 0 where a text is null or has no letter."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            languages, scores = model.predict(column)
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predict(text)
