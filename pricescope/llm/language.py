"""Language identification by sparse multinomial logistic regression.

A text is seen as its character bigrams and trigrams, hashed into a fixed
number of features and weighted by term and inverse document frequency.  The
weights are trained with the follow-the-regularised-leader rule under an
elastic-net penalty, and a temperature fitted on rows kept out of training
makes the scores probabilities.  Document frequencies cover all labelled
rows; the weights are fitted on a bounded sample with equal parts of each
language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm import tokens
from pricescope.session import ship_package

FEATURES = 1 << 17
SAMPLE_ROWS = 6000
UNKNOWN = "und"
_SCALE = 20.0


@functools.cache
def _letters() -> np.ndarray:
    """Each code point in lower case if it is a letter, and a space if not."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.uint32)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all bigrams and trigrams of a slice of texts.

    Returns a row of features per gram length, one for each character (0, which
    has no weight, where the gram would leave the text), the texts' character
    offsets and their numbers of letters.
    """
    data, offsets = tokens.text_bytes(column)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
    letters = np.concatenate([[0], np.cumsum(chars != 32)])
    found = np.zeros((2, len(chars)), dtype=np.int32)
    key = chars * np.uint32(0x9E3779B1)
    for row, size in enumerate((2, 3)):
        key = key[:-1] * np.uint32(0x85EBCA6B) + chars[size - 1:]
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found[row, :len(key)] = 1 + (mixed >> np.uint32(8)) % np.uint32(FEATURES - 1)
        for back in range(1, size):
            at = ends[1:] - back
            found[row, at[at >= ends[:-1]]] = 0
    return found, ends, letters[ends[1:]] - letters[ends[:-1]]


@dataclass
class LanguageModel:
    """Weights per language and feature, with the inverse document frequency multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities per text, and its number of letters."""
        found, ends, letters = grams(column)
        size = np.diff(ends)
        filled = np.flatnonzero(size)
        logits = np.tile(self.bias, (len(size), 1))
        for k in range(len(self.languages)):
            if len(filled):
                sums = np.add.reduceat(self.weights[k][found].sum(axis=0, dtype=np.float64), ends[:-1][filled])
                logits[filled, k] += _SCALE * sums / (2 * size[filled])
        return softmax(logits / self.temperature), letters


def softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(FEATURES, dtype=np.int64), np.zeros(FEATURES, dtype=bool)
        for batch in batches:
            for part in tokens.slices(batch):
                found, ends, _ = grams(part.column("text"))
                for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    seen[found[:, start:end]] = True
                    total += seen
                    seen[found[:, start:end]] = False
                total[0] += part.num_rows - np.count_nonzero(np.diff(ends))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "texts"])

    rows = documents.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts"))
    frequency = np.zeros(FEATURES, dtype=np.int64)
    for feature, texts in rows.collect():  # at most FEATURES rows
        frequency[feature] = texts
    return frequency, int(frequency[0])


def labelled_sample(documents: DataFrame, rows: int) -> list[tuple[str, float, np.ndarray, np.ndarray]]:
    """About ``rows`` different texts, each language in equal parts as far as it has them.

    Per text: its language, a hash in [0, 1), its features and their counts."""
    sizes = dict(documents.groupBy("lang").agg(F.approx_count_distinct("text")).collect())  # a row per language
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / len(sizes) / n)])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language sample"), "text"), 11) / F.lit(float(1 << 53))
    chosen = documents.select("lang", "text", draw.alias("draw")).where(F.col("draw") < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    again = F.shiftrightunsigned(F.xxhash64(F.lit("calibration"), "text"), 11) / F.lit(float(1 << 53))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, ends, _ = grams(batch.column("text"))
        texts = [np.unique(found[:, a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("draw"), tokens.list_array([f for f, _ in texts], pa.int32()),
             tokens.list_array([c for _, c in texts], pa.int32())], ["lang", "draw", "features", "counts"])

    counted = tokens.map_batches(chosen.select("lang", "text", again.alias("draw")), count,
                                 "lang string, draw double, features array<int>, counts array<int>").toArrow()
    columns = [counted.column(c).to_pylist() for c in ("lang", "draw")]
    arrays = [[x.values.to_numpy() for x in counted.column(c)] for c in ("features", "counts")]
    return sorted(zip(*columns, *arrays), key=lambda row: row[1])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 2, rate: float = 0.5,
          l1: float = 0.002, l2: float = 0.01) -> LanguageModel | None:
    """Fits a model on rows (lang, text); None if no row has both.

    ``sample_rows`` bounds the rows that the weights are fitted on; a fifth of
    them only fit the temperature.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    rows = labelled_sample(labelled, sample_rows)
    if not rows:
        return None
    frequency, texts = document_frequencies(labelled)
    idf = np.log((1 + texts) / (1 + frequency)).astype(np.float64)
    idf[0] = 0
    languages = sorted({lang for lang, *_ in rows})
    target = np.eye(len(languages))
    examples = [(target[languages.index(lang)], features, _SCALE * idf[features] * counts / max(1, counts.sum()))
                for lang, _, features, counts in rows]
    kept_out, training = examples[::5], [x for i, x in enumerate(examples) if i % 5] or examples
    # Row 0 of a feature matrix is the bias: feature 0 has no other use and its value is always 1.
    lean, squares = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))

    def weights_at(features: np.ndarray) -> np.ndarray:
        z, n = lean[features], squares[features]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    def with_bias(features: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = features != 0
        return np.append(features[inner], 0), np.append(values[inner], 1.0)

    for _ in range(epochs):
        for wanted, features, values in training:
            features, values = with_bias(features, values)
            weights = weights_at(features)
            gradient = np.outer(values, softmax(values @ weights) - wanted)
            n = squares[features]
            lean[features] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate * weights
            squares[features] = n + gradient ** 2
    weights = weights_at(np.arange(FEATURES))
    logits = np.array([v @ weights[f] for _, f, v in ((w, *with_bias(f, v)) for w, f, v in kept_out)])
    wanted = np.array([w for w, *_ in kept_out])
    temperatures = np.geomspace(0.05, 20, 121)
    losses = [-np.log(np.clip((softmax(logits / t) * wanted).sum(axis=1), 1e-12, 1)).mean() for t in temperatures]
    bias = weights[0].copy()
    return LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None]).T.astype(np.float32)), bias,
                         float(temperatures[int(np.argmin(losses))]))


def predict(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Each row's doc_id, most probable language and its probability.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # languages x FEATURES x 4 bytes

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        if known is None:
            names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        else:
            chances, letters = known.scores(batch.column("text"))
            best = chances.argmax(axis=1)
            names = [known.languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), letters.tolist())]
            score = np.where(letters > 0, chances.max(axis=1), 0.0)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score)],
                                          ["doc_id", "lang_pred", "score"])

    return tokens.map_batches(documents.select("doc_id", "text"), judge, "doc_id long, lang_pred string, score double")
