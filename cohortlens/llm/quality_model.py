"""Document quality by ordinal regression on graded ratings.

One vector of weights over hashed words gives a text its score, and ordered
thresholds turn the score into the probability of each grade (a cumulative
logit model).  Because all grades share the weights, rare grades learn from the
others.  Documents are selected by expected grade or by the probability of
reaching a grade.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows
from cohortlens.llm.samples import labelled_sample

BUCKETS = 1 << 18
#: Rated documents that the weights are fitted on, about.
SAMPLE_ROWS = 8_000
_MARKS = b"#*$%&|<>!?"
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() or b == 39 else 32 for b in range(256))


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their values, the logarithm of one plus the count.

    Features are lower-cased words, ten marks, and how many tenths of the words
    repeat the word before them.  A null or empty text has none.
    """
    raw = (text or "").lower().encode()
    words = raw.translate(_WORDS_ONLY).split()
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    extra = [(zlib.crc32(b"\0%c" % mark), n) for mark in _MARKS if (n := raw.count(mark))]
    if tenths := int(10 * (hashed[1:] == hashed[:-1]).sum()) // max(len(words), 1):
        extra.append((zlib.crc32(b"\0again"), tenths))
    buckets, counts = np.unique(hashed % BUCKETS, return_counts=True)
    return (np.concatenate([buckets, np.array([k % BUCKETS for k, _ in extra], np.uint32)]).astype(np.int32),
            np.log1p(np.concatenate([counts, np.array([n for _, n in extra], np.int64)])).astype(np.float32))


@dataclass
class OrdinalModel:
    """``weights`` over buckets and one ascending threshold between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        buckets, values = text_features(text)
        return float(self.weights[buckets] @ values)


def at_least(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of grade 1 or more, 2 or more, and so on: one column each."""
    return 1 / (1 + np.exp(np.clip(thresholds - np.asarray(score)[:, None], -40, 40)))


def fit(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray, least_texts: int = 8,
        least_deviations: float = 4.0, penalty: float = 0.0002, steps: int = 250, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty, by Adam over all rated texts.

    ``rows``, ``buckets`` and ``values`` list the features of text number
    ``rows[i]``; grades run from 0.  Features in fewer than ``least_texts``
    texts keep weight 0, and so do those whose texts have a mean grade within
    ``least_deviations`` standard errors of the overall mean: most words say
    nothing about quality, and together they would drown the few that do.
    """
    levels, texts = int(grades.max()), len(grades)
    found = np.bincount(buckets, minlength=BUCKETS)
    apart = np.bincount(buckets, grades[rows] - grades.mean(), BUCKETS) / np.maximum(grades.std() * np.sqrt(found), 1e-9)
    chosen = ((found >= least_texts) & (np.abs(apart) >= least_deviations))[buckets]
    used, place = np.unique(buckets[chosen], return_inverse=True)
    rows, values = rows[chosen], values[chosen].astype(np.float64)
    shares = np.array([(grades >= k + 1).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(shares / (1 - shares))
    # Gaps between thresholds are kept positive by fitting their logarithms.
    state = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    own = np.arange(texts)
    for step in range(1, steps + 1):
        weights, gaps = state[:len(used)], np.exp(state[len(used) + 1:])
        thresholds = state[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[place] * values, texts)
        tail = np.hstack([np.ones((texts, 1)), at_least(score, thresholds), np.zeros((texts, 1))])
        slope = tail * (1 - tail)
        likelihood = np.maximum(tail[own, grades] - tail[own, grades + 1], 1e-12)
        up = slope / likelihood[:, None]
        by_score = up[own, grades + 1] - up[own, grades]  # of the negative log-likelihood
        by_threshold = np.array([(up[:, k] * (grades == k)).sum() - (up[:, k] * (grades == k - 1)).sum()
                                 for k in range(1, levels + 1)]) / texts
        slope_gaps = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(place, by_score[rows] * values, len(used)) / texts + penalty * weights,
                                   slope_gaps[:1], slope_gaps[1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        state -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = state[:len(used)]
    return OrdinalModel(weights, state[len(used)] + np.concatenate([[0], np.cumsum(np.exp(state[len(used) + 1:]))]))


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fits ``ratings(doc_id, grade)``, grades from 0 up, on about ``sample_rows`` rated documents.

    With fewer than two grades there is nothing to tell apart, and every text
    gets even odds.
    """
    rated = labelled_sample(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), ratings, "doc_id", sample_rows)

    def features(grades: list, texts: list) -> list[list]:
        return [grades, *([x.tolist() for x in column] for column in zip(*map(text_features, texts)))]

    table = map_rows(rated.select("grade", "text"), lambda: features, "grade int, buckets array<int>, amounts array<float>").toArrow()
    grades = table["grade"].to_numpy()
    if not len(grades) or not grades.max():
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    sizes = table["buckets"].combine_chunks().value_lengths().to_numpy()
    return fit(np.repeat(np.arange(len(grades)), sizes), table["buckets"].combine_chunks().flatten().to_numpy(),
               table["amounts"].combine_chunks().flatten().to_numpy(), grades)


def rate(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tail_probability`` (of the highest grade) of every row."""
    def make():
        def rated(keys: list, texts: list) -> list[list]:
            tail = at_least(np.array([model.score(t) for t in texts]), model.thresholds)
            return [keys, tail.sum(1).tolist(), tail[:, -1].tolist()]

        return rated

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), make, "doc_id long, expected_grade double, tail_probability double")


def grade_of_labels() -> Column:
    """Grades from the two labels: 0 toxic, 1 poor, 2 good."""
    return F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).cast("int")


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of all documents; those more likely good than not are kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").dropna()
    model = train(docs, labels.select("doc_id", grade_of_labels().alias("grade")))
    return rate(docs, model).withColumn("kept", F.col("tail_probability") >= 0.5)
