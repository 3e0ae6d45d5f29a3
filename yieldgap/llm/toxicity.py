"""Score toxicity severity with ordinal regression on bag-of-words features.

Features are the hashed, lowercased words and stems of the full text. The model is fitted on a bounded sample of
labelled documents, then scores every document map-side, without a shuffle.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from yieldgap.llm import ordinal
from yieldgap.llm.arrays import rebatch_by_size
from yieldgap.llm.frames import broadcast_if_small, utf8_bytes
from yieldgap.llm.ordinal import sigmoid
from yieldgap.sources.scratch import workspace

STEM_BYTES = range(3, 10)
# Longer texts are scored in sliding windows of this many words, which overlap by 50% and cover the full text.
PASSAGE_WORDS = 400
CACHED_WORDS = 1 << 18
CHUNK_BYTES = 4 << 20
# Select a feature if its documents' mean grade is at least this many standard errors above the overall mean.
MIN_Z_SCORE = 3.0
# Minimum MinHash similarity for near-duplicates. Only texts that share an LSH band are compared.
MIN_AGREEMENT = 0.8
SKETCH_SIZE, BANDS = 128, 16
MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=(SKETCH_SIZE, 1), dtype=np.uint32) | 1
)
SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
FEATURIZED_SCHEMA = "ticket long, grade long, features array<long>, sketch array<long>"
SCORES_SCHEMA = (
    "expected_severity double, toxic_probability double, grade long, toxic boolean"
)


def word_features(word: bytes) -> list[int]:
    """Hash a word and its prefixes. The prefixes let rare word forms share weights with common ones."""
    return [
        zlib.crc32(word),
        *(zlib.crc32(word[:size] + b"-") for size in STEM_BYTES if size < len(word)),
    ]


def extract_text_features(text: bytes) -> list[int]:
    return _collect_features(_tokenize_words(text), word_features)


@dataclass(frozen=True)
class TrainingSample:
    """Labelled documents as a sparse matrix: document ``rows[n]`` has the feature ``features[columns[n]]``."""

    features: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: feature weights, the ``grades`` seen in training and the thresholds between adjacent grades."""

    weights: dict[int, float]
    grades: np.ndarray
    thresholds: np.ndarray

    def scorer(self) -> Callable[[bytes], float]:
        """Return a function that scores a text by the sum of feature weights in its highest-scoring passage.

        Summing over a whole long text would let weak features accumulate without bound. More passages also mean more
        chances of a false positive, so the top passage's odds are divided by the square root of the passage count.
        """
        active_features = lru_cache(CACHED_WORDS)(
            lambda word: tuple(filter(self.weights.get, word_features(word)))
        )

        def score_text(text: bytes) -> float:
            words = _tokenize_words(text)
            stride = PASSAGE_WORDS // 2
            active_words = set(filter(active_features, set(words)))
            starts = (
                range(0, len(words) - stride, stride)
                if active_words and len(words) > PASSAGE_WORDS
                else ()
            )
            passages = [
                active_words.intersection(words[i : i + PASSAGE_WORDS]) for i in starts
            ] or [active_words]
            max_score = max(
                sum(map(self.weights.get, _collect_features(passage, active_features)))
                for passage in passages
            )
            return max(max_score - math.log(max(len(words) / PASSAGE_WORDS, 1)) / 2, 0)

        return score_text

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability distribution over grades for each score."""
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def draw_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> TrainingSample:
    """Sample up to ``max_rows`` distinct labelled texts, with every feature associated with a high ``grade``.

    Grade 0 is non-toxic. Texts are sampled by hash. Exact duplicates and same-grade near-duplicates count once.
    Labels containing nulls are dropped, and a text with several labels takes the highest grade. Feature selection
    runs in Spark, and all selected features are collected to the driver.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            features = pa.array(
                (extract_text_features(text.as_py()) for text in chunk["text"]),
                pa.list_(pa.int64()),
            )
            sketch = pa.array(
                (_compute_minhash(row.values.to_numpy()) for row in features),
                features.type,
            )
            yield chunk.select(["ticket", "grade"]).append_column(
                "features", features
            ).append_column("sketch", sketch)

    valid_labels = labels.select("doc_id", col("grade").cast("long")).dropna()
    hashed_docs = documents.select("doc_id", utf8_bytes()).withColumn(
        "ticket", xxhash64("text")
    )
    hash_groups = (
        hashed_docs.drop("text")
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("ticket")
    )
    deduplicated = hash_groups.agg(
        F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade")
    )
    with workspace(documents.sparkSession) as materialize:
        sampled = materialize(deduplicated.orderBy("ticket").limit(max_rows))
        labelled = hashed_docs.join(broadcast(sampled), ["doc_id", "ticket"])
        texts = labelled.groupBy("ticket", "grade").agg(F.max("text").alias("text"))
        featurized = materialize(texts.mapInArrow(featurize, FEATURIZED_SCHEMA))
        text_hashes, grades = _drop_near_duplicates(
            featurized.drop("features").toArrow().sort_by("ticket")
        )
        mean, stddev = (
            (float(grades.mean()), float(grades.std())) if len(grades) else (0.0, 0.0)
        )
        sample_keys = documents.sparkSession.createDataFrame(
            pa.table({"ticket": text_hashes})
        )
        doc_features = featurized.join(broadcast(sample_keys), "ticket").selectExpr(
            "ticket", "grade", "explode(features) AS feature"
        )
        z = try_divide((avg("grade") - mean) * sqrt(count("*")), lit(stddev))
        significant = (
            doc_features.groupBy("feature")
            .agg(when(count("*") > 1, z).alias("z"))
            .filter(col("z") >= MIN_Z_SCORE)
        )
        selected_features = broadcast_if_small(
            materialize(significant.select("feature")), 16
        )
        matrix = (
            doc_features.join(selected_features, "feature")
            .select("ticket", "feature")
            .toArrow()
        )
    matrix = matrix.sort_by([("ticket", "ascending"), ("feature", "ascending")])
    features, columns = np.unique(matrix["feature"].to_numpy(), return_inverse=True)
    return TrainingSample(
        features,
        np.searchsorted(text_hashes, matrix["ticket"].to_numpy()),
        columns,
        grades,
    )


def fit_severity(sample: TrainingSample, penalty: float = 1.0) -> SeverityModel:
    """Fit the severity model. A single-grade sample always predicts that grade, and an empty sample predicts 0.

    Features more significantly associated with high grades are regularized less, so a word that merely recurs in
    duplicates of one toxic text gets little weight. Weights are non-negative, so benign padding cannot mask abuse.
    """
    unique_grades, grades = np.unique(sample.grades, return_inverse=True)
    if len(unique_grades) < 2:
        return SeverityModel({}, np.array([unique_grades.max(initial=0)]), np.zeros(0))
    penalties = (
        penalty
        * (MIN_Z_SCORE / np.maximum(_compute_feature_significance(sample, grades), 1))
        ** 2
    )
    weights, thresholds = ordinal.fit(
        sample.rows, sample.columns, grades, penalties, monotone=True
    )
    is_nonzero = weights != 0
    return SeverityModel(
        dict(zip(sample.features[is_nonzero].tolist(), weights[is_nonzero].tolist())),
        unique_grades,
        thresholds,
    )


def derive_grades_from_flags(
    sample: TrainingSample, n_grades: int = 3
) -> TrainingSample:
    """Derive ordinal grades from binary labels when no severity ratings are available.

    Fit a binary classifier, then bucket the flagged documents into ``n_grades`` quantiles by score. The resulting
    grades measure the amount of abuse, not how harmful it is.
    """
    is_flagged = sample.grades > 0
    if not is_flagged.any():
        return sample
    model = fit_severity(replace(sample, grades=is_flagged.astype(np.int64)))
    weights = np.array(
        [model.weights.get(feature, 0.0) for feature in sample.features.tolist()]
    )
    scores = np.bincount(sample.rows, weights[sample.columns], len(is_flagged))
    bin_edges = np.quantile(scores[is_flagged], np.arange(1, n_grades) / n_grades)
    return replace(sample, grades=is_flagged * (1 + np.searchsorted(bin_edges, scores)))


def score_severity(
    documents: DataFrame, model: SeverityModel, toxic_threshold: float = 0.2
) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_severity``, probability of a grade above 0, median ``grade`` and
    ``toxic`` flag. Null text is scored as empty text, using only the model's thresholds.

    Long texts are read in full and scored by their most toxic passage, so length neither masks abuse nor inflates
    the score. A document is flagged when its probability is at least ``toxic_threshold``. The default treats a false
    negative as four times as costly as a false positive.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            probs = model.probabilities(
                np.fromiter(map(scorer, chunk["text"].to_pylist()), float)
            )
            toxic_prob = probs @ (model.grades > 0)
            median = model.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
            columns = [
                chunk["doc_id"],
                probs @ model.grades,
                toxic_prob,
                median,
                toxic_prob >= toxic_threshold,
            ]
            yield pa.record_batch(columns, names=schema.names)

    texts = documents.select("doc_id", utf8_bytes())
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(SCORES_SCHEMA)])
    return texts.mapInArrow(score_batches, schema)


def _tokenize_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(SEPARATOR_TABLE)
        .split()
    )


def _collect_features(
    words: Iterable[bytes], feature_fn: Callable[[bytes], Iterable[int]]
) -> list[int]:
    return sorted(set(chain.from_iterable(map(feature_fn, set(words)))))


def _compute_minhash(features: np.ndarray) -> np.ndarray:
    """Compute a MinHash sketch. The fraction of matching entries in two sketches estimates Jaccard similarity."""
    return (
        (features.astype(np.uint32) * MINHASH_MULTIPLIERS)
        .min(axis=1, initial=2**32 - 1)
        .astype(np.int64)
    )


def _drop_near_duplicates(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return text hashes and grades, excluding near-duplicates of an earlier text with the same grade."""
    text_hashes = texts["ticket"].to_numpy()
    grades = texts["grade"].to_numpy()
    sketches = (
        texts["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH_SIZE)
    )
    lsh_buckets, unique_rows = {}, []
    for row, (grade, sketch) in enumerate(zip(grades.tolist(), sketches)):
        bands = [hash((grade, *band)) for band in sketch.reshape(BANDS, -1).tolist()]
        candidates = list(
            {candidate for band in bands for candidate in lsh_buckets.get(band, ())}
        )
        if ((sketches[candidates] == sketch).mean(axis=1) < MIN_AGREEMENT).all():
            unique_rows.append(row)
            for band in bands:
                lsh_buckets.setdefault(band, []).append(row)
    return text_hashes[unique_rows], grades[unique_rows]


def _compute_feature_significance(
    sample: TrainingSample, grades: np.ndarray
) -> np.ndarray:
    """Return the square root of the G statistic comparing each feature's grade distribution with the overall one.

    A z-score would overrate the many rare features that appear in two or three toxic texts by chance.
    """
    grade_priors = np.bincount(grades) / len(grades)
    counts = np.zeros((len(sample.features), len(grade_priors)))
    np.add.at(counts, (sample.columns, grades[sample.rows]), 1)
    expected = counts.sum(axis=1, keepdims=True) * grade_priors
    return np.sqrt(
        2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1).clip(0)
    )
