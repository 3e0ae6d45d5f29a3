import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from yieldgap.llm import ordinal, queries, toxicity

LABEL_SCHEMA = "doc_id long, grade long"


def test_loss_gradient_matches_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -0.5, 0.2, 1.5])

    def loss(values):
        probabilities = np.diff(
            ordinal.sigmoid(values[5:] - values[:5, None]), prepend=0, append=1
        )
        return -np.log(probabilities[np.arange(5), grades]).sum()

    numeric_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        ordinal.loss_gradient(params[:5], grades, params[5:])
    ) == pytest.approx(numeric_gradient, abs=1e-6)


def test_fitting_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, -1.0])
    thresholds = np.array([0.0, 1.0, 2.5])
    feature_matrix = rng.random((8000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=8000)
    )
    fitted_params = ordinal.fit(*np.nonzero(feature_matrix), grades, np.full(4, 0.5))
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    """Return a trained model, all documents, and the 25% of labels held out from training."""
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    documents_df = queries.read(spark, large_sample_dir, "documents")
    labels_df = queries.read(spark, large_sample_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    is_held_out = xxhash64("doc_id", lit(1)) % 4 == 0
    model = toxicity.fit_severity(
        toxicity.derive_grades_from_flags(
            toxicity.draw_sample(documents_df, labels_df.filter(~is_held_out))
        )
    )
    return model, documents_df, labels_df.filter(is_held_out)


def test_long_documents_are_flagged_by_content_not_length(spark, fitted):
    model, documents_df, held_out_df = fitted
    scored_df = (
        toxicity.score_severity(documents_df, model)
        .select("doc_id", "toxic")
        .join(held_out_df, "doc_id")
    )
    rows = sorted(
        scored_df.filter("toxic = (grade > 0)")
        .join(documents_df, "doc_id")
        .select("text", "toxic")
        .collect()
    )
    rng = random.Random(0)
    benign_texts, toxic_texts = (
        [text for text, toxic in rows if toxic == label] for label in (False, True)
    )
    long_texts = ["\n".join(rng.sample(benign_texts, 200)) for _ in range(20)]
    long_texts += [f"{text}\n{rng.choice(toxic_texts)}" for text in long_texts]
    flagged_ids = [
        row.doc_id
        for row in toxicity.score_severity(documents(spark, long_texts), model)
        .filter("toxic")
        .collect()
    ]
    false_positives = sum(doc_id < 20 for doc_id in flagged_ids)
    true_positives = sum(doc_id >= 20 for doc_id in flagged_ids)
    assert false_positives <= 1 and true_positives >= 17, (
        false_positives,
        true_positives,
    )


def test_query_matches_reference_scorer(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    sample = toxicity.draw_sample(
        queries.read(spark, sample_dir, "documents"), labels_df
    )
    model = toxicity.fit_severity(toxicity.derive_grades_from_flags(sample))

    def reference_severity(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        scores = [0]
        for start in range(0, len(words), 200):
            features = {
                feature
                for word in words[start : start + 400]
                for feature in toxicity.word_features(word)
            }
            scores.append(
                sum(model.weights.get(feature, 0) for feature in features)
                - np.log(max(len(words) / 400, 1)) / 2
            )
        return sum(
            1 / (1 + np.exp(threshold - max(scores))) for threshold in model.thresholds
        )

    actual = dict(
        queries.toxicity_severity(spark, sample_dir)
        .select("doc_id", "expected_severity")
        .collect()
    )
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert actual == pytest.approx(
        {doc_id: reference_severity(text) for doc_id, text in rows}, abs=1e-9
    )


def test_recall_and_precision_on_held_out_labels(fitted):
    model, documents_df, held_out_df = fitted
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    scored_df = (
        toxicity.score_severity(documents_df, model)
        .select("doc_id", "toxic")
        .join(held_out_df, "doc_id")
    )
    _, y_pred, y_true = np.array(scored_df.collect(), bool).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95


def test_sample_deduplicates_texts_and_retains_all_selected_features(spark):
    # Synthetic texts; the long ones represent toxic content.
    long_text = prose(0, 2000)
    texts = (
        [prose(n, 5) for n in range(1, 51)]
        + [f"{long_text} {prose(51, 2000)}", f"{long_text} zorp"]
        + [long_text] * 200
    )
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, int(n >= 50)) for n in range(len(texts))]
    )
    sample = toxicity.draw_sample(documents(spark, texts), labels_df, max_rows=53)
    assert np.bincount(sample.grades).tolist() == [50, 2]
    benign_features = set(toxicity.extract_text_features(" ".join(texts[:50]).encode()))
    toxic_features = (
        set(toxicity.extract_text_features(long_text.encode())) - benign_features
    )
    assert len(toxic_features) > 4000 and toxic_features <= set(
        sample.features.tolist()
    )


def test_training_is_robust_to_duplicates_of_long_toxic_text(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    texts = dict(read_sample_rows(large_sample_dir, "documents", "doc_id", "text"))
    labels_df = queries.read(spark, large_sample_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    is_held_out = xxhash64("doc_id", lit(1)) % 4 == 0
    train_labels = labels_df.filter(~is_held_out).collect()
    long_text = sorted(
        (texts[doc_id] for doc_id, grade in train_labels if grade), key=len
    )[-5]
    # Generate 100 exact duplicates and 100 near-duplicates with a few words appended.
    duplicates = {
        -n: long_text if n % 2 else f"{long_text} {prose(n, 3)}" for n in range(1, 201)
    }
    documents_df = table(spark, DOCUMENT_SCHEMA, (texts | duplicates).items())
    sample = toxicity.draw_sample(
        documents_df,
        table(
            spark,
            LABEL_SCHEMA,
            [*train_labels, *((doc_id, 1) for doc_id in duplicates)],
        ),
    )
    scored_df = toxicity.score_severity(
        documents_df, toxicity.fit_severity(toxicity.derive_grades_from_flags(sample))
    )
    evaluation_df = scored_df.select("doc_id", "toxic").join(
        labels_df.filter(is_held_out), "doc_id"
    )
    _, y_pred, y_true = np.array(evaluation_df.collect(), bool).T
    recall = y_pred[y_true].mean()
    precision = y_true[y_pred].mean()
    assert recall > 0.9 and precision > 0.9


def test_learns_annotated_grades_from_bounded_sample_and_scores_full_text(spark):
    # Synthetic markers for benign, rude and abusive language.
    rng = random.Random(0)
    markers = {0: "", 2: "zorp", 5: "QUUXY!"}
    grades = rng.choices(list(markers), [12, 1, 1], k=900)
    documents_df = documents(
        spark, (f"{prose(n, 20)} {markers[grade]}" for n, grade in enumerate(grades))
    )
    sample = toxicity.draw_sample(
        documents_df,
        table(spark, LABEL_SCHEMA, [*enumerate(grades), (None, 5), (0, None)]),
        max_rows=700,
    )
    assert len(sample.grades) == 700
    rows = [
        (0, None),
        (1, ""),
        (2, "Zorp"),
        (3, f"{prose(1, 100_000)} quuxy"),
        (None, "fine"),
        (None, "fine"),
    ]
    model = toxicity.fit_severity(sample)
    scored_rows = (
        toxicity.score_severity(table(spark, DOCUMENT_SCHEMA, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.grade for row in scored_rows] == [0, 0, 0, 0, 2, 5]
    assert [row.expected_severity for row in scored_rows] == pytest.approx(
        [0, 0, 0, 0, 2, 5], abs=0.4
    )


@pytest.mark.parametrize(
    "labels, grade", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (0, 0)], 1)]
)
def test_empty_or_single_class_labels_produce_constant_model(spark, labels, grade):
    documents_df = documents(spark, ["some words", None])
    model = toxicity.fit_severity(
        toxicity.derive_grades_from_flags(
            toxicity.draw_sample(documents_df, table(spark, LABEL_SCHEMA, labels))
        )
    )
    assert [
        row.expected_severity
        for row in toxicity.score_severity(documents_df, model).collect()
    ] == [grade, grade]
    assert toxicity.score_severity(documents(spark, []), model).collect() == []
