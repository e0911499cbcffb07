"""Test the toxicity and quality models: numerics, held-out accuracy and edge cases. The insults are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import quality, queries, toxicity
from orderloom.llm.batches import lengths_to_offsets, to_bytes_and_offsets
from orderloom.llm.corpus import sample_labelled_documents
from orderloom.llm.gated_attention import AttentionNetwork, fit_network
from orderloom.llm.words import NON_SPACE, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
    read_table,
    write_corpus,
)
from tests.support import make_df, rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def count_held_out_outcomes(
    corpus_dir: str, label_column: str, predictions: dict[int, int]
) -> Counter:
    labels = read_table(corpus_dir, "labels")
    return Counter(
        (row[label_column], predictions[row["doc_id"]])
        for row in labels
        if is_held_out(row["doc_id"])
    )


def test_words_are_split_within_each_text_and_hashed_by_content():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["one", "one two"]
    data, offsets = to_bytes_and_offsets(pa.array(["skipped", *texts])[1:])
    words = split_words(data, offsets, NON_SPACE)
    actual = [
        data[start : start + size].tobytes()
        for start, size in zip(words.start, words.size)
    ]
    assert [actual[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        text.encode().split() for text in texts
    ]
    assert len(set(zip(actual, words.key))) == len(set(actual)) == len(set(words.key))


def test_labelled_sample_respects_limit_and_deduplicates_ids(spark):
    docs_df = documents(spark, [(n % 50, f"text {n}") for n in range(100)])
    labels_df = make_df(
        spark,
        [(n % 70, n % 2 if n % 70 else None) for n in range(140)],
        "doc_id long, mark int",
    )
    sample = sample_labelled_documents(docs_df, labels_df, "mark", 20).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20
    assert {
        row.doc_id
        for row in sample_labelled_documents(docs_df, labels_df, "mark", 99).collect()
    } == set(range(1, 50))


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0.0, 1.0, 2.0, 3.5])
    thresholds = np.array([0.5, 2.0, 4.0])
    has_feature = rng.random((6_000, 4)) < 0.35
    grades = np.searchsorted(
        thresholds, has_feature @ weights + rng.logistic(size=len(has_feature))
    )
    feature_ids = np.nonzero(has_feature)[1]
    offsets = lengths_to_offsets(has_feature.sum(axis=1))
    fitted = toxicity.fit_ordinal(
        feature_ids, np.ones(len(feature_ids)), offsets, grades, np.full(4, 0.5)
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_severity_follows_labelled_grades_and_generalizes_to_unseen_suffixes(spark):
    insults = ["", "dunderpate", "blockheaded", "scoundrelous"]
    data = [(n, f"{prose(n, 40)} {insults[n % 4]}") for n in range(120)]
    labels_df = make_df(
        spark,
        [(n, n % 4) for n in range(119)] + [(119, None)],
        "doc_id long, toxic int",
    )
    model = toxicity.fit_severity(documents(spark, data), labels_df)

    unseen = [
        prose(500),
        *(
            prose(501) + " " + word
            for word in ("DUNDERPATES", "blockheadedly", "scoundrelously")
        ),
    ]
    long_text = prose(502, 40_000) + " scoundrelous"
    scored = (
        toxicity.score_severity(
            documents(spark, enumerate([*unseen, long_text])), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic for row in scored] == [False, True, True, True, True]
    assert (
        0
        < scored[0].severity
        < scored[1].severity
        < scored[2].severity
        < scored[3].severity
        < 3
    )
    assert scored[-1].grade == 3

    edge_case_df = toxicity.score_severity(
        documents(spark, make_edge_case_documents(), ["Score", "toxic"]), model
    )
    assert edge_case_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "severity",
        "grade",
        "score",
        "toxic",
    ]
    assert rows(edge_case_df.groupBy("score", "toxic").count()) == [
        (scored[0].score, False, len(make_edge_case_documents()))
    ]
    assert rows(toxicity.score_severity(documents(spark, []), model)) == []


@pytest.mark.parametrize("clean_uses", [1, 8])
def test_insults_also_seen_in_clean_texts_are_detected_in_long_documents(
    spark, clean_uses
):
    insults = ["dunderpate", "blockhead", "scoundrel", "mumpsimus", "fopdoodle"]
    toxic_texts = [
        " ".join([prose(n, 200), *(insults * 2)[n % 5 : n % 5 + 3]]) for n in range(60)
    ]
    clean_with_insult = [
        f"{prose(100 + n, 200)} {insults[n % 5]}" for n in range(5 * clean_uses)
    ]
    texts = [
        *toxic_texts,
        *clean_with_insult,
        *(prose(200 + n, 200) for n in range(200)),
    ]
    labels_df = make_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        "doc_id long, toxic int",
    )
    model = toxicity.fit_severity(documents(spark, enumerate(texts)), labels_df)

    words = prose(900, 20_000).split()
    localized_texts = [
        " ".join([*words[:index], *insults, *words[index:]])
        for index in (0, 254, 10_000, len(words))
    ]
    scattered_text = " ".join(
        word if n % 60 else insults[n // 60 % 5] for n, word in enumerate(words)
    )
    unseen_df = documents(
        spark, enumerate([" ".join(words), *localized_texts, scattered_text])
    )
    scored = toxicity.score_severity(unseen_df, model).orderBy("doc_id").collect()
    assert [row.toxic for row in scored] == [False] + [True] * 5
    is_insult = np.isin(
        model.vocabulary, toxicity.extract_text_features(pa.array(insults))[0]
    )
    assert set(model.is_ambiguous[is_insult]) == {clean_uses > 1}


def test_probability_of_exactly_one_half_is_not_toxic():
    model = toxicity.SeverityModel(
        np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0), np.zeros(1)
    )
    assert [column.tolist() for column in model(pa.array(["any"]))] == [
        [0.5],
        [0],
        [0.5],
        [False],
    ]


def test_toxicity_accuracy_on_held_out_documents(spark, sample):
    scored = queries.toxicity_scores(spark, sample).collect()
    outcomes = count_held_out_outcomes(
        sample, "toxic", {row.doc_id: int(row.toxic) for row in scored}
    )
    assert (
        outcomes[1, 1] >= 3 * outcomes[1, 0] and outcomes[0, 0] >= 30 * outcomes[0, 1]
    )
    assert {row.grade for row in scored} == {0, 1, 2, 3}


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = AttentionNetwork(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in AttentionNetwork.untrained(3, rng)
        )
    )
    instances = rng.normal(size=(9, 3))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.forward(instances, offsets).score)
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(instances, offsets, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_peaks_on_the_low_quality_passage():
    def make_text(seed: int) -> str:
        words = prose(seed, 400).split()[: 5 * quality.PASSAGE_WORDS]
        if seed % 2:
            start = seed % 5 * quality.PASSAGE_WORDS
            words[start : start + quality.PASSAGE_WORDS] = ["BUY!!", "NOW$$"] * (
                quality.PASSAGE_WORDS // 2
            )
        return " ".join(words)

    network = fit_network(
        *quality.extract_passage_features(pa.array(map(make_text, range(80)))),
        np.arange(80) % 2 == 0,
    )
    result = network.forward(
        *quality.extract_passage_features(pa.array(map(make_text, range(100, 120))))
    )
    assert (result.score > 0.5).tolist() == [True, False] * 10
    assert result.attention.reshape(20, 5).argmax(axis=1)[1::2].tolist() == [
        seed % 5 for seed in range(101, 120, 2)
    ]


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1, 200),
        "",
        "one one",
        "one",
    ]
    batched, _ = quality.extract_passage_features(pa.array(texts))
    assert np.array_equal(
        batched,
        np.vstack(
            [quality.extract_passage_features(pa.array([text]))[0] for text in texts]
        ),
    )
    assert (
        batched.shape[1] == quality.FEATURE_COUNT
        and 0 <= batched.min() <= batched.max() <= 1
    )


def test_passage_budget_limits_training_documents_without_truncating_them(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality,
        "fit_network",
        lambda instances, offsets, labels: np.split(instances, offsets[1:-1]),
    )
    texts = [prose(n, 3_000 + 500 * n) for n in range(8)]
    full_bags = [
        quality.extract_passage_features(pa.array([text]))[0]
        .astype(np.float32)
        .tolist()
        for text in texts
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_df(
        spark, [(n, n % 2) for n in range(8)], "doc_id long, quality int"
    )
    assert [len(bag) for bag in quality.fit_quality_model(docs_df, labels_df)] == [
        len(bag) for bag in full_bags
    ]
    for budget in (1, 200):
        bags = quality.fit_quality_model(docs_df, labels_df, passage_budget=budget)
        assert all(bag.tolist() in full_bags for bag in bags)
        assert budget <= sum(map(len, bags)) < budget + max(map(len, bags))


def test_quality_accuracy_on_held_out_documents(spark, sample):
    scored = queries.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    outcomes = count_held_out_outcomes(
        sample, "quality", {row.doc_id: row.predicted for row in scored}
    )
    assert (
        outcomes[0, 0] >= 5 * outcomes[0, 1] and outcomes[1, 1] >= 30 * outcomes[1, 0]
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(perturb: bool) -> dict:
        docs = [
            (n, prose(n).upper() if n % 3 else prose(n), str(perturb), str(perturb))
            for n in range(40)
        ]
        labels = [
            (n, int((n % 3 == 0) != (perturb and is_held_out(n)))) for n in range(40)
        ]
        (tmp_path / str(perturb)).mkdir()
        corpus_dir = write_corpus(
            tmp_path / str(perturb),
            documents=docs[:: -1 if perturb else 1],
            labels=labels,
        )
        return dict(
            rows(queries.quality_scores(spark, corpus_dir).select("doc_id", "score"))
        )

    assert compute_scores(perturb=False) == pytest.approx(
        compute_scores(perturb=True), abs=1e-12
    )


def test_models_fitted_without_labels_accept_all_documents(spark):
    data = make_edge_case_documents()
    docs_df = documents(spark, data, ["SCORE", "accepted", "label"])
    labels_df = make_df(spark, [(1, None, None)], "doc_id long, quality int, toxic int")
    network = quality.fit_quality_model(docs_df, labels_df)
    scored = quality.score_quality(docs_df, network, threshold=0.5).collect()
    assert Counter((row.score, row.predicted) for row in scored) == {
        (0.5, 1): len(data)
    }
    assert all(
        row.n_passages == max(-(-len((row.text or "").encode().split()) // 64), 1)
        for row in scored
    )
    filtered_df = quality.drop_low_quality(docs_df, network)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(data)
    assert rows(quality.score_quality(documents(spark, []), network)) == []
    assert (
        toxicity.score_severity(docs_df, toxicity.fit_severity(docs_df, labels_df))
        .filter("toxic")
        .isEmpty()
    )
