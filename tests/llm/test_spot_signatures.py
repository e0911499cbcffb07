"""Test spot signature extraction and matching against pairwise Jaccard similarity on sets of word tuples."""

from __future__ import annotations

from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import size

from orderloom.llm.spot_matching import cluster_by_signatures
from orderloom.llm.spot_signatures import (
    SpotRule,
    add_signatures,
    serialize_signatures,
    compare_texts,
)
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    replace_random_words,
    prose,
)
from tests.support import assert_same_rows, components, executed_plan, make_df, rows


def reference_signatures(text: str | None, rule: SpotRule = SpotRule()) -> set:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    anchors = set(rule.anchors)

    def build_chain(next_words: list[str]) -> tuple:
        return tuple(next_words[rule.spacing - 1 :: rule.spacing][: rule.chain_length])

    contexts = (
        (word, [w for w in words[n : n + 60] if w not in anchors])
        for n, word in enumerate(words)
    )
    signatures = {
        (word, *build_chain(context))
        for word, context in contexts
        if word in anchors and context
    }
    return (
        signatures
        or {(word, *build_chain(words[n + 1 :])) for n, word in enumerate(words)}
        or {text or ""}
    )


def reference_jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_boilerplate_without_stop_words_does_not_change_signatures(spark):
    article = "The cat sat quietly on a warm mat, and the dog slept outside."
    texts = [
        article,
        f"Home | Sport | Login\n{article.upper()}\nContact Imprint",
        article.replace("cat", "hen"),
    ]
    signatures_df = add_signatures(documents(spark, enumerate(texts))).orderBy("doc_id")
    original, with_boilerplate, edited = (
        row[0]
        for row in signatures_df.select(serialize_signatures("signatures")).collect()
    )
    assert original == with_boilerplate != edited and original.count(",") == 4


@pytest.mark.parametrize(
    "rule", [SpotRule(), SpotRule(("the", "of"), chain_length=3, spacing=2)]
)
def test_similarities_are_exact_and_pruning_has_no_false_negatives(spark, rule):
    text = prose(1, 300)
    candidates = [
        None,
        "",
        text,
        text[:900],
        text[:1500],
        prose(2),
        *(replace_random_words(text, 1, n) for n in (1, 10, 20, 40)),
    ]
    pairs = [
        *((text, other) for other in candidates),
        (None, ""),
        ("?", "!"),
        ("x y z", "x y z w"),
        ("of the", "of the"),
    ]
    similarity_df = compare_texts(
        make_df(spark, pairs, "text string, draft string"), ["draft"], rule=rule
    )
    for row in similarity_df.collect():
        expected = reference_jaccard(
            reference_signatures(row.text, rule), reference_signatures(row.draft, rule)
        )
        assert (row.near_draft, row.duplicates_draft) == (
            pytest.approx(expected),
            expected >= 0.8,
        )
    plan = executed_plan(similarity_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_similarity_threshold_is_inclusive(spark):
    text = "the a1 a2 the b1 b2 the c1 c2 the d1 d2"
    similarity_df = compare_texts(
        make_df(spark, [(text, text + " the e1 e2")], "text string, longer string"),
        ["longer"],
    )
    assert rows(similarity_df.select("near_longer", "duplicates_longer")) == [
        (0.8, True)
    ]


def test_add_signatures_handles_edge_case_documents(spark):
    data = make_edge_case_documents()
    signatures_df = add_signatures(documents(spark, data, ["Signatures"]))
    sizes_df = signatures_df.withColumn("signatures", size("signatures"))
    assert_same_rows(
        rows(sizes_df),
        [
            (doc_id, text, None, len(reference_signatures(text)))
            for doc_id, text in data
        ],
    )
    assert rows(add_signatures(documents(spark, []))) == []


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_clusters_match_all_pairs_comparison(spark, threshold):
    articles = [prose(seed, 80 + 20 * seed) for seed in range(10, 14)]
    variants = [
        replace_random_words(article, n, 1 + n)[: len(article) - 25 * n]
        for article in articles
        for n in range(22)
    ]
    data = [
        *make_edge_case_documents(),
        *enumerate((text + " " + prose(99, 12) for text in variants), 100),
    ]
    signatures = [reference_signatures(text) for _, text in data]
    edges = [
        (a, b)
        for a, b in combinations(range(len(data)), 2)
        if reference_jaccard(signatures[a], signatures[b]) >= threshold
    ]
    expected = [
        (data[i][0], min(data[j][0] for j in component if data[j][0] is not None))
        for component in components(range(len(data)), edges)
        for i in component
    ]
    assert_same_rows(
        rows(
            cluster_by_signatures(documents(spark, data, ["set_id", "root"]), threshold)
        ),
        expected,
    )


def test_empty_input_produces_no_clusters(spark):
    assert rows(cluster_by_signatures(documents(spark, []))) == []
