from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import documents, sort_rows, generate_text, run_sql, split_words
from tests.support import rows
from tickframe.llm import plans
from tickframe.llm.quality import (
    LabelingRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
)

CLEAN_DOCS = [(i, generate_text(i, 30 + i)) for i in range(100)]
# Synthetic low-quality text: symbol-heavy, all-caps, pipe-delimited and with repeated words.
LOW_QUALITY_DOCS = [
    (200 + 10 * kind + i, " ".join(map(corrupt_word, generate_text(i, 60).split())))
    for kind, corrupt_word in enumerate(
        [
            "{}###".format,
            lambda word: f"{word.upper()}!!",
            "{} |".format,
            "{0} {0} {0}".format,
        ]
    )
    for i in range(5)
]
EDGE_CASE_DOCS = [
    (300, None),
    (301, ""),
    (302, " \t\n\x0b\x0c\r\n \n"),
    (303, "a\xa0b\x1cc d e 🙂 <f>"),
    (304, "x y\n\nx y\nx y\r\n x y\n \n \nx y"),
    (305, "a a a a a a"),
    (306, "a b c d e " + generate_text(1, 40) + " a b c d e"),
    (307, "a b c d e " + generate_text(1, 39) + " a b c d e"),
    (308, generate_text(2, 150_000) + "\n" + generate_text(2, 50)),
    (None, generate_text(3, 10)),
    (309, generate_text(4, 9)),
    CLEAN_DOCS[0],
]


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force_and_only_low_quality_docs_are_dropped(spark):
    docs = documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    scored = score_quality(docs).collect()
    expected = [
        (doc_id, *reference_base_metrics(text))
        for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS
    ]
    assert sort_rows(row[:7] for row in scored) == sort_rows(expected)
    kept_ids = {row.doc_id for row in scored if row.kept}
    assert kept_ids == {*range(100), 306, 308, None}
    assert rows(drop_low_quality(docs)) == [
        row for row in rows(docs) if row[0] in kept_ids
    ]


@pytest.mark.parametrize(
    "table, verdict", [(CLEAN_DOCS, True), (LOW_QUALITY_DOCS[:15], False)]
)
def test_single_class_corpus_gets_uniform_predictions(spark, table, verdict):
    assert {row.kept for row in score_quality(documents(spark, table)).collect()} == {
        verdict
    }


def test_label_model_recovers_accuracies_unsupervised_and_beats_all_must_pass_baseline(
    spark,
):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.97])
    accuracy_on_bad = np.array([0.9, 0.8, 0.6, 0.45, 0.7])
    is_good = rng.random(20_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    metrics_pdf = pd.DataFrame(votes, columns=list("abcde")).assign(
        n_words=100, good=is_good
    )
    metrics_df = spark.createDataFrame(metrics_pdf)

    model = fit_label_model(
        metrics_df,
        [LabelingRule(name, f"{name} > 0", f"{name} < 0") for name in "abcde"],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.06)
    n_errors = metrics_df.where((model.probability() >= 0.5) != metrics_df.good).count()
    assert n_errors < 0.2 * ((votes >= 0).all(axis=1) != is_good).sum()


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = run_sql(
        sample_dir, "SELECT doc_id, quality AS label FROM labels"
    ).to_pandas()
    scored_pdf = plans.document_quality(spark, sample_dir).toPandas().merge(labels)
    keep_rate = scored_pdf[~scored_pdf.base_failed].groupby("label").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05
