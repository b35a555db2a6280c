"""Page parsing, features and classifiers against their DuckDB statements."""

import pytest

from reelrank.plans import pages
from reelrank.plans.common import load_sql
from tests.compare import assert_same, data_dir, duck

JOBS = {
    "load_labeled_pages": pages.load_labeled_pages,
    "category_index": pages.category_index,
    "one_hot": pages.one_hot,
    "assemble_features": pages.assemble_features,
    "standardize": pages.standardize,
    "column_summary": pages.column_summary,
    "clip_negative": pages.clip_negative,
    "naive_bayes": pages.naive_bayes,
    "logistic_regression": pages.logistic_regression,
    "predict_labels": pages.predict_labels,
    "page_classifier": pages.page_classifier,
    "area_under_roc": pages.area_under_roc,
    "area_under_pr": pages.area_under_pr,
    "linear_svm": pages.linear_svm,
    "scaled_logistic_report": pages.scaled_logistic_report,
}


def test_decision_tree_invariants(spark):
    folder = data_dir("sf0.01")
    out = pages.decision_tree(spark, folder)
    n_examples = pages.examples_of(spark, folder).count()
    rows = out.collect()
    assert len(rows) == n_examples == len({r.line_id for r in rows})
    assert {r.prediction for r in rows} <= {0.0, 1.0}
    correct = sum(r.prediction == r.label for r in rows)
    positives = sum(r.label == 1.0 for r in rows)
    assert correct >= max(positives, n_examples - positives)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparison(spark, scale):
    """SQL states the rows of all models but the tree."""
    folder = data_dir(scale)
    found = pages.classifier_comparison(spark, folder).cache()
    assert_same(found.where("model <> 'decision_tree'"), duck(folder), load_sql("classifier_comparison"))
    (tree,) = found.where("model = 'decision_tree'").collect()
    examples = [r.label for r in pages.examples_of(spark, folder).select("label").collect()]
    assert 0.5 <= tree.area_under_roc <= 1.0 and sum(examples) / len(examples) <= tree.area_under_pr <= 1.0
