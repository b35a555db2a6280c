"""Jobs over the labelled page file: parsing, features and classifiers.

The page classifier is: parse lines, index categories in code-point order,
one-hot the category, append the 22 measures, standardize every column, fit
ten logistic gradient steps from zero, predict 1 when w.x > 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import classify, crossval, features, metrics
from reelrank.operators.indexing import with_position
from reelrank.session import fresh_path
from reelrank.sources.tables import read_members, read_page_lines

N_FOLDS = 5


def examples_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.page_examples(read_page_lines(spark, data_dir))


@dataclass
class PageClassifier:
    """The fitted pieces: category dictionary, scaler row and weights."""

    categories: DataFrame  # value, idx
    scaler: DataFrame  # mean, std arrays
    weights: list[float]

    def encode(self, examples: DataFrame) -> DataFrame:
        assembled = features.assemble(examples, self.categories)
        return features.apply_scaler(assembled, self.scaler)

    def predict(self, examples: DataFrame) -> DataFrame:
        return classify.linear_predictions(self.encode(examples), self.weights)

    def save(self, path: str) -> None:
        spark = self.categories.sparkSession
        self.categories.write.mode("overwrite").parquet(f"{path}/categories")
        self.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
        classify.weights_frame(spark, self.weights).write.mode("overwrite").parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PageClassifier:
        """A classifier written by ``save``; its weights are as many as its features."""
        weights = spark.read.parquet(f"{path}/weights").orderBy("idx").collect()
        categories, scaler = (spark.read.parquet(f"{path}/{name}") for name in ("categories", "scaler"))
        return cls(categories, scaler, [row.weight for row in weights])


def fit_page_classifier(examples: DataFrame) -> PageClassifier:
    """Fit category index, scaler and ten logistic steps on ``examples``."""
    categories = features.value_dictionary(examples, "category").cache()
    assembled = features.assemble(examples, categories)
    scaler = features.fit_scaler(assembled).cache()
    scaled = features.apply_scaler(assembled, scaler)
    weights = classify.gradient_descent(scaled, "logistic")
    return PageClassifier(categories, scaler, weights)


def load_labeled_pages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the raw page file into a training table; unparseable lines quarantined.

    Writes ``<out>/examples`` and ``<out>/quarantine`` (overwritten on rerun)
    and returns the written training table.
    """
    out = out_path or fresh_path(spark, "labeled_pages")
    lines = read_page_lines(spark, data_dir)
    features.page_quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    features.page_examples(lines).write.mode("overwrite").parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples").select("line_id", "url", "category", "features", "label")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based dictionaries of page categories and member occupations."""
    return features.category_index(examples_of(spark, data_dir), read_members(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's category as a 1-of-K vector with no level dropped."""
    ex = examples_of(spark, data_dir)
    return features.one_hot(ex, features.value_dictionary(ex, "category")).select(
        "line_id", "category", "one_hot"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category block followed by the 22 measures."""
    ex = examples_of(spark, data_dir)
    return features.assemble(ex, features.value_dictionary(ex, "category")).select(
        "line_id", "label", "features"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled page vectors standardized column by column."""
    ex = examples_of(spark, data_dir)
    assembled = features.assemble(ex, features.value_dictionary(ex, "category"))
    return features.standardize(assembled).select("line_id", "label", "features")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-measure count, mean, variance, extremes, non-zeros and norms."""
    return features.column_stats(examples_of(spark, data_dir))


def clip_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page measures with negatives replaced by zero."""
    return features.clip_negative(examples_of(spark, data_dir)).select("line_id", "label", "features")


def page_classifier(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Train the page classifier end to end and report training accuracy.

    Quarantined lines and the fitted category index, scaler and weights are
    written under ``out_path`` (a fresh folder under the checkpoint root by default).
    """
    out = out_path or fresh_path(spark, "page_classifier")
    lines = read_page_lines(spark, data_dir)
    features.page_quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    ex = features.page_examples(lines).cache()
    model = fit_page_classifier(ex)
    model.save(f"{out}/model")
    return classify.accuracy(model.predict(ex))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page classifier's weights: category block, then the 22 measures."""
    model = fit_page_classifier(examples_of(spark, data_dir).cache())
    return classify.weights_frame(spark, model.weights)


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed page with the page classifier's margin and 0/1 prediction."""
    ex = examples_of(spark, data_dir).cache()
    model = fit_page_classifier(ex)
    return model.predict(ex).select("line_id", "label", "margin", "prediction")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the page classifier's real-valued margins on its examples."""
    scored = predict_labels(spark, data_dir)
    return metrics.area_under_roc(scored, "margin", "label")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area of the page classifier's real-valued margins on its examples."""
    scored = predict_labels(spark, data_dir)
    return metrics.area_under_pr(scored, "margin", "label")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss weights on the raw measures after ten steps, L2 0.01."""
    w = classify.gradient_descent(examples_of(spark, data_dir), "hinge")
    return classify.weights_frame(spark, w)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes priors and log-probabilities on clipped measures."""
    return classify.naive_bayes(features.clip_negative(examples_of(spark, data_dir)))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 entropy tree on the raw measures; each page's predicted label."""
    _, scored = classify.decision_tree(examples_of(spark, data_dir))
    return scored.select("line_id", "label", "prediction")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR and ROC areas of logistic, SVM, naive Bayes and decision-tree 0/1 predictions."""
    ex = examples_of(spark, data_dir).cache()
    w_logistic, w_svm = classify.gradient_descent_many(ex, ["logistic", "hinge"])
    logistic = classify.linear_predictions(ex, w_logistic)
    svm = classify.linear_predictions(ex, w_svm)
    clipped = features.clip_negative(ex)
    nb = classify.naive_bayes_predictions(clipped, classify.naive_bayes(clipped))
    _, tree = classify.decision_tree(ex)
    rows = []
    for name, scored in (("logistic", logistic), ("svm", svm), ("naive_bayes", nb), ("decision_tree", tree)):
        rows.append(
            metrics.binary_areas(scored, "prediction", "label").select(
                F.lit(name).alias("model"), "area_under_pr", "area_under_roc"
            )
        )
    return reduce(DataFrame.unionByName, rows)


def scaled_logistic_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Summarize and standardize the measures, fit logistic steps, report accuracy and areas.

    The per-measure column summary used for scaling is written to ``out_path``.
    """
    out = out_path or fresh_path(spark, "scaled_logistic")
    ex = examples_of(spark, data_dir).cache()
    features.column_stats(ex).write.mode("overwrite").parquet(f"{out}/column_summary")
    summary = spark.read.parquet(f"{out}/column_summary")
    scaled = features.apply_scaler(ex, features.fit_scaler(ex, stats=summary)).cache()
    scored = classify.linear_predictions(scaled, classify.gradient_descent(scaled, "logistic"))
    acc = classify.accuracy(scored).select("accuracy")
    return acc.crossJoin(metrics.binary_areas(scored, "prediction", "label"))


def page_classifier_cv(spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Held-out accuracy per fold; index, scaler and weights fit on training folds only.

    Examples are numbered by line_id into contiguous folds; all folds are
    fitted together (see ``reelrank.operators.crossval``).
    """
    ex = examples_of(spark, data_dir)
    n = ex.count()
    numbered = with_position(ex, ["line_id"], "_seq").withColumn(
        "fold", (F.floor(F.col("_seq") * n_folds / F.lit(max(n, 1))) + 1).cast("int")
    )
    return crossval.fold_accuracy(numbered, n_folds)


def score_new_pages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit and save the classifier on the first four fifths of the lines, then load it and label the rest.

    The new pages' own labels are not read.  Writes ``<out>/model``, ``<out>/quarantine``
    (new lines that can't be scored, with the reason) and ``<out>/scores``, and returns the scores.
    """
    out = out_path or fresh_path(spark, "scored_pages")
    lines = with_position(read_page_lines(spark, data_dir), ["line_id"], "_place")
    is_history = (F.col("_place") + 1) * 5 <= lines.count() * 4
    history = features.page_examples(lines.where(is_history)).cache()
    fit_page_classifier(history).save(f"{out}/model")
    history.unpersist()

    new = lines.where(~is_history)
    features.page_quarantine(new, labelled=False).write.mode("overwrite").parquet(f"{out}/quarantine")
    scored = PageClassifier.load(spark, f"{out}/model").predict(features.page_examples(new, labelled=False))
    scored.select("line_id", "url", "margin", "prediction").write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
