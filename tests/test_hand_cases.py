"""Small hand-computed cases for the operators' edge behaviour."""

import math

import pytest

from reelrank.operators import classify, features, profile, recommend
from reelrank.operators.recommend import Factors


def approx(x, y, tol=1e-6):
    return abs(x - y) <= tol


def test_release_years_mean_and_ages(spark):
    films = spark.createDataFrame(
        [(1, "01-Jan-1995"), (2, "01-Jan-1990"), (3, ""), (4, "unknown"), (5, "95"), (6, None), (7, "1995-09-13")],
        "item_id long, release_date string",
    )
    years = {r.item_id: r.release_year for r in profile.known_years(films).collect()}
    assert years == {1: 1995, 2: 1990}
    mean = profile.mean_release_year(films).collect()[0][0]
    assert mean == 1992.5
    ages = {r.age: r.n_films for r in profile.item_age_distribution(films).collect()}
    assert ages == {3.0: 1, 5.5: 5, 8.0: 1}


def test_page_line_parse_and_clip(spark):
    line = "\t".join(['"u"', '"7"', '"x"', '"news"', '"0.5"', '"?"', '"-1"'] + ['"0"'] * 19 + ['"1"'])
    short = '"u"\t"7"\t"x"'
    bad = line.replace('"0.5"', '"n/a"')
    lines = spark.createDataFrame([(1, line), (2, short), (3, bad), (4, "")], "line_id long, line string")
    ex = features.page_examples(lines).collect()
    assert len(ex) == 1 and ex[0].category == "news" and ex[0].label == 1.0
    assert ex[0].features[:3] == [0.5, 0.0, -1.0] and len(ex[0].features) == 22
    clipped = features.clip_negative(features.page_examples(lines)).collect()[0].features
    assert clipped[:3] == [0.5, 0.0, 0.0]
    reasons = {r.line_id: r.reason for r in features.page_quarantine(lines).collect()}
    assert reasons == {2: "wrong field count", 3: "measure not a number", 4: "wrong field count"}


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "id int, features array<double>")
    out = {r.id: r.features for r in features.standardize(df).collect()}
    assert out == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def test_item_cosine_zero_vector(spark):
    items = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0]), (4, [0.0, 0.0])], "item_id long, features array<double>"
    )
    got = {r.item_id: r.cosine for r in recommend.item_cosine(items, 1).collect()}
    assert got[1] == 1.0 and approx(got[2], 0.707107) and got[3] == -1.0 and got[4] is None
    top = recommend.similar_items_for_all(items, 2).collect()
    assert {(r.item_id, r.rank, r.other_item_id) for r in top if r.item_id == 1} == {(1, 1, 2), (1, 2, 3)}
    assert not [r for r in top if r.item_id == 4 or r.other_item_id == 4]


def test_single_gradient_steps(spark):
    df = spark.createDataFrame([([1.0, 0.0], 1.0), ([0.0, 1.0], 0.0)], "features array<double>, label double")
    lw = classify.gradient_descent(df, "logistic", steps=1)
    sw = classify.gradient_descent(df, "hinge", steps=1)
    assert approx(lw[0], 0.25) and approx(lw[1], -0.25)
    assert approx(sw[0], 0.5) and approx(sw[1], -0.5)


def test_naive_bayes_closed_form(spark):
    df = spark.createDataFrame(
        [([2.0, 0.0], 0.0), ([1.0, 1.0], 0.0), ([0.0, 3.0], 1.0)], "features array<double>, label double"
    )
    nb = {r.label: r for r in classify.naive_bayes(df).collect()}
    assert approx(math.exp(nb[0.0].log_prior), 3 / 5) and approx(math.exp(nb[1.0].log_prior), 2 / 5)
    assert [round(math.exp(t), 6) for t in nb[0.0].theta] == [round(2 / 3, 6), round(1 / 3, 6)]
    assert [round(math.exp(t), 6) for t in nb[1.0].theta] == [round(1 / 5, 6), round(4 / 5, 6)]


def test_top_k_ties_and_exclusions(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])], "user_id long, features array<double>")
    items = spark.createDataFrame(
        [(10, [1.0, 0.0]), (11, [1.0, 5.0]), (12, [2.0, 0.0]), (13, [1.0, -1.0])], "item_id long, features array<double>"
    )
    f = Factors(users, items)
    top = recommend.top_k_for_users(f, 3).where("user_id = 1").orderBy("rank").collect()
    assert [r.item_id for r in top] == [12, 10, 11]
    seen = spark.createDataFrame([(1, 12)], "user_id long, item_id long")
    unseen = recommend.top_k_for_users(f, 3, exclude=seen).where("user_id = 1").orderBy("rank").collect()
    assert [r.item_id for r in unseen] == [10, 11, 13]
    zero = recommend.top_k_for_users(f, 2).where("user_id = 2").orderBy("rank").collect()
    assert [r.item_id for r in zero] == [10, 11]


def test_ml_solver_fits_and_separates(spark):
    df = spark.createDataFrame(
        [([1.0, 0.2], 1.0), ([0.9, -0.1], 1.0), ([-1.0, 0.1], 0.0), ([-0.8, -0.3], 0.0)],
        "features array<double>, label double",
    )
    for loss in ("logistic", "hinge"):
        w = classify.fit_linear(df, loss, solver="ml")
        acc = classify.accuracy(classify.linear_predictions(df, w)).collect()[0].accuracy
        assert len(w) == 2 and acc == 1.0
    assert classify.fit_linear(df, "logistic") == classify.gradient_descent(df, "logistic")


def test_factor_lookup_many(spark):
    items = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [3.0])], "item_id long, features array<double>")
    ids = spark.createDataFrame([(1,), (3,), (3,), (9,)], "item_id long")
    assert sorted(r.item_id for r in recommend.factor_lookup_many(items, ids).collect()) == [1, 3]
