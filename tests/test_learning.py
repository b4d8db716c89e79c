"""Tests of the ML models: holdout accuracy, data leakage and row coverage on edge-case input."""

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, when

from staylens.learning import bookings, forecast, listings, segments, sentiment
from staylens.plans import models as plans
from staylens.sources.warehouse import ParquetWarehouse
from tests.support import (
    run_duckdb_query,
    assert_rows_equal,
    create_raw_table,
    collect_sorted_rows,
)


def run(plan, tables, *args) -> pd.DataFrame:
    return plan(tables.spark, tables.folder, *args).toArrow().to_pandas()


def area_under_roc(scores, is_positive: pd.Series) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )


def replace_where(df, condition: str, column: str, value):
    return df.withColumn(column, when(expr(condition), value).otherwise(col(column)))


def test_price_model_beats_median_baseline(medium, tmp_path):
    predictions = run(plans.learn_listing_price, medium, str(tmp_path))
    holdout = predictions[predictions.held_out]
    median = predictions[~predictions.held_out].amount.median()
    error = np.log(holdout.predicted / holdout.amount).abs().mean()
    assert error < 0.75 * np.log(median / holdout.amount).abs().mean()
    assert PipelineModel.load(f"{tmp_path}/listing_price/model").stages


def test_price_model_covers_edge_case_listings_without_holdout_leakage(messy, tmp_path):
    predictions_df = listings.predict_prices(messy["listings"], str(tmp_path))
    query = "SELECT listing_id, listing_id % 5 = 0, amount FROM city_listings WHERE amount > 0"
    expected = run_duckdb_query(messy, query)
    assert_rows_equal(
        predictions_df.where("predicted BETWEEN 1e-9 AND 1e9").drop("predicted"),
        expected,
    )
    perturbed_df = replace_where(
        messy["listings"], "id % 5 = 0 AND price = '$100.00'", "price", "$9,999.00"
    )
    rerun_df = listings.predict_prices(perturbed_df, str(tmp_path))
    assert_rows_equal(
        rerun_df.drop("amount"), collect_sorted_rows(predictions_df.drop("amount"))
    )


def test_square_feet_imputation_beats_median_baseline(medium):
    labelled = run(plans.impute_square_feet, medium).dropna()
    holdout = labelled[labelled.id % 5 == 0]
    median = labelled[labelled.id % 5 != 0].known.median()
    error = (holdout.predicted - holdout.known).abs().mean()
    assert error < 0.6 * (median - holdout.known).abs().mean()


def test_square_feet_imputation_covers_every_listing(messy):
    imputed = run(plans.impute_square_feet, messy)
    assert sorted(imputed.id) == sorted(
        id for (id,) in run_duckdb_query(messy, "SELECT id FROM latest_listings")
    )
    assert (
        np.isfinite(np.log(imputed.predicted)).all()
        and (imputed.known.dropna() > 0).all()
    )
    assert imputed.filled.equals(imputed.known.fillna(imputed.predicted))


def test_segmentation_has_low_inertia_and_saves_model(medium, tmp_path):
    assignments = (
        run(plans.segment_listings, medium, str(tmp_path)).set_index("id").segment
    )
    query = """SELECT listing_id, accommodates, bathrooms, bedrooms, beds, ln(amount)
               FROM city_listings WHERE amount > 0"""
    features = pd.DataFrame(run_duckdb_query(medium, query)).set_index(0).dropna()
    assert sorted(assignments.index) == sorted(features.index) and set(
        assignments
    ) == set(range(6))

    scaled = (features - features.mean()) / features.std(ddof=0)
    assignments = assignments[features.index]
    centroids = scaled.groupby(assignments).mean().to_numpy()
    distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )

    saved_centroids = (
        pd.read_parquet(tmp_path / "segment_centres").set_index("segment").sort_index()
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids, abs=0.05)
    scaling = pd.read_parquet(tmp_path / "segment_scaling").set_index("feature")
    assert list(scaling["mean"][list(segments.FEATURES)]) == pytest.approx(
        list(features.mean())
    )


@pytest.mark.parametrize("distinct", [1, 6, 7])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, distinct):
    base_row = {
        "market": "Boston",
        "accommodates": 2,
        "bathrooms": 1.0,
        "bedrooms": 1.0,
        "beds": 1.0,
    }
    prices = [50] * 200 + [50, 51, 52, 53, 54, 55, 9_000][:distinct]
    rows = [
        {**base_row, "id": i, "price": str(price)} for i, price in enumerate(prices)
    ]
    assignments = segments.segment_listings(
        create_raw_table(spark, "listings", rows),
        ParquetWarehouse(spark, str(tmp_path)),
    ).collect()
    assert {row.segment for row in assignments} == set(range(min(distinct, 6)))
    assert len({row.segment for row in assignments if prices[row.id] == 50}) == 1


def test_booking_model_meets_auc_and_calibration_thresholds(medium):
    predictions = run(plans.learn_booking_probability, medium)
    assert area_under_roc(predictions.probability, predictions.booked) >= 0.55
    assert predictions.probability.mean() == pytest.approx(
        predictions.booked.mean(), abs=0.08
    )


def test_booking_model_scores_each_holdout_night_once_without_label_leakage(
    messy, tmp_path
):
    def predict(calendar_df):
        weather = messy.weather_reports()
        return bookings.predict_bookings(
            calendar_df, messy["listings"], weather, str(tmp_path)
        )

    predictions_df = predict(messy["calendar_nights"])
    query = """SELECT listing_id, date, booked
               FROM period_nights JOIN city_listings USING (listing_id)
               WHERE listing_id % 5 = 0"""
    assert_rows_equal(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        run_duckdb_query(messy, query),
    )
    is_available_holdout = "listing_id % 5 = 0 AND available = 't'"
    perturbed_df = replace_where(
        messy["calendar_nights"], is_available_holdout, "available", "f"
    )
    assert_rows_equal(
        predict(perturbed_df).drop("booked"),
        collect_sorted_rows(predictions_df.drop("booked")),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(("flag", "probability"), [("t", 0.0), ("f", 1.0)])
def test_booking_model_handles_single_class_training_data(
    empty, tmp_path, flag, probability
):
    nights = [
        {"listing_id": i, "date": "2016-10-05", "available": flag} for i in (1, 5)
    ]
    predictions_df = bookings.predict_bookings(
        create_raw_table(empty.spark, "calendar_nights", nights),
        create_raw_table(
            empty.spark, "listings", [{"id": i, "market": "Boston"} for i in (1, 5)]
        ),
        empty.weather_reports(),
        str(tmp_path),
    )
    assert_rows_equal(
        predictions_df.select("listing_id", "probability"), [(5, probability)]
    )


def test_price_and_square_feet_use_fallbacks_without_training_data(spark, tmp_path):
    listings_df = create_raw_table(
        spark, "listings", [{"id": 5, "market": "Boston", "price": "$80"}]
    )
    assert_rows_equal(
        listings.predict_prices(listings_df, str(tmp_path)), [(5, True, 80.0, 100.0)]
    )
    assert_rows_equal(
        listings.impute_square_feet(listings_df, str(tmp_path)),
        [(5, None, 700.0, 700.0)],
    )


def test_booking_probability_defaults_to_half_without_training_data(empty, tmp_path):
    night = {"listing_id": 5, "date": "2016-10-05", "available": "f"}
    predictions_df = bookings.predict_bookings(
        create_raw_table(empty.spark, "calendar_nights", [night]),
        create_raw_table(empty.spark, "listings", [{"id": 5, "market": "Boston"}]),
        empty.weather_reports(),
        str(tmp_path),
    )
    assert_rows_equal(predictions_df.select("listing_id", "probability"), [(5, 0.5)])


def test_price_model_handles_outliers_with_single_training_row(spark, tmp_path):
    outlier_features = {
        "accommodates": 2**62,
        "bathrooms": -7.0,
        "beds": 1e300,
        "room_type": "Cave",
    }
    rows = [{"id": 1}, {"id": 5, **outlier_features}]
    listings_df = create_raw_table(
        spark, "listings", [{**row, "market": "Boston", "price": "$80"} for row in rows]
    )
    predictions_df = listings.predict_prices(listings_df, str(tmp_path))
    assert_rows_equal(predictions_df.select("id", "predicted"), [(1, 80.0), (5, 80.0)])


def test_forecast_beats_historical_mean_baseline(medium):
    forecasts = run(plans.forecast_occupancy, medium)
    query = """SELECT market, avg(booked::INT)
               FROM period_nights JOIN city_listings USING (listing_id)
               WHERE date <= '2016-12-05' GROUP BY market"""
    historical_mean = forecasts.market.map(dict(run_duckdb_query(medium, query)))
    assert len(forecasts) == 56
    error = (forecasts.forecast - forecasts.actual).abs().mean()
    assert error < min(0.1, (historical_mean - forecasts.actual).abs().mean())


def test_forecast_has_no_lookahead_leakage(messy):
    forecast_df = forecast.forecast_occupancy(
        messy["calendar_nights"], messy["listings"]
    )
    query = """SELECT market, date, avg(booked::INT) FROM period_nights
               JOIN city_listings USING (listing_id) WHERE date > '2016-12-05' GROUP BY ALL"""
    assert_rows_equal(
        forecast_df.na.drop().drop("forecast"), run_duckdb_query(messy, query)
    )
    perturbed_df = replace_where(
        messy["calendar_nights"], "date > '2016-12-05'", "available", "f"
    )
    rerun_df = forecast.forecast_occupancy(perturbed_df, messy["listings"])
    assert_rows_equal(
        rerun_df.drop("actual"), collect_sorted_rows(forecast_df.drop("actual"))
    )


def test_forecast_handles_single_training_row(spark):
    night = {"listing_id": 1, "date": "2016-10-05", "available": "f"}
    forecast_df = forecast.forecast_occupancy(
        create_raw_table(spark, "calendar_nights", [night]),
        create_raw_table(spark, "listings", [{"id": 1, "market": "Boston"}]),
    )
    assert_rows_equal(forecast_df.drop("date"), [("Boston", None, 1.0)] * 28)


def test_classifier_beats_majority_class_baseline(medium):
    holdout = run(plans.learn_sentiment_classifier, medium).query(
        "origin == 'held_out'"
    )
    is_correct = holdout.actual == holdout.predicted
    assert is_correct.mean() > holdout.actual.value_counts(normalize=True).max()
    assert is_correct.groupby(holdout.actual).mean().mean() >= 0.55


def test_classifier_labels_every_review_without_holdout_leakage(messy, tmp_path):
    labelled_df = messy["labelled_reviews"]
    predictions_df = sentiment.classify_reviews(
        labelled_df, messy["reviews"], str(tmp_path)
    )
    query = """SELECT 'held_out', id, sentiments FROM labelled_reviews WHERE id % 5 = 0
               UNION ALL SELECT 'unlabelled', id, NULL FROM reviews"""
    assert_rows_equal(
        predictions_df.where("predicted IS NOT NULL").drop("predicted"),
        run_duckdb_query(messy, query),
    )
    perturbed_df = replace_where(labelled_df, "id % 5 = 0", "sentiments", "unheard of")
    rerun_df = sentiment.classify_reviews(perturbed_df, messy["reviews"], str(tmp_path))
    assert_rows_equal(
        rerun_df.drop("actual"), collect_sorted_rows(predictions_df.drop("actual"))
    )


def test_learned_valences_separate_positive_and_negative_reviews(medium):
    additions = run(plans.learn_lexicon_additions, medium)
    valences = dict(zip(additions.token, additions.valence))
    query = """SELECT coalesce(comments, ''), sentiments = 'positive' FROM labelled_reviews
               WHERE id % 5 = 0 AND sentiments <> 'neutral'"""
    comments, is_positive = zip(*run_duckdb_query(medium, query))
    scores = [
        sum(
            valences.get(token, 0)
            for token in set(regex.findall(r"\p{L}+", text.lower()))
        )
        for text in comments
    ]
    assert area_under_roc(scores, pd.Series(is_positive)) >= 0.7


def test_lexicon_additions_match_frequent_out_of_vocabulary_tokens(tables):
    query = r"""
        SELECT token, count(DISTINCT id) AS n
        FROM (SELECT id, lower(unnest(regexp_extract_all(comments, '\p{L}{2,}'))) AS token
              FROM labelled_reviews WHERE id % 5 <> 0)
        ANTI JOIN sentiment_lexicon USING (token) ANTI JOIN sentiment_modifiers USING (token)
        GROUP BY token HAVING n >= 10"""
    additions_df = plans.learn_lexicon_additions(tables.spark, tables.folder)
    assert_rows_equal(
        additions_df.where("valence BETWEEN -4 AND 4").drop("valence"),
        run_duckdb_query(tables, query),
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.learn_listing_price,
        plans.impute_square_feet,
        plans.segment_listings,
        plans.learn_booking_probability,
        plans.forecast_occupancy,
        plans.learn_sentiment_classifier,
    ],
)
def test_empty_input_returns_no_predictions(empty, plan):
    assert plan(empty.spark, empty.folder).collect() == []
