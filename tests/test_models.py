"""Validate models against holdout data and closed-form solutions."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from martwright.plans import predictions
from martwright.plans.common_sql import (
    ORDER_TIMELINES,
    finite_or_null,
    qualify_first_per_key,
    qualify_last_per_key,
)
from martwright.plans.places import cluster_delivery_zones
from martwright.schemas import DELIVERY, ESTIMATE, PURCHASE
from tests.odd_extracts import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_sample_folder,
    write_extracts,
)

OUTCOMES_SQL = f"""
SELECT order_id, delta_date, if(order_status = 'delivered' AND d >= p, (epoch(d) - epoch(p)) / 86400, NULL) AS days,
       if(order_status = 'delivered', d::DATE > e::DATE, NULL) AS is_late
FROM ({ORDER_TIMELINES}) {qualify_last_per_key("order_id")}
"""


def held_out(source, label_col):
    return collect_sorted_rows(
        run_sql(
            f"SELECT order_id, {label_col} FROM ({OUTCOMES_SQL}) WHERE delta_date IS NOT NULL",
            source,
        )
    )


def test_predicts_duration_and_late_risk_for_every_holdout_order(spark, source):
    durations = collect_sorted_rows(predictions.predict_delivery_days(spark, source))
    assert_same_rows([row[:2] for row in durations], held_out(source, "days"))
    assert all(0 <= predicted < np.inf for _, _, predicted in durations)
    risks = collect_sorted_rows(predictions.predict_late_delivery(spark, source))
    assert [row[:2] for row in risks] == held_out(source, "is_late")
    assert all(0 <= risk <= 1 for _, _, risk in risks)


def test_duration_model_beats_median_baseline(spark, sample, tmp_path):
    scored_pdf = (
        predictions.predict_delivery_days(spark, sample, str(tmp_path))
        .dropna()
        .toPandas()
    )
    [(median,)] = collect_sorted_rows(
        run_sql(
            f"SELECT median(days) FROM ({OUTCOMES_SQL}) WHERE delta_date IS NULL",
            sample,
        )
    )
    assert (scored_pdf.predicted_days - scored_pdf.actual_days).abs().mean() <= 0.9 * (
        scored_pdf.actual_days - median
    ).abs().mean()
    assert (tmp_path / "version=1" / "stages").is_dir()


def test_late_delivery_model_meets_auc_threshold(spark):
    scored_pdf = (
        predictions.predict_late_delivery(spark, get_sample_folder("sf0.1"))
        .dropna()
        .toPandas()
    )
    late_scores, on_time_scores = (
        scored_pdf.late_risk[scored_pdf.is_late == label].to_numpy()
        for label in (True, False)
    )
    assert (late_scores[:, None] > on_time_scores).mean() >= 0.7


@pytest.mark.parametrize("n_initial", [0, 1, 3])
def test_delivery_models_handle_empty_or_tiny_training_set(spark, tmp_path, n_initial):
    order = {
        "order_status": "delivered",
        PURCHASE: "2024-01-01 00:00:00",
        DELIVERY: "2024-01-04 00:00:00",
    }
    orders = [
        order | {"order_id": str(i), ESTIMATE: "2024-01-09 00:00:00"}
        for i in range(n_initial)
    ]
    source = write_extracts(
        tmp_path,
        raw_orders=[*orders, {"order_id": "new", "delta_date": date(2024, 2, 1)}],
    )
    [(_, _, days)] = collect_sorted_rows(
        predictions.predict_delivery_days(spark, source)
    )
    [(_, _, risk)] = collect_sorted_rows(
        predictions.predict_late_delivery(spark, source)
    )
    assert (days, risk) == (pytest.approx((3, 0)) if n_initial else (None, None))


def test_freight_model_matches_ordinary_least_squares(spark, source):
    sql = f"""
        SELECT 1.0::DOUBLE, {finite_or_null("price")}, {finite_or_null("product_weight_g")}, {finite_or_null("freight_value")}
        FROM raw_items i LEFT JOIN (FROM raw_products {qualify_first_per_key("product_id")}) USING (product_id) ORDER BY i.src_pos
    """
    items = run_sql(sql, source).to_pandas().to_numpy()
    valid_mask = ~np.isnan(items).any(axis=1)
    result_pdf = (
        predictions.fit_freight_model(spark, source).orderBy("src_pos").toPandas()
    )
    assert result_pdf.expected_freight.notna().tolist() == valid_mask.tolist()
    assert not result_pdf.is_suspect[~valid_mask].any()
    if valid_mask.any():
        predictors = items[valid_mask, :3]
        freight = items[valid_mask, 3]
        fitted = predictors @ np.linalg.lstsq(predictors, freight)[0]
        assert result_pdf.expected_freight[valid_mask].to_numpy() == pytest.approx(
            fitted, rel=1e-9
        )
        residuals = freight - fitted
        assert (
            result_pdf.is_suspect[valid_mask].tolist()
            == (residuals > 3 * np.sqrt((residuals**2).mean())).tolist()
        )


def test_freight_model_handles_constant_weight(spark, tmp_path):
    items = [
        {"product_id": "p", "price": price, "freight_value": 1 + 2 * price}
        for price in (1.0, 2.0, 4.0)
    ]
    source = write_extracts(
        tmp_path,
        raw_items=items,
        raw_products=[{"product_id": "p", "product_weight_g": 0.1}],
    )
    actual = predictions.fit_freight_model(spark, source).orderBy("src_pos").collect()
    assert [row.expected_freight for row in actual] == pytest.approx([3, 5, 9])


def test_freight_model_handles_extreme_prices(spark, tmp_path):
    items = [
        {"product_id": "p", "price": price, "freight_value": price / 1e199}
        for price in (0.0, 1e200, 3e200)
    ]
    source = write_extracts(
        tmp_path,
        raw_items=items,
        raw_products=[{"product_id": "p", "product_weight_g": 1e200}],
    )
    actual = predictions.fit_freight_model(spark, source).orderBy("src_pos").collect()
    assert [row.expected_freight for row in actual] == pytest.approx(
        [0, 10, 30], abs=1e-9
    )


def test_category_encoding_has_no_collisions(spark, tmp_path):
    products = [
        {
            "product_category_name": f"c{n}",
            "product_weight_g": 10.0 if n % 2 else 1000.0,
        }
        for n in range(600)
    ]
    result_pdf = predictions.impute_product_weight(
        spark, write_extracts(tmp_path, raw_products=products * 40)
    ).toPandas()
    assert (
        (result_pdf.predicted_weight_g / result_pdf.known_weight_g)
        .between(0.8, 1.25)
        .all()
    )


def test_imputes_missing_weights_and_preserves_known_weights(spark, source):
    result_df = predictions.impute_product_weight(spark, source)
    known_weights_sql = f"SELECT src_pos, if(product_weight_g > 0, {finite_or_null('product_weight_g')}, NULL) FROM raw_products"
    assert collect_sorted_rows(
        result_df.select("src_pos", "known_weight_g")
    ) == collect_sorted_rows(run_sql(known_weights_sql, source))
    for row in result_df.collect():
        assert 0 < row.predicted_weight_g < np.inf
        assert row.filled_weight_g == (row.known_weight_g or row.predicted_weight_g)


def test_weight_model_beats_median_baseline(spark, sample):
    result_pdf = (
        predictions.impute_product_weight(spark, sample)
        .dropna(subset="known_weight_g")
        .toPandas()
    )
    known_weights = result_pdf.known_weight_g
    assert (result_pdf.predicted_weight_g - known_weights).abs().mean() <= 0.6 * (
        known_weights - known_weights.median()
    ).abs().mean()


@pytest.mark.parametrize("n_products", [2, 100])
def test_weight_model_has_no_target_leakage(spark, tmp_path, n_products):
    products = generate_edge_case_rows(seed=2)["raw_products"][: n_products - 1]
    other_products = [
        row | {"product_weight_g": 50.0 + index} for index, row in enumerate(products)
    ]

    def predict(weight):
        target_product = other_products[0] | {"src_pos": -1, "product_weight_g": weight}
        source = write_extracts(
            tmp_path / str(weight), raw_products=[target_product, *other_products]
        )
        return (
            predictions.impute_product_weight(spark, source)
            .where("src_pos = -1")
            .first()
            .predicted_weight_g
        )

    assert predict(1.0) == pytest.approx(predict(1e9), rel=1e-9)


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_zones_are_compact_and_consistent(spark, request, folder):
    source = request.getfixturevalue(folder)
    in_bounds_sql = """
        SELECT src_pos, if(geolocation_lat > 5, -geolocation_lat, geolocation_lat) AS lat, -abs(geolocation_lng) AS lng
        FROM raw_geolocation WHERE lat BETWEEN -33 AND 5 AND lng BETWEEN -73 AND -34
    """
    clustered_df = cluster_delivery_zones(spark, source)
    assert collect_sorted_rows(
        clustered_df.select(clustered_df.columns[:3])
    ) == collect_sorted_rows(run_sql(in_bounds_sql, source))

    result_pdf = clustered_df.toPandas()
    points = result_pdf[["geolatitud", "geolongitud"]]
    assigned_centroids = result_pdf[["zone_lat", "zone_lng"]].to_numpy()
    assert set(result_pdf.zone) == set(range(20))
    assigned_sq_distances = ((points.to_numpy() - assigned_centroids) ** 2).sum(axis=1)
    all_sq_distances = (
        (points.to_numpy()[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert assigned_sq_distances == pytest.approx(all_sq_distances.min(axis=1))
    assert (
        np.linalg.norm(
            points.groupby(result_pdf.zone).transform("mean") - assigned_centroids,
            axis=1,
        ).max()
        <= 0.1
    )
    assert (
        assigned_sq_distances.sum()
        <= 0.1 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("latitudes", [[], [-10.0, -10.0], [-10.0, -10.001, -20.0]])
def test_clustering_handles_fewer_points_than_zones(spark, tmp_path, latitudes):
    points = [
        {"geolocation_lat": latitude, "geolocation_lng": -50.0}
        for latitude in latitudes
    ]
    source = write_extracts(tmp_path, raw_geolocation=points)
    actual = cluster_delivery_zones(spark, source).orderBy("src_pos").collect()
    assert [row.zone_lat for row in actual] == pytest.approx(latitudes, abs=0.01)
