"""Learned scores: exact labels and populations, and held-out quality against
simple baselines (a model that learned nothing would not beat them)."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from donorscope import catalog
from donorscope.plans import models
from donorscope.sources.tables import read_constituents, read_gifts

from .compare import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def lines01(spark, sf01):
    return read_gifts(spark, f"{sf01}/gifts.parquet")


def auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_lapse_labels_exact_and_auc(spark, sf01, lines01):
    got = models.lapse_propensity(lines01).persist()
    want = duckdb_result(sf01, models.LAPSE_POPULATION_LABELS_SQL)
    assert_same_rows(got.select("CONSTITUENT_ID", "label").toPandas(), want)
    assert got.filter((F.col("p_give") < 0) | (F.col("p_give") > 1) | F.col("p_give").isNull()).count() == 0
    assert auc(got, "p_give", "label") >= 0.62


def test_kmeans_assigns_nearest_centre(spark, sf001):
    master = catalog.master_table(spark, sf001)
    clustered, centres = models.cluster_rfm(master, k=4)
    rows = clustered.toPandas()
    scored = master.filter("R_Score BETWEEN 1 AND 5").count()
    assert len(rows) == scored and len(centres) == 4
    assert rows["R_Score"].min() >= 1
    points = rows[["R_Score", "F_Score", "M_Score"]].to_numpy(float)
    dist = np.linalg.norm(points[:, None, :] - np.array(centres)[None, :, :], axis=2)
    assert np.allclose(dist[np.arange(len(rows)), rows["cluster"]], dist.min(axis=1))
    assert np.allclose(rows["distance"], dist.min(axis=1))


def test_forecast_beats_naive_baselines_on_held_out_year(spark, lines01):
    """Forecast 2025 from history up to 2024 and compare with what 2025 brought, in
    root mean squared error (the forecast is an expected value)."""
    forecast = models.next_year_giving_forecast(lines01, year=2024)
    actual = (models.donor_years(lines01).filter("year = 2025")
              .select("CONSTITUENT_ID", F.col("net").alias("actual")))
    rows = forecast.join(actual, "CONSTITUENT_ID", "left").fillna({"actual": 0.0}).toPandas()
    rmse = lambda err: float(np.sqrt((err ** 2).mean()))
    model_error = rmse(rows["forecast_net"] - rows["actual"])
    assert model_error < rmse(rows["actual"])
    assert model_error < rmse(rows["actual"] - rows["actual"].mean())
    assert model_error < rmse(rows["last_year_net"] - rows["actual"])


def test_upgrade_propensity_ranks_held_out_upgrades(spark, sf01, lines01):
    constituents = read_constituents(spark, f"{sf01}/constituents.parquet")
    scored = models.upgrade_propensity(lines01, constituents, year=2024)
    outcome = models.outcome_in(models.donor_years(lines01), 2025).select("CONSTITUENT_ID", "band_next")
    rows = (scored.join(outcome, "CONSTITUENT_ID", "left").fillna({"band_next": 0})
            .withColumn("upgraded", (F.col("band_next") > F.col("band")).cast("double")))
    assert rows.filter("band < 1 OR band > 5").count() == 0
    assert auc(rows, "p_upgrade", "upgraded") > 0.55


def test_imputation_beats_median_on_held_out_amounts(spark, sf01, lines01):
    constituents = read_constituents(spark, f"{sf01}/constituents.parquet")
    rows = models.amount_features(constituents, lines01)
    known = rows.filter(models.amount_is_known(F.col("TOTAL_GIFT_AMOUNT")) & (F.col("TOTAL_GIFT_AMOUNT") >= 0))
    train, held_out = known.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_amount_model(train)
    median = train.approxQuantile("TOTAL_GIFT_AMOUNT", [0.5], 0.0)[0]
    got = models.predicted_amount(model, held_out).toPandas()
    truth = np.log1p(got["TOTAL_GIFT_AMOUNT"])
    model_error = np.abs(np.log1p(got["predicted_amount"]) - truth).mean()
    assert model_error < np.abs(np.log1p(median) - truth).mean()


def test_imputation_fills_only_missing(spark, data_root):
    odd = f"{data_root}/odd"
    constituents = read_constituents(spark, f"{odd}/constituents.parquet")
    filled = models.missing_amount_imputation(constituents, read_gifts(spark, f"{odd}/gifts.parquet"))
    joined = filled.join(constituents.select("CONSTITUENT_ID", F.col("TOTAL_GIFT_AMOUNT").alias("given")),
                         "CONSTITUENT_ID").toPandas()
    assert len(joined) == constituents.count()
    missing = joined["given"].isna()
    assert (joined["imputed"] == missing).all()
    assert (joined.loc[~missing, "TOTAL_GIFT_AMOUNT"] == joined.loc[~missing, "given"]).all()
    assert (joined.loc[missing, "TOTAL_GIFT_AMOUNT"] >= 0).all() and joined["TOTAL_GIFT_AMOUNT"].notna().all()
