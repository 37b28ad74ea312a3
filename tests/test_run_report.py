"""The report of all models on a small folder, with two candidates per model."""

from collections import Counter
from threading import Barrier

import pytest

from wardcast.operators import forecast
from wardcast.plans import forecasting


@pytest.fixture
def small_grids(monkeypatch):
    monkeypatch.setattr(forecast, "GRIDS", {model: grid[:2] for model, grid in forecast.GRIDS.items()})


def test_every_model_reports_on_every_hospital(spark, data_root, tmp_path, small_grids):
    base = f"{data_root}/sf0.001"
    report = forecasting.forecast_run_report(spark, base, str(tmp_path / "predictions"), str(tmp_path / "report")).collect()
    sizes = {r.hospital: r for r in forecasting.eligible_series(spark, base).collect()}
    assert Counter(r.hospital for r in report) == dict.fromkeys(sizes, 6)
    for r in report:
        size = sizes[r.hospital]
        assert (r.n_train, r.n_test) == (size.n_train, size.n_test)
        assert (r.status == "skipped") == (not size.eligible) and (r.reason is None) == (r.status == "ok")
        assert (r.mae is not None) == (r.status == "ok")
        assert (r.cv_score is None) == (r.status != "ok" or r.model == "mean")
        assert (r.trees is not None) == (r.status == "ok" and r.model in ("forest", "gbt", "hist_gbt"))
    predictions = spark.read.parquet(str(tmp_path / "predictions"))
    assert {(r.model, r.hospital) for r in predictions.select("model", "hospital").distinct().collect()} == {(r.model, r.hospital) for r in report if r.status == "ok"}


def test_one_candidate_is_chosen_per_hospital_and_model(spark, data_root, small_grids):
    rows = forecasting.grid_search_scores_by_model(spark, f"{data_root}/sf0.001").collect()
    best = {}
    for r in sorted(rows, key=lambda r: r.candidate):
        key = (r.hospital, r.model)
        if key not in best or r.mean_score < best[key].mean_score - 1e-12:
            best[key] = r
    assert {(r.hospital, r.model): r.candidate for r in rows if r.chosen} == {k: r.candidate for k, r in best.items()}
    assert Counter(r.candidate for r in rows) == {1: len(best), 2: len(best)}


def test_searches_of_all_models_run_at_the_same_time(spark, monkeypatch):
    together = Barrier(3, timeout=20)

    def stored(scores):
        together.wait()  # breaks unless three searches are under way
        return scores

    monkeypatch.setattr(forecasting, "modelling_summary", lambda spark, base: None)
    monkeypatch.setattr(forecasting.splits, "holdout_split", lambda summary: None)
    monkeypatch.setattr(forecasting.forecast, "grid_scores", lambda split, model: spark.createDataFrame([], forecast.SCORE_SCHEMA))
    monkeypatch.setattr(forecasting, "cut_lineage", stored)
    assert forecasting.grid_search_scores_by_model(spark, "").count() == 0
