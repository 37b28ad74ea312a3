"""Tables that jobs write beside their results."""

from pyspark.sql import functions as F

from wardcast.plans import forecasting, visits


def test_mean_baseline_reports_errors_and_skipped_hospitals(spark, data_root, tmp_path):
    base, path = f"{data_root}/sf0.001", str(tmp_path / "report")
    predictions = forecasting.forecast_mean_baseline(spark, base, path)
    report = {r.hospital: r for r in spark.read.parquet(path).collect()}
    means = {r.hospital: r.m for r in predictions.groupBy("hospital").agg(F.avg("abs_error").alias("m")).collect()}
    assert means and {h: r.mae for h, r in report.items() if r.status == "ok"} == means
    eligible = {r.hospital: r.eligible for r in forecasting.eligible_series(spark, base).collect()}
    assert {h: r.status == "ok" for h, r in report.items()} == eligible
    assert all(r.status.startswith("skipped: ") for r in report.values() if r.status != "ok")


def test_arima_backtest_reports_the_mean_of_its_folds(spark, data_root, tmp_path):
    path = str(tmp_path / "report")
    folds = forecasting.backtest_arima(spark, f"{data_root}/sf0.001", path).collect()
    for row in spark.read.parquet(path).collect():
        errors = [f.mae for f in folds if f.hospital == row.hospital and f.status == "ok"]
        assert row.folds == len(errors) and abs((row.mean_mae or 0) - sum(errors) / max(1, len(errors))) < 1e-9


def test_rejected_visits_are_written(spark, data_root, tmp_path):
    path = str(tmp_path / "quarantine")
    rejected = visits.rejected_visits(spark, f"{data_root}/odd", path)
    assert {r.visit_id for r in spark.read.parquet(path).collect()} == {r.visit_id for r in rejected.collect()} != set()
