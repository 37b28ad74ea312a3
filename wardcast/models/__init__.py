"""Per-series learners that the forecasting jobs run inside Spark tasks."""
