"""wardcast: Spark jobs that turn raw emergency-department visit records into
per-hospital, per-shift demand tables and forecasts.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
scalar column expressions (``functions``), readers and writers (``sources``),
composed batch jobs (``plans``), streaming jobs (``streaming``) and the
per-series learners that the forecasting jobs run inside Spark tasks
(``models``).
"""

__version__ = "0.1.0"
