SELECT h.hospital,
    CAST(coalesce(m.n_rows, 0) AS BIGINT) AS n_rows,
    m.cutoff,
    CAST(coalesce(m.n_train, 0) AS BIGINT) AS n_train,
    CAST(coalesce(m.n_test, 0) AS BIGINT) AS n_test,
    coalesce(m.n_rows >= 100 AND m.n_train > 0 AND m.n_test > 0, false) AS eligible
FROM (SELECT DISTINCT hospital FROM shift_summary) h
LEFT JOIN (SELECT DISTINCT hospital, n_rows, cutoff, n_train, n_test FROM modelling_rows) m
    ON h.hospital = m.hospital
