"""DuckDB reference SQL for the closed-form model on the staged tables, used in parity tests."""

from renewlens.cleaning.sql import CLEAN_LIVE

TENURE_ANCHORING_FIT = f"""
SELECT band, count(*) AS customers,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT band, noofanchorings AS x, tenure AS y FROM ({CLEAN_LIVE}))
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY band
"""
