"""DuckDB reference SQL for each stream's final output, used by the tests to verify Spark results."""

from renewlens.cleaning import sql as clean
from renewlens.functions.sql import count, revenue
from renewlens.plans.sql import MERGE_RENEWAL_CHANGES, SORTED_LINES
from renewlens.reports.sql import LOST, PENDING, UNRESPONSIVE, WON

STREAM_STAGE_EXTRACTS = f"""
SELECT extract_name, file_name, {count("NOT skipped AND fields IS NOT NULL")} AS loaded_rows,
    {count("NOT skipped AND fields IS NULL")} AS rejected_rows, {count("skipped")} AS skipped_lines
FROM ({SORTED_LINES}) GROUP BY 1, 2
"""

STREAM_CLEAN_RENEWALS = clean.CLEAN_RENEWALS

STREAM_CLIENT_COUNTS = f"""
SELECT coref, count(*) AS clients, {clean.CLIENT_TIER} AS client_tier
FROM raw_supplemental WHERE coref IS NOT NULL GROUP BY 1
"""

STREAM_RENEWAL_STATUS = clean.CURRENT_STATUSES

STREAM_DAILY_OUTCOMES = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS total,
    {count(WON)} AS won, {count(LOST)} AS lost, {count(PENDING)} AS pending,
    {count("epoch_us(logged_at) - epoch_us(changed_at) > 86400000000")} AS late
FROM ({clean.USABLE_CHANGES}) GROUP BY 1
"""

STREAM_REVENUE_AT_RISK = f"""
SELECT band, count(*) AS customers, {revenue(WON)} AS won_revenue, {revenue(LOST)} AS lost_revenue,
    {revenue(PENDING)} AS pending_revenue, {revenue(UNRESPONSIVE)} AS rev_at_risk
FROM ({MERGE_RENEWAL_CHANGES}) GROUP BY 1
"""
