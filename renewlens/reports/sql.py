"""DuckDB SQL versions of the reports over the staged tables, used as a reference in Spark tests."""

from renewlens.cleaning import sql as clean
from renewlens.functions.sql import (
    count,
    mean,
    percent,
    format_pounds,
    revenue,
    union_all,
    years,
)

_RENEWALS = f"WITH renewals AS ({clean.CLEAN_RENEWALS})"
_PROFILES = f"WITH profiles AS ({clean.RENEWAL_PROFILES})"
_LIVE = f"WITH live AS ({clean.CLEAN_LIVE})"
_BOTH = f"{_RENEWALS}, live AS ({clean.CLEAN_LIVE})"
_SEGMENTS = f"""WITH segments AS (
    SELECT DISTINCT coref, prospectoutcome, band, ssipmember, companytype, industrysector
    FROM ({clean.RENEWAL_PROFILES}))"""

WON = "prospectoutcome = 'Won'"
LOST = "prospectoutcome = 'Lost'"
PENDING = "prospectoutcome = 'Pending'"
UNRESPONSIVE = "prospectstatus_category = 'Unresponsive'"
_POOR_VALUE = "prospectstatus = 'Not Value for Money'"
_CIRCUMSTANTIAL = "prospectstatus_category = 'Circumstantial'"
_PRICE_OBJECTION = "prospectstatus_category = 'Price Objections / Low Derived Value'"

_SHARE = percent("count(*)", "sum(count(*)) OVER ()")
_VALUE = "(price::DECIMAL(30, 2) * tenure)::DECIMAL(30, 2)"


def _rate(condition: str) -> str:
    return percent(count(condition), "count(*)")


_OUTCOME_SHARES = f"""
    {count(WON)} AS renewed_clients, {count(LOST)} AS lost_clients, {_rate(WON)} AS pct_won,
    {_rate(LOST)} AS pct_lost, {count(PENDING)} AS pending_clients, {_rate(PENDING)} AS pct_pending
"""

OUTCOME_SUMMARY = f"{_RENEWALS} SELECT {_OUTCOME_SHARES} FROM renewals"

ARR_BY_OUTCOME = f"""{_RENEWALS}
SELECT prospectoutcome, {format_pounds(revenue())} AS arr FROM renewals GROUP BY 1
"""

OUTCOMES_BY_BAND = f"""{_RENEWALS}
SELECT band, count(*) AS clients_in_band, {count(WON)} AS renewed_clients,
    {count(LOST)} AS lost_clients, {_rate(WON)} AS band_renewal_rate_pct,
    {_rate(LOST)} AS band_loss_rate_pct, {count(PENDING)} AS pending_clients,
    {_rate(PENDING)} AS band_pending_rate_pct
FROM renewals GROUP BY 1
"""

OUTCOMES_BY_PERIOD = f"""{_RENEWALS}
SELECT CASE WHEN renewaldate < '2020-03-23' THEN 'Pre-COVID (Jan-Mar)'
            WHEN renewaldate < '2020-07-01' THEN 'Lockdown 1 (Mar-Jun)'
            WHEN renewaldate < '2020-11-01' THEN 'Summer/Autumn (Jul-Oct)'
            ELSE 'Lockdown 2 (Nov-Dec)' END AS period,
    count(*) AS total, {count(WON)} AS won, {count(PENDING)} AS pending, {count(LOST)} AS lost,
    {_rate(WON)} AS win_rate, {_rate(PENDING)} AS pending_rate, {_rate(LOST)} AS loss_rate
FROM renewals GROUP BY 1
"""

OUTCOMES_BY_MONTH = f"""{_RENEWALS}
SELECT month(renewaldate)::INTEGER AS month, count(*) AS total, {count(WON)} AS won,
    {count(PENDING)} AS pending, {_rate(WON)} AS win_rate
FROM renewals GROUP BY 1
"""

OUTCOMES_BY_CLIENT_TIER = f"""{_RENEWALS}
SELECT {clean.CLIENT_TIER} AS client_tier, {_OUTCOME_SHARES} FROM renewals GROUP BY 1
"""

CLIENTS_BY_BAND = f"""{_RENEWALS}
SELECT band, {mean("clients", 2)} AS avg_clients, median(clients::DOUBLE) AS median_clients,
    quantile_cont(clients::DOUBLE, 0.75) AS p75_clients
FROM renewals GROUP BY 1
"""

LOST_REVENUE_BY_BAND = f"""{_RENEWALS}
SELECT band, lost AS contractors_in_band,
    {percent("lost", "sum(due) OVER ()")} AS pct_of_total_contractors_up_for_renewal,
    {percent("lost", "sum(lost) OVER ()")} AS pct_of_total_contractors_lost,
    {format_pounds("amount")} AS revenue_lost,
    {percent("amount", "sum(amount) OVER ()")} AS pct_of_total_lost_revenue
FROM (SELECT band, count(*) AS due, {count(LOST)} AS lost, {revenue(LOST)} AS amount
      FROM renewals GROUP BY 1)
QUALIFY lost > 0
"""

LOSS_REASONS_IN_BAND = f"""{_RENEWALS}
SELECT prospectstatus, count(*) AS total, {_SHARE} AS pct_total
FROM renewals WHERE {LOST} AND band = 'Band E' GROUP BY 1
"""

_CATEGORY_TOTAL = "(sum(count(*)) OVER (PARTITION BY prospectstatus_category))::BIGINT"

LOST_BY_STATUS = f"""{_RENEWALS}
SELECT prospectstatus, prospectstatus_category, count(*) AS total,
    {_CATEGORY_TOTAL} AS category_total
FROM renewals WHERE {LOST} GROUP BY 1, 2
"""

PENDING_STATUS_SHARE = f"""{_RENEWALS}
SELECT prospectstatus, prospectstatus_category, count(*) AS total, {_SHARE} AS pct,
    {_CATEGORY_TOTAL} AS category_total
FROM renewals WHERE {PENDING} GROUP BY 1, 2
"""

NON_RENEWAL_CATEGORIES = f"""{_RENEWALS}
SELECT prospectstatus_category, count(*) AS total,
    {percent("count(*)", f"sum({count(LOST)}) OVER ()")} AS pct_of_total
FROM renewals GROUP BY 1 QUALIFY prospectstatus_category <> 'Renewed'
"""

UNRESPONSIVE_BY_BAND = f"""{_RENEWALS}
SELECT band, count(*) AS total_in_band, {count(UNRESPONSIVE)} AS total_band_unresponsive,
    {_rate(UNRESPONSIVE)} AS band_unresponsive_rate,
    {revenue(UNRESPONSIVE)} AS rev_at_risk_unresponsive,
    (SELECT {revenue(UNRESPONSIVE)} FROM renewals) AS rev_at_risk
FROM renewals GROUP BY 1
"""

PRICE_OBJECTIONS_BY_BAND = f"""{_RENEWALS}
SELECT band, count(*) AS total, {_SHARE} AS pct_of_total, {format_pounds(revenue())} AS revenue_lost
FROM renewals WHERE {_PRICE_OBJECTION} GROUP BY 1
"""

PRICE_OBJECTION_DETAIL = f"""{_RENEWALS}
SELECT prospectstatus, band, count(*) AS total, {format_pounds(revenue())} AS lost_revenue,
    {_SHARE} AS pct_total, {mean("employees", 2)} AS avg_employees,
    median(employees::DOUBLE) AS median_employees
FROM renewals WHERE {_PRICE_OBJECTION} GROUP BY 1, 2
"""

VALUE_OBJECTION_SUMMARY = f"""{_RENEWALS}
SELECT {count(_POOR_VALUE)} AS total_nvfm, {revenue(_POOR_VALUE)} AS rev_lost,
    {revenue()} AS total_rev_lost, {percent(revenue(_POOR_VALUE), revenue())} AS pct_rev_lost,
    count(*) AS total_lost, {_rate(_POOR_VALUE)} AS pct_total_lost
FROM renewals WHERE {LOST}
"""

VALUE_OBJECTIONS_BY_BAND = f"""{_RENEWALS}
SELECT band, {count(_POOR_VALUE)} AS total_nvfm, count(*) AS total_band_lost,
    {revenue(_POOR_VALUE)} AS rev_lost_nvfm, {revenue()} AS total_rev_lost_band,
    {percent(revenue(_POOR_VALUE), revenue())} AS pct_rev_lost_band_nvfm,
    {_rate(_POOR_VALUE)} AS pct_total_lost_from_band, {format_pounds(revenue(_POOR_VALUE))} AS rev_lost
FROM renewals WHERE {LOST} GROUP BY 1
"""

CIRCUMSTANTIAL_BY_BAND = f"""{_RENEWALS}
SELECT band, {count(_CIRCUMSTANTIAL)} AS total_circumstantial, count(*) AS total_band_lost,
    {revenue(_CIRCUMSTANTIAL)} AS rev_lost_circumstantial, {revenue()} AS total_rev_lost_band,
    {percent(revenue(_CIRCUMSTANTIAL), revenue())} AS pct_rev_lost_band_circumstantial,
    {_rate(_CIRCUMSTANTIAL)} AS pct_total_lost_from_circumstantial,
    (SELECT {revenue(_CIRCUMSTANTIAL)} FROM renewals WHERE {LOST}) AS rev_lost_all_bands
FROM renewals WHERE {LOST} GROUP BY 1
"""

CIRCUMSTANTIAL_BY_STATUS = f"""{_RENEWALS}
SELECT prospectstatus, {count(LOST)} AS total,
    {percent(count(LOST), "sum(count(*)) OVER ()")} AS pct_total, {revenue(LOST)} AS rev_lost,
    100 * {revenue(LOST)}::DOUBLE / nullif(sum({revenue()}) OVER (), 0) AS pct_circ_rev_loss
FROM renewals WHERE {_CIRCUMSTANTIAL} GROUP BY 1 QUALIFY total > 0
"""

RESIDUAL_LOSS_REASONS = f"""{_RENEWALS}
SELECT prospectstatus, {revenue()} AS rev_lost, count(*) AS total FROM renewals
WHERE {LOST} AND NOT ({_CIRCUMSTANTIAL} OR {_POOR_VALUE} OR prospectstatus = 'Non Responsive')
GROUP BY 1
"""

SSIP_OUTCOME_SHARE = f"""{_SEGMENTS}
SELECT ssipmember, prospectoutcome, count(*) AS total,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY ssipmember)")} AS pct_total
FROM segments GROUP BY 1, 2
"""

SSIP_RENEWAL_RATE = f"""{_SEGMENTS}
SELECT ssipmember, count(*) AS total_y_or_n, if(bool_or({WON}), {_rate(WON)}, NULL) AS renewal_rate
FROM segments GROUP BY 1
"""

COMPANY_BAND_OUTCOMES = f"""{_SEGMENTS}
SELECT companytype, band, prospectoutcome, count(*) AS total,
    {percent("count(*)", "max(of_type)")} AS pct_of_total, max(of_type) AS total_company_type
FROM (SELECT *, count(*) OVER (PARTITION BY companytype) AS of_type FROM segments) GROUP BY 1, 2, 3
"""

COMPANY_TYPES_IN_BAND = f"""{_PROFILES}
SELECT companytype, count(*) AS total FROM profiles WHERE band = 'Band A' GROUP BY 1
"""

COMPETITOR_LOSSES = _PROFILES + union_all(
    f"""
    SELECT '{column}' AS dimension, {column} AS segment, count(*) AS total, {_SHARE} AS pct_total
    FROM profiles WHERE prospectstatus = 'Competitor Accreditation' GROUP BY 2"""
    for column in ("band", "ssipmember", "companytype", "industrysector")
)

LOSS_RATE_BY_COMPANY_TYPE = f"""{_PROFILES}
SELECT companytype, count(*) AS total_company_type, {count(LOST)} AS total_lost,
    {_rate(LOST)} AS pct_total,
    {percent(count(LOST), f"sum({count(LOST)}) OVER ()")} AS pct_total_lost
FROM profiles GROUP BY 1
"""

LOSS_RATE_BY_SECTOR_BAND = f"""{_PROFILES}
SELECT industrysector, band, count(*) AS total_company_type, {count(LOST)} AS total_lost,
    {_rate(LOST)} AS pct_total
FROM profiles GROUP BY 1, 2
"""

TENURE_BY_OUTCOME = f"""{_RENEWALS}
SELECT prospectoutcome, companytype, count(*) AS total, {mean("tenure", 2)} AS avg_tenure,
    median(tenure::DOUBLE) AS median_tenure
FROM (SELECT DISTINCT coref, prospectoutcome, registrationdate, companytype, industrysector,
          {years("registrationdate", "renewaldate")} AS tenure
      FROM renewals JOIN ({clean.CLEAN_SUPPLEMENTAL}) USING (coref))
GROUP BY 1, 2
"""

CHURN_CUBE = f"""{_PROFILES}
SELECT rolled_up, band, companytype, industrysector, ssipmember, count(*) AS customers,
    {count(WON)} AS won, {count(LOST)} AS lost, {count(PENDING)} AS pending,
    {revenue(LOST)} AS lost_revenue
FROM (SELECT grouping(band, companytype, industrysector, ssipmember)::INTEGER AS rolled_up,
          band, companytype, industrysector, ssipmember, prospectoutcome, price
      FROM profiles
      GROUP BY coref, prospectoutcome, price, CUBE (band, companytype, industrysector, ssipmember))
GROUP BY ALL
"""

PARENT_REVENUE = f"""{_LIVE}
SELECT (sum(price + 100::BIGINT * noofsubsidiaries) FILTER (subsidiarytype = 'Parent'))
    ::DECIMAL(30, 2) AS annual_revenue_contributed
FROM live
"""

TENURE_DECILES = f"""{_LIVE}
SELECT decile::INTEGER AS tenure_pctile_group, {mean("tenure", 3)} AS avg_tenure,
    median(tenure::DOUBLE) AS median_tenure, {mean("noofanchorings", 3)} AS avg_anchorings,
    median(noofanchorings::DOUBLE) AS median_no_anchorings
FROM (SELECT *, ntile(10) OVER (ORDER BY tenure DESC NULLS FIRST, coref) AS decile FROM live)
GROUP BY 1
"""

SUBSIDIARY_CLV = f"""{_LIVE}
SELECT holdingcoref AS parent_coref, count(*) AS number_of_subsidiaries,
    sum({_VALUE})::DECIMAL(30, 2) AS total_subsidiary_clv
FROM live WHERE subsidiarytype = 'Subsidiary' AND length(holdingcoref) > 0 GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE = f"""{_LIVE},
valued AS (SELECT *, {_VALUE} AS own FROM live)
SELECT coref, subsidiarytype, holdingcoref, price AS annual_price, tenure AS tenure_years,
    own AS individual_lifetime_value, (own + held)::DECIMAL(30, 2) AS total_customer_lifetime_value,
    n AS number_of_subsidiaries, held AS subsidiary_contribution_to_clv,
    if(own + held > 0, {percent("held", "own + held")}, 0) AS pct_clv_from_subsidiaries
FROM (SELECT p.coref, p.subsidiarytype, p.holdingcoref, p.price, p.tenure, p.own,
          count(s.holdingcoref) AS n, ifnull(sum(s.own), 0)::DECIMAL(30, 2) AS held
      FROM valued p LEFT JOIN (FROM valued WHERE subsidiarytype = 'Subsidiary') s
          ON s.holdingcoref = if(p.subsidiarytype = 'Parent', nullif(p.coref, ''), NULL)
      GROUP BY ALL)
"""

TOP_CUSTOMERS_BY_CLV = f"""
SELECT (row_number() OVER (ORDER BY total_customer_lifetime_value DESC, coref))::INTEGER
        AS clv_rank,
    coref, number_of_subsidiaries, total_customer_lifetime_value,
    {percent("total_customer_lifetime_value", "sum(annual_price) OVER ()")} AS pct_of_annual_revenue
FROM ({CUSTOMER_LIFETIME_VALUE})
QUALIFY clv_rank <= 100 AND total_customer_lifetime_value IS NOT NULL
"""

# Traverse the ownership hierarchy from the roots; unreachable accounts are flagged as circular.
_OWNED = f"""
WITH RECURSIVE live AS MATERIALIZED ({clean.CLEAN_LIVE}),
links AS MATERIALIZED (
    SELECT s.coref, h.coref AS holder
    FROM live s LEFT JOIN live h
        ON h.coref = if(s.subsidiarytype = 'Subsidiary', nullif(s.holdingcoref, ''), NULL)),
reached AS (
    SELECT coref, coref AS root_coref, 0 AS depth FROM links WHERE holder IS NULL
    UNION ALL
    SELECT links.coref, root_coref, depth + 1 FROM reached JOIN links ON holder = reached.coref)
SELECT live.*, root_coref, depth, depth IS NULL AS is_circular
FROM live LEFT JOIN reached ON live.coref IS NOT DISTINCT FROM reached.coref
"""

ULTIMATE_PARENT = f"SELECT coref, root_coref, depth, is_circular FROM ({_OWNED})"

GROUP_LIFETIME_VALUE = f"""
SELECT root_coref, is_circular, count(*) AS members, max(depth) AS max_depth,
    {revenue()} AS annual_revenue, sum({_VALUE})::DECIMAL(30, 2) AS group_clv
FROM ({_OWNED}) GROUP BY 1, 2
"""

BAND_MIX = f"""{_BOTH}
SELECT band, total, {percent("total", "sum(total) OVER ()")} AS pct_of_total,
    clc_total, {percent("clc_total", "sum(clc_total) OVER ()")} AS clc_pct_of_total
FROM (SELECT band, {count("due")} AS total, {count("NOT due")} AS clc_total
      FROM (SELECT band, true AS due FROM renewals UNION ALL SELECT band, false FROM live)
      GROUP BY 1)
"""

RETAINED_PACKAGE_MIX = f"""{_BOTH}, won AS (FROM renewals WHERE {WON})
SELECT package, count(*) AS total, {percent("count(*)", "SELECT count(*) FROM won")} AS pct_total
FROM live SEMI JOIN won USING (coref) GROUP BY 1
"""

CLV_BY_RENEWAL_OUTCOME = f"""{_BOTH}
SELECT band, due.coref IS NOT NULL AS is_due, prospectoutcome, count(*) AS customers,
    {revenue()} AS annual_revenue, sum({_VALUE})::DECIMAL(30, 2) AS lifetime_value
FROM live LEFT JOIN (SELECT coref, prospectoutcome FROM renewals) due ON live.coref = due.coref
GROUP BY 1, 2, 3
"""

REBANDING_IMPACT = f"""{_RENEWALS}
SELECT r.band, adjusted_band, count(*) AS customers, count(list_price - price) AS comparable,
    {revenue("list_price IS NOT NULL")} AS current_revenue,
    (sum(list_price) FILTER (price IS NOT NULL))::DECIMAL(20, 2) AS adjusted_revenue,
    sum(list_price - price)::DECIMAL(20, 2) AS revenue_change
FROM (SELECT *, {clean.ADJUSTED_BAND} AS adjusted_band FROM renewals) r
    LEFT JOIN ({clean.LIST_PRICES}) p ON p.band = adjusted_band
GROUP BY 1, 2
"""

RETENTION_CURVE = f"""{_RENEWALS}
SELECT *, product(1 - loss_rate) OVER (ORDER BY tenure_years) AS retained_share
FROM (SELECT {years("since", "renewaldate")} AS tenure_years, count(*) AS decided,
          {count(LOST)} AS lost, lost / decided AS loss_rate
      FROM renewals JOIN (SELECT coref, min(registrationdate) AS since
                          FROM ({clean.CLEAN_SUPPLEMENTAL}) GROUP BY 1) USING (coref)
      WHERE ({WON} OR {LOST}) AND since <= renewaldate GROUP BY 1)
"""

STATUS_TRANSITIONS = f"""
SELECT from_category, prospectstatus_category AS to_category, count(*) AS transitions,
    count(DISTINCT coref) AS customers, avg(micros) / 86400e6 AS avg_days
FROM (SELECT *, lag(prospectstatus_category) OVER history AS from_category,
          epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER history AS micros
      FROM ({clean.USABLE_CHANGES})
      WINDOW history AS (PARTITION BY coref ORDER BY changed_at, change_id))
WHERE from_category IS NOT NULL GROUP BY 1, 2
"""

STATUS_HISTORY = f"""
SELECT coref, change_id, prospectstatus, prospectstatus_category, prospectoutcome,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY coref ORDER BY changed_at, change_id) AS valid_to
FROM ({clean.USABLE_CHANGES})
"""

PENDING_BACKLOG = f"""{_RENEWALS},
states AS (
    SELECT coref, price, NULL AS changed_at, NULL AS change_id, prospectoutcome FROM renewals
    UNION ALL SELECT coref, price, changed_at, change_id, c.prospectoutcome
    FROM renewals JOIN ({clean.USABLE_CHANGES}) c USING (coref)),
moves AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, ifnull(price, 0) AS price,
        waiting - lag(waiting, 1, 0) OVER (
            PARTITION BY coref ORDER BY changed_at NULLS FIRST, change_id) AS move
    FROM (SELECT *, if({PENDING}, 1, 0) AS waiting FROM states))
SELECT change_date, {count("move = 1")} AS entered, {count("move = -1")} AS resolved,
    (sum(sum(move)) OVER so_far)::BIGINT AS pending,
    (sum(sum(move * price)) OVER so_far)::DECIMAL(20, 2) AS pending_revenue
FROM moves WHERE move <> 0 GROUP BY 1 WINDOW so_far AS (ORDER BY change_date NULLS FIRST)
"""

CLV_CONCENTRATION = f"""{_LIVE}
SELECT slice::INTEGER AS slice, count(*) AS customers, sum(own)::DECIMAL(30, 2) AS lifetime_value,
    {percent("sum(own)", "sum(sum(own)) OVER ()")} AS pct_of_value,
    {percent("sum(sum(own)) OVER (ORDER BY slice)", "sum(sum(own)) OVER ()")} AS cumulative_pct
FROM (SELECT {_VALUE} AS own, ntile(100) OVER (ORDER BY own DESC) AS slice
      FROM live WHERE own IS NOT NULL) sliced
GROUP BY sliced.slice
"""

REVENUE_BRIDGE = f"""{_LIVE}, delivered AS ({clean.CLEAN_LIVE_DELTA}),
accounts AS (
    SELECT arg_max_null(band, later) AS band, bool_and(later) AS is_new,
        max(price) FILTER (NOT later) AS opening, arg_max_null(price, later) AS closing
    FROM (SELECT *, false AS later FROM live UNION ALL SELECT *, true FROM delivered)
    GROUP BY coref)
SELECT band,
    CASE WHEN is_new THEN 'new'
         WHEN closing > opening THEN 'expansion' WHEN closing < opening THEN 'contraction'
         WHEN opening IS NULL AND closing IS NOT NULL THEN 'newly_priced'
         WHEN closing IS NULL AND opening IS NOT NULL THEN 'no_longer_priced'
         ELSE 'unchanged' END AS movement,
    count(*) AS customers, sum(ifnull(opening, 0))::DECIMAL(20, 2) AS opening_revenue,
    sum(ifnull(closing, 0))::DECIMAL(20, 2) AS closing_revenue,
    (closing_revenue - opening_revenue)::DECIMAL(20, 2) AS revenue_change
FROM accounts GROUP BY 1, 2
"""
