"""DuckDB reference queries for the batch jobs, used in tests to verify the Spark results."""

from renewlens.cleaning import sql as clean
from renewlens.functions.sql import count, revenue, union_all
from renewlens.reports import sql as reports
from renewlens.sources.schemas import CLEAN_LIVE, EXTRACTS

_FIELD = '("(?:[^"]|"")*"|[^",]*),'
_FIELD_COUNT = " ".join(
    f"WHEN '{name}' THEN {len(t.schema)}" for name, t in EXTRACTS.items()
)

_RENEWAL_REPORTS = """
    outcome_summary arr_by_outcome outcomes_by_period outcomes_by_month outcomes_by_band
    outcomes_by_client_tier clients_by_band pending_status_share unresponsive_by_band
    lost_revenue_by_band loss_reasons_in_band non_renewal_categories price_objections_by_band
    price_objection_detail value_objections_by_band value_objection_summary circumstantial_by_band
    circumstantial_by_status lost_by_status residual_loss_reasons company_types_in_band
    tenure_by_outcome ssip_outcome_share ssip_renewal_rate company_band_outcomes competitor_losses
    loss_rate_by_company_type loss_rate_by_sector_band retained_package_mix band_mix
""".split()

# A line is well formed if rejoining its parsed fields reproduces the original line.
SORTED_LINES = f"""
SELECT extract_name, file_name, line_text, line_no = 1 OR line_text = '' AS skipped,
    CASE WHEN array_to_string(parts, ',') = line_text
          AND len(parts) = CASE extract_name {_FIELD_COUNT} END
    THEN [if(part LIKE '"%', replace(part[2:-2], '""', '"'), nullif(part, '')) FOR part IN parts]
    END AS fields
FROM (SELECT *, regexp_extract_all(line_text || ',', '{_FIELD}', 1) AS parts FROM extract_lines)
"""

STAGE_EXTRACTS = f"""
SELECT extract_name, fields, if(fields IS NULL, line_text, NULL) AS rejected_line
FROM ({SORTED_LINES}) WHERE NOT skipped
"""

_STAGED_TABLES = ",\n".join(
    "{} AS (SELECT {} FROM staged WHERE extract_name = '{}' AND fields IS NOT NULL)".format(
        table.name,
        ", ".join(
            f"fields[{i}] AS {name}"
            for i, name in enumerate(table.schema.names, start=1)
        ),
        extract,
    )
    for extract, table in EXTRACTS.items()
)

REFRESH_FROM_CSV = f"""
WITH staged AS MATERIALIZED ({STAGE_EXTRACTS}), {_STAGED_TABLES}
SELECT * FROM ({reports.LOST_REVENUE_BY_BAND})
"""

_PRICE_TOTALS = f"{count('price IS NULL')} AS null_prices, {revenue()} AS total_price"

BUILD_CLEAN_LAYER = union_all(
    f"""
    SELECT 'clean_{name}' AS table_name, (SELECT count(*) FROM raw_{name}) AS raw_rows,
        count(*) AS clean_rows, count(DISTINCT {key}) AS distinct_keys, {totals}
    FROM ({query})"""
    for name, query, key, totals in (
        ("prices", clean.CLEAN_PRICES, "band", _PRICE_TOTALS),
        ("live", clean.CLEAN_LIVE, "coref", _PRICE_TOTALS),
        ("renewals", clean.CLEAN_RENEWALS, "coref", _PRICE_TOTALS),
        ("supplemental", clean.CLEAN_SUPPLEMENTAL, "coref", "NULL, NULL"),
    )
)

LIVE_CUSTOMER_REPORTS = union_all(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, sum({column})::DOUBLE AS control_total
    FROM ({getattr(reports, name.upper())})"""
    for name, column in (
        ("parent_revenue", "annual_revenue_contributed"),
        ("tenure_deciles", "avg_tenure"),
        ("customer_lifetime_value", "total_customer_lifetime_value"),
    )
)

RENEWAL_REPORTS = union_all(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({getattr(reports, name.upper())})"
    for name in _RENEWAL_REPORTS
)

_ACCOUNT = ", ".join(CLEAN_LIVE.schema.names)

UPSERT_LIVE_DELTA = f"""
WITH stored AS ({clean.CLEAN_LIVE}), delivered AS ({clean.CLEAN_LIVE_DELTA})
SELECT {_ACCOUNT},
    CASE WHEN NOT is_new OR count(*) OVER (PARTITION BY {_ACCOUNT}) = 2 THEN 'unchanged'
         WHEN count(*) OVER (PARTITION BY coref) = 2 THEN 'updated'
         ELSE 'inserted' END AS change_kind
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM delivered)
QUALIFY row_number() OVER (PARTITION BY coref ORDER BY is_new DESC) = 1
"""

MERGE_RENEWAL_CHANGES = f"""
SELECT r.* REPLACE (
        if(c.coref IS NULL, r.prospectstatus, c.prospectstatus) AS prospectstatus,
        if(c.coref IS NULL, r.prospectoutcome, c.prospectoutcome) AS prospectoutcome,
        ifnull(c.prospectstatus_category, r.prospectstatus_category) AS prospectstatus_category),
    changed_at
FROM ({clean.CLEAN_RENEWALS}) r LEFT JOIN ({clean.CURRENT_STATUSES}) c ON r.coref = c.coref
"""
