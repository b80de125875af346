"""DuckDB reference SQL for the data quality checks; tests compare Spark's results against it."""

from renewlens.cleaning import sql as clean
from renewlens.functions.sql import amount, count, date, integer, money, union_all
from renewlens.quality.columns import DECLARED_WIDTHS
from renewlens.sources.schemas import EXTRACTS

_DATE_COLUMNS = (
    ("raw_live", "accountstagedate"),
    ("raw_live", "registrationdate"),
    ("raw_live", "renewaldate"),
    ("raw_live", "auditstatusdate"),
    ("raw_renewals", "renewaldate"),
    ("raw_supplemental", "registrationdate"),
)
_NUMBER_COLUMNS = (
    ("raw_live", "noofsubsidiaries", integer),
    ("raw_live", "noofanchorings", integer),
    ("raw_live", "tenure", integer),
    ("raw_live", "price", amount),
    ("raw_renewals", "employees", integer),
    ("raw_renewals", "clients", integer),
    ("raw_renewals", "price", amount),
    ("raw_prices", "price", money),
)
_CLEAN_TABLES = {
    "live": clean.CLEAN_LIVE,
    "renewals": clean.CLEAN_RENEWALS,
    "supplemental": clean.CLEAN_SUPPLEMENTAL,
}
_OFFENCES = {
    "live_repeated_key": "row_number() OVER (PARTITION BY coref) > 1",
    "live_null_price": "price IS NULL",
    "live_null_tenure": "tenure IS NULL",
    "live_null_renewaldate": "renewaldate IS NULL",
    "renewals_repeated_key": "row_number() OVER (PARTITION BY coref) > 1",
    "renewals_duplicate_entry": "prospectstatus = 'Duplicate Entry'",
    "renewals_null_price": "price IS NULL",
    "renewals_null_clients": "clients IS NULL",
    "supplemental_null_companytype": "companytype IS NULL",
}

COLUMN_PROFILE = union_all(
    f"""
    WITH top AS (SELECT {column} AS value, count(*) AS n FROM {table.name}
                 WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
    SELECT '{table.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        {count(f"{column} IS NULL")} AS null_count, {count(f"{column} = ''")} AS empty_count,
        {count(f"{column} LIKE ' %' OR {column} LIKE '% '")} AS padded_count,
        count(DISTINCT {column}) AS distinct_count, (SELECT value FROM top) AS top_value,
        ifnull((SELECT n FROM top), 0) AS top_count
    FROM {table.name}""" for table in EXTRACTS.values() for column in table.schema.names
)

WIDTH_CHECK = union_all(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, {width} AS declared_width,
        max(n)::INTEGER AS max_length, {count(f"n > {width}")} AS too_long
    FROM (SELECT length(rtrim({column}, ' ')) AS n FROM {table})"""
    for table, widths in DECLARED_WIDTHS.items()
    for column, width in widths.items()
)

DATE_PARSE_CHECK = union_all(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value,
        {date(column)} AS parsed,
        parsed IS NULL AND regexp_matches(ifnull({column}, ''), '[^ ]') AS is_invalid,
        count(*) AS row_count
    FROM {table} GROUP BY ALL""" for table, column in _DATE_COLUMNS)

NUMBER_PARSE_CHECK = union_all(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value,
        count(*) AS row_count
    FROM {table} WHERE regexp_matches({column}, '[^ ]') AND {parser(column)} IS NULL GROUP BY ALL"""
    for table, column, parser in _NUMBER_COLUMNS
)

BAND_DOMAIN = f"""
SELECT band, {count("kind = 'p'")} AS price_rows,
    count(DISTINCT price) FILTER (kind = 'p') AS distinct_prices,
    max(price) FILTER (kind = 'p' AND band IS NOT NULL) AS list_price,
    {count("kind = 'l'")} AS live_rows, {count("kind = 'r'")} AS renewal_rows,
    {count("kind <> 'p' AND price IS NULL")} AS unpriced_rows
FROM (SELECT 'p' AS kind, band, price FROM ({clean.CLEAN_PRICES})
      UNION ALL SELECT 'l', band, price FROM ({clean.LIVE_TYPED})
      UNION ALL SELECT 'r', band, price FROM ({clean.RENEWALS_TYPED}))
GROUP BY band
"""

BAND_PREVIEW = f"""
SELECT product, {clean.BAND_TEXT} AS band_text, count(*) AS row_count,
    count(DISTINCT coref) AS customers
FROM raw_renewals GROUP BY product
"""

PRICE_FILL_PREVIEW = union_all(
    f"""
    SELECT '{table}' AS source_table, coref, band, price, list_price
    FROM ({subquery}) JOIN ({clean.LIST_PRICES}) USING (band)"""
    for table, subquery in (
        ("raw_live", clean.PARSED_LIVE),
        ("raw_renewals", clean.BANDED_RENEWALS),
    )
)

TENURE_FORMULA_CHECK = f"""
SELECT tenure, derived_tenure, tenure::BIGINT - derived_tenure AS difference, count(*) AS row_count
FROM ({clean.PARSED_LIVE}) WHERE tenure IS NOT NULL GROUP BY ALL
"""

EMPLOYEE_RANGE = f"""
SELECT band, count(*) AS row_count, max(employees)::BIGINT - min(employees) AS emp_range,
    min(employees) AS min_employees, max(employees) AS max_employees
FROM ({clean.PARSED_RENEWALS}) GROUP BY band
"""

DUPLICATE_LIVE_ROWS = f"""
SELECT *,
    row_number() OVER (same ORDER BY noofsubsidiaries NULLS FIRST, holdingcoref NULLS FIRST,
        noofanchorings NULLS FIRST, accountstagedate NULLS FIRST, registrationdate NULLS FIRST,
        renewaldate NULLS FIRST, auditstatusdate NULLS FIRST, package NULLS FIRST,
        band NULLS FIRST, tenure NULLS FIRST, price NULLS FIRST) AS row_num,
    count(*) OVER same AS copies
FROM ({clean.LIVE_TYPED})
WINDOW same AS (PARTITION BY coref, subsidiarytype, accountstage, membershipstatus, auditstatus)
QUALIFY row_num > 1
"""

DUPLICATE_RENEWAL_ROWS = f"""
SELECT *, row_number() OVER (same ORDER BY clients NULLS FIRST, price NULLS FIRST) AS row_num,
    count(*) OVER same AS copies
FROM ({clean.RENEWALS_TYPED})
WINDOW same AS (
    PARTITION BY coref, renewaldate, employees, product, prospectstatus, prospectoutcome)
QUALIFY row_num > 1
"""

DUPLICATE_KEYS = union_all(
    f"""
    SELECT '{table}' AS source_table, coref, count(*) AS row_count
    FROM {table} GROUP BY coref HAVING row_count > 1"""
    for table in ("raw_live", "raw_renewals")
)

DUPLICATE_KEY_ROWS = f"""
SELECT * FROM (
    SELECT 'raw_live' AS source_table, * FROM ({clean.LIVE_TYPED})
    UNION ALL BY NAME SELECT 'raw_renewals' AS source_table, * FROM ({clean.RENEWALS_TYPED}))
QUALIFY count(coref) OVER (PARTITION BY source_table, coref) > 1
"""

SUPERSEDED_RENEWALS = f"SELECT * FROM ({clean.RANKED_RENEWALS}) WHERE row_num > 1"

KEY_UNIQUENESS = union_all(
    f"""
    SELECT '{name}' AS table_name, count(*) AS total_rows, count(DISTINCT coref) AS unique_corefs,
        count(*) - count(coref) AS null_corefs
    FROM {relation}"""
    for name, relation in (
        *((table, table) for table in ("raw_live", "raw_renewals", "raw_supplemental")),
        ("clean_live", f"({clean.CLEAN_LIVE})"),
        ("clean_renewals", f"({clean.CLEAN_RENEWALS})"),
    )
)

HEAVY_CUSTOMER_KEYS = union_all(
    f"""
    SELECT '{table}.{column}' AS source_column, {column} AS coref, count(*) AS estimated_rows,
        (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {table} WHERE {column} <> '' GROUP BY 2 QUALIFY estimated_rows * 100 >= total_rows"""
    for table, column in (("raw_supplemental", "coref"), ("raw_live", "holdingcoref"))
)

ORPHAN_RENEWALS = """
SELECT coref, prospectstatus FROM raw_renewals r
WHERE NOT EXISTS (FROM raw_supplemental s WHERE s.coref = r.coref)
"""

CUSTOMER_LOOKUP = f"""
SELECT * FROM (
    SELECT 'raw_live' AS source_table, * FROM ({clean.LIVE_TYPED})
    UNION ALL BY NAME
    SELECT 'raw_supplemental' AS source_table, * FROM ({clean.CLEAN_SUPPLEMENTAL}))
WHERE coref = 'TC932015'
"""

SUBSIDIARY_COUNT_CHECK = f"""
WITH live AS ({clean.CLEAN_LIVE}),
mentions AS (
    SELECT holdingcoref AS coref, 1 AS named FROM live WHERE subsidiarytype = 'Subsidiary'
    UNION ALL SELECT coref, 0 FROM live WHERE subsidiarytype = 'Parent'),
candidates AS (SELECT coref, sum(named)::BIGINT AS observed FROM mentions GROUP BY coref)
SELECT c.coref,
    CASE WHEN live.coref IS NULL THEN 'unknown_holder'
         WHEN subsidiarytype IS DISTINCT FROM 'Parent' THEN 'not_parent'
         WHEN noofsubsidiaries IS DISTINCT FROM observed THEN 'count_differs' END AS problem,
    noofsubsidiaries AS declared, observed
FROM candidates c LEFT JOIN live ON c.coref = live.coref
WHERE c.coref <> '' AND problem IS NOT NULL
"""

RULE_VIOLATIONS = union_all(
    f"""
    SELECT '{rule}' AS rule_name,
        (SELECT {count("bad")} FROM (SELECT {predicate} AS bad FROM raw_{table})) AS rows_before,
        (SELECT {count("bad")} FROM (SELECT {predicate} AS bad FROM ({subquery}))) AS rows_after"""
    for table, subquery in _CLEAN_TABLES.items()
    for rule, predicate in _OFFENCES.items()
    if rule.startswith(table)
)

OUTCOME_CONFLICTS = f"""
SELECT coref, prospectstatus, prospectoutcome, price,
    CASE WHEN ifnull(prospectoutcome, '') NOT IN ('Won', 'Lost', 'Pending') THEN 'unknown_outcome'
         WHEN prospectstatus_category = 'Renewed'
             THEN if(prospectoutcome = 'Lost', 'lost_without_reason', NULL)
         WHEN prospectoutcome = 'Won' THEN 'won_despite_reason' END AS problem
FROM ({clean.CLEAN_RENEWALS}) WHERE problem IS NOT NULL
"""

BAND_CONFLICTS = f"""
SELECT l.band AS live_band, r.band AS renewal_band, count(*) AS customers,
    sum(r.price - l.price)::DECIMAL(20, 2) AS price_gap
FROM ({clean.CLEAN_LIVE}) l JOIN ({clean.CLEAN_RENEWALS}) r USING (coref)
WHERE l.band IS DISTINCT FROM r.band GROUP BY 1, 2
"""

KEY_VARIANTS = union_all(
    f"""
    SELECT *, (SELECT count(*) FROM raw_live t WHERE t.coref = tidy_coref) AS rows_in_raw_live,
        (SELECT count(*) FROM raw_renewals t WHERE t.coref = tidy_coref) AS rows_in_raw_renewals,
        (SELECT count(*) FROM raw_supplemental t WHERE t.coref = tidy_coref)
            AS rows_in_raw_supplemental
    FROM (SELECT '{table}' AS source_table, coref, upper(trim(coref, ' ')) AS tidy_coref,
              count(*) AS row_count
          FROM {table} WHERE coref <> tidy_coref GROUP BY ALL)"""
    for table in ("raw_live", "raw_renewals", "raw_supplemental")
)
