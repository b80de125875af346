"""Reference DuckDB SQL for cleaning the staged tables, used by the tests to verify Spark output."""

from renewlens.functions.sql import amount, date, integer, money, quote_literals, years
from renewlens.rules import PENDING_STATUSES, STATUS_CATEGORIES

CATEGORY = "CASE {} ELSE 'Renewed' END".format(
    " ".join(
        f"WHEN prospectstatus IN ({quote_literals(*statuses)}) THEN {quote_literals(category)}"
        for category, statuses in STATUS_CATEGORIES.items()
    )
)
OUTCOME = f"if(prospectstatus IN ({quote_literals(*PENDING_STATUSES)}), 'Pending', prospectoutcome)"
CLIENT_TIER = """CASE
    WHEN clients = 1 THEN 'Signle Client'
    WHEN clients IN (2, 3, 4) THEN 'Few Clients'
    ELSE 'Many Clients' END"""
BAND_TEXT = "regexp_replace(product, '^[^ ]* ', '')"
ADJUSTED_BAND = """CASE
    WHEN employees < 1 THEN NULL
    WHEN employees <= 1 THEN 'Band A'
    WHEN employees <= 4 THEN 'Band B'
    WHEN employees <= 9 THEN 'Band C1'
    WHEN employees <= 15 THEN 'Band C2'
    WHEN employees <= 30 THEN 'Band D'
    WHEN employees <= 50 THEN 'Band E'
    WHEN employees <= 250 THEN 'Band F'
    WHEN employees > 250 THEN 'Band G' END"""

CLEAN_PRICES = (
    f"SELECT trim(band, ' ') AS band, {money('price')} AS price FROM raw_prices"
)

LIST_PRICES = f"""
SELECT band, max(price) AS list_price FROM ({CLEAN_PRICES}) WHERE band IS NOT NULL GROUP BY band
"""

PARSED_LIVE = f"""
SELECT *, 1 + {years("registrationdate", "max(accountstagedate) OVER ()")} AS derived_tenure
FROM (
    SELECT * REPLACE (
        {integer("noofsubsidiaries")} AS noofsubsidiaries,
        {integer("noofanchorings")} AS noofanchorings,
        if(accountstage = 'vetting', 'Vetting', accountstage) AS accountstage,
        {date("accountstagedate")} AS accountstagedate,
        {date("registrationdate")} AS registrationdate,
        {date("renewaldate")} AS renewaldate,
        {date("auditstatusdate")} AS auditstatusdate,
        {integer("tenure")} AS tenure,
        {amount("price")} AS price)
    FROM raw_live)
"""

LIVE_TYPED = f"""
SELECT a.* EXCLUDE (derived_tenure) REPLACE (
    coalesce(tenure, derived_tenure) AS tenure, if(p.band IS NULL, price, list_price) AS price)
FROM ({PARSED_LIVE}) a LEFT JOIN ({LIST_PRICES}) p ON a.band = p.band
"""

CLEAN_LIVE = f"""
SELECT * REPLACE (coalesce(renewaldate, registrationdate + to_years(
    if(year(registrationdate) + tenure BETWEEN 1 AND 9999, tenure, NULL)))::DATE AS renewaldate)
FROM (
    SELECT * FROM ({LIVE_TYPED})
    QUALIFY 1 = row_number() OVER (PARTITION BY coref ORDER BY
        list_position(
            ['Published', 'Vetting', 'Renewal Process', 'Membership Only', 'Suspended'],
            accountstage),
        list_position(['Accredited', 'Member Only'], membershipstatus),
        list_max([ifnull(d, DATE '1900-01-01')
                  FOR d IN [accountstagedate, auditstatusdate, renewaldate]]) DESC,
        price DESC, tenure DESC, subsidiarytype, noofsubsidiaries, holdingcoref, noofanchorings,
        accountstage, accountstagedate, membershipstatus, registrationdate, renewaldate,
        auditstatus, auditstatusdate, package, band))
"""

CLEAN_LIVE_DELTA = CLEAN_LIVE.replace("FROM raw_live", "FROM raw_live_delta")

PARSED_RENEWALS = f"""
SELECT coref,
    if(renewaldate = '29/10.2020', DATE '2020-10-29', {date("renewaldate")}) AS renewaldate,
    {integer("employees")} AS employees, product, prospectstatus, prospectoutcome,
    {integer("clients")} AS clients, {amount("price")} AS price,
    if({BAND_TEXT} = 'Bond B', 'Band B', {BAND_TEXT}) AS band
FROM raw_renewals
"""

BANDED_RENEWALS = f"""
SELECT * REPLACE (
    if(band = 'Band C', if(employees BETWEEN 11 AND 15, 'Band C2', 'Band C1'), band) AS band)
FROM ({PARSED_RENEWALS})
"""

RENEWALS_TYPED = f"""
SELECT r.* REPLACE (if(p.band IS NULL, price, list_price) AS price)
FROM ({BANDED_RENEWALS}) r LEFT JOIN ({LIST_PRICES}) p ON r.band = p.band
"""

RANKED_RENEWALS = f"""
SELECT *, row_number() OVER (PARTITION BY coref ORDER BY renewaldate DESC NULLS FIRST,
    employees, product, prospectstatus, prospectoutcome, clients, price) AS row_num
FROM ({RENEWALS_TYPED}) WHERE prospectstatus IS DISTINCT FROM 'Duplicate Entry'
"""

CLEAN_RENEWALS = f"""
SELECT coref, renewaldate, employees, product, prospectstatus, {OUTCOME} AS prospectoutcome,
    coalesce(nullif((SELECT count(*) FROM raw_supplemental s WHERE s.coref = r.coref), 0),
             clients)::INTEGER AS clients,
    price, band, {CATEGORY} AS prospectstatus_category
FROM ({RANKED_RENEWALS}) r WHERE row_num = 1
"""

CLEAN_SUPPLEMENTAL = f"""
SELECT coref, {date("registrationdate")} AS registrationdate,
    if(regexp_full_match(ssipmember, '(?s).? *'), left(ssipmember || ' ', 1), NULL) AS ssipmember,
    ifnull(companytype, 'Other') AS companytype, industrysector
FROM raw_supplemental
"""

RENEWAL_PROFILES = f"""
SELECT DISTINCT r.coref, prospectoutcome, prospectstatus, prospectstatus_category, clients, band,
    price, ssipmember, companytype, industrysector, registrationdate
FROM ({CLEAN_RENEWALS}) r JOIN ({CLEAN_SUPPLEMENTAL}) USING (coref)
"""

CATEGORIZE_STATUS = f"""
SELECT prospectstatus, {CATEGORY} AS prospectstatus_category, count(*) AS row_count
FROM raw_renewals GROUP BY prospectstatus
"""

MARK_PENDING = f"""
SELECT prospectstatus, prospectoutcome AS recorded_outcome, {OUTCOME} AS prospectoutcome,
    count(*) AS row_count
FROM raw_renewals GROUP BY 1, 2, 3
"""

BAND_FROM_EMPLOYEES = f"""
SELECT coref, employees, {ADJUSTED_BAND} AS adjusted_band FROM ({PARSED_RENEWALS})
"""

USABLE_CHANGES = f"""
SELECT DISTINCT change_id, coref, changed_at, logged_at, prospectstatus,
    {CATEGORY} AS prospectstatus_category, {OUTCOME} AS prospectoutcome
FROM renewal_changes
WHERE coref IS NOT NULL AND changed_at IS NOT NULL
    AND prospectstatus IS DISTINCT FROM 'Duplicate Entry'
"""

CURRENT_STATUSES = f"""
SELECT coref, change_id, changed_at, prospectstatus, prospectstatus_category, prospectoutcome
FROM ({USABLE_CHANGES})
QUALIFY 1 = row_number() OVER (PARTITION BY coref ORDER BY changed_at DESC, change_id DESC)
"""
