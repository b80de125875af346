"""DuckDB equivalents of the column functions, used to build reference queries for the tests.

They are deliberately implemented differently from the Spark versions, for example with integer
arithmetic instead of decimals, so the two are unlikely to share a bug.
"""


def date(text: str) -> str:
    """Build SQL that parses a month/day/year date."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
        AND {text} NOT LIKE '%/0000%' THEN try_strptime(trim({text}), '%m/%d/%Y')::DATE END"""


def integer(text: str) -> str:
    """Build SQL that parses a 32-bit integer with an optional sign."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN try_cast({text} AS INTEGER) END"""


def amount(text: str) -> str:
    """Build SQL that parses a plain decimal amount to two decimal places."""
    truncated = f"regexp_replace({text}, '([.][0-9]{{3}})[0-9]+', '\\1')"
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
        THEN try_cast(round(try_cast({truncated} AS DECIMAL(18, 3)), 2) AS DECIMAL(10, 2)) END"""


def money(text: str) -> str:
    """Build SQL that parses a formatted price to two decimal places."""
    return amount(f"replace(regexp_replace({text}, '^[^£]*£', ''), ',', '')")


def years(start: str, end: str) -> str:
    """Build SQL for the number of completed years between two dates."""

    def completed_years(earlier: str, later: str) -> str:
        before_anniversary = (
            f"(month({later}), day({later})) < (month({earlier}), day({earlier}))"
        )
        return f"(year({later}) - year({earlier}) - ({before_anniversary})::INTEGER)"

    return f"""(CASE WHEN {start} <= {end} THEN {completed_years(start, end)}
        ELSE -{completed_years(end, start)} END)::INTEGER"""


def ratio(part: str, whole: str, places: int, times: int = 1) -> str:
    """Build SQL for `times * part / whole`, rounded half away from zero."""
    num, denom = (
        f"(({operand})::DECIMAL(35, 2) * 100)::HUGEINT" for operand in (part, whole)
    )
    magnitude = f"(2 * abs({num}) * {times * 10**places} + abs({denom})) // (2 * abs(nullif({denom}, 0)))"
    return f"(sign({num}) * sign({denom}) * ({magnitude}))::DOUBLE / {10**places}"


def percent(part: str, whole: str) -> str:
    """Build SQL for a percentage rounded to two decimal places."""
    return ratio(part, whole, 2, times=100)


def mean(value: str, places: int) -> str:
    """Build a SQL aggregate for the rounded mean."""
    return ratio(f"sum({value})", f"count({value})", places)


def count(condition: str) -> str:
    """Build a SQL aggregate that counts the rows matching `condition`."""
    return f"count(*) FILTER ({condition})"


def revenue(condition: str = "true") -> str:
    """Build a SQL aggregate that sums `price` over the rows matching `condition`."""
    return f"(sum(price) FILTER ({condition}))::DECIMAL(20, 2)"


def format_pounds(value: str) -> str:
    """Build SQL that formats an amount as whole pounds with thousands separators."""
    return f"format('{{:,}}', round({value})::BIGINT)"


def quote_literals(*labels: str) -> str:
    """Return a comma-separated list of escaped SQL string literals."""
    return ", ".join("'" + label.replace("'", "''") + "'" for label in labels)


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
