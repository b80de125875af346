"""Data quality queries over the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.book import Book
from renewlens.cleaning import live, prices, renewals, supplemental
from renewlens.cleaning.bands import band_text
from renewlens.operators.aggregates import (
    frequent_values,
    union_with_label,
    value_counts,
)
from renewlens.operators.dedup import find_duplicate_keys
from renewlens.quality import columns, duplicates, goals, integrity, pricing, spelling
from renewlens.sources.schemas import (
    EXTRACTS,
    RAW_LIVE,
    RAW_PRICES,
    RAW_RENEWALS,
    RAW_SUPPLEMENTAL,
    Table,
)
from renewlens.sources.tables import read_table

_PARSERS = {
    RAW_PRICES.name: prices.PARSERS,
    RAW_LIVE.name: live.PARSERS,
    RAW_RENEWALS.name: renewals.PARSERS,
    RAW_SUPPLEMENTAL.name: supplemental.PARSERS,
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, empty, padded, distinct and most frequent values of each staged column."""
    staged = _read_tables(spark, data_dir, *EXTRACTS.values())
    profiles = {name: columns.column_profile(raw) for name, raw in staged.items()}
    return union_with_label(profiles, "source_table")


def width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged string lengths against the declared column widths."""
    results = {
        name: columns.width_check(raw, columns.DECLARED_WIDTHS[name])
        for name, raw in _read_tables(spark, data_dir, *EXTRACTS.values()).items()
    }
    return union_with_label(results, "source_table")


def date_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each staged date parses, without applying corrections."""
    results = {
        name: columns.preview_date_parsing(
            raw, [column for column in _PARSERS[name] if _is_date_column(column)]
        )
        for name, raw in _read_tables(
            spark, data_dir, RAW_LIVE, RAW_RENEWALS, RAW_SUPPLEMENTAL
        ).items()
    }
    return union_with_label(results, "source_table")


def number_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged counts and prices that cannot be parsed."""
    results = {}
    for name, raw in _read_tables(
        spark, data_dir, RAW_PRICES, RAW_LIVE, RAW_RENEWALS
    ).items():
        numeric_parsers = {
            c: parser for c, parser in _PARSERS[name].items() if not _is_date_column(c)
        }
        results[name] = columns.find_unparseable_values(raw, numeric_parsers)
    return union_with_label(results, "source_table")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare labels that are likely typos of common ones and propose corrections."""
    staged = _read_tables(spark, data_dir, RAW_LIVE, RAW_RENEWALS, RAW_SUPPLEMENTAL)
    staged["raw_renewals"] = staged["raw_renewals"].withColumn(
        "band", band_text(F.col("product"))
    )
    counts = {
        name: value_counts(raw, spelling.LABEL_COLUMNS[name])
        for name, raw in staged.items()
    }
    return spelling.spelling_variants(union_with_label(counts, "source_table"))


def band_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band in use with its list price and unpriced row count."""
    book = Book(spark, data_dir)
    return pricing.band_domain(book.prices, book.live_typed, book.renewals_typed)


def band_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band text extracted from each product name."""
    return pricing.band_preview(read_table(spark, data_dir, RAW_RENEWALS))


def price_fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and list price for each account and renewal with a listed band."""
    book = Book(spark, data_dir)
    tables = {
        RAW_LIVE.name: live.parse_live(book.raw(RAW_LIVE)),
        RAW_RENEWALS.name: renewals.assign_renewal_bands(book.raw(RAW_RENEWALS)),
    }
    previews = {
        name: pricing.price_fill_preview(df, book.price_list)
        for name, df in tables.items()
    }
    return union_with_label(previews, "source_table")


def tenure_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded tenures with the formula used to impute missing values."""
    return pricing.tenure_formula_check(read_table(spark, data_dir, RAW_LIVE))


def employee_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of employee counts per recorded band."""
    return pricing.employee_range(read_table(spark, data_dir, RAW_RENEWALS))


def duplicate_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant account rows with the same customer, type, stage and statuses."""
    return duplicates.find_duplicate_rows(
        Book(spark, data_dir).live_typed, duplicates.LIVE_DEDUP_KEYS
    )


def duplicate_renewal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant renewals with the same customer, date, size, product, status and outcome."""
    renewals_typed = Book(spark, data_dir).renewals_typed
    return duplicates.find_duplicate_rows(renewals_typed, duplicates.RENEWAL_DEDUP_KEYS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer keys within the live or the renewal extract."""
    staged = _read_tables(spark, data_dir, RAW_LIVE, RAW_RENEWALS)
    duplicates_by_table = {
        name: find_duplicate_keys(raw, ["coref"]) for name, raw in staged.items()
    }
    return union_with_label(duplicates_by_table, "source_table")


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate customer key, for comparison."""
    book = Book(spark, data_dir)
    return duplicates.duplicate_key_rows(book.live_typed, book.renewals_typed)


def superseded_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewal rows that deduplication drops in favour of a newer record."""
    return duplicates.superseded_renewals(Book(spark, data_dir).renewals_typed)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with distinct customer key counts, before and after cleaning."""
    book = Book(spark, data_dir)
    tables = _read_tables(spark, data_dir, RAW_LIVE, RAW_RENEWALS, RAW_SUPPLEMENTAL)
    tables.update(clean_live=book.live, clean_renewals=book.renewals)
    counts = {name: duplicates.key_uniqueness(df) for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def heavy_customer_keys(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find hot keys: customers and holders with a large share of client rows or holding links."""
    results = {}
    for table, column in ((RAW_SUPPLEMENTAL, "coref"), (RAW_LIVE, "holdingcoref")):
        keys = read_table(spark, data_dir, table).select(F.col(column).alias("coref"))
        hot_keys = frequent_values(
            keys.filter(F.col("coref") != ""), "coref", min_percent
        )
        results[f"{table.name}.{column}"] = hot_keys.withColumnRenamed(
            "row_count", "estimated_rows"
        )
    return union_with_label(results, "source_column")


def orphan_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewals whose customer has no supplemental row."""
    book = Book(spark, data_dir)
    return integrity.orphan_renewals(book.raw(RAW_RENEWALS), book.raw(RAW_SUPPLEMENTAL))


def customer_lookup(
    spark: SparkSession, data_dir: str, coref: str = "TC932015"
) -> DataFrame:
    """Return all account and supplemental rows for one customer."""
    book = Book(spark, data_dir)
    return integrity.customer_lookup(book.live_typed, book.supplemental, coref)


def subsidiary_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown holders, non-parent holders and parents with a subsidiary count mismatch."""
    return integrity.subsidiary_count_check(Book(spark, data_dir).live)


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renewals whose outcome is unknown or contradicts their status."""
    return integrity.outcome_conflicts(Book(spark, data_dir).renewals)


def band_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose renewal and live account bands differ, and sum the price gap."""
    book = Book(spark, data_dir)
    return integrity.band_conflicts(book.renewals, book.live)


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lower-case or padded customer keys and count the rows matching their normalised form."""
    return integrity.key_variants(
        _read_tables(spark, data_dir, RAW_LIVE, RAW_RENEWALS, RAW_SUPPLEMENTAL)
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations before and after cleaning; fail if an enforced rule is still violated."""
    book = Book(spark, data_dir)
    return (
        goals.rule_violations(book.raw(RAW_LIVE), book.live, goals.LIVE_QUALITY_RULES)
        .union(
            goals.rule_violations(
                book.raw(RAW_RENEWALS), book.renewals, goals.RENEWAL_QUALITY_RULES
            )
        )
        .union(
            goals.rule_violations(
                book.raw(RAW_SUPPLEMENTAL),
                book.supplemental,
                goals.SUPPLEMENTAL_QUALITY_RULES,
            )
        )
    )


def _read_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def _is_date_column(column: str) -> bool:
    return column.endswith("date")
