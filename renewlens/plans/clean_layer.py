"""Clean the staged tables and publish the result once it passes validation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.book import Book
from renewlens.cleaning import live, prices, renewals, supplemental
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.functions.parsing import Parser, is_unparseable, parse_date
from renewlens.operators.aggregates import (
    union_with_label,
    summarize,
    value_counts,
    filter_after_aggregation,
)
from renewlens.quality.columns import fails_to_parse, find_unparseable_values
from renewlens.quality.goals import (
    LIVE_QUALITY_RULES,
    RENEWAL_QUALITY_RULES,
    SUPPLEMENTAL_QUALITY_RULES,
    DataQualityError,
    QualityRule,
    write_and_validate,
)
from renewlens.session import materialize, run_concurrently
from renewlens.sources import schemas
from renewlens.sources.schemas import Table
from renewlens.sources.store import Snapshot, Store
from renewlens.sources.tables import validate_columns

UNREADABLE_VALUES = "unreadable_values"
ORPHAN_RENEWALS = "orphan_renewals"
OVERSIZED_CLIENT_COUNTS = "oversized_client_counts"


@dataclass(frozen=True)
class CleaningStep:
    """The transformation from a staged table to a clean table, and its data quality rules."""

    source: Table
    target: Table
    rows: Callable[[Book], DataFrame]
    parsers: Mapping[str, Parser]
    goals: Sequence[QualityRule] = ()


PRICES = CleaningStep(
    schemas.RAW_PRICES, schemas.CLEAN_PRICES, lambda book: book.prices, prices.PARSERS
)
LIVE = CleaningStep(
    schemas.RAW_LIVE,
    schemas.CLEAN_LIVE,
    lambda book: book.live,
    live.PARSERS,
    LIVE_QUALITY_RULES,
)
RENEWALS = CleaningStep(
    schemas.RAW_RENEWALS,
    schemas.CLEAN_RENEWALS,
    lambda book: book.renewals,
    renewals.PARSERS,
    RENEWAL_QUALITY_RULES,
)
SUPPLEMENTAL = CleaningStep(
    schemas.RAW_SUPPLEMENTAL,
    schemas.CLEAN_SUPPLEMENTAL,
    lambda book: book.supplemental,
    supplemental.PARSERS,
    SUPPLEMENTAL_QUALITY_RULES,
)
ALL_STEPS = (PRICES, LIVE, RENEWALS, SUPPLEMENTAL)


def build_clean_layer(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str,
    steps: Sequence[CleaningStep] = ALL_STEPS,
    strict: bool = False,
    repairs: Repairs = DEFAULT_REPAIRS,
) -> Snapshot:
    """Atomically replace the clean tables in `clean_dir`.

    Also writes the audit tables `unreadable_values` (values that cleaning converted to null),
    `orphan_renewals` and `oversized_client_counts`. If a staged table lacks a declared column or a
    clean table violates an enforced rule, the job fails and leaves the existing tables unchanged.
    With `strict`, any unparseable value also fails the job.
    """
    for step in steps:
        validate_columns(spark, data_dir, step.source)
    book = _AuditedBook(spark, data_dir, repairs, steps)

    def write_table(step: CleaningStep) -> None:
        write_and_validate(
            partial(release.write, step.target), step.rows(book), step.goals
        )

    def write_audits() -> None:
        unparseable_dfs = {step.source.name: book.unreadable(step) for step in steps}
        reports = {UNREADABLE_VALUES: union_with_label(unparseable_dfs, "source_table")}
        if RENEWALS in steps:
            reports[ORPHAN_RENEWALS] = book.orphan_renewals()
            reports[OVERSIZED_CLIENT_COUNTS] = renewals.find_overflowing_counts(
                book.client_counts
            )
        run_concurrently(
            spark, [partial(release.write, *report) for report in reports.items()]
        )

    audits = [
        (LIVE, lambda: book.live_values),
        (RENEWALS, lambda: book.supplemental_values),
    ]
    if required_audits := [audit for step, audit in audits if step in steps]:
        run_concurrently(spark, [*required_audits, lambda: book.price_list])
    with Store(spark, clean_dir).publish() as release:
        run_concurrently(
            spark, [*(partial(write_table, step) for step in steps), write_audits]
        )
        if strict and (example := release.read(UNREADABLE_VALUES).first()):
            raise DataQualityError(
                f"Some values cannot be read, such as {example.asDict()}"
            )
    return release


def describe_layer(book: Book, clean: Snapshot) -> DataFrame:
    """Return control totals for each stored clean table, with its staged source's row count."""
    summaries = {}
    for step in ALL_STEPS:
        df = clean.read(step.target)
        totals = {
            "clean_rows": F.count("*"),
            "distinct_keys": F.count_distinct(df.columns[0]),
        }
        if "price" in df.columns:
            totals.update(
                null_prices=F.count("*") - F.count("price"), total_price=F.sum("price")
            )
        raw_count = book.raw(step.source).agg(F.count("*")).scalar().alias("raw_rows")
        summaries[step.target.name] = summarize(df, [], **totals).select(raw_count, "*")
    return union_with_label(summaries, "table_name")


class _AuditedBook(Book):
    """A `Book` that scans each large staged table twice: once to clean it and once to audit it.

    The audit scan materializes the unparseable values and any other data needed from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        repairs: Repairs,
        steps: Sequence[CleaningStep],
    ):
        super().__init__(spark, data_dir, repairs)
        self._steps = steps

    @cached_property
    def live_values(self) -> DataFrame:
        return self._count_values(LIVE.source, LIVE.parsers, "accountstagedate")

    @cached_property
    def supplemental_values(self) -> DataFrame:
        parsers = SUPPLEMENTAL.parsers if SUPPLEMENTAL in self._steps else {}
        return self._count_values(SUPPLEMENTAL.source, parsers, "coref")

    @cached_property
    def live_typed(self) -> DataFrame:
        dates_df = self.live_values.filter(F.col("column_name") == "accountstagedate")
        dates_df = dates_df.select(
            parse_date(F.col("raw_value")).alias("accountstagedate")
        )
        return live.build_typed_live(self.raw(LIVE.source), self.price_list, dates_df)

    @cached_property
    def client_counts(self) -> DataFrame:
        key_counts_df = self.supplemental_values.filter(F.col("column_name") == "coref")
        return (
            key_counts_df.select("raw_value", "row_count")
            .toDF("coref", "clients")
            .dropna()
        )

    @cached_property
    def suspect_renewals(self) -> DataFrame:
        """Staged renewals with an unparseable value or no matching client count.

        Both sides of the join are plain table scans, so AQE can split skewed partitions.
        """
        checks = [
            is_unparseable(F.col(name), parser)
            for name, parser in RENEWALS.parsers.items()
        ]
        known_keys_df = self.client_counts.select(
            "coref", F.lit(True).alias("is_known")
        )
        raw_df = self.raw(RENEWALS.source).select(
            "coref", "prospectstatus", *RENEWALS.parsers
        )
        joined_df = raw_df.join(known_keys_df, "coref", "left")
        return materialize(joined_df.filter(F.greatest(F.isnull("is_known"), *checks)))

    def orphan_renewals(self) -> DataFrame:
        return self.suspect_renewals.filter(F.isnull("is_known")).select(
            "coref", "prospectstatus"
        )

    def unreadable(self, step: CleaningStep) -> DataFrame:
        if step.source == LIVE.source:
            return self.live_values.filter(fails_to_parse(step.parsers))
        if step.source == SUPPLEMENTAL.source and RENEWALS in self._steps:
            return self.supplemental_values.filter(fails_to_parse(step.parsers))
        raw_df = self.suspect_renewals if step == RENEWALS else self.raw(step.source)
        return find_unparseable_values(raw_df, step.parsers)

    def _count_values(
        self, table: Table, parsers: Mapping[str, Parser], column: str
    ) -> DataFrame:
        """Materialize row counts for each unparseable value and for every value of `column`."""
        counts_df = value_counts(self.raw(table), dict.fromkeys([column, *parsers]))
        predicate = F.when(F.col("column_name") == column, True).otherwise(
            fails_to_parse(parsers)
        )
        return materialize(filter_after_aggregation(counts_df, predicate))
