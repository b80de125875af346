"""Incrementally update statuses, daily counts and revenue metrics from the change log.

Events can be logged weeks late and redelivered at any time. A watermark would drop or double-count
some of them, so none of these streams uses one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewlens import rules
from renewlens.book import Book
from renewlens.cleaning.changes import (
    get_latest_changes,
    get_updated_renewals,
    filter_valid_changes,
)
from renewlens.cleaning.statuses import apply_status_rules, mark_pending
from renewlens.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from renewlens.functions.numbers import REVENUE
from renewlens.operators.aggregates import summarize
from renewlens.operators.dedup import dedup_stream
from renewlens.reports.tally import sum_customers, has_outcome, in_category, sum_revenue
from renewlens.sources.schemas import (
    CURRENT_STATUSES,
    DAILY_OUTCOMES,
    RENEWAL_CHANGES,
    TRACKED_RENEWALS,
)
from renewlens.sources.store import Release
from renewlens.sources.tables import stream_table
from renewlens.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    publish_batches,
    upsert_batches,
)

REVENUE_AT_RISK = "revenue_at_risk"
_LEDGER = "revenue_ledger"


def start_current_statuses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `current_statuses`: the latest change for each customer in the log."""
    changes = stream_table(spark, data_dir, RENEWAL_CHANGES, pace.files_per_batch)
    current_statuses = apply_status_rules(get_latest_changes(changes))
    return upsert_batches(current_statuses, output_dir, CURRENT_STATUSES, pace)


def start_daily_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `daily_outcomes`: counts of distinct changes per UTC day and outcome.

    A change is `late` if it was logged more than 24 hours after its event time. The deduplication
    state holds one entry per change, and each micro-batch counts only previously unseen changes.
    """

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        daily_counts = summarize(
            batch_df,
            ["change_date"],
            total=F.count("*"),
            won=F.count_if(has_outcome(rules.WON)),
            lost=F.count_if(has_outcome(rules.LOST)),
            pending=F.count_if(has_outcome(rules.PENDING)),
            late=F.count_if("is_late"),
        )
        if release.has(DAILY_OUTCOMES):
            sum_exprs = {
                name: F.sum(name)
                for name in daily_counts.columns
                if name != "change_date"
            }
            existing_counts = release.read(DAILY_OUTCOMES)
            daily_counts = summarize(
                existing_counts.unionByName(daily_counts), ["change_date"], **sum_exprs
            )
        release.write(DAILY_OUTCOMES, daily_counts)

    change_log = stream_table(spark, data_dir, RENEWAL_CHANGES, pace.files_per_batch)
    delay_micros = micros_between(F.col("changed_at"), F.col("logged_at"))
    changes = mark_pending(filter_valid_changes(change_log)).select(
        "change_id",
        utc_date(F.col("changed_at")).alias("change_date"),
        "prospectoutcome",
        (delay_micros > MICROS_PER_DAY).alias("is_late"),
    )
    return publish_batches(dedup_stream(changes), output_dir, process_batch, pace)


def start_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `revenue_at_risk`: won, lost, pending and unresponsive revenue per band.

    The first micro-batch writes the clean renewals, bucketed by customer, and a small ledger of
    totals by band, outcome and status category. Each micro-batch then looks up and upserts only
    the affected renewals, subtracting them from their old totals and adding them to the new ones.
    """

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        if release.has(_LEDGER):
            ledger = release.read(_LEDGER)
        else:
            initial_renewals = release.write(
                TRACKED_RENEWALS, Book(spark, data_dir).renewals
            )
            ledger = _explode_ledger_entries(initial_renewals, _ledger_entry(1))
        latest_changes = release.write("latest_changes", get_latest_changes(batch_df))
        updated_renewals = get_updated_renewals(
            release.read_matching(TRACKED_RENEWALS, latest_changes), latest_changes
        )
        deltas = _explode_ledger_entries(
            release.upsert(TRACKED_RENEWALS, updated_renewals),
            _ledger_entry(-1, "previous_outcome", "previous_category"),
            _ledger_entry(1),
        )
        ledger = release.write(_LEDGER, _aggregate_balances(ledger.unionByName(deltas)))
        release.write(REVENUE_AT_RISK, _revenue_by_band(ledger))

    changes = stream_table(spark, data_dir, RENEWAL_CHANGES, pace.files_per_batch)
    return publish_batches(changes, output_dir, process_batch, pace)


def _ledger_entry(
    sign: int,
    outcome_col: str = "prospectoutcome",
    category_col: str = "prospectstatus_category",
) -> Column:
    """Build a ledger entry that adds a renewal to its group's totals (+1) or subtracts it (-1)."""
    return F.struct(
        "band",
        F.col(outcome_col).alias("prospectoutcome"),
        F.col(category_col).alias("prospectstatus_category"),
        F.lit(sign).alias("customers"),
        (F.col("price").isNotNull().cast("int") * sign).alias("priced"),
        (F.col("price") * sign).alias("revenue"),
    )


def _explode_ledger_entries(renewals: DataFrame, *entries: Column) -> DataFrame:
    return renewals.select(F.inline(F.array(*entries)))


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    """Sum ledger entries per group. Revenue resets to null when no priced customers remain."""
    balances = summarize(
        entries,
        ["band", "prospectoutcome", "prospectstatus_category"],
        customers=F.sum("customers"),
        priced=F.sum("priced"),
        revenue=F.when(F.sum("priced") > 0, F.sum("revenue").cast(REVENUE)),
    )
    return balances.filter(F.col("customers") > 0)


def _revenue_by_band(ledger: DataFrame) -> DataFrame:
    return summarize(
        ledger,
        ["band"],
        customers=sum_customers(),
        won_revenue=sum_revenue(has_outcome(rules.WON)),
        lost_revenue=sum_revenue(has_outcome(rules.LOST)),
        pending_revenue=sum_revenue(has_outcome(rules.PENDING)),
        rev_at_risk=sum_revenue(in_category(rules.UNRESPONSIVE)),
    )
