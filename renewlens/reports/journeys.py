"""Customer journey reports: retention and status transitions over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.changes import filter_valid_changes
from renewlens.cleaning.statuses import categorize_status, apply_status_rules
from renewlens.functions.dates import (
    MICROS_PER_DAY,
    completed_years,
    micros_between,
    utc_date,
)
from renewlens.functions.numbers import REVENUE
from renewlens.operators.aggregates import summarize
from renewlens.operators.ordering import with_next
from renewlens.operators.skew import join_many_to_one
from renewlens.reports.tally import has_outcome
from renewlens.session import materialize

_LOG_ORDER = ("changed_at", "change_id")


def retention_curve(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Compute the loss rate and cumulative retention of won or lost renewals by tenure year."""
    registration_dates = summarize(
        supplemental, ["coref"], registered=F.min("registrationdate")
    )
    decided_renewals = (
        renewals.filter(F.col("prospectoutcome").isin(rules.WON, rules.LOST))
        .join(registration_dates, "coref")
        .filter(F.col("registered") <= F.col("renewaldate"))
    )
    counts_by_tenure = summarize(
        decided_renewals,
        [
            completed_years(F.col("registered"), F.col("renewaldate")).alias(
                "tenure_years"
            )
        ],
        decided=F.count("*"),
        lost=F.count_if(has_outcome(rules.LOST)),
    )
    # The supported date range limits this unpartitioned window to 9,999 rows.
    retained_share = F.product(1 - F.col("loss_rate")).over(
        Window.orderBy("tenure_years")
    )
    loss_rates = counts_by_tenure.withColumn(
        "loss_rate", F.col("lost") / F.col("decided")
    )
    return loss_rates.withColumn("retained_share", retained_share)


def status_transitions(changes: DataFrame) -> DataFrame:
    """Compute the count and average duration of transitions between prospect status categories."""
    transitions = _with_next_change(
        categorize_status(filter_valid_changes(changes)), "prospectstatus_category"
    )
    duration_micros = micros_between(
        F.col("changed_at"), F.col("next.changed_at")
    ).cast("decimal(20,0)")
    return summarize(
        transitions.filter(F.col("next").isNotNull()),
        [
            F.col("prospectstatus_category").alias("from_category"),
            F.col("next.prospectstatus_category").alias("to_category"),
        ],
        transitions=F.count("*"),
        customers=F.count_distinct("coref"),
        avg_days=F.sum(duration_micros).cast("double") / F.count("*") / MICROS_PER_DAY,
    )


def status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the change log, with [`valid_from`, `valid_to`) intervals.

    `valid_to` is null for a customer's current status. Filter on the two columns to get every
    customer's status at any point in time.
    """
    status_columns = ["prospectstatus", "prospectstatus_category", "prospectoutcome"]
    return _with_next_change(
        apply_status_rules(filter_valid_changes(changes)), *status_columns
    ).select(
        "coref",
        "change_id",
        *status_columns,
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
    )


def pending_backlog(renewals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the end-of-day pending count and revenue for each UTC day with backlog activity.

    The first row, with a null `change_date`, is the opening backlog before the log begins.
    `entered` and `resolved` count the day's transitions into and out of pending. Unknown
    customers are ignored.
    """
    is_pending = (
        F.col("prospectoutcome")
        .eqNullSafe(rules.PENDING)
        .cast("int")
        .alias("is_pending")
    )
    initial_states = materialize(
        renewals.select("coref", F.zeroifnull("price").alias("price"), is_pending)
    )
    change_events = apply_status_rules(filter_valid_changes(changes)).select(
        "coref", *_LOG_ORDER, is_pending
    )
    # A customer's renewal row has a null timestamp, so it sorts first as the initial state.
    states = join_many_to_one(
        change_events, initial_states.drop("is_pending"), "coref"
    ).unionByName(initial_states, allowMissingColumns=True)
    transitions = with_next(
        materialize(states), ["coref"], _LOG_ORDER, ["changed_at", "is_pending"]
    )
    opening_delta = F.struct(
        F.lit(None).cast("date").alias("change_date"),
        F.when(F.col("changed_at").isNull(), F.col("is_pending")).alias("move"),
    )
    transition_delta = F.struct(
        utc_date(F.col("next.changed_at")).alias("change_date"),
        (F.col("next.is_pending") - F.col("is_pending")).alias("move"),
    )
    delta = F.col("move")
    daily_totals = summarize(
        transitions.select(
            "price", F.inline(F.array(opening_delta, transition_delta))
        ).filter(delta != 0),
        ["change_date"],
        entered=F.count_if(delta > 0),
        resolved=F.count_if(delta < 0),
        net_revenue=F.sum(delta * F.col("price")),
    )
    # One row per calendar day, so this unpartitioned window stays small.
    cumulative_window = Window.orderBy("change_date")
    return daily_totals.select(
        "change_date",
        "entered",
        "resolved",
        F.sum(F.col("entered") - F.col("resolved"))
        .over(cumulative_window)
        .alias("pending"),
        F.sum("net_revenue")
        .over(cumulative_window)
        .cast(REVENUE)
        .alias("pending_revenue"),
    )


def _with_next_change(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate changes and attach each customer's following change as `next`.

    Duplicates are adjacent after sorting, so keeping the last one deduplicates without an
    extra shuffle.
    """
    fields = [*_LOG_ORDER, *extra_columns]
    transitions = with_next(
        changes.select("coref", *fields), ["coref"], _LOG_ORDER, fields
    )
    return transitions.filter(~F.col("next.change_id").eqNullSafe(F.col("change_id")))
