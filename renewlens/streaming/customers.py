"""Incrementally update per-customer tables as staged renewal and supplemental rows arrive.

Late rows are always accepted, so there is no watermark and the state holds one entry per customer.
Each micro-batch writes only the affected customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewlens.book import Book
from renewlens.cleaning.bands import client_tier
from renewlens.cleaning.renewals import (
    enrich_renewals,
    dedup_criteria,
    build_typed_renewals,
)
from renewlens.cleaning.statuses import drop_duplicate_entries
from renewlens.cleaning.supplemental import client_counts
from renewlens.operators.dedup import dedup_by_min
from renewlens.sources.schemas import (
    CLEAN_RENEWALS,
    CLIENT_COUNTS,
    RAW_RENEWALS,
    RAW_SUPPLEMENTAL,
    Table,
)
from renewlens.sources.store import Release, Store
from renewlens.sources.tables import stream_table
from renewlens.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    publish_batches,
    upsert_batches,
)

_BUCKETED_CLIENT_COUNTS = Table(
    "client_counts", CLIENT_COUNTS.schema[:2], CLIENT_COUNTS.key, bucketed=True
)


def start_clean_renewals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `clean_renewals` from incoming `raw_renewals` files.

    The state holds each customer's top-ranked typed row so far. Prices are reloaded on every start.
    Client counts are computed only on the first start and bucketed by customer, so each micro-batch
    looks up only its own customers.
    """
    book = Book(spark, data_dir)
    lookup_store = Store(spark, f"{output_dir}/fixed")
    if not lookup_store.last_number():
        with lookup_store.publish() as release:
            release.write(_BUCKETED_CLIENT_COUNTS, book.client_counts)
    lookup_snapshot = lookup_store.snapshot()

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        # Materialize the batch so it is computed once and its size is known for join planning.
        deduped_renewals = release.write("survivors", batch_df)
        counts = lookup_snapshot.read_matching(
            _BUCKETED_CLIENT_COUNTS, deduped_renewals
        )
        release.upsert(CLEAN_RENEWALS, enrich_renewals(deduped_renewals, counts))

    raw_renewals = stream_table(spark, data_dir, RAW_RENEWALS, pace.files_per_batch)
    candidates = drop_duplicate_entries(
        build_typed_renewals(raw_renewals, book.price_list)
    )
    deduped_stream = dedup_by_min(candidates, ["coref"], dedup_criteria())
    return publish_batches(deduped_stream, output_dir, process_batch, pace)


def start_client_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `client_counts` from incoming `raw_supplemental` files."""
    raw_supplemental = stream_table(
        spark, data_dir, RAW_SUPPLEMENTAL, pace.files_per_batch
    )
    counts = client_counts(raw_supplemental).withColumn(
        "client_tier", client_tier(F.col("clients"))
    )
    return upsert_batches(counts, output_dir, CLIENT_COUNTS, pace)
