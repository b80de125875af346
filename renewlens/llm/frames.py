"""Shared DataFrame helpers for the corpus operators."""

import json
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from renewlens.llm.arrays import SLICE_BYTES, bounded_slices
from renewlens.operators.dedup import dedup_by_order
from renewlens.session import drop_materialized, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables materialized so far by the innermost active `stored_step`.
_step_tables: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` with Spark's shuffle file cleanup enabled.

    Recovery uses the materialized table instead of the shuffle files, so a long job only needs
    enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        table = materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    _step_tables.get([]).append(table)
    return table


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then drop its intermediate tables.

    Tracks tables created with `materialize_and_clean_shuffle`. Recovery only needs the result, so
    shared storage does not grow with the number of steps. Intermediate tables are also dropped if
    the step fails. Its inputs are never dropped.
    """

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _step_tables.set(tables := [])
        try:
            result = step(*args, **kwargs)
            if result not in tables:
                result = materialize_and_clean_shuffle(result)
            tables.remove(result)
        finally:
            _step_tables.reset(token)
            for table in tables:
                drop_materialized(table)
        _step_tables.get([]).append(result)
        return result

    return wrapper


def sliced_arrow_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `function` on slices of about `limit` bytes of whole rows."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[chunk]) for chunk in bounded_slices(values, limit)]
        )

    apply.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(apply, return_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its class definition, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def text_hash() -> Column:
    """Return the `text_hash` column, which forms a document's composite key with `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def with_document(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `results` to `docs` on `doc_id` and `text_hash`, adding the row as a `document` struct.

    Documents are deduplicated before the join, with a map-side pass to reduce shuffle volume.
    """
    metadata_cols = [
        F.col("document")[field.name]
        for field in docs.schema
        if field.name != "text" and isinstance(field.dataType, NumericType | StringType)
    ]
    # Spark casts join keys that differ even in nullability, which would shuffle the text again.
    key_type = results.select("doc_id", "text_hash").schema.toNullable()
    join_key = F.struct("doc_id", text_hash()).cast(key_type)
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("document"))
    keyed_results = results.withColumn(
        "key", F.struct("doc_id", "text_hash").cast(key_type)
    )
    # Order by a single hash: planning time is exponential in the number of sort keys from a struct.
    return (
        dedup_by_order(keyed_docs, ["key"], [F.xxhash64("key", *metadata_cols)])
        .join(keyed_results, "key")
        .drop("key")
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row from `docs` for each document marked as `kept` in `decisions`."""
    kept_keys = decisions.filter("kept").select("doc_id", "text_hash").distinct()
    return with_document(kept_keys, docs).select("document.*")
