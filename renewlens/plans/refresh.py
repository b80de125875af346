"""End-to-end pipeline, from CSV extracts to published reports."""

from pyspark.sql import DataFrame, SparkSession

from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.plans.clean_layer import build_clean_layer
from renewlens.plans.reporting import publish_all_reports
from renewlens.plans.staging import NAMESPACE, stage_delivery


def refresh(
    spark: SparkSession,
    input_path: str,
    warehouse_dir: str,
    namespace: str = NAMESPACE,
    encoding: str = "UTF-8",
    repairs: Repairs = DEFAULT_REPAIRS,
) -> dict[str, DataFrame]:
    """Stage and clean a delivery, publish every report, and return the reports by name.

    Writes four stores to `warehouse_dir`: `staging`, `clean`, `live_reports` and `renewal_reports`.
    Each is replaced atomically, so an interrupted job can safely be rerun.
    """
    snapshot = stage_delivery(
        spark, input_path, f"{warehouse_dir}/staging", namespace, encoding
    )
    clean_dir = f"{warehouse_dir}/clean"
    build_clean_layer(spark, snapshot.folder, clean_dir, repairs=repairs)
    return publish_all_reports(spark, clean_dir, warehouse_dir)
