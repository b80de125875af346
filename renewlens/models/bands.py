"""Learn the employee-count boundaries of the price bands from the renewals."""

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.labels import bucketize, first_match
from renewlens.operators.aggregates import summarize
from renewlens.session import materialize

BANDS = tuple(rules.EMPLOYEE_BANDS)


def band_model(
    renewals: DataFrame, bands: Sequence[str] = BANDS, block_width: int = 1 << 18
) -> DataFrame:
    """Return `customers`, `predicted_band` and the number predicted correctly per employee count.

    The prediction is the non-decreasing function of employee count that matches the most recorded
    bands. Each block of `block_width` consecutive counts is solved independently by dynamic
    programming, for every possible entry and exit band. Counts fit in 31 bits, so by default there
    are at most 8,192 blocks to merge.
    """
    valid_df = renewals.filter((F.col("employees") >= 1) & F.col("band").isin(*bands))
    band_counts = F.array(*(F.count_if(F.col("band") == band) for band in bands))
    counts_df = materialize(
        summarize(valid_df, ["employees"], customers=F.count("*"), tallies=band_counts)
    )

    boundaries = _find_best_boundaries(
        _solve_blocks(counts_df, len(bands), block_width).collect()
    )
    ranges = {
        band: (start, None)
        for band, start in reversed(list(zip(bands[1:], boundaries)))
    }
    correct_count = first_match(
        (F.col("predicted_band") == band, F.col("tallies")[i])
        for i, band in enumerate(bands)
    )
    return counts_df.withColumn(
        "predicted_band", bucketize(F.col("employees"), ranges, bands[0])
    ).select(
        "employees", "customers", "predicted_band", correct_count.alias("agreeing")
    )


def _solve_blocks(counts_df: DataFrame, num_bands: int, block_width: int) -> DataFrame:
    """Return the best path to each exit band, and the band `totals`, per `block` and `entry` band.

    Each path in `ways` lists the lower boundaries of the bands after the entry band. Its `lead` is
    the gain in correct predictions over assigning its exit band to the whole block.
    """
    df = counts_df.withColumns(
        {
            "block": F.floor(F.col("employees") / block_width),
            "entry": F.explode(F.lit(list(range(num_bands)))),
        }
    )
    running_window = Window.partitionBy("block", "entry").orderBy("employees")
    band_counts = [F.col("tallies")[band] for band in range(num_bands)]
    df = df.withColumn(
        "before", F.array(*(F.sum(n).over(running_window) - n for n in band_counts))
    )
    prefix_sums = F.col("before")
    initial_path = _path_struct(F.lit(0), F.lit([]))
    for band in range(num_bands):
        path = F.when(F.col("entry") == band, initial_path)
        if band:
            prev_path = F.col(f"way_{band - 1}")
            gain = prev_path["lead"] + prefix_sums[band - 1] - prefix_sums[band]
            extended_path = _path_struct(
                gain, F.array_append(prev_path["starts"], F.col("employees"))
            )
            path = path.when(
                F.col("entry") < band, F.max(extended_path).over(running_window)
            )
        df = df.withColumn(f"way_{band}", path)
    return summarize(
        df,
        ["block", "entry"],
        ways=F.array(*(F.max(f"way_{band}") for band in range(num_bands))),
        totals=F.array(*map(F.sum, band_counts)),
    )


def _path_struct(gain: Column, boundaries: Column) -> Column:
    return F.struct(
        gain.cast("long").alias("lead"), boundaries.cast("array<long>").alias("starts")
    )


def _find_best_boundaries(solutions: Iterable[Row]) -> list[int]:
    """Return the lower boundary of each band after the first, on the best path over all blocks."""
    best_paths = {0: (0, [])}
    for _, block in groupby(
        sorted(solutions, key=lambda row: row.block), lambda row: row.block
    ):
        prev_paths, best_paths = best_paths, {}
        for row in (row for row in block if row.entry in prev_paths):
            score, boundaries = prev_paths[row.entry]
            for band in range(row.entry, len(row.ways)):
                gain, new_boundaries = row.ways[band]
                path = (score + row.totals[band] + gain, boundaries + new_boundaries)
                best_paths[band] = max(best_paths.get(band, path), path)
    return max(best_paths.values())[1]
