"""Corrections that an analyst adds after inspecting a delivery, on top of the built-in ones."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.labels import Ranges, recode
from renewlens.sources import schemas
from renewlens.sources.schemas import Table

# Repairs are inlined in the query plan, so their number is capped.
MAX_REPAIRS = 10_000

# Incremental extracts and change logs have the same errors as their base extract.
_REPAIR_TABLE_ALIASES = {
    schemas.RAW_LIVE_DELTA.name: schemas.RAW_LIVE.name,
    schemas.RENEWAL_CHANGES.name: schemas.RAW_RENEWALS.name,
}
# A renewal's band is not a staged column; it is derived from the product name.
_RENEWAL_BAND = (schemas.RAW_RENEWALS.name, "band")


@dataclass(frozen=True)
class Repairs:
    """Value replacements and Band C split rules for the staged tables.

    `values` maps a staged (table, column) pair to its exact-match replacements. `band_c_halves`
    defines the employee count range of each Band C sub-band, and `band_c_default` is the label
    for all other counts.
    """

    values: Mapping[tuple[str, str], Mapping[str, str | None]] = field(
        default_factory=dict
    )
    band_c_halves: Ranges = field(default_factory=rules.SPLIT_BAND_EMPLOYEES.copy)
    band_c_default: str = rules.SPLIT_BAND_DEFAULT

    def __post_init__(self):
        staged_columns = {
            (t.name, c) for t in schemas.EXTRACTS.values() for c in t.schema.names
        }
        if unknown_columns := self.values.keys() - staged_columns - {_RENEWAL_BAND}:
            raise ValueError(
                f"These are not staged columns: {sorted(unknown_columns, key=str)}"
            )

    @classmethod
    def from_proposals(cls, proposals: DataFrame) -> "Repairs":
        """Build repairs from a DataFrame of proposed replacements.

        Expects the columns `source_table`, `column_name`, `raw_value` and `proposed_value`, as
        returned by the `spelling_variants` audit.
        """
        selected_df = proposals.select(
            "source_table", "column_name", "raw_value", "proposed_value"
        )
        rows = selected_df.take(MAX_REPAIRS + 1)
        if len(rows) > MAX_REPAIRS:
            raise ValueError(f"There are more than {MAX_REPAIRS} repairs.")
        replacements = defaultdict(dict)
        for table, column, raw_value, proposed_value in rows:
            replacements[table, column][raw_value] = proposed_value
        return cls(dict(replacements))

    @property
    def bands(self) -> Mapping[str, str | None]:
        """Corrections for bands extracted from product names, including the built-in ones."""
        return {**rules.BAND_CORRECTIONS, **self.values.get(_RENEWAL_BAND, {})}

    def apply(self, df: DataFrame, table: Table) -> DataFrame:
        """Apply a staged table's value replacements to a batch or streaming DataFrame."""
        table_name = _REPAIR_TABLE_ALIASES.get(table.name, table.name)
        repaired_columns = {
            column: recode(F.col(column), replacements)
            for (source_table, column), replacements in self.values.items()
            if source_table == table_name and column in table.schema.names
        }
        return df.withColumns(repaired_columns) if repaired_columns else df


DEFAULT_REPAIRS = Repairs()
