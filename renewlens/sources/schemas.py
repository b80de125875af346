"""Table definitions. Every column is nullable, and `coref` is the customer key throughout."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)


@dataclass(frozen=True)
class Table:
    """A table's name, optional schema and upsert key.

    If `bucketed` is set, the table is bucketed by that key, which speeds up repeated lookups.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    bucketed: bool = False

    def path_in(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _text_columns(*names: str) -> StructType:
    return columns(**dict.fromkeys(names, TEXT))


CLEAN_PRICES = Table("clean_prices", columns(band=TEXT, price=MONEY))

CLEAN_LIVE = Table(
    "clean_live",
    columns(
        coref=TEXT,
        subsidiarytype=TEXT,
        noofsubsidiaries=INT,
        holdingcoref=TEXT,
        noofanchorings=INT,
        accountstage=TEXT,
        accountstagedate=DATE,
        membershipstatus=TEXT,
        registrationdate=DATE,
        renewaldate=DATE,
        auditstatus=TEXT,
        auditstatusdate=DATE,
        package=TEXT,
        band=TEXT,
        tenure=INT,
        price=MONEY,
    ),
    key=("coref",),
)

_RENEWAL_FIELDS = {
    "coref": TEXT,
    "renewaldate": DATE,
    "employees": INT,
    "product": TEXT,
    "prospectstatus": TEXT,
    "prospectoutcome": TEXT,
    "clients": LONG,
    "price": MONEY,
}

CLEAN_RENEWALS = Table(
    "clean_renewals",
    columns(**_RENEWAL_FIELDS, band=TEXT, prospectstatus_category=TEXT),
    key=("coref",),
)

# The same physical table, read with columns identifying the last change applied to each row, if any.
TRACKED_RENEWALS = Table(
    CLEAN_RENEWALS.name,
    StructType(
        [*CLEAN_RENEWALS.schema, *columns(changed_at=TIMESTAMP, change_id=LONG)]
    ),
    CLEAN_RENEWALS.key,
    bucketed=True,
)

CLEAN_SUPPLEMENTAL = Table(
    "clean_supplemental",
    columns(
        coref=TEXT,
        registrationdate=DATE,
        ssipmember=TEXT,
        companytype=TEXT,
        industrysector=TEXT,
    ),
)

# All staging columns are strings. Three of the CSV files begin with a blank column.
RAW_PRICES = Table("raw_prices", _text_columns("dummy", *CLEAN_PRICES.schema.names))
RAW_LIVE = Table("raw_live", _text_columns(*CLEAN_LIVE.schema.names))
RAW_LIVE_DELTA = Table("raw_live_delta", RAW_LIVE.schema)
RAW_RENEWALS = Table("raw_renewals", _text_columns("dummy_col", *_RENEWAL_FIELDS))
RAW_SUPPLEMENTAL = Table(
    "raw_supplemental", _text_columns("dummy", *CLEAN_SUPPLEMENTAL.schema.names)
)

# The staging table for each CSV extract.
EXTRACTS = {
    "prices": RAW_PRICES,
    "live": RAW_LIVE,
    "renewals": RAW_RENEWALS,
    "supplemental": RAW_SUPPLEMENTAL,
}

EXTRACT_LINES = Table(
    "extract_lines",
    columns(extract_name=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT),
)
REJECTED_LINES = Table("rejected_lines", EXTRACT_LINES.schema)

RENEWAL_CHANGES = Table(
    "renewal_changes",
    columns(
        change_id=LONG,
        coref=TEXT,
        changed_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        prospectstatus=TEXT,
        prospectoutcome=TEXT,
    ),
)

# Change events that could not be applied because the customer has no renewal record.
UNKNOWN_CUSTOMER_CHANGES = Table(
    "unknown_customer_changes", RENEWAL_CHANGES.schema, key=("change_id",)
)

# Tables maintained by the streaming jobs.
FILE_LOADS = Table(
    "file_loads",
    columns(
        extract_name=TEXT,
        file_name=TEXT,
        loaded_rows=LONG,
        rejected_rows=LONG,
        skipped_lines=LONG,
    ),
    key=("extract_name", "file_name"),
)
CLIENT_COUNTS = Table(
    "client_counts", columns(coref=TEXT, clients=LONG, client_tier=TEXT), key=("coref",)
)
CURRENT_STATUSES = Table(
    "current_statuses",
    columns(
        coref=TEXT,
        change_id=LONG,
        changed_at=TIMESTAMP,
        prospectstatus=TEXT,
        prospectstatus_category=TEXT,
        prospectoutcome=TEXT,
    ),
    key=("coref",),
)
DAILY_OUTCOMES = Table(
    "daily_outcomes",
    columns(change_date=DATE, total=LONG, won=LONG, lost=LONG, pending=LONG, late=LONG),
)

# Tables that support upserts, indexed by name.
KEYED_TABLES = {
    table.name: table
    for table in (
        CLEAN_LIVE,
        CLEAN_RENEWALS,
        UNKNOWN_CUSTOMER_CHANGES,
        FILE_LOADS,
        CLIENT_COUNTS,
        CURRENT_STATUSES,
    )
}
