"""Access to the staged customer extracts and the clean tables derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from renewlens.cleaning.live import clean_live, build_typed_live
from renewlens.cleaning.prices import clean_prices, price_list
from renewlens.cleaning.renewals import clean_renewals, build_typed_renewals
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.cleaning.supplemental import (
    PROFILE_ATTRIBUTES,
    PROFILE_COLUMNS,
    PROFILES_VIEW,
    AttributeSets,
    clean_supplemental,
    client_counts,
    renewal_profiles,
)
from renewlens.operators.lookup import Lookup
from renewlens.sources import files, schemas
from renewlens.sources.store import Snapshot, Store
from renewlens.sources.tables import read_table


class Book:
    """Clean tables backed by a data directory or by a store written by `build_clean_layer`.

    For a data directory, the tables are lazy DataFrames that clean the staged data and apply
    `repairs`. Spark prunes each query to the columns and tables it needs. For a store, they are
    read from a snapshot taken at construction, including all merges, which suits repeated queries.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, repairs: Repairs = DEFAULT_REPAIRS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.repairs = repairs
        names = files.list_names(spark, str(data_dir))
        is_store = "_published" in names and not any(
            name.endswith(".parquet") for name in names
        )
        self._stored: Snapshot | None = (
            Store(spark, data_dir).snapshot() if is_store else None
        )

    def raw(self, table: schemas.Table) -> DataFrame:
        """Read a staged table and apply repairs, leaving its values unparsed."""
        return self.repairs.apply(read_table(self.spark, self.data_dir, table), table)

    @cached_property
    def prices(self) -> DataFrame:
        """The clean price table."""
        if self._stored:
            return self._stored.read(schemas.CLEAN_PRICES)
        return clean_prices(self.raw(schemas.RAW_PRICES))

    @cached_property
    def price_list(self) -> Lookup:
        """A lookup from band to list price."""
        return price_list(self.prices)

    @cached_property
    def live_typed(self) -> DataFrame:
        """Typed account records with list prices, before deduplication."""
        return build_typed_live(self.raw(schemas.RAW_LIVE), self.price_list)

    @cached_property
    def live(self) -> DataFrame:
        """One account record per live customer."""
        if self._stored:
            return self._stored.read(schemas.CLEAN_LIVE)
        return clean_live(self.live_typed)

    @cached_property
    def live_delta(self) -> DataFrame:
        """The incremental account extract, cleaned separately with the same rules as `live`."""
        return clean_live(
            build_typed_live(self.raw(schemas.RAW_LIVE_DELTA), self.price_list)
        )

    @cached_property
    def renewals_typed(self) -> DataFrame:
        """Typed renewal rows with bands and list prices, before deduplication."""
        return build_typed_renewals(
            self.raw(schemas.RAW_RENEWALS), self.price_list, self.repairs
        )

    @cached_property
    def client_counts(self) -> DataFrame:
        """The number of hiring clients per customer."""
        df = self.supplemental if self._stored else self.raw(schemas.RAW_SUPPLEMENTAL)
        return client_counts(df)

    @cached_property
    def renewals(self) -> DataFrame:
        """One classified renewal per customer."""
        if self._stored:
            return self._stored.read(schemas.CLEAN_RENEWALS)
        return clean_renewals(self.renewals_typed, self.client_counts)

    @cached_property
    def supplemental(self) -> DataFrame:
        """Company attributes, one row per hiring client."""
        if self._stored:
            return self._stored.read(schemas.CLEAN_SUPPLEMENTAL)
        return clean_supplemental(self.raw(schemas.RAW_SUPPLEMENTAL))

    @cached_property
    def profiles(self) -> DataFrame:
        """Renewals joined to each distinct combination of their company attributes."""
        if self._stored:
            return renewal_profiles(self.renewals, self.supplemental)
        attribute_sets = AttributeSets(self.supplemental, PROFILE_ATTRIBUTES)
        renewals = clean_renewals(self.renewals_typed, attribute_sets.client_counts())
        return attribute_sets.attach(renewals).select(*PROFILE_COLUMNS)

    def register_views(self, profiles: bool = True) -> None:
        """Register the clean tables as temp views. Including `profiles` triggers a scan."""
        self.prices.createOrReplaceTempView(schemas.CLEAN_PRICES.name)
        self.live.createOrReplaceTempView(schemas.CLEAN_LIVE.name)
        self.renewals.createOrReplaceTempView(schemas.CLEAN_RENEWALS.name)
        self.supplemental.createOrReplaceTempView(schemas.CLEAN_SUPPLEMENTAL.name)
        if profiles:
            self.profiles.createOrReplaceTempView(PROFILES_VIEW)
