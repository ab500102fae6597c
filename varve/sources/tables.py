"""Input table definitions and their declared schemas."""

from collections.abc import Container, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from varve.layout import CUSTOMERS
from varve.sources.files import Location
from varve.sources.published import NotPublishedError, Table


class SchemaError(ValueError):
    """Raised when a declared column is missing from the stored data or has a different type."""


def parse_data_folders(data_dir: str) -> list[str]:
    """Split a comma-separated `data_dir` into unique folders, preserving order."""
    return list(dict.fromkeys(str(data_dir).split(",")))


@dataclass(frozen=True)
class InputTable:
    """An input read from the published table `name`, falling back to a `name.parquet` extract.

    The first data folder containing the table takes precedence. If it has only individually
    published years, the remaining years fall back to lower-priority sources.
    """

    name: str
    schema: StructType

    def find(
        self, spark: SparkSession, data_dir: str, as_of: int | None = None
    ) -> Table | Location | None:
        """Return the first published table or extract that is authoritative for `as_of`, if any."""
        if as_of is None:
            return next(self._layers(spark, data_dir), None)
        for source in self._sources(spark, data_dir):
            if isinstance(source, Location) or source.answers_for(
                CUSTOMERS.as_of, as_of
            ):
                return source
        return None

    def locate(
        self, spark: SparkSession, data_dir: str, as_of: int | None = None
    ) -> Table | Location:
        """Resolve the source with `find`, raising `NotPublishedError` if there is none."""
        if source := self.find(spark, data_dir, as_of):
            return source
        year_suffix = "" if as_of is None else f" with {CUSTOMERS.as_of}={as_of}"
        raise NotPublishedError(f"No table {self.name}{year_suffix} in {data_dir}")

    def signature(
        self, spark: SparkSession, data_dir: str, years: Container[int] | None = None
    ) -> str:
        """Return a signature that changes whenever `years` (default: all) may have new data."""
        signatures = (
            layer.signature(years) if isinstance(layer, Table) else layer.signature()
            for layer in self._layers(spark, data_dir)
        )
        return " over ".join(filter(None, signatures))

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        verify: bool = False,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the declared columns.

        Spark fills missing columns with nulls. Set `verify` to validate the stored schema and raise
        `SchemaError` instead, as jobs do before writing any derived data.

        With `as_of`, only that year's partition of a published table is read, and a missing one
        raises `NotPublishedError`. Plain extracts are not partitioned by year and are read in full.
        """
        layers = list(self._layers(spark, data_dir)) if as_of is None else []
        *overlays, base_source = layers or [self.locate(spark, data_dir, as_of)]
        df = self._read(spark, base_source, verify, as_of)
        for table in reversed(overlays):
            is_overridden = (
                F.col(CUSTOMERS.as_of).isin(table.partitions()).eqNullSafe(True)
            )
            df = self._conforming(table.read()).unionByName(df.filter(~is_overridden))
        return df

    def _sources(
        self, spark: SparkSession, data_dir: str
    ) -> Iterator[Table | Location]:
        for folder in parse_data_folders(data_dir):
            path = f"{folder}/{self.name}"
            if Location(spark, path).exists():
                yield Table(spark, path)
            if (extract := Location(spark, f"{path}.parquet")).exists():
                yield extract

    def _layers(self, spark: SparkSession, data_dir: str) -> Iterator[Table | Location]:
        """Yield tables with only individually published years, then the first complete source."""
        for source in self._sources(spark, data_dir):
            if isinstance(source, Location) or source.manifest().whole:
                yield source
                return
            if source.exists():
                yield source

    def _read(
        self,
        spark: SparkSession,
        source: Table | Location,
        verify: bool,
        as_of: int | None,
    ) -> DataFrame:
        if isinstance(source, Table):
            df = (
                source.read()
                if as_of is None
                else source.read_partition(CUSTOMERS.as_of, as_of)
            )
            return self._conforming(df)
        if verify:
            return self._conforming(spark.read.parquet(source.path))
        return spark.read.schema(self.schema).parquet(source.path)

    def _conforming(self, df: DataFrame) -> DataFrame:
        actual_fields = {column.simpleString() for column in df.schema}
        missing_fields = [
            c.simpleString()
            for c in self.schema
            if c.simpleString() not in actual_fields
        ]
        if missing_fields:
            raise SchemaError(f"{self.name} lacks {', '.join(missing_fields)}")
        return df.select(*self.schema.names)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
MEASURE_DECIMAL = DecimalType(20, 7)
TIMESTAMP_NTZ = TimestampNTZType()
# Enough precision to hold the exact sum of a measure.
TOTAL_DECIMAL = DecimalType(30, 7)

_METRIC_FIELDS = {
    "total_count": INT,
    "measure_1": MEASURE_DECIMAL,
    "measure_2": MEASURE_DECIMAL,
    "measure_3": MEASURE_DECIMAL,
}
_ATTRIBUTE_FIELDS = dict.fromkeys(CUSTOMERS.attributes, STRING)
_FACT_FIELDS = {
    "customer_id": STRING,
    "fiscal_period": INT,
    **_METRIC_FIELDS,
    **_ATTRIBUTE_FIELDS,
}

HISTORY_ELEMENT_SCHEMA = _build_schema(fiscal_year=INT, **_METRIC_FIELDS)

FACTS = InputTable("customer_fiscal_periods", _build_schema(**_FACT_FIELDS))

FACT_CHANGES = InputTable(
    "fact_changes",
    _build_schema(
        change_id=LONG, changed_at=TIMESTAMP_NTZ, change_type=STRING, **_FACT_FIELDS
    ),
)

FACT_FILE_LINES = InputTable(
    "fact_file_lines",
    _build_schema(line_id=LONG, file_name=STRING, line_number=INT, line_text=STRING),
)

SNAPSHOTS = InputTable(
    "customer_snapshots",
    _build_schema(
        customer_id=STRING,
        **_ATTRIBUTE_FIELDS,
        fiscal_data=ArrayType(HISTORY_ELEMENT_SCHEMA),
        performance_category=STRING,
        years_since_last_activity=INT,
        current_fiscal_year=INT,
        is_currently_active=BOOLEAN,
    ),
)

INCOMING_SNAPSHOTS = InputTable(
    "incoming_snapshots",
    _build_schema(
        customer_id=STRING,
        current_fiscal_year=INT,
        performance_category=STRING,
        is_currently_active=BOOLEAN,
        delivered_at=TIMESTAMP_NTZ,
    ),
)

HISTORY_DUMP = InputTable(
    "history_dump",
    _build_schema(customer_id=STRING, current_fiscal_year=INT, history_text=STRING),
)

DIMENSION = InputTable(
    "customers_scd",
    _build_schema(
        customer_id=STRING,
        performance_category=STRING,
        is_currently_active=BOOLEAN,
        start_fiscal_year=INT,
        end_fiscal_year=INT,
        current_fiscal_year=INT,
    ),
)

BAND_CORRECTIONS = InputTable(
    "band_corrections",
    _build_schema(
        correction_id=LONG,
        customer_id=STRING,
        from_year=INT,
        to_year=INT,
        performance_category=STRING,
        remark=STRING,
    ),
)

BAND_SCHEMES = InputTable(
    "band_schemes",
    _build_schema(
        scheme_name=STRING,
        star_above=MEASURE_DECIMAL,
        good_above=MEASURE_DECIMAL,
        average_above=MEASURE_DECIMAL,
    ),
)

MERGES = InputTable(
    "customer_merges",
    _build_schema(merge_id=LONG, customer_id=STRING, merged_into=STRING),
)

POSTINGS = InputTable(
    "customer_postings",
    _build_schema(
        posting_id=LONG,
        customer_id=STRING,
        posted_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        amount=MEASURE_DECIMAL,
        dimension_1=STRING,
        source_system=STRING,
        country_of_origin=STRING,
        memo=STRING,
    ),
)

ORDERS = InputTable(
    "orders",
    _build_schema(o_custkey=LONG, o_totalprice=DoubleType(), o_orderdate=TIMESTAMP_NTZ),
)
