"""Descriptions of the three trip feeds.

The yellow, green and for-hire (FHV) monthly jobs differ only in their file
layout, column names and cleaning rules, so one chain of DataFrame functions
is driven by a ``Feed`` record instead of three near-copies of the same job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEFAULT_MONTH = "201812"

# Shared names every fact table uses for the trip's times and zones.
PICKUP = "PickupTime"
DROPOFF = "DropTime"
PICKUP_ZONE = "PickupLocationId"
DROPOFF_ZONE = "DropLocationId"
ROUTE_DAY_KEY = [PICKUP_ZONE, DROPOFF_ZONE, "TripYear", "TripMonth", "TripDay"]
DERIVED_COLUMNS = ["TripYear", "TripMonth", "TripDay", "TripTimeInMinutes", "TripType"]

_TS = T.TimestampType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Feed:
    """How one trip feed lands and how its monthly fact table is built."""

    name: str                      # 'yellow', 'green' or 'fhv'
    file_prefix: str               # landing file names start with this
    sharded: bool                  # several files per month (_NN suffix)
    sep: str                       # field separator of the landing files
    schema: T.StructType           # column names and types in file order
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    positive: tuple[str, ...]      # columns that must be > 0 (null fails)
    defaults: dict = field(default_factory=dict)   # null replacement per column
    shared_column: str = ""        # trip is shared when this column ...
    shared_value: int = 0          # ... equals this value
    by_position: bool = False      # headers differ in wording, so columns are bound by their order
    optional: dict = field(default_factory=dict)   # types of columns that only some files have
    extra_renames: dict = field(default_factory=dict)
    table: str = ""                # warehouse table name

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def zones(self) -> list[str]:
        return [self.pickup_zone, self.dropoff_zone]

    @property
    def renames(self) -> dict[str, str]:
        out = {
            self.pickup: PICKUP,
            self.dropoff: DROPOFF,
            self.pickup_zone: PICKUP_ZONE,
            self.dropoff_zone: DROPOFF_ZONE,
        }
        out.update(self.extra_renames)
        return out

    def file_name(self, month: str, shard: int | None = None) -> str:
        """Landing file name for a month (and shard for sharded feeds)."""
        if self.sharded:
            return f"{self.file_prefix}_{month}_{shard:02d}.csv"
        return f"{self.file_prefix}_{month}.csv"

    def file_glob(self, month: str) -> str:
        """Glob matching every landing file of a month."""
        return f"{self.file_prefix}_{month}_*.csv" if self.sharded else self.file_name(month)


_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]

YELLOW = Feed(
    name="yellow",
    file_prefix="YellowTaxiTripData",
    sharded=False,
    sep=",",
    schema=_schema(
        [("VendorID", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
         ("passenger_count", _I), ("trip_distance", _D), ("RatecodeID", _I),
         ("store_and_fwd_flag", _S), ("PULocationID", _I), ("DOLocationID", _I),
         ("payment_type", _I)]
        + [(c, _D) for c in _MONEY]
        + [("improvement_surcharge", _D), ("total_amount", _D)]
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    positive=("passenger_count", "trip_distance"),
    # Unknown payment type is code 5; a missing rate code is the standard rate 1.
    defaults={"payment_type": 5, "RatecodeID": 1},
    shared_column="RatecodeID",
    shared_value=6,
    optional={"congestion_surcharge": _D},
    table="YellowTaxiTripData",
)

GREEN = Feed(
    name="green",
    file_prefix="GreenTaxiTripData",
    sharded=False,
    sep="\t",
    schema=_schema(
        [("VendorID", _I), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
         ("store_and_fwd_flag", _S), ("RatecodeID", _I), ("PULocationID", _I),
         ("DOLocationID", _I), ("passenger_count", _I), ("trip_distance", _D)]
        + [(c, _D) for c in _MONEY]
        + [("ehail_fee", _D), ("improvement_surcharge", _D), ("total_amount", _D),
           ("payment_type", _I), ("trip_type", _I)]
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    positive=("passenger_count", "trip_distance"),
    defaults={"payment_type": 5, "RatecodeID": 1},
    shared_column="RatecodeID",
    shared_value=6,
    optional={"congestion_surcharge": _D},
    table="GreenTaxiTripData",
)

FHV = Feed(
    name="fhv",
    file_prefix="FHVTaxiTripData",
    sharded=True,
    sep=",",
    schema=_schema(
        [("Pickup_DateTime", _TS), ("DropOff_datetime", _TS), ("PUlocationID", _I),
         ("DOlocationID", _I), ("SR_Flag", _I), ("Dispatching_base_number", _S),
         ("Dispatching_base_num", _S)]
    ),
    pickup="Pickup_DateTime",
    dropoff="DropOff_datetime",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
    positive=(),
    defaults={},
    by_position=True,
    shared_column="SR_Flag",
    shared_value=1,
    extra_renames={"Dispatching_base_number": "BaseLicenseNumber"},
    table="FhvTaxiTripData",
)

FEEDS = {f.name: f for f in (YELLOW, GREEN, FHV)}
METERED = (YELLOW, GREEN)

# Landing-file name pattern: feed prefix, yyyymm month, optional shard of two or more digits.
LANDING_FILE_PATTERN = r"((Yellow|Green|FHV)TaxiTripData_([0-9]{6})(_([0-9]{2,}))?\.csv)"
FEED_BY_PREFIX = {"Yellow": "yellow", "Green": "green", "FHV": "fhv"}


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None


def check_month(month: str) -> str:
    """Validate a landing month given as yyyymm."""
    m = str(month)
    if len(m) != 6 or not m.isdigit() or not 1 <= int(m[4:]) <= 12:
        raise ValueError(f"month must be yyyymm, got {month!r}")
    return m
