"""Declared schemas and readers for the reservation extract, its dimensions and the scoring log.

Every input is read with a declared ``StructType`` so that a drifting file fails loudly instead
of silently changing types. Readers take a folder (local, HDFS or object store) and a table name;
each table is one Parquet file or folder named ``<name>.parquet`` below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESERVATIONS = _schema(
    ("booking_id", _L), ("property_id", _L), ("reservation_code", _S),
    ("booked_on", _S), ("arrival", _S), ("departure", _S),
    ("guests", _L), ("adults", _L), ("minors", _L), ("nights", _I), ("rooms", _L),
    ("room_type_id", _L), ("channel_id", _L), ("fare", _D), ("country_id", _L),
    ("package_id", _L), ("agency_id", _L), ("status_id", _L),
    ("alt_adults", _L), ("alt_minors", _L), ("alt_guests", _L), ("alt_nights", _I),
    ("alt_rooms", _L), ("alt_fare", _D),
    ("guest_name", _S), ("guest_email", _S), ("postal_code", _S), ("state_code", _S),
    ("currency_code", _S), ("notes", _S),
    ("registered_at", _TS), ("last_changed_at", _TS), ("loaded_at", _TS),
)

CHANNELS = _schema(("channel_id", _L), ("channel_code", _S), ("channel_name", _S))
STATUSES = _schema(("status_id", _L), ("status_code", _S), ("status_name", _S))
ROOM_TYPES = _schema(
    ("room_type_id", _L), ("room_type_code", _S), ("room_type_name", _S),
    ("capacity", _I), ("room_class", _S),
)
SCORE_REQUESTS = _schema(("request_id", _L), ("property_id", _L), ("sent_at", _TS), ("payload", _S))

SCHEMAS = {
    "reservations": RESERVATIONS,
    "channels": CHANNELS,
    "statuses": STATUSES,
    "room_types": ROOM_TYPES,
    "score_requests": SCORE_REQUESTS,
}

# Numeric measures of the extract, main and second-source ("alt_") forms, in profiling order.
MEASURES = ["guests", "alt_guests", "adults", "alt_adults", "minors", "alt_minors",
            "nights", "alt_nights", "rooms", "alt_rooms", "fare", "alt_fare"]
# Text columns of the extract, in table order.
TEXT_COLUMNS = [f.name for f in RESERVATIONS.fields if isinstance(f.dataType, T.StringType)]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the extract with its declared schema (unknown names are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_reservations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reservations")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header line; types are inferred only when no schema is given.

    Quotes inside quoted text are doubled (RFC 4180) and leading or trailing spaces are kept, as
    :func:`innsight.sources.stages.export_csv` writes them. An empty field is null and a quoted
    empty field (``""``) is empty text. Quoted text may hold line breaks, so each file is read by one task.
    """
    reader = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').option("multiLine", True)
              .option("nullValue", "\u0000").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_parquet(spark: SparkSession, uri: str, require_rows: bool = False, name: str | None = None) -> DataFrame:
    """Read Parquet from a folder or object-store URI; optionally refuse an empty table.

    The emptiness check reads at most one row, so it costs one small task, not a scan.
    """
    df = spark.read.parquet(uri)
    if require_rows and df.isEmpty():
        raise ValueError(f"table {name or uri} has no rows")
    return df


def rename_positional(df: DataFrame, names: list[str], table: str = "table") -> DataFrame:
    """Name columns by position; a table with another column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"{table}: expected {len(names)} columns ({', '.join(names)}), found {len(df.columns)}"
        )
    return df.toDF(*names)


DIMENSION_COLUMNS = {
    "channel": [f.name for f in CHANNELS.fields],
    "status": [f.name for f in STATUSES.fields],
    "room_type": [f.name for f in ROOM_TYPES.fields],
}
DIMENSION_TABLES = {"channel": "channels", "status": "statuses", "room_type": "room_types"}


def read_dimension(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    """Read one dimension file whatever its column names, naming columns by position."""
    table = DIMENSION_TABLES[dimension]
    raw = spark.read.parquet(table_path(folder, table))
    named = rename_positional(raw, DIMENSION_COLUMNS[dimension], table)
    target = SCHEMAS[table]
    return named.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def read_dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Channels, statuses and room types, each named by position and checked for column count."""
    return tuple(read_dimension(spark, folder, d) for d in ("channel", "status", "room_type"))


def stack_dimensions(channels: DataFrame, statuses: DataFrame, room_types: DataFrame) -> DataFrame:
    """One long table (dimension, id, code, name) over the three dimensions, repeats kept."""
    parts = [
        channels.select(F.lit("channel").alias("dimension"), F.col("channel_id").alias("id"),
                        F.col("channel_code").alias("code"), F.col("channel_name").alias("name")),
        statuses.select(F.lit("status").alias("dimension"), F.col("status_id").alias("id"),
                        F.col("status_code").alias("code"), F.col("status_name").alias("name")),
        room_types.select(F.lit("room_type").alias("dimension"), F.col("room_type_id").alias("id"),
                          F.col("room_type_code").alias("code"), F.col("room_type_name").alias("name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
