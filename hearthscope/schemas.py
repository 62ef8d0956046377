"""Declared schemas of the input tables and the check that a table carries them.

Inputs are read with these schemas rather than trusting whatever a Parquet footer says: a
required column that is missing stops the run with :class:`MissingColumnsError`, and columns
whose stored type differs are cast to the declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CONNECTION_ENTRY = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_con_type", T.StringType()),
        T.StructField("connection_brq", T.DoubleType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("mnc", T.StringType()),
    ]
)

HOUSEHOLDS = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("household_size", T.IntegerType()),
        T.StructField("home_state", T.StringType()),
        T.StructField("household_members", T.ArrayType(T.StringType())),
    ]
)

HOUSEHOLD_SNAPSHOTS = T.StructType([T.StructField("snapshot", T.StringType()), *HOUSEHOLDS.fields])

AGES = T.StructType(
    [
        T.StructField("ifa", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
    ]
)

TELCO = T.StructType(
    [
        T.StructField("ifa", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("device_year_released", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device_vendor", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("cel_connections_count", T.LongType()),
        T.StructField("wifi_connections_count", T.LongType()),
        T.StructField("status_quintuples", T.ArrayType(CONNECTION_ENTRY)),
    ]
)

AFFLUENCE = T.StructType(
    [
        T.StructField("ifa", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("final_score", T.DoubleType()),
        T.StructField("final_affluence", T.StringType()),
        T.StructField("state_only", T.StringType()),
    ]
)

APP_USAGE = T.StructType(
    [
        T.StructField("ifa", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("app_l1_name", T.StringType()),
        T.StructField("brq_count", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SEGMENT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("min_size", T.IntegerType()),
        T.StructField("max_size", T.IntegerType()),
        T.StructField("bands", T.ArrayType(T.StringType())),
        T.StructField("precedence", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

SEGMENTS_TABLE = T.StructType(
    [
        T.StructField("home_state", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("household_members", T.ArrayType(T.StringType())),
        T.StructField("household_size", T.IntegerType()),
        T.StructField("ifa", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "households": HOUSEHOLDS,
    "household_snapshots": HOUSEHOLD_SNAPSHOTS,
    "ages": AGES,
    "telco": TELCO,
    "affluence": AFFLUENCE,
    "app_usage": APP_USAGE,
    "segment_rules": SEGMENT_RULES,
}

# Columns that some query reads: a source without one stops the run instead of counting nulls.
# The others of a declared schema are filled with nulls when a source lacks them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "households": ("household_id", "household_size", "home_state", "household_members"),
    "household_snapshots": ("household_id", "snapshot", "household_size", "home_state", "household_members"),
    "ages": ("ifa", "label"),
    "telco": ("ifa", "month", "received_at", "device_year_released", "platform", "device_vendor", "device_category",
              "cel_connections_count", "wifi_connections_count", "status_quintuples"),
    "affluence": ("ifa", "month", "final_score", "final_affluence", "state_only"),
    "app_usage": ("ifa", "month", "app_l1_name", "brq_count", "received_at"),
    "segment_rules": ("rule_id", "segment", "scope", "min_size", "max_size", "bands", "precedence", "enabled"),
}


class MissingColumnsError(ValueError):
    """A source table lacks columns that a job requires."""


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = (), name: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: check required columns, cast, fill absent optional ones.

    Only a projection is added (built as one expression list), so Catalyst still prunes unused
    columns from the scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in stored]
    if missing:
        raise MissingColumnsError(f"{name} is missing required column(s): {', '.join(missing)}")
    exprs = []
    for field in schema.fields:
        quoted = f"`{field.name}`"
        if field.name not in stored:
            exprs.append(f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted}")
        elif stored[field.name] == field.dataType:
            exprs.append(quoted)
        else:
            exprs.append(f"CAST({quoted} AS {field.dataType.simpleString()}) AS {quoted}")
    return df.selectExpr(*exprs)
