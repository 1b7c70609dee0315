"""The declared schemas of the six telemetry feeds and of the tables that the jobs maintain."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
REAL = DoubleType()
WHOLE = LongType()
TIME, DATE = TimestampNTZType(), DateType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Ignore order and extra columns."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    errors = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its schema, date partition columns and upsert key."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Feed:
    """A telemetry feed: its landing zone prefix and the schema of its files."""

    name: str
    prefix: str
    payload: StructType = field(compare=False, repr=False)

    @property
    def schema(self) -> StructType:
        """The payload schema plus `folder_date`, the row's local arrival date."""
        return StructType([*self.payload, StructField("folder_date", DATE)])

    def table(self, *partition_by: str) -> TableSpec:
        """Return the table spec for this feed, with a `local_date` column added."""
        schema = StructType([*self.schema, StructField("local_date", DATE)])
        return TableSpec(self.name, schema, partition_by)

    def columns_of_type(self, *types: DataType) -> list[str]:
        """Return the names of the payload columns that have any of the given types."""
        return [column.name for column in self.payload if column.dataType in types]


# Declared widths of the string columns, in UTF-8 bytes.
TEXT_WIDTHS = {
    "vehicle_id": 128,
    "engine_status_ignition": 16,
    "gear_position_mode": 16,
    "side_brake_status": 8,
    "type": 32,
}

# Feed schemas. Column names and order match what the telemetry devices send.
REALTIME = Feed(
    "realtime_data",
    "realtime",
    columns(
        vehicle_id=TEXT,
        vehicle_speed=REAL,
        engine_rpm=WHOLE,
        engine_status_ignition=TEXT,
        throttle_position=REAL,
        wheel_speed_front_left=REAL,
        wheel_speed_front_right=REAL,
        wheel_speed_rear_left=REAL,
        wheel_speed_rear_right=REAL,
        gear_position_mode=TEXT,
        gear_position_current_gear=WHOLE,
        engine_temp=REAL,
        coolant_temp=REAL,
        side_brake_status=TEXT,
        brake_pressure=REAL,
        timestamp=TIME,
    ),
)

PERIODIC = Feed(
    "periodic_data",
    "periodic",
    columns(
        vehicle_id=TEXT,
        location_latitude=REAL,
        location_longitude=REAL,
        location_altitude=REAL,
        temperature_cabin=REAL,
        temperature_ambient=REAL,
        alternator_output=REAL,
        battery_voltage=REAL,
        tpms_front_left=REAL,
        tpms_front_right=REAL,
        tpms_rear_left=REAL,
        tpms_rear_right=REAL,
        accelerometer_x=REAL,
        accelerometer_y=REAL,
        accelerometer_z=REAL,
        fuel_level=REAL,
        engine_coolant_temp=REAL,
        transmission_oil_temp=REAL,
        timestamp=TIME,
    ),
)

# `dct_count` (fault codes) and `line_departure_warning_cont` are spelled as in the source data.
ENGINE = Feed(
    "engine_status",
    "event/engine_status",
    columns(
        vehicle_id=TEXT,
        vehicle_speed=REAL,
        gear_position_mode=TEXT,
        inclination_sensor=REAL,
        side_brake_status=TEXT,
        engine_status_ignition=TEXT,
        timestamp=TIME,
        dct_count=WHOLE,
        transmission_gear_change_count=WHOLE,
        abs_activation_count=WHOLE,
        suspension_shock_count=WHOLE,
        adas_sensor_fault_count=WHOLE,
        aeb_activation_count=WHOLE,
        total_distance=WHOLE,
        line_departure_warning_cont=WHOLE,
    ),
)

ACCELERATIONS = Feed(
    "sudden_acceleration",
    "event/sudden_acceleration",
    columns(
        vehicle_id=TEXT,
        vehicle_speed=REAL,
        throttle_position=REAL,
        gear_position_mode=TEXT,
        timestamp=TIME,
    ),
)

COLLISIONS = Feed(
    "collision",
    "event/collision",
    columns(vehicle_id=TEXT, damage=REAL, timestamp=TIME),
)

WARNINGS = Feed(
    "warning_light",
    "event/warning_light",
    columns(vehicle_id=TEXT, type=TEXT, timestamp=TIME),
)

ALL_FEEDS = (REALTIME, PERIODIC, ENGINE, ACCELERATIONS, COLLISIONS, WARNINGS)
SCORE_FEEDS = (REALTIME, PERIODIC, ENGINE, ACCELERATIONS)
HABIT_FEEDS = (ENGINE, ACCELERATIONS, REALTIME)

_VEHICLE_DAY = columns(vehicle_id=TEXT, analysis_date=DATE)
_VEHICLE_MONTH = columns(vehicle_id=TEXT, analysis_month=DATE)

_DAILY_METRICS = columns(
    engine_rpm_avg=WHOLE,
    engine_coolant_temp_avg=REAL,
    transmission_oil_temp_avg=REAL,
    battery_voltage_avg=REAL,
    alternator_output_avg=REAL,
    temperature_ambient_avg=REAL,
    dtc_count=WHOLE,
    gear_change_count=WHOLE,
    abs_activation_count=WHOLE,
    suspension_shock_count=WHOLE,
    adas_sensor_fault_count=WHOLE,
    aeb_activation_count=WHOLE,
    engine_start_count=WHOLE,
    suddenacc_count=WHOLE,
)

_DAILY_SCORES = columns(
    final_score=REAL,
    engine_powertrain_score=REAL,
    transmission_drivetrain_score=REAL,
    brake_suspension_score=REAL,
    adas_safety_score=REAL,
    electrical_battery_score=REAL,
    other_score=REAL,
)

_MONTHLY_HABITS = columns(
    acceleration_events=WHOLE,
    lane_departure_events=WHOLE,
    night_drive_ratio=REAL,
    avg_drive_duration_minutes=REAL,
    avg_speed=REAL,
    avg_distance=REAL,
)

METRIC_COLUMNS = tuple(_DAILY_METRICS.names)
SCORE_COLUMNS = tuple(_DAILY_SCORES.names)
HABIT_COLUMNS = tuple(_MONTHLY_HABITS.names)

# Brake pressure is staged and scored, but is not included in the output metrics.
FEATURE_STAGING = TableSpec(
    "vehicle_daily_aggregated_stg",
    StructType([*_VEHICLE_DAY, *_DAILY_METRICS, StructField("brake_pressure", REAL)]),
)

SCORES = TableSpec(
    "vehicle_score_daily",
    StructType([*_VEHICLE_DAY, *_DAILY_METRICS, *_DAILY_SCORES]),
    partition_by=("analysis_date",),
    key=("vehicle_id", "analysis_date"),
)

HABITS = TableSpec(
    "driving_habit_monthly",
    StructType([*_VEHICLE_MONTH, *_MONTHLY_HABITS]),
    partition_by=("analysis_month",),
    key=("vehicle_id", "analysis_month"),
)

HABIT_STAGING = replace(HABITS, name="driving_habit_monthly_stg")
