"""Fail-fast schema validation for operator inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
)

_EXPECTED_COLUMN_TYPES = {
    "user_id": IntegralType,
    "artist_id": IntegralType,
    "bad_id": IntegralType,
    "good_id": IntegralType,
    "canonical_id": IntegralType,
    "play_count": IntegralType,
    "score": NumericType,
    "is_positive": BooleanType,
    "name": StringType,
    "features": ArrayType,
}

PAIR_COLUMNS = ("user_id", "artist_id")
PLAY_COLUMNS = (*PAIR_COLUMNS, "play_count")


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise if a required column is missing or has an unexpected type, without running a job."""
    column_types = {field.name: field.dataType for field in df.schema}
    for column in columns:
        if column not in column_types:
            raise ValueError(
                f"column {column} is missing; the table has {', '.join(column_types)}"
            )
        expected_type = _EXPECTED_COLUMN_TYPES.get(column)
        if expected_type and not isinstance(column_types[column], expected_type):
            actual_type = column_types[column].simpleString()
            raise TypeError(
                f"column {column} must be of {expected_type.__name__}, not {actual_type}"
            )
