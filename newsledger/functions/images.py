"""Row images for change data capture: a struct of a feature row's values, or null if the row does not exist."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsledger.schemas import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VALUE_COLUMNS,
)


def image(**overrides: Column) -> Column:
    """Build a struct of the row's value columns, applying ``overrides``. Image fields compare null-safely."""
    return F.struct(
        *(overrides.get(name, F.col(name)).alias(name) for name in VALUE_COLUMNS)
    )


def change_rows(before: Column, after: Column) -> Column:
    """Generate change feed rows (value columns and ``_change_type``) from the before and after images."""

    def with_change_type(row_image: Column, change_type: str) -> Column:
        return row_image.withField(CHANGE_TYPE, F.lit(change_type))

    update_rows = F.array(
        with_change_type(before, PREIMAGE), with_change_type(after, POSTIMAGE)
    )
    return F.inline(
        F.when(before.isNotNull() & after.isNotNull(), update_rows)
        .when(after.isNotNull(), F.array(with_change_type(after, INSERT)))
        .when(before.isNotNull(), F.array(with_change_type(before, DELETE)))
    )


def differing_columns(
    left: Column, right: Column, column_names: Sequence[str] = VALUE_COLUMNS
) -> Column:
    """Return the comma-separated names of the columns that differ between two row images."""
    return F.concat_ws(
        ",",
        *(F.when(~left[name].eqNullSafe(right[name]), name) for name in column_names)
    )
