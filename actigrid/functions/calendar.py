"""Calendar parts and display labels of a date."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, dayofmonth, lit, month, year

from actigrid.functions.numeric import ColumnOrName

# Name prefixes for a day's angle, presence and repeat-count columns.
ANGLE_PREFIX = "ts_"
MASK_PREFIX = "m_"
REPEAT_PREFIX = "dt_"


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    return {"day": dayofmonth(date), "month": month(date), "year": year(date)}


def day_labels(date: ColumnOrName) -> dict[str, Column]:
    """Build labels from each prefix followed by the unpadded year, month and day.

    Labels are for display only because they are not unique: 11 January and 1 November collide.
    """
    date_suffix = concat(
        *(part(date).cast("string") for part in (year, month, dayofmonth))
    )
    return {
        "time_label": concat(lit(ANGLE_PREFIX), date_suffix),
        "mask_label": concat(lit(MASK_PREFIX), date_suffix),
        "delta_label": concat(lit(REPEAT_PREFIX), date_suffix),
    }
