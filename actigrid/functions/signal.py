"""Features derived from the two sensor readings, ``anglez`` and ``enmo``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, radians, sqrt

from actigrid.functions.numeric import ColumnOrName, as_column, clip, coalesce_zero

# Feature bounds: the maximum arm angle in degrees, the tilt in radians at which the
# acceleration decomposition saturates, and the upper bound on log activity.
MAX_ANGLE = 90
MAX_TILT = 0.99999
MAX_ACTIVITY = 5


def log_activity(enmo: ColumnOrName) -> Column:
    """Log-scale and clip acceleration so that rare spikes do not dominate normal movement."""
    return clip(log1p(enmo), 0, MAX_ACTIVITY)


def angle_change(anglez: ColumnOrName, previous_anglez: ColumnOrName) -> Column:
    """Return the absolute angle change in degrees, or 0 if either angle is null."""
    return coalesce_zero(F.abs(as_column(anglez) - as_column(previous_anglez)))


def acceleration_components(
    anglez: ColumnOrName, enmo: ColumnOrName
) -> dict[str, Column]:
    """Decompose the magnitude ``enmo + 1`` into planar (``axay``) and z-axis (``az``) components.

    The ratio ``az / axay`` is the tilt itself rather than its tangent. Null readings count as 0.
    """
    tilt = clip(radians(coalesce_zero(anglez)), -MAX_TILT, MAX_TILT)
    planar = F.abs(coalesce_zero(enmo) + 1) / sqrt(1 + tilt * tilt)
    return {"axay": planar, "az": tilt * planar}
