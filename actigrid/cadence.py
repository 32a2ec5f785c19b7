"""Device sampling rates and time constants."""

from dataclasses import dataclass

SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Default sampling rate: one sample (a "step") every five seconds.
SECONDS_PER_STEP = 5
STEPS_PER_MINUTE = 12
STEPS_PER_HOUR = 720
STEPS_PER_DAY = 17_280


@dataclass(frozen=True)
class Cadence:
    """A sampling rate whose step length is a whole number of seconds."""

    steps_per_day: int = STEPS_PER_DAY

    def __post_init__(self) -> None:
        if self.steps_per_day < 1 or SECONDS_PER_DAY % self.steps_per_day:
            raise ValueError(
                f"steps_per_day must divide {SECONDS_PER_DAY}, got {self.steps_per_day}"
            )

    @classmethod
    def every(cls, seconds: int) -> "Cadence":
        if seconds < 1 or SECONDS_PER_DAY % seconds:
            raise ValueError(
                f"The seconds in a step must divide {SECONDS_PER_DAY}, got {seconds}"
            )
        return cls(SECONDS_PER_DAY // seconds)

    @property
    def step_seconds(self) -> int:
        return SECONDS_PER_DAY // self.steps_per_day


DEFAULT_CADENCE = Cadence()
