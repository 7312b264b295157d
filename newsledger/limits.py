"""Resource limits applied to refresh runs and used to evaluate past runs."""

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Limits:
    """Cluster-wide call concurrency, per-item search, token and time limits, and the time budget for a run's calls."""

    calls_at_once: int = 10
    searches: int = 5
    output_tokens: int = 1024
    item_seconds: int = 300
    run_seconds: float = 7200

    def __post_init__(self):
        *other_limits, run_seconds = astuple(self)
        if min(other_limits) <= 0 or run_seconds < 0:
            raise ValueError(f"limits must be positive: {self}")
