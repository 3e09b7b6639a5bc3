"""Report configuration."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame

from twoarm.operators.cleaning import PURCHASE
from twoarm.operators.dedup import DEDUP_STRATEGIES
from twoarm.operators.metrics import DEFAULT_ALPHA


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of file days from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def spanning(cls, days: Iterable[date]) -> "DayRange":
        """Return the smallest range containing all ``days``, or an empty range for empty input."""
        days = list(days)
        return cls(min(days, default=date.max), max(days, default=date.min))

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


@dataclass(frozen=True)
class ReportSettings:
    """Inputs and options for a report. Date ranges select whole daily files, not individual rows.

    Attributes:
        customer: Customer name, used in the export file name.
        audiences: Audiences to pool into one test.
        days: File days to read from the exposure log.
        revenue_event: The app event that counts as a conversion.
        outcome_days: File days to read from the outcome log. Defaults to ``days``.
        groups: Named lists of campaign ids to report in addition to the total, or a DataFrame of
            ``group_name`` and ``campaign_id``. Groups may overlap. The export preserves their
            order; a DataFrame is ordered by ``group_place`` if present, otherwise by name.
        per_campaign: Also report each campaign separately.
        use_converters: Always test distinct converters rather than conversions.
        deduplication: ``"gap"`` or ``"collapse"`` to deduplicate revenue events.
        remove_contaminated: Exclude users marked in both arms, along with their spend.
        export_user_ids: Also export the user ids of each arm by audience and day.
        alpha: Significance level of each family of tests.
    """

    customer: str
    audiences: Sequence[str]
    days: DayRange
    revenue_event: str = PURCHASE
    outcome_days: DayRange | None = None
    groups: Mapping[str, Sequence[int]] | DataFrame = field(default_factory=dict)
    per_campaign: bool = False
    use_converters: bool = False
    deduplication: str | None = None
    remove_contaminated: bool = True
    export_user_ids: bool = False
    alpha: float = DEFAULT_ALPHA

    def __post_init__(self) -> None:
        if isinstance(self.audiences, str):
            raise ValueError("audiences must be a list of names, not one string")
        if (
            self.deduplication is not None
            and self.deduplication not in DEDUP_STRATEGIES
        ):
            raise ValueError(
                f"deduplication must be None or one of {sorted(DEDUP_STRATEGIES)}"
            )
        if not 0 < self.alpha < 1:
            raise ValueError("alpha must lie between 0 and 1")
        object.__setattr__(self, "audiences", tuple(dict.fromkeys(self.audiences)))
        if self.outcome_days is None:
            object.__setattr__(self, "outcome_days", self.days)
