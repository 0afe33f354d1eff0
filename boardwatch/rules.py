"""Alert thresholds and page layout overrides."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class BuzzRule:
    """Buzz thresholds: a rank in the top ``max_rank`` and at least ``min_rate`` adds per minute.

    With ``collated``, player name matching is case- and accent-insensitive.
    """

    max_rank: int = 10
    min_rate: float = 10
    collated: bool = False


@dataclass(frozen=True)
class FreeAgentRule:
    """A free agent is a candidate if rostered in at least ``min_share`` percent of leagues.

    An alert is not repeated for the same candidates until ``cooldown`` has passed.
    """

    min_share: float = 30
    cooldown: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        if self.cooldown <= timedelta(0):
            raise ValueError(f"cooldown must be positive, got {self.cooldown}")


@dataclass(frozen=True)
class LayoutOverrides:
    """Parsing overrides for pages whose layout has changed.

    ``renamed`` maps a lowercase expected header to a fallback used when it is missing. With
    ``any_table``, a trend page without the expected CSS class falls back to its first table that
    has all required columns.
    """

    renamed: Mapping[str, str] = field(default_factory=dict)
    any_table: bool = False

    def headers_for(self, header: str) -> list[str]:
        """Return the candidate headers for a column, in priority order."""
        return [header, self.renamed[header]] if header in self.renamed else [header]
