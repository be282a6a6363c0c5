"""The feed registry: a manually maintained table with one row per source."""

from dataclasses import dataclass

from millpond.sources.landing import LandingZone


@dataclass(frozen=True)
class Source:
    source_name: str
    url: str
    asset_group: str
    job_name: str | None
    cadence: str | None
    check_mode: str
    sheet_name: str | None


class Registry(dict[str, Source]):
    """Registered sources keyed by exact name. Looking up an unknown source raises ``ValueError``."""

    def __init__(self, landing: LandingZone):
        super().__init__(
            {
                row.source_name: Source(**row.asDict())
                for row in landing.table("feed_registry").collect()
            }
        )

    def __missing__(self, name: str) -> Source:
        raise ValueError(f"The source {name!r} is not in the feed registry")
