"""Business parameters: analysis scope, thresholds and risk weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date


@dataclass(frozen=True)
class Scope:
    """Inclusion criteria for transactions, which must match the product or the industry rule.

    The default product groups are missiles, aircraft, aircraft components, launch and ground
    equipment, space vehicles and engines. The default industry is aerospace manufacturing.
    """

    product_groups: tuple[str, ...] = ("14", "15", "16", "17", "18", "28")
    industry_prefix: str = "3364"
    first_fiscal_year: int = 2018
    last_fiscal_year: int = 2026

    def __post_init__(self) -> None:
        object.__setattr__(self, "product_groups", tuple(self.product_groups))

    @property
    def first_day(self) -> date:
        return date(self.first_fiscal_year - 1, 10, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_fiscal_year, 9, 30)

    def fiscal_year_of(self, day: date) -> int:
        """Return the fiscal year of ``day``, clamped to the years in scope."""
        year = day.year + (day.month >= 10)
        return max(self.first_fiscal_year, min(year, self.last_fiscal_year))


@dataclass(frozen=True)
class Thresholds:
    """Thresholds used by the marts and reports. Obligations are in dollars."""

    material_obligation: int = 100_000_000
    large_obligation: int = 1_000_000_000
    listed_contract_obligation: int = 1_000_000
    large_supplier_obligation: int = 50_000_000
    high_score: float = 50
    moderate_hhi: int = 1500
    high_hhi: int = 2500
    fragile_hhi_shift: int = 1000
    extension_days: int = 30
    late_report_days: int = 90


@dataclass(frozen=True)
class RiskWeights:
    """Relative weight of each of the five indicators in the risk score."""

    concentration: float = 1
    competition: float = 1
    modifications: float = 1
    extensions: float = 1
    price: float = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or sum(astuple(self)) == 0:
            raise ValueError(
                "risk weights must not be negative, and one must be positive"
            )


@dataclass(frozen=True)
class Settings:
    """All parameters of a warehouse."""

    scope: Scope = Scope()
    thresholds: Thresholds = Thresholds()
    weights: RiskWeights = RiskWeights()

    @classmethod
    def from_mapping(cls, config: Mapping[str, Mapping]) -> Settings:
        """Build settings from a nested mapping such as parsed TOML; missing keys use defaults."""
        section_types = {
            "scope": Scope,
            "thresholds": Thresholds,
            "weights": RiskWeights,
        }
        unknown_sections = sorted(set(config) - set(section_types))
        if unknown_sections:
            raise ValueError(
                f"unknown settings sections: {', '.join(unknown_sections)}"
            )
        return cls(
            **{name: section_types[name](**section) for name, section in config.items()}
        )
