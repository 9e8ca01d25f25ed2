"""Parameters of the cleaning, enrichment and ranking jobs, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Transaction kind kept by the cleaning (exact, case-sensitive).
    sale_kind: str = "Vente"
    # Unit types that count as a dwelling, and the outbuilding type that is
    # tolerated beside the one dwelling of a sale.
    dwelling_types: tuple[str, ...] = ("Appartement", "Maison")
    outbuilding_type: str = "Dépendance"
    # Accepted price per square metre, bounds included.
    min_price_m2: float = 500.0
    max_price_m2: float = 15000.0
    # Minimum number of sales for a commune group to be ranked or listed.
    min_sales: int = 20
    # Sizes of the per-department top lists.
    top_expensive: int = 20
    top_affordable: int = 15
    preview_size: int = 20
    # City districts mapped to their whole-city code, by code prefix:
    # Paris 751xx, Lyon 6938x, Marseille 132xx.
    parent_prefixes: tuple[tuple[str, str], ...] = (
        ("751", "75056"),
        ("6938", "69123"),
        ("132", "13055"),
    )
    # Departments of the default yearly run (Paris and its region).
    departments: tuple[str, ...] = ("75", "77", "78", "91", "92", "93", "94", "95")
    # Department used by the exploration reports of the indicator file.
    exploration_department: str = "91"
    # Vintage read by single-vintage jobs.
    vintage: str = "2025"
    # Geographic level of commune rows in the indicator file.
    commune_level: str = "Commune"
    # Tokens that a raw text reader turns into null, besides the empty string.
    missing_tokens: tuple[str, ...] = field(default=())


DEFAULT_SETTINGS = Settings()
