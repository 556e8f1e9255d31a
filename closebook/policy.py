"""Business rules as data: thresholds, agent names and job lists.

The values below are the rules the month-end reports apply.  They are kept in
frozen dataclasses so a caller can run a report under a changed rule (a new
agent, another tier) without editing code.  Text values match exactly: case,
spaces and Unicode count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class FeeTier:
    """Tiered processing fee for one job code.

    When the job and rate match and the position value exceeds the threshold,
    the first ``threshold`` is charged at ``base_rate`` and the rest at
    ``excess_rate``; otherwise the item's own percentage applies.
    """

    job: int = 5001
    rate_pct: Decimal = Decimal("10")
    threshold: Decimal = Decimal("20000")
    base_rate: Decimal = Decimal("0.10")
    excess_rate: Decimal = Decimal("0.05")


@dataclass(frozen=True)
class AccrualRules:
    """Transfer-agent accrual classes for PEL and MOR pending items."""

    # Agent names and job codes of the accrual classes, as the ledgers spell them.
    att_agent: str = "AT&T/Keane Direct"
    att_job: int = 5001
    kd_excluded_jobs: tuple[int, ...] = (5001, 5012)
    wf_agent: str = "Wells Fargo"
    mor_att_jobs: tuple[int, ...] = (996005, 996020, 996045, 996954)
    dividends_only_type: str = "A"
    # Labels written into the listing.
    pel_att: str = "PEL_ATT"
    pel_kd: str = "PEL_KD"
    pel_wf: str = "PEL_WF"
    mor_att: str = "MOR_ATT"
    not_applicable: str = "n/a"


@dataclass(frozen=True)
class RevenueShareRules:
    """Which transferred revenue is not revenue-shared."""

    # Agents whose revenue is never shared.
    no_share_agents: tuple[str, ...] = ("AT&T/Keane Direct", "Wells Fargo", "BROADRIDGE")
    # This agent is not shared on these job codes.
    partial_agent: str = "American Stock Transfer"
    partial_agent_jobs: tuple[int, ...] = (111991, 115000, 117761, 117815, 117963, 125955, 125700, 140000, 117961)


@dataclass(frozen=True)
class LineOfBusinessRules:
    """Line-of-business labels for PEL submittals matched to LCS cases."""

    bulk_services: tuple[str, ...] = ("DRO", "Deep Search")
    # LCS line of business -> label of a bulk-service PEL submittal.
    bulk_labels: tuple[tuple[str, str], ...] = (
        ("Securities", "Bulk Sec Add-back"),
        ("International", "Bulk Int'l Add-back"),
    )
    default_label: str = "PEL"
    mor_label: str = "MOR"
    lcs_submittal_type: str = "LCS Submittal"


@dataclass(frozen=True)
class AuditRules:
    """Audit selection thresholds."""

    ledger_threshold: Decimal = Decimal("1000")
    lcs_threshold: Decimal = Decimal("5000")
    lcs_submittal_type: str = "LCS Submittal"
    excluded_line_of_bus: str = "Banking"
    window_days: int = 6


@dataclass(frozen=True)
class BondFeeRules:
    """Bond (BOI) fee report: the agent account whose BOI fees are shared."""

    agent_account: str = "CSOS"


@dataclass(frozen=True)
class CheckFileRules:
    """Check-file layout: names carry the file date in characters 3 to 12."""

    name_date_start: int = 3
    name_date_length: int = 10


# Cells that mean "missing" in source CSV files and in typed-in check dates.
NA_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NaN", "#N/A")


@dataclass(frozen=True)
class Policy:
    fee_tier: FeeTier = field(default_factory=FeeTier)
    accrual: AccrualRules = field(default_factory=AccrualRules)
    revenue_share: RevenueShareRules = field(default_factory=RevenueShareRules)
    line_of_business: LineOfBusinessRules = field(default_factory=LineOfBusinessRules)
    audit: AuditRules = field(default_factory=AuditRules)
    bond_fee: BondFeeRules = field(default_factory=BondFeeRules)
    check_files: CheckFileRules = field(default_factory=CheckFileRules)


DEFAULT = Policy()
