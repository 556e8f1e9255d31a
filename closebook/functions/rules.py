"""Row-level business rules as native Column expressions.

Each rule is a ``when`` chain evaluated inside whole-stage codegen; the first
matching branch wins.  NULL handling follows the rule text: a test on a
missing value is false, and "not equal" is true for a missing value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.policy import AccrualRules, FeeTier, LineOfBusinessRules, RevenueShareRules


def _dec(value: Decimal | int | str) -> Column:
    """A decimal literal (never a float, which would turn the result into a double)."""
    return F.lit(Decimal(str(value)))


def _not_in(c: Column, values) -> Column:
    """True when ``c`` is none of ``values``; a NULL is none of them."""
    return ~F.coalesce(c.isin(*values), F.lit(False))


def revalued_fee(job: Column, shares: Column, strike: Column, rate_pct: Column, tier: FeeTier = FeeTier()) -> Column:
    """Processing fee of a position at the current share price.

    With ``v = shares * strike``: for the tiered job at the tier rate and
    ``v`` above the threshold, the threshold is charged at the base rate and
    the excess at the excess rate; otherwise ``v * rate_pct / 100``.  Exact
    decimal arithmetic; NULL when any value used is NULL.
    """
    value = shares * strike
    tiered = (job == F.lit(tier.job)) & (rate_pct == _dec(tier.rate_pct)) & (value > _dec(tier.threshold))
    tier_fee = _dec(tier.threshold * tier.base_rate) + (value - _dec(tier.threshold)) * _dec(tier.excess_rate)
    return F.when(tiered, tier_fee).otherwise(value * rate_pct * _dec("0.01"))


def pel_accrual_class(ta: Column, job: Column, rules: AccrualRules = AccrualRules()) -> Column:
    """Accrual class of a PEL pending item from its agent and job."""
    return (
        F.when((ta == F.lit(rules.att_agent)) & (job == F.lit(rules.att_job)), F.lit(rules.pel_att))
        .when((ta == F.lit(rules.att_agent)) & _not_in(job, rules.kd_excluded_jobs), F.lit(rules.pel_kd))
        .when(ta == F.lit(rules.wf_agent), F.lit(rules.pel_wf))
        .otherwise(F.lit(rules.not_applicable))
    )


def mor_accrual_class(job: Column, rules: AccrualRules = AccrualRules()) -> Column:
    """Accrual class of a MOR pending item from its job."""
    return F.when(job.isin(*rules.mor_att_jobs), F.lit(rules.mor_att)).otherwise(F.lit(rules.not_applicable))


def yes_no(test: Column) -> Column:
    """``Yes`` when the test holds, ``No`` when it fails or is NULL."""
    return F.when(test, F.lit("Yes")).otherwise(F.lit("No"))


def boi_flag(boi_fee: Column) -> Column:
    return yes_no(boi_fee > 0)


def dividends_only_flag(item_type: Column, rules: AccrualRules = AccrualRules()) -> Column:
    return yes_no(item_type == F.lit(rules.dividends_only_type))


def revenue_share_flag(ta: Column, job: Column, rules: RevenueShareRules = RevenueShareRules()) -> Column:
    """``no`` for revenue that is not shared with the location business, else ``yes``."""
    return (
        F.when(ta.isin(*rules.no_share_agents), F.lit("no"))
        .when((ta == F.lit(rules.partial_agent)) & job.isin(*rules.partial_agent_jobs), F.lit("no"))
        .otherwise(F.lit("yes"))
    )


def pel_line_of_business(lcs_line: Column, service: Column, rules: LineOfBusinessRules = LineOfBusinessRules()) -> Column:
    """Label of a PEL submittal from the LCS case it matched (NULLs when unmatched)."""
    bulk = service.isin(*rules.bulk_services)
    out = F.lit(rules.default_label)
    for line, label in reversed(rules.bulk_labels):
        out = F.when(bulk & (lcs_line == F.lit(line)), F.lit(label)).otherwise(out)
    return out
