"""closebook: month-end revenue accounting on Spark.

Reads pending-item snapshots, check (payment) files and submittal ledgers and
produces the month-end reports: fee revaluation, transfer-agent accrual, bond
fee detail, PEL-to-LCS revenue transfer, operating metrics and audit
selections, plus reconciliation, data-quality, ingest and streaming jobs.

Every report is a lazy DataFrame transformation; jobs take table locations and
period parameters as arguments and leave physical planning to Catalyst.
"""

__all__ = ["policy", "schemas"]
