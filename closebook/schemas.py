"""Declared schemas of the ledger tables and the headers of the source CSV files."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SHARES = DecimalType(14, 4)
PRICE = DecimalType(11, 4)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PEL_PENDING = _schema(
    ("snapshot_date", DateType()),
    ("job", LongType()),
    ("lt", StringType()),
    ("case_number", StringType()),
    ("report_no", StringType()),
    ("ta", StringType()),
    ("ta_acct", StringType()),
    ("item_type", StringType()),
    ("sub_dte", LongType()),
    ("shares", SHARES),
    ("strike", PRICE),
    ("proc_fee_pct", RATE),
    ("proc_fee", MONEY),
    ("boi_fee", MONEY),
    ("div_fee", MONEY),
)

MOR_PENDING = _schema(
    ("snapshot_date", DateType()),
    ("job", LongType()),
    ("report_no", StringType()),
    ("lt", StringType()),
)

PEL_CHECKS = _schema(
    ("source_file", StringType()),
    ("source_row", LongType()),
    ("file_modified", TimestampType()),
    ("job", LongType()),
    ("lt", StringType()),
    ("case_number", StringType()),
    ("check_date", StringType()),
    ("ta", StringType()),
    ("ta_acct", StringType()),
    ("cash_boi_fee", MONEY),
    ("cash_proc_fee", MONEY),
    ("div_proc_fee", MONEY),
)

SUBMITTALS = _schema(
    ("lt", StringType()),
    ("case_number", StringType()),
    ("rev_amt", MONEY),
    ("submittal_dte", DateType()),
    ("job", LongType()),
    ("ta", StringType()),
)

LCS_SUBMITTALS = _schema(
    ("case_number", StringType()),
    ("line_of_bus", StringType()),
    ("service_provided", StringType()),
    ("submittal_type", StringType()),
    ("rev_amt", MONEY),
    ("submittal_dte", DateType()),
)

DUPLICATE_SUBMITTALS = _schema(
    ("line_of_bus", StringType()),
    ("source", StringType()),
    ("dup_case_number", StringType()),
    ("lt", StringType()),
    ("rev_amt", MONEY),
    ("submittal_dte", DateType()),
)

TABLES: dict[str, StructType] = {
    "pel_pending": PEL_PENDING,
    "mor_pending": MOR_PENDING,
    "pel_checks": PEL_CHECKS,
    "pel_submittals": SUBMITTALS,
    "mor_submittals": SUBMITTALS,
    "lcs_submittals_all": LCS_SUBMITTALS,
    "duplicate_submittals": DUPLICATE_SUBMITTALS,
}

# Source CSV header -> column name, per file kind.  Files may order these
# headers freely and may carry further columns, which are dropped.
PEL_PENDING_HEADERS: dict[str, str] = {
    "Job#": "job",
    "LT#": "lt",
    "Case Number": "case_number",
    "Report#": "report_no",
    "Trans.Agent Name": "ta",
    "Trans.Agent Acct.": "ta_acct",
    "Type": "item_type",
    "Process Date": "sub_dte",
    "Tot.Tendered Shares": "shares",
    "Strike Amount": "strike",
    "Proc.Fee %": "proc_fee_pct",
    "Proc.Fee $": "proc_fee",
    "BOI Fee Amount": "boi_fee",
    'Proc.Fee Amount "DIV"': "div_fee",
}

MOR_PENDING_HEADERS: dict[str, str] = {
    "Job#": "job",
    "Report#": "report_no",
    "LT#": "lt",
}

CHECK_HEADERS: dict[str, str] = {
    "Job#": "job",
    "LT#": "lt",
    'Keane"s case#': "case_number",
    "Check Date": "check_date",
    "Trans.Agent Name": "ta",
    "Trans.Agent Acct.": "ta_acct",
    "Cash BOI Fee Amount": "cash_boi_fee",
    "Cash Proc.Fee Amount": "cash_proc_fee",
    "Div.Proc.Fee Amount": "div_proc_fee",
}

# Identifier columns: all-digit values are stored without leading zeros, so
# that `007` and `7` name the same item.
DIGIT_ID_COLUMNS = ("lt", "report_no")
