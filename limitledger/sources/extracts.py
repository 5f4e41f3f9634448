"""The seven statement extracts: names, required columns and where their roles live.

Every extract arrives as text columns. ``EXTRACTS`` records per extract which column is the
customer key, the amount, the statement date and the contract id, so that audits and
profiles can treat all seven the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Extract:
    name: str
    required: tuple[str, ...]
    key: str
    amount: str
    date: str | None
    contract: str
    columns: tuple[str, ...]


EXTRACTS: dict[str, Extract] = {
    e.name: e
    for e in (
        Extract(
            "limit_extract",
            ("txn_date", "limit_id", "liability_number", "internal_amount", "avail_amt",
             "expiry_date", "reducing_limit", "date_time"),
            "liability_number", "internal_amount", "txn_date", "limit_id",
            ("txn_date", "limit_id", "liability_number", "internal_amount", "avail_amt",
             "expiry_date", "reducing_limit", "date_time", "currency", "approval_date", "note"),
        ),
        Extract(
            "loan_extract",
            ("txn_date", "customer", "co_code", "limit_refference", "ld_id", "amount_lcy"),
            "customer", "amount_lcy", "txn_date", "ld_id",
            ("txn_date", "customer", "co_code", "vn_full_name", "limit_refference", "ld_id",
             "amount_lcy", "value_date", "maturity_date"),
        ),
        Extract(
            "overdraft_extract",
            ("mov_date", "customer", "co_code", "so_taikhoan", "working_balance"),
            "customer", "working_balance", "mov_date", "so_taikhoan",
            ("mov_date", "customer", "co_code", "account_title_1", "so_taikhoan",
             "working_balance", "currency"),
        ),
        Extract(
            "overdue_extract",
            ("txn_date", "customer", "co_code", "limit_refference", "ld_id", "amount_lcy"),
            "customer", "amount_lcy", "txn_date", "ld_id",
            ("txn_date", "customer", "co_code", "vn_full_name", "limit_refference", "ld_id",
             "amount_lcy", "overdue_days"),
        ),
        Extract(
            "card_extract",
            ("txn_date", "cif", "branch_code_t24", "visa_contract", "current_bal"),
            "cif", "current_bal", "txn_date", "visa_contract",
            ("txn_date", "cif", "branch_code_t24", "contract_name", "visa_contract",
             "current_bal", "card_type"),
        ),
        Extract(
            "guarantee_extract",
            ("txn_date", "customer", "giatri_con_lai_quydoi", "currency", "limit_reference"),
            "customer", "giatri_con_lai_quydoi", "txn_date", "md_id",
            ("txn_date", "customer", "md_id", "guarantee_type", "currency", "principal_amount",
             "giatri_con_lai_quydoi", "limit_reference", "expiry_date"),
        ),
        Extract(
            "lc_extract",
            ("cif_id", "os_lc_amount", "contract_ccy", "credit_line"),
            "cif_id", "os_lc_amount", None, "lc_number",
            ("cif_id", "os_lc_amount", "contract_ccy", "credit_line", "lc_number", "lc_type",
             "issue_date"),
        ),
    )
}

@dataclass(frozen=True)
class Archive:
    """An archive table: the extract it keeps and the columns kept of it, beside ``close_date``."""

    extract: str
    columns: tuple[str, ...]


# In the order in which the exposure report takes its statements.
ARCHIVES: dict[str, Archive] = {
    "limit_archive": Archive("limit_extract", EXTRACTS["limit_extract"].required),
    "loan_archive": Archive("loan_extract", EXTRACTS["loan_extract"].required),
    "overdraft_archive": Archive("overdraft_extract", EXTRACTS["overdraft_extract"].required),
    "overdue_archive": Archive("overdue_extract", (*EXTRACTS["overdue_extract"].required, "overdue_days")),
    "card_archive": Archive("card_extract", EXTRACTS["card_extract"].required),
    "guarantee_archive": Archive("guarantee_extract", ("md_id", *EXTRACTS["guarantee_extract"].required)),
    "lc_archive": Archive("lc_extract", (*EXTRACTS["lc_extract"].required, "lc_number")),
}

DATED_EXTRACTS = tuple(name for name, e in EXTRACTS.items() if e.date is not None)
FUNDED_EXTRACTS = ("loan_extract", "overdraft_extract", "overdue_extract", "card_extract")


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def extract_schema(name: str) -> StructType:
    """All columns of an extract as nullable text, in delivery order."""
    return StructType([StructField(c, StringType(), True) for c in EXTRACTS[name].columns])


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One extract stored as Parquet under ``data_dir`` (``<name>.parquet``).

    The declared text schema is given to the reader, so no job is spent inferring it; a
    column missing from the files reads as null."""
    return spark.read.schema(extract_schema(name)).parquet(extract_path(data_dir, name))


def archive_schema(name: str) -> StructType:
    """``close_date`` and the kept columns of an archive table, all text."""
    return StructType([StructField(c, StringType(), True) for c in ("close_date", *ARCHIVES[name].columns)])


def read_archive_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The archive of earlier closes stored as plain Parquet tables under ``data_dir``."""
    return {name: spark.read.schema(archive_schema(name)).parquet(extract_path(data_dir, name)) for name in ARCHIVES}


class Extracts:
    """Lazy access to the extracts of one statement folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_extract(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def limits(self) -> DataFrame:
        return self["limit_extract"]

    @property
    def loans(self) -> DataFrame:
        return self["loan_extract"]

    @property
    def overdrafts(self) -> DataFrame:
        return self["overdraft_extract"]

    @property
    def overdue(self) -> DataFrame:
        return self["overdue_extract"]

    @property
    def cards(self) -> DataFrame:
        return self["card_extract"]

    @property
    def guarantees(self) -> DataFrame:
        return self["guarantee_extract"]

    @property
    def lcs(self) -> DataFrame:
        return self["lc_extract"]
