"""Small hand-made statements (invented values) and the results worked out for them."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

LIMITS = """TXN_DATE$LIMIT_ID$LIABILITY_NUMBER$INTERNAL_AMOUNT$AVAIL_AMT$EXPIRY_DATE$REDUCING_LIMIT$DATE_TIME
04/29/2026$1000000001.0100000.01$1000000001$1000$400$20271231$N$20260101
04/29/2026$1000000001.0100000.02$1000000001$1500$600$20260429$N$20260101
04/29/2026$1000000001.0100000.03$1000000001$9000$9000$20260428$N$20260101
04/29/2026$1000000001.0101000.01$1000000001$700$700$20271231$N$20260101
04/29/2026$1000000001.0000100.01$1000000001$50$20$20271231$N$20260101
04/29/2026$1000000002.0100000.01$1000000002$2000$800$20271231$N$20260101
04/29/2026$1000000002.0200000.01$1000000002$3000$1000$20271231$Y$20260101
04/29/2026$1000000003.0001000.01$1000000003$500$-100$null$N$20260101
04/29/2026$1000000003.0002000.01$1000000003$800$-50$20271231$Y$20260101
04/29/2026$1000000003.0008000.01$1000000003$999$999$20271231$Y$20260101
04/29/2026$1000000003.0001100.01$1000000003$444$444$20271231$N$20250830
04/29/2026$1000000004.0000100.01$1000000004$100$30$20271231$Y$20250830
04/29/2026$1000000004.0004200.01$1000000004$200$null$20271231$N$20260101
04/29/2026$1000000005.0001000.01$1000000005$300$100$20271231$N$20260101
04/29/2026$1000000005.0002000.01$1000000005$400$150$20271231$NA$20260101
04/29/2026$1000000006.0001000.01$null$0$0$20271231$N$20260101
04/29/2026$100000007.0001000.01$100000007$600$600$20271231$N$20260101"""

LOANS = """TXN_DATE$CUSTOMER$CO_CODE$LIMIT_REFFERENCE$LD_ID$AMOUNT_LCY
04/29/2026$1000000001$B1$1000.01$LD1$100
04/29/2026$1000000001$B1$1000.01$LD1$100
04/29/2026$1000000001$B1$102000.01$LD2$200
04/29/2026$1000000001$B1$9900.01$LD3$77
04/29/2026$1000000002$B1$1000.01$LD4$300
04/29/2026$1000000002$B1$1100.01$LD5$null
04/29/2026$0$B1$1000.01$LD6$5
04/29/2026$1000000009$B1$1000.01$LD7$8"""

OVERDRAFTS = """MOV_DATE$CUSTOMER$CO_CODE$SO_TAIKHOAN$WORKING_BALANCE
04/29/2026$1000000001$B1$AC1$-40
04/29/2026$1000000001$B1$AC2$25
04/29/2026$1000000002$B1$AC3$-60"""

OVERDUE = """TXN_DATE$CUSTOMER$CO_CODE$LIMIT_REFFERENCE$LD_ID$AMOUNT_LCY
04/29/2026$1000000001$B1$2000.01$PD1$10
04/29/2026$1000000001$B1$2000.01$PD1$10"""

CARDS = """TXN_DATE$CIF$BRANCH_CODE_T24$VISA_CONTRACT$CURRENT_BAL
04/29/2026$1000000004$B1$V1$-70
04/29/2026$1000000004$B1$V2$15"""

GUARANTEES = """TXN_DATE$CUSTOMER$GIATRI_CON_LAI_QUYDOI$CURRENCY$LIMIT_REFERENCE
04/29/2026$1000000002$500$USD$2100.01
04/29/2026$1000000003$90$VND$9900.01"""

LCS = """CIF_ID$OS_LC_AMOUNT$CONTRACT_CCY$CREDIT_LINE
1000000001$2$USD$3000.01
1000000001$1$EUR$3100.01
1000000003$7$JPY$9900.01
null$9$USD$3000.01"""

SUMMARY = [
    ("1000000001", 1500, 0, 1500, 600, 0, 600),
    ("1000000002", 2000, 3000, 5000, 0, 1000, 1000),
    ("1000000003", 500, 800, 1300, -100, 0, -100),
    ("1000000004", 300, 0, 300, 0, 0, 0),
    ("1000000005", 0, 0, 0, 100, 0, 100),
]

REPORT = [
    ("1000000001", 1500, 0, 1500, 200, 160, None, None, 31000, 52000),
    ("1000000002", 2000, 3000, 5000, None, 60, 500, None, None, None),
    ("1000000003", 500, 800, 1300, None, None, None, 90, None, 7),
    ("1000000004", 300, 0, 300, None, 70, None, None, None, None),
    ("1000000005", 0, 0, 0, None, None, None, None, None, None),
]


def frame(spark: SparkSession, text: str) -> DataFrame:
    """Statement text as string columns: 'NA' is a missing field, everything else as given."""
    lines = text.splitlines()
    header = [h.lower() for h in lines[0].split("$")]
    rows = [tuple(None if v == "NA" else v for v in line.split("$")) for line in lines[1:]]
    return spark.createDataFrame(rows, ", ".join(f"{h} string" for h in header))


def as_decimal_rows(rows):
    return sorted(
        tuple(v if v is None or isinstance(v, str) else Decimal(v) for v in r) for r in rows
    )


def statements(spark):
    return {
        "limit_extract": frame(spark, LIMITS),
        "loan_extract": frame(spark, LOANS),
        "overdraft_extract": frame(spark, OVERDRAFTS),
        "overdue_extract": frame(spark, OVERDUE),
        "card_extract": frame(spark, CARDS),
        "guarantee_extract": frame(spark, GUARANTEES),
        "lc_extract": frame(spark, LCS),
    }
