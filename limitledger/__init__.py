"""limitledger: credit limit and exposure reporting for bank statement extracts on Spark.

Subpackages:

* ``functions``: column expressions (dates, amounts, keys, product codes, currency);
* ``sources``: the extracts, delimited text scans, typed ingestion, sinks;
* ``operators``: DataFrame-to-DataFrame steps of the limit summary and exposure report and
  the analyses built on them;
* ``plans``: jobs over a folder of extracts, the daily close and history merges;
* ``streaming``: Structured Streaming versions of ingestion and funded exposure.
"""

from limitledger.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
