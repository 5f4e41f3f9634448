"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from limitledger.session import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, so a lost executor loses nothing."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
