"""Reusable DataFrame building blocks: row collapsing, latest-per-key with
ties, top-1 per group, dense key numbering and connected components."""

from wardline.operators.blocks import (
    distinct_procedure_rows, latest_rows_per_key, top_one, with_flag,
)
from wardline.operators.keys import dense_rank_keys

__all__ = ["distinct_procedure_rows", "latest_rows_per_key", "top_one", "with_flag",
           "dense_rank_keys"]
