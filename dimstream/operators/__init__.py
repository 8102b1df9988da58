"""Row-set operators over DataFrames: quality splits, per-key dedup, merges
and dimension lookups.  Schema-agnostic; used by the plans."""
