"""Generic relational operators.  None of them knows about referrals."""

from rewardlens.operators.dedup import dedup_first, latest_per_key
from rewardlens.operators.lookup import lookup
from rewardlens.operators.sequence import sequence_ids

__all__ = ["dedup_first", "latest_per_key", "lookup", "sequence_ids"]
