"""Token ids stored as one compressed wavelet matrix per shard.

The same file supports sequential reads for training and queries for analysis: looking up the id at
a position, counting an id or listing its occurrences without decoding the whole shard.
"""

from starcast.llm.tokens.shards import TokenShards

__all__ = ["TokenShards"]
