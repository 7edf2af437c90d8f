"""Pack related documents into training sequences, retrieving nearest neighbours from a sharded BM25 index.

Reference: Staniszewski et al. (2023), Structured packing in LLM training improves long context utilization.
"""

from gapwright.llm.packing.sequences import PackSettings, assemble, pack

__all__ = ["PackSettings", "assemble", "pack"]
