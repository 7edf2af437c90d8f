"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from gapwright.llm.toxicity.tagger import ToxicityTagger

__all__ = ["ToxicityTagger"]
