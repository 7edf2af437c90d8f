"""Classify document quality from text statistics, using a calibrated kernel classifier or interpretable rules."""

from gapwright.llm.quality.classifier import QualityClassifier
from gapwright.llm.quality.counts import base_failed, rule_statistics, text_counts
from gapwright.llm.quality.rules import DecisionList
from gapwright.llm.quality.statistics import document_statistics

__all__ = [
    "DecisionList",
    "QualityClassifier",
    "base_failed",
    "document_statistics",
    "rule_statistics",
    "text_counts",
]
