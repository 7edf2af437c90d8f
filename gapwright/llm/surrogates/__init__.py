"""Replace personal data (PII) with synthetic values of the same kind, using only DataFrame operations.

``entities`` detects mentions, ``generation`` generates a surrogate for each entity, and ``replacement`` resolves
collisions across the corpus and rewrites the texts.
"""

from gapwright.llm.surrogates.names import GIVEN_NAMES, with_more_names
from gapwright.llm.surrogates.replacement import with_surrogates

__all__ = ["GIVEN_NAMES", "with_more_names", "with_surrogates"]
