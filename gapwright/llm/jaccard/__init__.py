"""Exact Jaccard join on word n-grams, computed as a blocked sparse product of the document-n-gram matrix with itself.

``matrix`` builds the incidence matrix, ``tiles`` partitions its rows into blocks and finds candidate block pairs,
``product`` multiplies them, and ``components`` computes connected components. ``links`` lists or counts similar pairs.

The size and position bounds follow Xiao, Wang, Lin and Yu (2008), Efficient similarity joins for near duplicate
detection.
"""

from gapwright.llm.jaccard.join import jaccard_components, without_near_duplicates
from gapwright.llm.jaccard.links import JaccardLinks
from gapwright.llm.jaccard.similarity import Similarity

__all__ = [
    "JaccardLinks",
    "Similarity",
    "jaccard_components",
    "without_near_duplicates",
]
