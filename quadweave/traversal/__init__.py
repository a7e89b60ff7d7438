"""Chainable traversal steps over any property graph. Each step is a DataFrame transformation.

g = TraversalSource(graph)
g.labelled("account").out("owns").has("cores", gte(8)).group_count("model").to_frame()
"""

from quadweave.traversal.source import Traversal, TraversalSource
from quadweave.traversal.traversers import Named

__all__ = ["Named", "Traversal", "TraversalSource"]
