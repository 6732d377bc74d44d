"""Connected components and saved intermediate tables, as the operators use them."""

from audiencelens.operators.components import connected_components
from audiencelens.sources.workspace import saved

__all__ = ["connected_components", "saved"]
