"""Connected components, as the library finds them for any table of links."""

from ridelake.operators.components import connected_components

__all__ = ["connected_components"]
