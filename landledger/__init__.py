"""Land-cover change analytics on Spark: urban expansion and the land classes it replaced."""

from landledger.model import AnchorModel, LandModel, SourceModel, StoredModel
from landledger.sources.warehouse import Warehouse
from landledger.study import LandClass, Study

__all__ = [
    "AnchorModel",
    "LandClass",
    "LandModel",
    "SourceModel",
    "StoredModel",
    "Study",
    "Warehouse",
]
