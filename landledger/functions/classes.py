"""Column expressions for the class hierarchy and a flow's origin and destination classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.schemas import CLASS_LEVELS
from landledger.study import Study


def class_at_level(depth: int) -> Column:
    """Return the class at ``depth``, falling back to the nearest non-null ancestor."""
    return F.coalesce(*reversed(CLASS_LEVELS[: depth + 1]))


def leaf_class() -> Column:
    """Return the class at the deepest non-null level."""
    return class_at_level(len(CLASS_LEVELS) - 1)


def is_change() -> Column:
    """Return whether a flow's origin and destination classes differ."""
    return F.col("class_from") != F.col("class_to")


def is_new_urban(study: Study) -> Column:
    """Return whether a flow is a transition from non-urban to urban land."""
    return (F.col("class_to") == study.urban.label) & (
        F.col("class_from") != study.urban.label
    )


def is_from_pasture(study: Study) -> Column:
    """Return whether a flow's origin class is pasture."""
    return F.col("class_from") == study.pasture.label


def is_farm_shift(study: Study) -> Column:
    """Return whether a flow is a transition between two different farm classes."""
    labels = [farm_class.label for farm_class in study.farm_classes]
    return (
        F.col("class_from").isin(labels) & F.col("class_to").isin(labels) & is_change()
    )
