"""Version retention: identify which stored versions are still needed and which are obsolete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.storage import get_folder_size_bytes
from holdfast.sources.warehouse import OBSOLETE, Warehouse


def review_versions(warehouse: Warehouse, keep: int = 2) -> DataFrame:
    """List every version with its ``state`` and size, and export the obsolete ones as ``obsolete_versions``.

    Deleting the exported folders leaves the latest ``keep`` versions of every table, model, export,
    score history and live table intact. For a published table, versions are counted from the one
    its catalog name points to. This function does not delete anything.
    """
    spark, rows = warehouse.spark, []
    for name in warehouse.artifacts():
        namespaces = warehouse.namespaces(name)
        artifact_warehouse = (
            CatalogWarehouse.over(warehouse, namespaces[0], [name])
            if namespaces
            else warehouse
        )
        for version, state in sorted(
            artifact_warehouse.version_states(name, keep).items()
        ):
            folder = warehouse.path(name, version)
            rows.append(
                (name, version, state, get_folder_size_bytes(spark, folder), folder)
            )
    versions = spark.createDataFrame(
        rows, "artifact string, version int, state string, bytes long, folder string"
    )
    warehouse.export_csv(
        "obsolete_versions",
        versions.filter(F.col("state") == OBSOLETE).drop("state").coalesce(1),
    )
    return versions
