"""Read the landed feed tables.

A *landed* feed keeps every line of the monthly files as one row, with the
month folder it came from. The loaders in ``panelview.plans.loaders`` accept
any DataFrame of that shape, whether it comes from these Parquet tables or
straight from the raw files (``panelview.sources.files``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PANEL_DAYS = "panel_days"
VIEWING_STATEMENTS = "viewing_statements"
TRIAL_STATEMENTS = "trial_statements"
VIEWING_CLASS_DAYS = "viewing_class_days"
DEVICE_CLASS_DAYS = "device_class_days"
CHANNEL_REGISTRY_LINES = "channel_registry_lines"
CHANNEL_OVERRIDES = "channel_overrides"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The six landed feeds of one delivery folder."""

    panel: DataFrame
    statements: DataFrame
    viewing_classes: DataFrame
    device_classes: DataFrame
    registry_lines: DataFrame
    overrides: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Feeds:
        return cls(
            panel=read_table(spark, folder, PANEL_DAYS),
            statements=read_table(spark, folder, VIEWING_STATEMENTS),
            viewing_classes=read_table(spark, folder, VIEWING_CLASS_DAYS),
            device_classes=read_table(spark, folder, DEVICE_CLASS_DAYS),
            registry_lines=read_table(spark, folder, CHANNEL_REGISTRY_LINES),
            overrides=read_table(spark, folder, CHANNEL_OVERRIDES),
        )
