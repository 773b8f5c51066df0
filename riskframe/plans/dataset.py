"""Access to a directory of ``<table>.parquet`` input tables and the derived DataFrames that most queries share."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import TIME_ORDER_COLS
from riskframe.jobs.features import FeatureSources, load_capacities
from riskframe.jobs.scoring import read_scenarios
from riskframe.ml.store import Model, load_model
from riskframe.operators import attribution, cleaning, metrics, splits
from riskframe.operators.features import HISTORY_COLUMNS, with_base_features
from riskframe.operators.lookup import CapacityLookup, FacilityLookup
from riskframe.session import in_parallel
from riskframe.sources import lookups, schemas, storage, weather_files
from riskframe.sources.launch_files import read_raw_log
from riskframe.sources.tables import read_table, stage, write_table


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return storage.join(self.folder, f"{table}.parquet")

    def output(self, name: str) -> str:
        """Return a new scratch path for a job's intermediate output."""
        return storage.scratch_path(self.spark, name)

    def feature_sources(self) -> dict[str, str]:
        """Return the input paths that the feature jobs need in addition to the raw log."""
        return {
            "weather_archive": self.path("weather_files"),
            "capacity_patterns": self.path("capacity_patterns"),
            "facilities": self.path("facilities"),
        }

    def raw_log(self) -> DataFrame:
        return read_raw_log(self.spark, self.path("raw_launches"))

    def capacities(self) -> CapacityLookup:
        return load_capacities(self.spark, self.path("capacity_patterns"))

    def facilities(self) -> FacilityLookup:
        return FacilityLookup(lookups.facilities(self.spark, self.path("facilities")))

    def labels(self) -> list[str]:
        return attribution.input_labels(
            lookups.load_feature_labels(self.spark, self.path("feature_labels"))
        )

    def archive(self) -> DataFrame:
        return weather_files.read_archive(self.spark, self.path("weather_files"))

    def responses(self) -> DataFrame:
        return weather_files.read_responses(self.spark, self.path("weather_responses"))

    def scenarios(self) -> DataFrame:
        return read_scenarios(self.spark, self.path("scenarios"))

    def forecasts(self, *required_cols: str) -> metrics.Scored:
        return metrics.usable_forecasts(
            read_table(self.spark, self.path("forecasts"), schemas.FORECASTS),
            *required_cols,
        )

    def model(self) -> Model:
        return load_model(self.spark, self.folder)

    def launches(self, *columns: str) -> DataFrame:
        """Return the cleaned launches with the given columns, or all columns by default."""
        return cleaning.clean_launches(self.raw_log()).select(*columns or "*")

    def split_launches(self, *columns: str) -> DataFrame:
        """Return the launches with their chronological ``position`` and train/test ``split``."""
        return splits.time_split(self.launches(*TIME_ORDER_COLS, *columns))

    def base_features(self, **history_options: bool) -> DataFrame:
        inputs = in_parallel(
            self.spark,
            [lambda: stage(self.launches(*HISTORY_COLUMNS)), self.capacities],
        )
        return with_base_features(*inputs, **history_options)

    def features(
        self,
        make_launches: Callable[[], DataFrame] | None = None,
        **history_options: bool,
    ) -> DataFrame:
        return FeatureSources(**self.feature_sources()).features(
            self.spark, make_launches or self.launches, **history_options
        )

    def feature_table(self) -> str:
        """Write the feature table for downstream jobs and return its path."""
        path = self.output("features")
        write_table(self.features().select(*schemas.FEATURES.names), path)
        return path
