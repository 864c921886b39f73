"""Model registry: validate stored models, load the valid ones and save new ones.

Models are stored in two tables. An entry row holds a model's layout, depth and scaler; a unit row holds the bias and
weights of one unit. A model directory contains both tables, partitioned by model.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from whirlgauge.functions.numbers import all_finite
from whirlgauge.functions.signals import to_lists
from whirlgauge.functions.spectra import CONCAT, INTERLEAVED
from whirlgauge.models.model import Model, Scaler
from whirlgauge.models.network import Network
from whirlgauge.session import run_in_parallel, create_small_df
from whirlgauge.sources.files import exists
from whirlgauge.sources.tables import (
    SCHEMAS,
    SPEC_COLUMNS,
    read_table,
    read_spec,
    table_path,
    with_spec,
)
from whirlgauge.spec import DEFAULT_FRAME_SPEC, FrameSpec

log = logging.getLogger(__name__)

STATUS_OK = "ok"

# Default models for serving on the message stream and for analysis.
SERVED_MODEL = "served"
ANALYSIS_MODEL = "depth_2"

# Maximum number of weights to broadcast at once: 128 MB as 32-bit floats.
MAX_PARAMETERS = 32_000_000

_FOLDER_SCHEMA = (
    f"{SCHEMAS['saved_models']}, {SPEC_COLUMNS}, "
    "layer_no bigint, unit_no bigint, bias float, weights array<float>, model string, part string"
)


@dataclass(frozen=True)
class Registry:
    """The two model tables and the frame spec shared by their models."""

    entries: DataFrame
    units: DataFrame
    spec: FrameSpec = DEFAULT_FRAME_SPEC

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Registry":
        return cls(
            read_table(spark, folder, "saved_models"),
            read_table(spark, folder, "model_units"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Registry":
        """Read the tables and frame spec from a directory written by `save`, or from one model's subdirectory."""
        df = spark.read.schema(_FOLDER_SCHEMA).parquet(folder)
        entries = df.filter("part = 'entry'")
        return cls(
            entries.select(
                "model_name", "layout", "hidden_layers", "centers", "scales"
            ),
            df.filter("part = 'units'").select(
                "model_name", "layer_no", "unit_no", "bias", "weights"
            ),
            read_spec(entries),
        )

    @classmethod
    def from_models(cls, spark: SparkSession, models: Sequence[Model]) -> "Registry":
        """Build a registry from newly trained models. Weights are stored as 32-bit floats."""
        if len({model.spec for model in models}) != 1:
            raise ValueError(
                "give at least one model, and only models that read the same frames"
            )
        if any(
            (model.layout == CONCAT) != (model.scaler is not None) for model in models
        ):
            raise ValueError(
                f"a stored {CONCAT} model has a scaler, and a stored {INTERLEAVED} model has none"
            )
        entries = create_small_df(
            spark, SCHEMAS["saved_models"], map(_to_registry_entry, models)
        )
        units = pa.Table.from_batches(
            [batch for model in models for batch in _iter_unit_batches(model)]
        )
        return cls(
            entries,
            spark.createDataFrame(units, SCHEMAS["model_units"]),
            models[0].spec,
        )

    def named(self, *names: str) -> "Registry":
        name_filter = F.col("model_name").isin(*names)
        return replace(
            self,
            entries=self.entries.filter(name_filter),
            units=self.units.filter(name_filter),
        )

    def of_layout(self, layout: str) -> "Registry":
        return replace(self, entries=self.entries.filter(F.col("layout") == layout))

    def statuses(self) -> DataFrame:
        """Return `n_parameters` and the validation `status` for every model name in either table.

        The status is `STATUS_OK` or the first failed check, in this order: `no_entry`, `bad_layout`, `bad_scaler`,
        `bad_shape` (layers or units are missing, or a unit does not have one weight per input) and `bad_weights`
        (a weight or bias is not finite).
        """
        entries = self.entries.selectExpr("*", f"{self._has_scaler()} AS has_scaler")
        status = f"""CASE
            WHEN hidden_layers IS NULL THEN 'no_entry'
            WHEN (layout IN ('{CONCAT}', '{INTERLEAVED}')) IS NOT TRUE THEN 'bad_layout'
            WHEN layout = '{CONCAT}' AND NOT has_scaler THEN 'bad_scaler'
            WHEN (is_numbered AND fits AND last_layer = hidden_layers AND n_outputs = 1) IS NOT TRUE THEN 'bad_shape'
            WHEN NOT is_finite THEN 'bad_weights'
            ELSE '{STATUS_OK}' END AS status"""
        return entries.join(self._shapes(), "model_name", "full").selectExpr(
            "model_name", status, "n_parameters"
        )

    def usable(self) -> "Registry":
        """Return a registry containing only the models that pass validation."""
        valid_names = (
            self.statuses().filter(F.col("status") == STATUS_OK).select("model_name")
        )
        entries, units = (
            table.join(valid_names, "model_name", "semi")
            for table in (self.entries, self.units)
        )
        return replace(self, entries=entries, units=units)

    def broken_entries(self) -> list[str]:
        """Return the names of models that have an entry but fail validation."""
        return [
            row.model_name
            for row in self._checked
            if row.status not in (STATUS_OK, "no_entry")
        ]

    def load_groups(
        self, max_parameters: int = MAX_PARAMETERS
    ) -> Iterator[tuple[list[Model], bool]]:
        """Yield `(models, has_more)` for the valid models in name order, with at most `max_parameters` per group.

        A model that exceeds the limit on its own is yielded as a single-model group.
        """
        group, group_parameters = [], 0
        for name, _, n_parameters in (
            row for row in self._checked if row.status == STATUS_OK
        ):
            if group and group_parameters + n_parameters > max_parameters:
                yield self._fetch(group), True
                group, group_parameters = [], 0
            group.append(name)
            group_parameters += n_parameters
        yield self._fetch(group), False

    def load(self, name: str) -> Model | None:
        """Load a model by name. Log a warning and return None if it is missing or invalid."""
        models, _ = next(self.named(name).load_groups())
        if not models:
            log.warning("model %s is absent or unusable", name)
        return models[0] if models else None

    def scaler(self, name: str) -> Scaler | None:
        """Return the named model's scaler, or None if it is missing or invalid. The network is not validated."""
        entry = (
            self.named(name)
            .entries.filter(self._has_scaler())
            .select("centers", "scales")
            .first()
        )
        return (
            Scaler(np.array(entry.centers), np.array(entry.scales)) if entry else None
        )

    def save(self, folder: str) -> None:
        """Write the registry to the new directory `folder`, partitioned by model."""
        entries = with_spec(self.entries, self.spec).withColumn("part", F.lit("entry"))
        df = entries.unionByName(
            self.units.withColumn("part", F.lit("units")), allowMissingColumns=True
        )
        writer = df.withColumn("model", F.col("model_name")).write.option(
            "parquet.enable.dictionary", False
        )
        writer.partitionBy("model", "part").parquet(folder)

    def weight_totals(self) -> DataFrame:
        """Return a fingerprint per model: the count of its weights and biases and the sum of their absolute values."""
        abs_sum = "aggregate(weights, abs(double(bias)), (total, weight) -> total + abs(weight))"
        aggs = [
            "sum(array_size(weights) + 1) AS n_parameters",
            f"sum({abs_sum}) AS abs_sum",
        ]
        return self.units.groupBy("model_name").agg(*map(F.expr, aggs))

    def _has_scaler(self) -> str:
        size_ok = " AND ".join(
            f"array_size({name}) = {self.spec.n_features}"
            for name in ("centers", "scales")
        )
        return f"({size_ok} AND {all_finite('centers')} AND {all_finite('scales')} AND array_min(scales) > 0) IS TRUE"

    def _shapes(self) -> DataFrame:
        layer_aggs = [
            "count(*) AS n_units",
            "min(unit_no) = 0 AND max(unit_no) = count(*) - 1 AS is_numbered",
            "min(coalesce(array_size(weights), -1)) AS fewest_inputs",
            "max(coalesce(array_size(weights), -1)) AS most_inputs",
            f"bool_and((abs(bias) < double('inf') AND {all_finite('weights')}) IS TRUE) AS is_finite",
        ]
        model_aggs = [
            "bool_and(is_numbered AND layer_no = place) AS is_numbered",
            "bool_and(fewest_inputs = n_inputs AND most_inputs = n_inputs) AS fits",
            "bool_and(is_finite) AS is_finite",
            "max(layer_no) AS last_layer",
            "max_by(n_units, layer_no) AS n_outputs",
            "sum(n_units * (most_inputs + 1)) AS n_parameters",
        ]
        layer_window = Window.partitionBy("model_name").orderBy("layer_no")
        expected = {
            "place": F.row_number().over(layer_window) - 1,
            "n_inputs": F.lag("n_units", default=self.spec.n_features).over(
                layer_window
            ),
        }
        layers = self.units.groupBy("model_name", "layer_no").agg(
            *map(F.expr, layer_aggs)
        )
        return (
            layers.withColumns(expected)
            .groupBy("model_name")
            .agg(*map(F.expr, model_aggs))
        )

    @cached_property
    def _checked(self) -> list[Row]:
        """One small status row per model name, fetched to the driver one partition at a time."""
        return sorted(self.statuses().toLocalIterator(prefetchPartitions=True))

    def _fetch(self, names: Sequence[str]) -> list[Model]:
        if not names:
            return []
        subset = self.named(*names)
        units, entries = run_in_parallel(
            self.units.sparkSession, DataFrame.toArrow, [subset.units, subset.entries]
        )
        return [
            Model(
                entry["model_name"],
                _build_network(units, entry["model_name"], self.spec.n_features),
                entry["layout"],
                (
                    Scaler(np.array(entry["centers"]), np.array(entry["scales"]))
                    if entry["layout"] == CONCAT
                    else None
                ),
                self.spec,
            )
            for entry in entries.sort_by("model_name").to_pylist()
        ]


def save_models(spark: SparkSession, models: Sequence[Model], folder: str) -> None:
    Registry.from_models(spark, models).save(folder)


def load_model(spark: SparkSession, folder: str, name: str) -> Model | None:
    """Load a model for serving from a model directory or a directory of the standard tables.

    If the directory cannot be read, log a warning and return None so that the caller can continue.
    """
    try:
        has_tables = exists(spark, table_path(folder, "saved_models"))
        return (Registry.from_tables if has_tables else Registry.from_folder)(
            spark, folder
        ).load(name)
    except (PySparkException, Py4JError) as error:
        log.warning("model %s could not be read from %s: %s", name, folder, error)
        return None


def _build_network(units: pa.Table, name: str, n_features: int) -> Network:
    row_indices = np.flatnonzero(pc.equal(units["model_name"], name))
    layer_nos, unit_nos, biases = (
        units[column].to_numpy() for column in ("layer_no", "unit_no", "bias")
    )
    network = Network.zeros(
        (n_features, *np.bincount(layer_nos[row_indices]).tolist()), np.float32
    )
    layers = network.layers()
    weights = units["weights"]
    for i in row_indices:
        layer_weights, layer_biases = layers[layer_nos[i]]
        layer_weights[unit_nos[i]], layer_biases[unit_nos[i]] = (
            weights[i].values,
            biases[i],
        )
    return network


def _to_registry_entry(model: Model) -> tuple:
    scaler = (
        (model.scaler.centers, model.scaler.scales) if model.scaler else (None, None)
    )
    return model.name, model.layout, model.network.hidden_layers, *scaler


def _iter_unit_batches(model: Model) -> Iterator[pa.RecordBatch]:
    for layer_no, (weights, biases) in enumerate(
        model.network.astype(np.float32).layers()
    ):
        yield pa.record_batch(
            {
                "model_name": pa.repeat(model.name, len(biases)),
                "layer_no": pa.repeat(layer_no, len(biases)),
                "unit_no": np.arange(len(biases)),
                "bias": biases,
                "weights": to_lists(weights),
            }
        )
