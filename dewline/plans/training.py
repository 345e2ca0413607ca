"""Fitting the device models to a warehouse's stored history, and keeping them there for later readings."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dewline.functions.times import as_utc, time_literal, utc_now
from dewline.models import (
    baselines,
    climates,
    drift,
    early_warning,
    forecast,
    imputation,
    limits,
)
from dewline.rules import DEFAULT_RULES, Rules
from dewline.scratch import materialize, scratch_scope
from dewline.sources.warehouse import Warehouse


@scratch_scope()
def train_models(
    warehouse: Warehouse, since: datetime, until: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Fit every model to the readings from ``since`` up to, but not including, ``until``.

    A model with rows per device replaces the warehouse table of its name. The others are for :func:`load_model`.
    """
    history = _readings_between(warehouse, as_utc(since), as_utc(until))
    per_device = {
        "baselines": baselines.clipped_baselines,
        "limits": limits.fit_limits,
        "joint_normals": limits.fit_joint_normals,
        "drift": drift.drift_trends,
        "forecast": lambda rows: forecast.fit_forecast(rows, until),
        "humidity_lines": imputation.fit_humidity_lines,
    }
    for name, fit in per_device.items():
        warehouse.table(name).overwrite(fit(history))

    examples = materialize(early_warning.build_hourly_examples(history, rules))
    _save_model(warehouse, "early_warning", early_warning.fit_early_warning(examples))
    features = materialize(climates.climate_features(history))
    if not features.isEmpty():
        _save_model(warehouse, "climates", climates.fit_climates(features))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """The ``early_warning`` or ``climates`` model that was last saved completely."""
    complete = warehouse.folder.glob(f"models/{name}/*/_complete")
    if not complete:
        raise FileNotFoundError(
            f"no {name} model has been trained in {warehouse.folder.root}"
        )
    return PipelineModel.load(
        warehouse.folder.path(complete[-1].removesuffix("/_complete"))
    )


def _save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    folder = f"models/{name}/{utc_now():%Y%m%dT%H%M%S.%f}"
    model.save(warehouse.folder.path(folder))
    warehouse.folder.create_text(f"{folder}/_complete", "")


def _readings_between(
    warehouse: Warehouse, since: datetime, until: datetime
) -> DataFrame:
    table = warehouse.telemetry
    first = since.date().isoformat()
    last = until.date().isoformat()
    days = {day for day, _ in table.partitions() if day and first <= day <= last}
    rows = table.read(table.files_with_times_on(days))
    time = col("event_ts")
    return rows.filter((time >= time_literal(since)) & (time < time_literal(until)))
