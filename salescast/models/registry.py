"""Model registry: saved models and their training run history.

Model artifacts are written first. The row in the runs table and the latest-model marker are then committed
in one transaction, so an interrupted run leaves the previous latest model in place. An experiment's
best model changes only when ``promote_best`` is called.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.metrics import loss_sign
from salescast.models.report import format_training_report
from salescast.runtime import create_literal_df, utc_now
from salescast.sources.store import Table, TableStore, Transaction

log = logging.getLogger(__name__)

RUNS = Table(
    "runs",
    "run_id string, experiment string, model_type string, started_at timestamp_ntz, settings string, "
    "metrics map<string, double>, model_folder string",
)

LATEST, BEST = "latest", "best"

# Either a global model for all counties or a DataFrame of per-county coefficients.
Model = PipelineModel | DataFrame


@dataclass(frozen=True)
class Run:
    """A training run. An ``experiment`` groups runs for the same task and has a single latest model."""

    run_id: str
    experiment: str
    model_type: str
    started_at: datetime
    settings: Mapping[str, Any]
    metrics: Mapping[str, float | None]

    @classmethod
    def start(cls, experiment: str, model_config: Any) -> "Run":
        """Create a run starting now. ``model_config`` is a settings dataclass whose ``kind`` is the model type."""
        now = utc_now()
        return cls(
            f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}",
            experiment,
            model_config.kind,
            now,
            asdict(model_config),
            {},
        )

    def with_settings(self, **settings: Any) -> "Run":
        return replace(self, settings={**self.settings, **settings})

    def with_convergence(self, converged: bool | None) -> "Run":
        """Return the run with its convergence status, if applicable. Log a warning if the fit did not converge."""
        if converged is False:
            log.warning(
                "The %s fit of run %s stopped at its step limit",
                self.model_type,
                self.run_id,
            )
        return self if converged is None else self.with_settings(converged=converged)

    def with_metrics(self, metrics: Mapping[str, float | None]) -> "Run":
        return replace(self, metrics={**self.metrics, **metrics})


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from storage, with any lookup tables needed to compute its features."""

    run: Run
    model: Model
    lookups: Mapping[str, DataFrame]


class ModelRegistry:
    """A registry of models and training runs, backed by a table store."""

    def __init__(self, store: TableStore):
        self._store = store

    def publish(
        self,
        run: Run,
        model: Model | None,
        as_latest: bool = True,
        **lookups: DataFrame,
    ) -> None:
        """Record ``run`` and save its model, if any. By default, mark the model as the experiment's latest."""
        with self._store.transaction() as txn:
            self.record(txn, run, model, as_latest, **lookups)

    def record(
        self,
        txn: Transaction,
        run: Run,
        model: Model | None,
        as_latest: bool = True,
        **lookups: DataFrame,
    ) -> None:
        """Like ``publish``, but record the run as part of the existing transaction ``txn``."""
        folder = None if model is None else self._save(run, model, lookups)
        record_runs(
            txn, create_literal_df(txn.spark, [_run_row(run, folder)], RUNS.schema)
        )
        if folder and as_latest:
            txn.marks[f"{LATEST}:{run.experiment}"] = folder
        log.info("%s", format_training_report(run.run_id, run.model_type, run.metrics))

    def latest(self, experiment: str) -> SavedModel | None:
        """Load the latest model for ``experiment``, if any."""
        folder = self._store.snapshot().marks.get(f"{LATEST}:{experiment}")
        return self.load(folder) if folder else None

    def best(self, experiment: str) -> SavedModel | None:
        """Load the most recently promoted model for ``experiment``, if any."""
        promotion = self._store.snapshot().marks.get(f"{BEST}:{experiment}")
        return self.load(promotion["model_folder"]) if promotion else None

    def promote_best(
        self,
        experiment: str,
        metric: str = "validation_rmse",
        mode: str = "min",
        **settings: Any,
    ) -> Mapping[str, Any] | None:
        """Promote the saved model with the lowest or highest ``metric``, per ``mode``. Ties go to the latest run.

        Only runs matching ``settings``, such as a specific horizon, are considered. Returns the promoted run's id,
        settings and metrics along with the selection metric's value, or None if no run qualifies.
        """
        metric_col = F.col("metrics")[metric]
        candidates_df = self.runs().filter(
            (F.col("experiment") == experiment) & F.isnotnull("model_folder")
        )
        for name, expected in settings.items():
            candidates_df = candidates_df.filter(
                F.get_json_object("settings", f"$.{name}") == str(expected)
            )
        scored_df = candidates_df.filter(metric_col.isNotNull() & ~F.isnan(metric_col))
        best_run = scored_df.orderBy(
            loss_sign(mode) * metric_col, F.desc("started_at")
        ).first()
        if best_run is None:
            return None
        promotion = {
            name: best_run[name]
            for name in ("run_id", "model_type", "settings", "metrics", "model_folder")
        }
        promotion |= {"metric": metric, "mode": mode, "value": best_run.metrics[metric]}
        with self._store.transaction() as txn:
            txn.marks[f"{BEST}:{experiment}"] = promotion
        log.info(
            "Run %s is the best of %s, with a %s of %s",
            best_run.run_id,
            experiment,
            metric,
            promotion["value"],
        )
        return promotion

    def load(self, model_folder: str) -> SavedModel:
        """Load a saved model from the ``model_folder`` recorded in the runs table."""
        folder = self._store.root / model_folder
        metadata = json.loads((folder / "metadata.json").read_text())
        run = Run(
            **metadata | {"started_at": datetime.fromisoformat(metadata["started_at"])}
        )
        read_parquet = self._store.spark.read.parquet
        lookups = {
            name: read_parquet(str(folder / "lookups" / name))
            for name in (folder / "lookups").children()
        }
        if (folder / "coefficients").exists():
            return SavedModel(run, read_parquet(str(folder / "coefficients")), lookups)
        return SavedModel(run, PipelineModel.load(str(folder / "model")), lookups)

    def runs(self) -> DataFrame:
        """Return the runs table, or an empty DataFrame if it does not exist yet."""
        snapshot = self._store.snapshot()
        return (
            snapshot.read(RUNS)
            if snapshot.exists(RUNS)
            else create_literal_df(snapshot.spark, [], RUNS.schema)
        )

    def _save(self, run: Run, model: Model, lookups: Mapping[str, DataFrame]) -> str:
        # Use a unique folder per attempt so a retry cannot collide with partial output from an interrupted one.
        relative_path = f"models/{run.run_id}/{uuid.uuid4().hex[:8]}"
        folder = self._store.root / relative_path
        if isinstance(model, DataFrame):
            model.write.parquet(str(folder / "coefficients"))
        else:
            model.save(str(folder / "model"))
        for name, lookup_df in lookups.items():
            lookup_df.write.parquet(str(folder / "lookups" / name))
        (folder / "metadata.json").create_text(
            json.dumps(asdict(run), default=str, indent=2)
        )
        (folder / "report.txt").create_text(
            format_training_report(run.run_id, run.model_type, run.metrics)
        )
        return relative_path


def record_runs(txn: Transaction, runs_df: DataFrame) -> int:
    """Append runs whose ``run_id`` is not yet in the runs table, and return the number inserted."""
    txn.create(RUNS)
    return txn.append(RUNS, runs_df.join(txn.read(RUNS), "run_id", "left_anti")).count


def _run_row(run: Run, model_folder: str | None) -> tuple:
    settings = json.dumps(run.settings, default=str)
    return (
        run.run_id,
        run.experiment,
        run.model_type,
        run.started_at,
        settings,
        dict(run.metrics),
        model_folder,
    )
