"""Champion/challenger promotion of churn models."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import SetupError
from holdfast.functions.constants import create_literal_df
from holdfast.models.backtest import Trial
from holdfast.models.classifier import ChurnModel
from holdfast.operators.metrics import evaluate, ranking_shuffle_partitions
from holdfast.sources import folders

_DECISION_SCHEMA = """
    fold int, test_cutoff date, test_clients bigint, test_churned bigint, baseline_auroc double,
    candidate_auroc double, incumbent_fold int, incumbent_auroc double, promoted boolean
"""


@dataclass(frozen=True)
class ModelStore:
    """Versioned registry of promoted models. The latest marker file identifies the champion."""

    spark: SparkSession
    path: str

    def in_service(self) -> ChurnModel | None:
        """Load the champion model, or return None if no model has been promoted."""
        version = self._promotions()
        return ChurnModel.load(self.spark, self._folder(version)) if version else None

    def promote(self, model: ChurnModel) -> None:
        """Save a new model version, marking it as champion only after the save succeeds."""
        version = self._promotions() + 1
        model.save(self.spark, self._folder(version))
        folders.touch(self.spark, folders.join(self.path, "promoted", str(version)))

    def _promotions(self) -> int:
        return len(folders.list_names(self.spark, folders.join(self.path, "promoted")))

    def _folder(self, version: int) -> str:
        return folders.join(self.path, f"model-{version}")


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load the model at ``path``, or the champion if ``path`` is a :class:`ModelStore`."""
    return ModelStore(spark, path).in_service() or ChurnModel.load(spark, path)


def promote_challengers(trials: list[Trial], store: ModelStore) -> DataFrame:
    """Promote each trial's model that beats the champion, oldest first; return the decisions.

    Both are evaluated on the trial's test set, and the challenger needs a strictly higher AUROC.
    ``incumbent_fold`` is null if there was no champion or it came from an earlier run.
    """
    decisions: list[dict[str, Any]] = []
    champion, champion_fold = store.in_service(), None
    for trial in sorted(trials, key=lambda trial: trial.fold.last_purchase):
        challenger_auroc = trial.figures.get("auroc")
        champion_auroc = champion and _compute_champion_auroc(champion, trial)
        promoted = champion is None or (
            None not in (challenger_auroc, champion_auroc)
            and challenger_auroc > champion_auroc
        )
        decisions.append(
            {
                **trial.figures,
                "candidate_auroc": challenger_auroc,
                "incumbent_fold": champion_fold,
                "incumbent_auroc": champion_auroc,
                "promoted": promoted,
            }
        )
        if promoted:
            store.promote(trial.model)
            champion = store.in_service()
            champion_fold = trial.fold.number
    return create_literal_df(store.spark, decisions, _DECISION_SCHEMA)


def _compute_champion_auroc(champion: ChurnModel, trial: Trial) -> float | None:
    if (champion.features, champion.horizon) != (
        trial.model.features,
        trial.model.horizon,
    ):
        raise SetupError("the model in service has another horizon or other channels")
    with ranking_shuffle_partitions(
        trial.test.sparkSession, trial.figures["test_clients"]
    ):
        return evaluate(champion.score(trial.test)).first().auroc
