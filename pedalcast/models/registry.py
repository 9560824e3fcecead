"""Model registry with versioning, promotion to serving and champion/challenger evaluation."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from pedalcast.models.evaluation import ErrorMetrics, compute_error_metrics
from pedalcast.models.forecaster import Forecaster
from pedalcast.operators.panel import Panel
from pedalcast.runtime import run_concurrently
from pedalcast.sources.store import TableStore


class ModelRegistry:
    """Stores model versions and tracks which one is serving.

    A version is fully saved before it can be promoted, so an interrupted run leaves the previous version serving.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path
        self._store = TableStore(spark, path)

    def versions(self) -> list[str]:
        return self._store.snapshot().notes.get("versions", [])

    def serving_version(self) -> str | None:
        return self._store.snapshot().notes.get("serving")

    def register(self, version: str, forecaster: Forecaster) -> None:
        """Save a new version. The first version is promoted automatically; later ones must be promoted explicitly."""
        if version in self.versions():
            raise ValueError(f"Version '{version}' is already registered.")
        forecaster.save(self.model_folder(version))
        with self._store.commit() as commit:
            commit.notes.setdefault("versions", []).append(version)
            commit.notes.setdefault("serving", version)

    def promote(self, version: str) -> None:
        with self._store.commit() as commit:
            if version not in commit.notes.get("versions", []):
                raise ValueError(f"Version '{version}' is not registered.")
            commit.notes["serving"] = version

    def model_folder(self, version: str) -> str:
        return f"{self.folder}/models/{version}"

    def load(self, version: str | None = None) -> Forecaster:
        """Load the given version, defaulting to the serving version."""
        version = version or self.serving_version()
        if version is None:
            raise FileNotFoundError(
                f"No model is serving in {self.folder}. Promote one first."
            )
        return Forecaster.load(self.spark, self.model_folder(version))

    def challenge(
        self, version: str, test_panel: Panel, champion: str | None = None
    ) -> dict[str, ErrorMetrics]:
        """Promote ``version`` if its MAE on ``test_panel`` is strictly below the champion's, else serve the champion.

        ``champion`` defaults to the serving version. Returns the error metrics of both versions. The metrics are
        committed together with the outcome, so each challenger is evaluated only once.
        """
        if version not in self.challenges():
            champion = champion or self.serving_version()
            champion_metrics, challenger_metrics = run_concurrently(
                self.spark,
                lambda: compute_error_metrics(
                    self.load(champion).predict_panel(test_panel)
                ),
                lambda: compute_error_metrics(
                    self.load(version).predict_panel(test_panel)
                ),
            )
            with self._store.commit() as commit:
                results = {
                    champion: asdict(champion_metrics),
                    version: asdict(challenger_metrics),
                }
                commit.notes.setdefault("challenges", {})[version] = results
                commit.notes["serving"] = (
                    version
                    if challenger_metrics.test_rows
                    and challenger_metrics.mae < champion_metrics.mae
                    else champion
                )
        return self.challenges()[version]

    def challenges(self) -> dict[str, dict[str, ErrorMetrics]]:
        """Return the recorded champion and challenger metrics, keyed by challenger version."""
        return {
            challenger: {
                version: ErrorMetrics(**metrics) for version, metrics in results.items()
            }
            for challenger, results in self._store.snapshot()
            .notes.get("challenges", {})
            .items()
        }


def load_model(spark: SparkSession, path: str) -> Forecaster:
    """Load the model saved at ``path``, or the serving version if ``path`` is a registry."""
    registry = ModelRegistry(spark, path)
    return registry.load() if registry.versions() else Forecaster.load(spark, path)
