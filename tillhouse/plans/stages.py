"""Resumable end-to-end pipeline from the source sheets to published risk scores."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn.dataset import TRAIN, part
from tillhouse.churn.features import customer_features, publish_features
from tillhouse.churn.model import ForestSettings
from tillhouse.churn.scoring import score_and_publish
from tillhouse.churn.training import train_and_save
from tillhouse.defaults import SEED, WAREHOUSE_NAMESPACE
from tillhouse.quality.scorecard import validate_tables
from tillhouse.runtime.jobs import log, report, create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import INT, LONG, TEXT, WAREHOUSE_TABLES, build_schema
from tillhouse.sources.catalog import CatalogStore
from tillhouse.sources.inputs import Inputs, input_path, read_inputs
from tillhouse.warehouse.conform import conform_facts
from tillhouse.warehouse.load import load_tables, count_table_rows


@dataclass(frozen=True)
class _RunContext:
    inputs: Inputs
    archive: DataFrame | None
    store: CatalogStore
    output: SharedPath
    as_of: date
    forest: ForestSettings

    def folder(self, name: str) -> str:
        return str(self.output / name)


def _load(run: _RunContext) -> int:
    load_tables(run.store, run.inputs, mode="replace")
    return (
        count_table_rows(run.store.read, WAREHOUSE_TABLES)
        .agg(F.sum("row_count"))
        .first()[0]
    )


def _conform(run: _RunContext) -> int:
    summary_rows = report("final facts", conform_facts(run.store, run.archive))
    return sum(row.rows_after for row in summary_rows)


def _validate(run: _RunContext) -> int:
    summary_rows = report("scorecard", validate_tables(run.store.read, run.store))
    return sum(row.rules_total for row in summary_rows)


def _build_features(run: _RunContext) -> int:
    sources = (
        "dim_customer",
        "fact_orders",
        "fact_support_tickets",
        "fact_customer_activity",
    )
    features = customer_features(*map(run.store.read, sources), run.as_of)
    return publish_features(features, run.folder("features")).row_count


def _train(run: _RunContext) -> int:
    result = train_and_save(
        run.store.spark, run.folder("features"), run.folder("model"), run.forest
    )
    return part(result.predictions, TRAIN).count()


def _score(run: _RunContext) -> int:
    folders = map(run.folder, ("features", "model", "scores"))
    return score_and_publish(run.store, *folders).count()


# Each stage reads the stored output of earlier stages, is idempotent, and returns the number of
# rows or rules it processed.
STAGES = {
    "load": _load,
    "conform": _conform,
    "validate": _validate,
    "features": _build_features,
    "train": _train,
    "score": _score,
}


def open_warehouse(
    spark: SparkSession, output_dir: str, namespace: str = WAREHOUSE_NAMESPACE
) -> CatalogStore:
    """Return the warehouse store under a run's output directory."""
    return CatalogStore(spark, namespace, SharedPath(spark, output_dir) / "warehouse")


def run_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    seed: int = SEED,
    namespace: str = WAREHOUSE_NAMESPACE,
    stop_after: str | None = None,
    afresh: bool = False,
    max_depth: int = ForestSettings.max_depth,
) -> DataFrame:
    """Run the pending `STAGES` and return one row per completed stage.

    A completion marker is written under `output_dir` once a stage's results are stored. Rerunning
    with the same settings skips completed stages and retries a partially completed one. Changing
    the settings or setting `afresh` starts a new run that overwrites the previous results.
    Customers are backfilled if the input directory has an archive. `max_depth` is the maximum tree
    depth of the churn random forest (at most 30).

    Each row has the `stage`, the attempt that completed it (`start_no`), and its `row_count`.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"there is no stage {stop_after!r}; the stages are {list(STAGES)}"
        )
    source = SharedPath(spark, input_dir)
    output = SharedPath(spark, output_dir)
    if not source.exists():
        raise FileNotFoundError(f"there is no input folder {source}")
    settings = {
        "input": str(source),
        "as_of": str(as_of),
        "seed": seed,
        "max_depth": max_depth,
    }
    progress_dir = _resolve_progress_folder(output / "progress", settings, afresh)
    attempt = len(progress_dir.glob("start-*.json")) + 1
    (progress_dir / f"start-{attempt}.json").write_json(settings)

    store = open_warehouse(spark, output_dir, namespace)
    inputs = read_inputs(spark, input_dir)
    has_archive = SharedPath(
        spark, input_path(input_dir, "archived_customers")
    ).exists()
    forest_settings = ForestSettings(max_depth=max_depth, seed=seed)
    run = _RunContext(
        inputs,
        inputs.archive if has_archive else None,
        store,
        output,
        as_of,
        forest_settings,
    )

    completed_stages = []
    for stage, run_stage in STAGES.items():
        marker_path = progress_dir / f"{stage}.json"
        if not marker_path.exists():
            log.info("start %d: running stage %s", attempt, stage)
            marker_path.write_json({"start_no": attempt, "row_count": run_stage(run)})
        result = marker_path.read_json()
        completed_stages.append((stage, result["start_no"], result["row_count"]))
        if stage == stop_after:
            break
    return create_local_df(
        spark, completed_stages, build_schema(stage=TEXT, start_no=INT, row_count=LONG)
    )


def _resolve_progress_folder(
    runs_dir: SharedPath, settings: dict, afresh: bool
) -> SharedPath:
    """Return the latest run's progress directory when resuming, or the path for a new run."""
    latest_run = len(runs_dir.glob("run-*"))
    settings_path = runs_dir / f"run-{latest_run}" / "start-1.json"
    should_resume = (
        not afresh and settings_path.exists() and settings_path.read_json() == settings
    )
    return runs_dir / f"run-{latest_run if should_resume else latest_run + 1}"
