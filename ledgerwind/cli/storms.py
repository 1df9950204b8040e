"""Commands for storm modelling."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.cli.common import add_command, add_stream_options
from ledgerwind.storms import scoring
from ledgerwind.storms.current_fixes import track_current_fixes
from ledgerwind.storms.deliveries import DeliverySource
from ledgerwind.storms.features import TASKS, TrainingData
from ledgerwind.storms.forest import Forest, ForestSettings, run_forest_experiment
from ledgerwind.storms.observations import read_observations
from ledgerwind.storms.refresh import ModelRegistry, refresh_forest
from ledgerwind.storms.regression import fit_logistic_weights, run_linear_experiment

_TASKS = {task.name: task for task in TASKS}


def add_commands(subparsers) -> None:
    parser = _add_training_command(subparsers, "forest", _forest)
    parser.add_argument(
        "--output", required=True, help="folder for the scored test rows as CSV"
    )
    parser.add_argument(
        "--save-model",
        metavar="FOLDER",
        help="new folder that keeps the model for scoring",
    )
    parser.add_argument(
        "--seed", type=int, default=ForestSettings.seed, help="seed of the forest"
    )
    parser.add_argument(
        "--trees", type=int, default=ForestSettings.trees, help="default: %(default)s"
    )
    parser.add_argument(
        "--max-depth",
        type=int,
        default=ForestSettings.max_depth,
        help="default: %(default)s",
    )

    _add_training_command(subparsers, "linear", _run_linear_regression)
    _add_training_command(subparsers, "logistic", _run_logistic_regression)

    parser = _add_delivery_command(subparsers, "score", _run_score)
    parser.add_argument(
        "--model", required=True, help="folder written by 'forest --save-model'"
    )

    parser = add_command(subparsers, "score-table", _run_score_table)
    _add_observation_options(parser)
    parser.add_argument(
        "--model", required=True, help="folder written by 'forest --save-model'"
    )
    parser.add_argument("--output", required=True, help="output folder")

    parser = _add_delivery_command(subparsers, "score-stream", _run_score_stream)
    parser.add_argument(
        "--model", required=True, help="folder of a saved intensification forest"
    )
    add_stream_options(parser)

    parser = add_command(subparsers, "refresh", _run_refresh)
    _add_observation_options(parser)
    parser.add_argument(
        "--model",
        required=True,
        help="the current forest, trained on these observations",
    )
    parser.add_argument(
        "--files",
        required=True,
        help="folder of delivered CSV files, or a table of them",
    )
    parser.add_argument(
        "--files-format",
        default="csv",
        help="csv (default) for a folder, else the table's format",
    )
    parser.add_argument(
        "--releases",
        required=True,
        help="folder that gets the better forest as its next release",
    )

    parser = _add_delivery_command(subparsers, "track-fixes", _run_track_fixes)
    add_stream_options(parser)


def _add_observation_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--observations", required=True, help="table, or file or folder of headed CSV"
    )
    parser.add_argument(
        "--format", default="parquet", help="parquet (default), orc or csv"
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="guess CSV types before converting them",
    )


def _add_training_command(subparsers, name: str, run) -> ArgumentParser:
    parser = add_command(subparsers, name, run)
    parser.add_argument("task", choices=_TASKS, help="what to predict")
    _add_observation_options(parser)
    parser.add_argument(
        "--split-seed",
        type=int,
        help="draw a random 70/30 split instead of the fixed one",
    )
    return parser


def _add_delivery_command(subparsers, name: str, run) -> ArgumentParser:
    parser = add_command(subparsers, name, run)
    parser.add_argument(
        "--files",
        required=True,
        help="folder of delivered CSV files, or a table of them",
    )
    parser.add_argument(
        "--format",
        default="csv",
        help="csv (default) for a folder, else the table's format",
    )
    parser.add_argument("--output", required=True, help="output folder")
    return parser


def _load_observations(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_observations(spark, args.observations, args.format, args.infer_types)


def _load_training_data(spark: SparkSession, args: Namespace) -> TrainingData:
    return TrainingData.from_observations(
        _load_observations(spark, args), args.split_seed
    )


def _deliveries(args: Namespace) -> DeliverySource:
    return DeliverySource(args.files, args.format, args.files_per_batch)


def _forest(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest, evaluate it on held-out rows and export its predictions."""
    settings = ForestSettings(
        trees=args.trees, max_depth=args.max_depth, seed=args.seed
    )
    experiment = run_forest_experiment(
        _load_training_data(spark, args), _TASKS[args.task], args.output, settings
    )
    metrics = experiment.quality
    print(
        f"Test rows: {metrics.rows}\nAccuracy: {metrics.accuracy}\nArea under the ROC curve: {metrics.auc}"
    )
    if args.save_model:
        experiment.forest.save(args.save_model)


def _run_linear_regression(spark: SparkSession, args: Namespace) -> None:
    """Fit least-squares linear regression and print predictions, coefficients, RMSE and R-squared."""
    run_linear_experiment(_load_training_data(spark, args), _TASKS[args.task]).show()


def _run_logistic_regression(spark: SparkSession, args: Namespace) -> None:
    """Fit elastic-net logistic regression and print its coefficients."""
    coefficients = fit_logistic_weights(
        _load_training_data(spark, args), _TASKS[args.task]
    )
    coefficients.show(coefficients.count(), truncate=False)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score delivered files with a saved random forest and export the scored rows as CSV."""
    scored_df = scoring.score_with_saved_model(
        args.model, _deliveries(args).read(spark), args.output
    )
    print(f"Scored lines: {scored_df.count()}")


def _run_score_table(spark: SparkSession, args: Namespace) -> None:
    """Score a table, or large CSV files sharing a header, with a saved random forest and export the rows as CSV."""
    scored_df = scoring.score_observations(
        Forest.load(spark, args.model), _load_observations(spark, args), args.output
    )
    print(f"Scored rows: {scored_df.count()}")


def _run_score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score files for rapid intensification as they arrive."""
    forest = Forest.load(spark, args.model)
    files = _deliveries(args).stream(spark)
    scoring.start_scoring_stream(
        forest, files, args.output, args.checkpoint, args.trigger
    ).awaitTermination()


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Retrain the intensification model with delivered storm data and publish the better of the old and new models."""
    current_model = Forest.load(spark, args.model)
    registry = ModelRegistry(spark, args.releases)
    files = DeliverySource(args.files, args.files_format).read(spark)
    refresh_forest(
        current_model, _load_observations(spark, args), files, registry
    ).show()
    print(f"Published: {registry.published()}")


def _run_track_fixes(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest delivered version of each storm fix."""
    track_current_fixes(
        _deliveries(args).stream(spark), args.output, args.checkpoint, args.trigger
    ).awaitTermination()
