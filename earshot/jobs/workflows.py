"""End-to-end workflows that run directly on a dump's text files.

``strict`` and ``quarantine`` control how malformed lines are handled; see ``Dump``. Each job
cleans up its intermediate data and models on exit, including on failure.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.jobs.ingest import Dump
from earshot.jobs.tuning import DEFAULT_GRID, grid_search
from earshot.operators import als
from earshot.operators.aliases import canonical_totals
from earshot.operators.auc import evaluate, labelled_pairs
from earshot.operators.baseline import popularity_scorer
from earshot.operators.catalog import (
    attach_names,
    filter_artists_by_id,
    index_artists,
    get_top_artists,
)
from earshot.operators.listening import get_user_history
from earshot.operators.model import Settings
from earshot.operators.recommendations import DEFAULT_LENGTH, recommend_for_user
from earshot.operators.sampling import (
    DEFAULT_SEED,
    get_train_validation,
    split_at_random,
)
from earshot.plans.scratch import (
    materialize,
    new_scratch_folder,
    shuffles_removed_after_use,
    working_data,
)
from earshot.sources.dump import ARTISTS, PLAYS

# Untuned initial hyperparameters: light regularisation and a low confidence weight.
INSPECTION_SETTINGS = Settings(reg_param=0.01, alpha=1.0)


def get_top_artists_with_names(
    spark: SparkSession,
    folder: str,
    count: int = DEFAULT_LENGTH,
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Return the most played artists after alias resolution, with one row per artist name."""
    dump = Dump(spark, folder, strict, quarantine)
    top_artists = get_top_artists(
        canonical_totals(dump.load(PLAYS), dump.alias_map()), count
    )
    with_names = attach_names(top_artists, dump.load(ARTISTS))
    return with_names.select("position", "artist_id", "name", "total_plays")


def recommend_with_names(
    spark: SparkSession,
    folder: str,
    user_id: int,
    count: int = DEFAULT_LENGTH,
    settings: Settings = Settings(),
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Train on the full dump and return one user's top recommendations with artist names.

    Artists without a name are omitted, leaving gaps in ``position``.
    """
    dump = Dump(spark, folder, strict, quarantine)
    with working_data(spark) as persist_result:
        model = als.fit(materialize(dump.canonical_plays()), settings)
        with_names = attach_names(
            recommend_for_user(model, user_id, count), dump.load(ARTISTS)
        )
        return persist_result(
            with_names.select("position", "artist_id", "name", "score")
        )


def inspect_user(
    spark: SparkSession,
    folder: str,
    user_id: int,
    count: int = DEFAULT_LENGTH,
    settings: Settings = INSPECTION_SETTINGS,
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Train on the full dump and return one user's play history and recommendations.

    The report has three sections: ``history`` (names of played artists), ``scores`` (top
    recommendations) and ``names`` (names of the recommended artists).
    """
    dump = Dump(spark, folder, strict, quarantine)
    with working_data(spark) as persist_result:
        plays = materialize(dump.canonical_plays())
        artists = dump.load(ARTISTS)
        recommendations = materialize(
            recommend_for_user(als.fit(plays, settings), user_id, count)
        )
        history, scores, names = (
            df.select(lit(section).alias("section"), "*")
            for section, df in (
                (
                    "history",
                    filter_artists_by_id(artists, get_user_history(plays, user_id)),
                ),
                ("scores", recommendations),
                ("names", filter_artists_by_id(artists, recommendations)),
            )
        )
        report = history.union(names).unionByName(scores, allowMissingColumns=True)
        return persist_result(
            report.select("section", "artist_id", "name", "position", "score")
        )


def evaluate_models(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    grid: Sequence[Settings] = DEFAULT_GRID,
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Compare the popularity baseline with a grid of ALS models by AUC on a random 10% holdout.

    All models use the same split and the same negative samples, which are drawn from the artists
    in both the training and validation sets.
    """
    dump = Dump(spark, folder, strict, quarantine)
    with working_data(spark) as persist_result, shuffles_removed_after_use(spark):
        split = split_at_random(dump.canonical_plays(), seed=seed)
        train, validation = get_train_validation(split)
        pairs = labelled_pairs(validation, index_artists(split), seed)
        seeded_grid = [replace(settings, seed=seed) for settings in grid]
        als_metrics = grid_search(train, pairs, seeded_grid, new_scratch_folder(spark))
        baseline_metrics = evaluate(pairs, popularity_scorer(train)).selectExpr(
            "'popularity' AS model",
            "0 AS rank",
            "0D AS reg_param",
            "0D AS alpha",
            "auc",
            "n_users",
        )
        als_metrics = als_metrics.withColumn("model", lit("als"))
        return persist_result(
            baseline_metrics.unionByName(als_metrics, allowMissingColumns=True)
        )
