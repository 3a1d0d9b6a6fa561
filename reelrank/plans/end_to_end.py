"""End-to-end pipeline from raw files to the chart, shortlist, model report and new-user recommendations."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import total
from reelrank.functions.splitting import SPLITS, DEFAULT_SPLIT_RULE, SplitRule, in_split
from reelrank.operators.charts import top_chart
from reelrank.operators.matrix import (
    USER_ITEM_KEY,
    to_cells,
    filter_valid_rows,
    with_split,
)
from reelrank.operators.merging import latest_titles
from reelrank.operators.model import FactorModel
from reelrank.operators.parsing import parse_catalog_lines, parse_rating_lines
from reelrank.operators.recommending import lists_for_new_users
from reelrank.operators.selection import (
    RankSelection,
    Trial,
    select_best_rank,
    compute_holdout_error,
    model_report,
    refit_with_new_ratings,
)
from reelrank.operators.statistics import compute_item_stats_from_cells
from reelrank.operators.training import DEFAULT_ALS_SETTINGS, AlsSettings
from reelrank.plans.ingest import CATALOG_COLUMNS, RATING_COLUMNS
from reelrank.session import run_concurrently
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import to_ratings_df, compute_input_digest, table_path
from reelrank.sources.schemas import INPUT_SCHEMAS
from reelrank.sources.sizing import with_task_size_limit
from reelrank.sources.text import read_text_lines
from reelrank.sources.workspace import resolve_output_folder
from reelrank.stores.deliveries import QUARANTINE, store_delivery
from reelrank.stores.models import load_metrics, load_model, save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInputs:
    """Input paths. Paths ending in `.parquet` are read as Parquet, all others as `::`-delimited text."""

    ratings: str
    catalog: str
    new_ratings: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "RunInputs":
        return cls(
            *(
                table_path(data_dir, name)
                for name in ("rating_lines", "movie_lines", "new_ratings")
            )
        )


@dataclass(frozen=True)
class RunSettings:
    chart_min_ratings: int = defaults.CHART_MIN_RATINGS
    chart_length: int = defaults.CHART_LENGTH
    shortlist_length: int = defaults.SHORTLIST_LENGTH
    recommend_min_ratings: int = defaults.RECOMMEND_MIN_RATINGS
    list_length: int = defaults.LIST_LENGTH
    ranks: tuple[int, ...] = defaults.RANKS
    als: AlsSettings = DEFAULT_ALS_SETTINGS
    split: SplitRule = DEFAULT_SPLIT_RULE
    strict: bool = False


STANDARD_RUN = RunSettings()


class PipelineRun:
    """A pipeline run bound to one output folder. Each property is an output computed on first access.

    Outputs are committed atomically and never recomputed, so an interrupted run resumes from the
    outputs that already exist.
    """

    def __init__(
        self, inputs: RunInputs, folder: Folder, settings: RunSettings = STANDARD_RUN
    ) -> None:
        folder.claim(
            {
                "inputs": compute_input_digest(folder.spark, *astuple(inputs)),
                "settings": asdict(settings),
            }
        )
        self._spark = folder.spark
        self._inputs = inputs
        self._folder = folder
        self._settings = settings

    @cached_property
    def ratings(self) -> DataFrame:
        parsed = parse_rating_lines(self._lines(self._inputs.ratings, "rating_lines"))
        return store_delivery(
            parsed, RATING_COLUMNS, self._folder / "ratings", self._settings.strict
        )

    @cached_property
    def catalog(self) -> DataFrame:
        parsed = parse_catalog_lines(self._lines(self._inputs.catalog, "movie_lines"))
        return store_delivery(
            parsed, CATALOG_COLUMNS, self._folder / "catalog", self._settings.strict
        )

    @cached_property
    def new_ratings(self) -> DataFrame:
        path = self._inputs.new_ratings
        if _is_parquet_path(path):
            return filter_valid_rows(
                to_ratings_df(self._spark, self._spark.read.parquet(path))
            )
        parsed = parse_rating_lines(read_text_lines(self._spark, path))
        return store_delivery(
            parsed,
            [*USER_ITEM_KEY, "rating"],
            self._folder / "new_ratings",
            self._settings.strict,
        )

    @cached_property
    def item_stats(self) -> DataFrame:
        return self._output(
            "item_stats", lambda: compute_item_stats_from_cells(self.cells)
        )

    @cached_property
    def cells(self) -> DataFrame:
        return self._output(
            "split_cells",
            lambda: with_split(to_cells(self.ratings), self._settings.split),
        )

    @cached_property
    def chart(self) -> DataFrame:
        return self._output("chart", lambda: self._top(self._settings.chart_length))

    @cached_property
    def shortlist(self) -> DataFrame:
        return self._output(
            "shortlist",
            lambda: self._top(self._settings.shortlist_length).drop("n_ratings"),
        )

    @cached_property
    def rank_choice(self) -> RankSelection:
        folder = self._folder / "selected_model"
        if not folder.exists():
            cells, start_time = self.cells, time.monotonic()
            selection = select_best_rank(
                cells, self._settings.ranks, self._settings.als
            )
            trials = [trial._asdict() for trial in selection.trials]
            save_model(
                selection.model,
                folder,
                {"trials": trials, "seconds": time.monotonic() - start_time},
            )
        return RankSelection(
            [Trial(**trial) for trial in load_metrics(folder)["trials"]],
            load_model(folder),
        )

    @cached_property
    def model_report(self) -> DataFrame:
        folder = self._folder / "model_report"
        if not folder.exists():
            selection = self.rank_choice
            start_time = time.monotonic()
            with folder.staged() as staging:
                model_report(selection, self.cells).write.parquet(staging.path)
                staging.write_json(
                    "_timing.json", {"seconds": time.monotonic() - start_time}
                )
        return folder.read()

    @cached_property
    def refitted_model(self) -> FactorModel:
        """The model refitted at the selected rank with the new ratings included, saved with its test error."""
        folder = self._folder / "refitted_model"
        if not folder.exists():
            selected_model = self.rank_choice.model
            start_time = time.monotonic()
            model = refit_with_new_ratings(selected_model, self.cells, self.new_ratings)
            metrics = compute_holdout_error(model, self.cells).first()
            log.info(
                "the refitted model's error on %d test ratings is %s",
                metrics.n_scored,
                metrics.rmse,
            )
            save_model(
                model,
                folder,
                {**metrics.asDict(), "seconds": time.monotonic() - start_time},
            )
        return load_model(folder)

    @cached_property
    def recommendations(self) -> DataFrame:
        def build_recommendations() -> DataFrame:
            self._make("cells", "catalog", "new_ratings")
            self._make("item_stats", "refitted_model")
            limits = self._settings.recommend_min_ratings, self._settings.list_length
            titles = latest_titles(self.catalog)
            return lists_for_new_users(
                self.refitted_model, self.new_ratings, self.item_stats, titles, *limits
            )

        return self._output("recommendations", build_recommendations)

    @cached_property
    def summary(self) -> DataFrame:
        """A single row of counts and error metrics. Accessing it runs all remaining pipeline steps."""
        summary = self._output("summary", self._summarise)
        log.info(
            "seconds spent on training and evaluation: %s", self.training_seconds()
        )
        return summary

    def training_seconds(self) -> dict[str, float]:
        """Return the duration of each model step of a completed run, as timed by the attempt that finished it."""
        return {
            "rank_selection": load_metrics(self._folder / "selected_model")["seconds"],
            "testing": (self._folder / "model_report").read_json("_timing.json")[
                "seconds"
            ],
            "refitting": load_metrics(self._folder / "refitted_model")["seconds"],
        }

    def _summarise(self) -> DataFrame:
        self._make("item_stats", "catalog", "new_ratings")
        self._make("chart", "shortlist", "rank_choice")
        self._make("model_report", "recommendations")
        rejected = [
            (self._folder / name / QUARANTINE).read("line_id BIGINT")
            for name in ("ratings", "catalog")
        ]
        ingested = {
            "n_ratings": self.ratings,
            "n_catalog": self.catalog,
            "n_malformed": rejected[0].union(rejected[1]),
        }
        outputs = {
            "n_chart": self.chart,
            "n_shortlist": self.shortlist,
            "n_recommendations": self.recommendations,
        }
        best_row = self.model_report.filter("is_best").first()
        metrics = {
            "test_rmse": best_row.test_rmse,
            "baseline_rmse": best_row.baseline_rmse,
            "retrained_rmse": load_metrics(self._folder / "refitted_model")["rmse"],
        }
        return self.cells.agg(
            *(total("n", in_split(split)).alias(f"n_{split}") for split in SPLITS)
        ).select(
            *_row_count_exprs(ingested),
            "*",
            *_row_count_exprs(outputs),
            F.lit(best_row["rank"]).alias("best_rank"),
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in metrics.items()
            ),
        )

    def _make(self, *output_names: str) -> None:
        """Compute the named outputs concurrently. Any shared dependencies must already be computed."""
        run_concurrently(
            self._spark, *(partial(getattr, self, name) for name in output_names)
        )

    def _output(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        folder = self._folder / name
        return folder.read() if folder.exists() else folder.write_once(build())

    def _lines(self, path: str, table_name: str) -> DataFrame:
        if _is_parquet_path(path):
            return self._spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
        return read_text_lines(self._spark, path)

    def _top(self, length: int) -> DataFrame:
        return top_chart(
            self.item_stats, self.catalog, self._settings.chart_min_ratings, length
        )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _row_count_exprs(tables: dict[str, DataFrame]) -> list[Column]:
    return [df.agg(F.count("*")).scalar().alias(name) for name, df in tables.items()]


@with_task_size_limit("rating_lines")
def recommend_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = STANDARD_RUN,
) -> DataFrame:
    """Onboard new users from raw input: select a rank, refit with sign-up ratings and recommend unseen items.

    The refitted model is saved to `refitted_model`, along with its error on the unchanged test split.
    """
    output_folder = resolve_output_folder(spark, output_dir, "run")
    return PipelineRun(
        RunInputs.in_folder(data_dir), output_folder, settings
    ).recommendations


@with_task_size_limit("rating_lines")
def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = STANDARD_RUN,
) -> DataFrame:
    """Write the chart, shortlist, model report and recommendations in one resumable run and return its summary."""
    output_folder = resolve_output_folder(spark, output_dir, "run")
    return PipelineRun(RunInputs.in_folder(data_dir), output_folder, settings).summary
