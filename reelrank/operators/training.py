"""ALS training of factor models, from scratch or warm-started from saved item vectors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import root_mean_square, total
from reelrank.functions.vectors import ragged_dot
from reelrank.kernels.least_squares import Loss
from reelrank.operators.alternation import AlsState, UserPartitionCache, init_als_state
from reelrank.operators.joins import attach, prefetch_table_sizes
from reelrank.operators.matrix import USER_ITEM_KEY, squared_error, to_cells
from reelrank.operators.model import FactorModel
from reelrank.sources.workspace import materialize

# The models that train on each cell are tracked in a signed 64-bit bitmask.
MAX_MODELS_PER_PASS = 63

# Maximum magnitude of the seeded noise components in an initial vector.
INIT_NOISE_SCALE = 0.1

# Cell filter conditions: one per model, or a single condition shared by all models.
Conditions = Sequence[Column] | Column


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. `regularisation` applies per rating; `confidence` weights observed pairs in implicit ALS."""

    rank: int = defaults.RANK
    iterations: int = defaults.ITERATIONS
    regularisation: float = defaults.REGULARISATION
    seed: int = defaults.MODEL_SEED
    confidence: float | None = None

    def __post_init__(self) -> None:
        hyperparams = [self.rank, self.iterations, self.regularisation, self.confidence]
        if not all(value is None or value > 0 for value in hyperparams):
            raise ValueError(
                f"rank, iterations, regularisation and confidence must be positive: {self}"
            )

    def loss(self, index: int = 0) -> Loss:
        return Loss(index, self.rank, self.regularisation, self.confidence)


DEFAULT_ALS_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class ModelSet:
    """Models trained together, with their vectors stored in wide format: one row per user or item."""

    users: DataFrame
    items: DataFrame
    settings: Sequence[AlsSettings]

    def model(self, index: int) -> FactorModel:
        settings = self.settings[index]
        users = select_model_vectors(self.users, "user_id", settings.loss(index))
        items = select_model_vectors(self.items, "item_id", settings.loss(index))
        return FactorModel(users, items, settings.rank, asdict(settings))

    def score(self, cells: DataFrame, model_index: Column | None = None) -> DataFrame:
        """Add a `prediction` to each cell using the model at `model_index`, or by default one row per model.

        Rows are dropped if the model was not trained on both the user and the item.
        """
        losses = _losses(self.settings)
        model_index = (
            F.explode(F.lit([loss.model for loss in losses]))
            if model_index is None
            else model_index
        )
        users = _select_fitted_vectors(self.users, "user", losses)
        items = _select_fitted_vectors(self.items, "item", losses)
        prefetch_table_sizes(users, items)
        joined = attach(attach(cells, users, "user_id"), items, "item_id").withColumn(
            "model", model_index
        )
        vectors = joined.withColumns(
            {side: _model_vector_expr(side, losses) for side in ("user", "item")}
        )
        prediction = ragged_dot("user", "item", max(loss.rank for loss in losses))
        return vectors.dropna(subset=["user", "item"]).select(
            *cells.columns, "model", prediction.alias("prediction")
        )


@dataclass(frozen=True)
class HeldOutFit(ModelSet):
    """Trained models with their held-out evaluation cells. User vectors are computed lazily."""

    cells: DataFrame
    alternation: AlsState

    def model(self, index: int) -> FactorModel:
        users = self.alternation.users(self.settings[index].loss(index))
        return ModelSet(users, self.items, self.settings).model(index)

    def errors(self, baselines: Sequence[float] | None = None) -> DataFrame:
        """Return (model, n_scored, rmse, baseline_rmse) for each model that can score any of its held-out cells.

        `baseline_rmse` is the RMSE on the same cells of predicting the model's constant from `baselines`.
        """
        baselines = list(baselines or [0.0] * len(self.settings))
        error_sums = self.alternation.error_sums(baselines)
        if error_sums is None:
            held_out_mask = F.col("held_out")
            indices = F.filter(
                F.lit(list(range(len(baselines)))),
                lambda index: F.getbit(held_out_mask, index) == 1,
            )
            predictions = {
                "squares": F.col("prediction"),
                "baseline_squares": F.lit(baselines)[F.col("model")],
            }
            scored = self.score(
                self.cells.filter(held_out_mask != 0), F.explode(indices)
            )
            error_sums = scored.withColumns(
                {name: squared_error(pred) for name, pred in predictions.items()}
            )
        by_model = error_sums.filter(F.col("n") > 0).groupBy("model")
        return by_model.agg(
            F.sum("n").alias("n_scored"),
            root_mean_square(F.sum("squares"), F.sum("n")).alias("rmse"),
            root_mean_square(F.sum("baseline_squares"), F.sum("n")).alias(
                "baseline_rmse"
            ),
        )


def _select_fitted_vectors(
    df: DataFrame, side: str, losses: Sequence[Loss]
) -> DataFrame:
    """Select each model's vector as `<side>_<model>`, with null for ids the model was not trained on."""
    vectors = {
        f"{side}_{loss.model}": F.when(F.col(loss.n_ratings) > 0, F.col(loss.features))
        for loss in losses
    }
    return df.withColumns(vectors).select(f"{side}_id", *vectors)


def _model_vector_expr(side: str, losses: Sequence[Loss]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("model") == loss.model, F.col(f"{side}_{loss.model}"))
            for loss in losses
        )
    )


def fit_models(
    cells: DataFrame,
    settings: Sequence[AlsSettings],
    train_filters: Conditions | None = None,
    eval_filters: Conditions | None = None,
    layout: UserPartitionCache | None = None,
) -> ModelSet:
    """Fit several models in shared passes, each on the cells matching its training filter (default: all).

    User vectors are initialized by solving against seeded item vectors; each iteration then solves items, then users.
    `cells` is read twice, so pass a materialized DataFrame.

    If `eval_filters` is given, returns a `HeldOutFit`. Held-out cells are sorted by user with the training cells, so
    they are scored in the partition that solves their user. `eval_filters` never adds cells to the training set.
    """
    if (
        len({config.iterations for config in settings}) != 1
        or len(settings) > MAX_MODELS_PER_PASS
    ):
        raise ValueError(
            f"a pass takes 1 to {MAX_MODELS_PER_PASS} models with equally many iterations"
        )
    train_filters = F.lit(True) if train_filters is None else train_filters
    train_cells = _assign_cells_to_models(cells, train_filters)
    items = _init_item_vectors(train_cells, settings)
    if eval_filters is None:
        return _build_model_set(
            _run_als_iterations(train_cells, items, settings, layout), settings
        )
    with_masks = cells.withColumns(
        {
            "models": _build_bitmask(train_filters),
            "held_out": _build_bitmask(eval_filters),
        }
    )
    active_cells = with_masks.filter((F.col("models") != 0) | (F.col("held_out") != 0))
    als_state = _run_als_iterations(active_cells, items, settings, layout)
    return HeldOutFit(
        als_state.users(), als_state.items, settings, active_cells, als_state
    )


def _run_als_iterations(
    cells: DataFrame,
    items: DataFrame,
    settings: Sequence[AlsSettings],
    layout: UserPartitionCache | None = None,
) -> AlsState:
    als_state = init_als_state(cells, items, _losses(settings), layout)
    for _ in range(settings[0].iterations):
        als_state.advance()
    return als_state


def _build_model_set(als_state: AlsState, settings: Sequence[AlsSettings]) -> ModelSet:
    return ModelSet(materialize(als_state.users()), als_state.items, settings)


def fold_in_models(
    cells: DataFrame,
    items: DataFrame,
    settings: AlsSettings,
    train_filters: Sequence[Column],
) -> ModelSet:
    """Fit user vectors on the cells matching each filter. Apply `filter_known_items` to `cells` first."""
    configs = [settings] * len(train_filters)
    losses = _losses(configs)
    vectors = items.select(
        "item_id", *(F.col("features").alias(loss.features) for loss in losses)
    )
    users = init_als_state(
        _assign_cells_to_models(cells, train_filters), vectors, losses
    ).users()
    return ModelSet(
        materialize(users),
        vectors.withColumns({loss.n_ratings: F.lit(1) for loss in losses}),
        configs,
    )


def _assign_cells_to_models(cells: DataFrame, train_filters: Conditions) -> DataFrame:
    return cells.withColumn("models", _build_bitmask(train_filters)).filter(
        F.col("models") != 0
    )


def _build_bitmask(conditions: Conditions) -> Column:
    """Encode one bit per model. A shared condition sets all bits, so the mask is independent of the model count."""
    if isinstance(conditions, Column):
        return -conditions.cast("long")
    return sum(
        condition.cast("long") * (1 << index)
        for index, condition in enumerate(conditions)
    )


def fit(cells: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS) -> FactorModel:
    return fit_models(cells, [settings]).model(0)


def fit_ratings(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> FactorModel:
    """Like `fit`, but directly from valid ratings. Only the copy read by the ALS iterations is materialized."""
    raw_cells = ratings.select(
        "item_id", F.lit(1).alias("n"), F.col("rating").alias("total")
    )
    cells, raw_cells = (
        _assign_cells_to_models(df, [F.lit(True)])
        for df in (to_cells(ratings), raw_cells)
    )
    return _build_model_set(
        _run_als_iterations(
            cells, _init_item_vectors(raw_cells, [settings]), [settings]
        ),
        [settings],
    ).model(0)


def build_implicit_cells(ratings: DataFrame) -> DataFrame:
    """Build the input for implicit ALS: one cell with value 1 per distinct user-item pair."""
    return (
        ratings.select(USER_ITEM_KEY)
        .distinct()
        .withColumns({"n": F.lit(1).cast("long"), "total": F.lit(1.0)})
    )


def filter_known_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    return attach(ratings, items.select("item_id"), "item_id", "left_semi")


class Retraining:
    """Warm-start training from existing item vectors. Apply `filter_known_items` to `cells` first."""

    def __init__(
        self, cells: DataFrame, items: DataFrame, settings: AlsSettings
    ) -> None:
        loss = settings.loss()
        initial_vectors = items.select(
            "item_id", F.col("features").alias(loss.features)
        )
        self._alternation = init_als_state(
            cells.withColumn("models", F.lit(1)), initial_vectors, [loss]
        )
        self._settings = settings

    def users(self) -> DataFrame:
        """Return the optimal user vectors for the current item vectors."""
        return select_model_vectors(
            self._alternation.users(), "user_id", self._settings.loss()
        )

    def users_with_rated(self) -> DataFrame:
        return select_model_vectors(
            self._alternation.users_with_rated(),
            "user_id",
            self._settings.loss(),
            "rated",
        )

    def iterate(self) -> FactorModel:
        """Run one ALS iteration (users, then items) and return the resulting model."""
        users = self._alternation.users()
        self._alternation.advance()
        return ModelSet(users, self._alternation.items, [self._settings]).model(0)

    def item_gains(self) -> DataFrame:
        """Return the latest item vectors' total squared-error reduction versus zero vectors, minus their penalty."""
        return self._alternation.items.agg(total(self._settings.loss().gain))


def _losses(settings: Sequence[AlsSettings]) -> list[Loss]:
    return [config.loss(index) for index, config in enumerate(settings)]


def select_model_vectors(
    df: DataFrame, key: str, loss: Loss, *extra_cols: str
) -> DataFrame:
    """Select one model's (id, n_ratings, features, *extra_cols) from a vector table, for the ids it was trained on."""
    vectors = df.select(
        key,
        F.col(loss.n_ratings).alias("n_ratings"),
        F.col(loss.features).alias("features"),
        *extra_cols,
    )
    return vectors.filter(F.col("n_ratings") > 0)


def _init_item_vectors(cells: DataFrame, settings: Sequence[AlsSettings]) -> DataFrame:
    """Initialize each item vector with the square root of its mean rating, then noise hashed from the seed and id."""
    vectors = []
    for index, config in enumerate(settings):
        train_filter = f"FILTER (WHERE getbit(models, {index}) = 1)"
        sqrt_mean = (
            f"sqrt(abs(coalesce(sum(total) {train_filter} / sum(n) {train_filter}, 0)))"
        )
        noise = [
            f"{INIT_NOISE_SCALE}D * xxhash64({config.seed}L, item_id, {i}) / pow(2, 63)"
            for i in range(1, config.rank)
        ]
        vectors.append(
            F.expr(f"array({', '.join([sqrt_mean, *noise])})").alias(
                config.loss(index).features
            )
        )
    return cells.groupBy("item_id").agg(*vectors)
