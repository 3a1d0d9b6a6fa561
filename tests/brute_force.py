"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from reelrank.plans import shared_sql as sql
from tests.support import query_duckdb

Vectors = dict[int, np.ndarray]

SHARED_CTES = [
    sql.VALID_RATINGS_CTE,
    sql.SPLIT_RATINGS_CTE,
    sql.ITEM_STATS_CTE,
    sql.VALID_NEW_RATINGS_CTE,
    sql.VALID_PREDICTIONS_CTE,
    sql.VECTOR_CTES,
    sql.ELIGIBLE_ITEMS_CTE,
]


def select(data_dir: str, statement: str) -> pd.DataFrame:
    return query_duckdb(
        data_dir,
        f"WITH {', '.join([*SHARED_CTES, sql.PARSED_RATINGS_CTES, sql.PARSED_CATALOG_CTE])} {statement}",
    ).to_pandas()


def to_vector_dict(
    df: pd.DataFrame, id_col: str, vector_col: str = "features"
) -> Vectors:
    return {
        entity_id: np.array(vector, dtype=float)
        for entity_id, vector in zip(df[id_col], df[vector_col])
    }


def read_saved_vectors(data_dir: str, side: str) -> Vectors:
    return to_vector_dict(select(data_dir, f"FROM {side}_factors"), f"{side}_id")


def read_eligible_vectors(data_dir: str) -> Vectors:
    return to_vector_dict(select(data_dir, "FROM eligible"), "item_id", "y")


def collect_model_vectors(model) -> tuple[Vectors, Vectors]:
    return to_vector_dict(model.users.toPandas(), "user_id"), to_vector_dict(
        model.items.toPandas(), "item_id"
    )


def solve_ridge(
    ratings: pd.DataFrame, id_col: str, fixed_factors: Vectors, reg_param: float = 0.1
) -> Vectors:
    """Solve a ridge regression per `id_col` value, skipping ratings whose other ID is not in `fixed_factors`."""
    rows_by_id = {}
    for entity_id, other_id, rating in zip(
        ratings[id_col],
        ratings["item_id" if id_col == "user_id" else "user_id"],
        ratings.rating,
    ):
        if other_id in fixed_factors:
            rows_by_id.setdefault(entity_id, []).append(
                (fixed_factors[other_id], rating)
            )
    factors = {}
    for entity_id, rows in rows_by_id.items():
        design, targets = map(np.array, zip(*rows))
        penalty = reg_param * len(rows) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ targets
        )
    return factors


def warm_start(ratings: pd.DataFrame, item_factors: Vectors) -> tuple[Vectors, Vectors]:
    """Run five ALS iterations from the given item factors and return the user and item factors."""
    for _ in range(5):
        user_factors = solve_ridge(ratings, "user_id", item_factors)
        item_factors = solve_ridge(ratings, "item_id", user_factors)
    return user_factors, item_factors


def build_vector_table(vectors: Vectors, ids: pd.Series, id_col: str) -> pd.DataFrame:
    """Build a DataFrame of vectors, with each ID's frequency in `ids` as its rating count."""
    counts = ids.value_counts().to_dict()
    rows = [
        (entity_id, counts[entity_id], vector) for entity_id, vector in vectors.items()
    ]
    return pd.DataFrame(rows, columns=[id_col, "n_ratings", "features"])


def filter_scorable(holdout_df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    return holdout_df[
        holdout_df.user_id.isin(train_df.user_id)
        & holdout_df.item_id.isin(train_df.item_id)
    ]


def errors(ratings: pd.DataFrame, users: Vectors, items: Vectors) -> np.ndarray:
    rows = zip(ratings.user_id, ratings.item_id, ratings.rating)
    return np.array(
        [
            rating - users[u] @ items[i]
            for u, i, rating in rows
            if u in users and i in items
        ]
    )


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def recommend_top_n(
    users: Vectors, items: Vectors, seen: pd.DataFrame, top_n: int = 20
) -> pd.DataFrame:
    seen_pairs = set(zip(seen.user_id, seen.item_id))
    rows = []
    item_matrix = np.array(list(items.values()))
    for user, vector in users.items():
        scored = zip(-(item_matrix * vector).sum(axis=1), items)
        ranked = sorted(
            (score, item) for score, item in scored if (user, item) not in seen_pairs
        )
        rows += [
            (user, position, item, -score)
            for position, (score, item) in enumerate(ranked[:top_n], 1)
        ]
    return pd.DataFrame(rows, columns=["user_id", "position", "item_id", "prediction"])


def find_connected_components(ratings: pd.DataFrame) -> pd.DataFrame:
    adjacency, rows = {}, []
    for user, item in zip(ratings.user_id, ratings.item_id):
        adjacency.setdefault(("user", user), set()).add(("item", item))
        adjacency.setdefault(("item", item), set()).add(("user", user))
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        item_ids = [node_id for side, node_id in component if side == "item"]
        rows += [
            (*node, min(item_ids), len(component) - len(item_ids), len(item_ids))
            for node in component
        ]
    return pd.DataFrame(
        rows, columns=["side", "id", "component_id", "n_users", "n_items"]
    )
