"""Test data builders, result comparison helpers, and naive reference implementations of the Spark computations."""

import io
import json
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letterlake.plans import check_sql
from letterlake.sources.schemas import SOURCE_COLUMNS, as_ddl
from letterlake.sources.workspace import Workspace


class SourceTables:
    """A directory of Parquet source tables. Rows are given as dicts; omitted columns are null."""

    def __init__(self, spark: SparkSession, folder: Path, root: Path):
        self.spark = spark
        self.folder = folder
        self.root = root
        for name in SOURCE_COLUMNS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.write(name, [])

    def write(self, name: str, rows: list[dict], part: int = 0) -> None:
        """Write or overwrite one part file of a table. `linha` auto-increments unless a row sets it."""
        schema = to_arrow_schema(StructType.fromDDL(as_ddl(SOURCE_COLUMNS[name])))
        numbered_rows = [
            {"linha": 100_000 * part + line, "lote": 1} | row
            for line, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema),
            self.folder / f"{name}.parquet" / f"part{part}.parquet",
        )

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, str(self.folder), **options)

    def workspace(self) -> Workspace:
        return Workspace.open(self.spark, str(self.folder))


def result(code="0100001", year=2023, rate=50.0, **overrides) -> dict:
    """Build a municipal results row. The defaults give a valid row for the municipal school network."""
    return {
        "id_municipio": code,
        "ano": year,
        "serie": 2,
        "rede": "3",
        "taxa_alfabetizacao": rate,
    } | overrides


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def index_by_municipality(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("id_municipio").sort_index()


def read_report(workspace: Workspace, name: str) -> pd.DataFrame:
    part_files = sorted(
        Path(_to_local_path(workspace.path(f"reports/{name}"))).glob("*.csv")
    )
    pdfs = [
        pd.read_csv(part_file, dtype={"id_municipio": str}) for part_file in part_files
    ]
    return pd.concat([pdf for pdf in pdfs if len(pdf)], ignore_index=True)


def read_json_report(workspace: Workspace, name: str) -> dict:
    return json.loads(
        Path(_to_local_path(workspace.path(f"reports/{name}.json"))).read_text()
    )


def _to_local_path(path: str) -> str:
    return path.removeprefix("file:")


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def assert_matches_sql(df: DataFrame, query_name: str, source_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named DuckDB query."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(check_sql.build_query(query_name)).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    sorted_pdfs = [table.sort_by(sort_keys).to_pandas() for table in (actual, expected)]
    pd.testing.assert_frame_equal(*sorted_pdfs, rtol=1e-9, atol=1e-9)
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else np.nan


def reference_isotonic_fit(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic fit, using the max-min formula over interval means."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(inverse_indices, weights).cumsum())
        for weights in (None, labels)
    )
    fitted = np.zeros(len(distinct_scores))
    for start in range(len(distinct_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return distinct_scores, fitted


def reference_feature_vectors(
    train_pdf: pd.DataFrame,
    input_pdf: pd.DataFrame,
    numeric_cols,
    categorical_cols,
    add_indicators=True,
) -> pd.DataFrame:
    """Return feature vectors for `input_pdf`, with imputation, scaling and one-hot encoding fitted on `train_pdf`."""
    usable_cols = [name for name in numeric_cols if train_pdf[name].notna().any()]
    indicator_cols = [
        name for name in usable_cols if add_indicators and train_pdf[name].isna().any()
    ]

    def impute(pdf: pd.DataFrame) -> pd.DataFrame:
        missing_indicators = pdf[indicator_cols].isna().add_prefix("missingindicator_")
        return pd.concat(
            [
                pdf[usable_cols].fillna(train_pdf[usable_cols].median()),
                missing_indicators,
            ],
            axis=1,
        ).astype(float)

    imputed_train = impute(train_pdf)
    features = dict(
        (impute(input_pdf) - imputed_train.mean())
        / imputed_train.std(ddof=0).where(imputed_train.nunique() > 1, 1.0)
    )
    for name in categorical_cols:
        mode = train_pdf[name].mode().min()
        counts, values = train_pdf[name].fillna(
            mode
        ).value_counts().sort_index(), input_pdf[name].fillna(mode)
        features |= {
            f"{name}_{value}": values == value for value in counts.index[counts >= 10]
        }
        if (counts < 10).any():
            features[f"{name}_infrequent"] = values.isin(counts.index[counts < 10])
    return pd.DataFrame(features).astype(float)


def reference_logistic_fit(
    features, labels, c=1.0, weights=1.0
) -> tuple[np.ndarray, float]:
    """Return L2-regularised logistic coefficients and intercept, using Newton-style steps with a fixed Hessian bound."""
    design = np.column_stack([features, np.ones(len(features))])
    labels = np.asarray(labels)
    weights = c * np.broadcast_to(weights, len(design))
    penalty = np.append(np.ones(design.shape[1] - 1), 0.0)
    inverse_hessian_bound = np.linalg.inv(
        design.T * weights @ design / 4 + np.diag(penalty)
    )
    parameters = np.zeros(design.shape[1])
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-design @ parameters)) - labels
        parameters -= inverse_hessian_bound @ (
            design.T @ (weights * errors) + penalty * parameters
        )
    return parameters[:-1], parameters[-1]


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def exact_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    membership = labels[:, None] == np.unique(labels)
    cluster_sizes = membership.sum(axis=0)
    distance_sums = pairwise_distances(points) @ membership
    own_cluster_size = membership @ cluster_sizes
    intra_dist = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return float(
        np.where(
            own_cluster_size > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0.0,
        ).mean()
    )


def reference_dbscan_flags(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_neighbour = pairwise_distances(points) <= 0.8
    is_core = is_neighbour.sum(axis=1) >= 15
    return is_core.astype(int), (~is_neighbour[:, is_core].any(axis=1)).astype(int)
