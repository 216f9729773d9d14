"""Shared test fixtures: a Spark session, the input tables and a trained classifier."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill.plans import inputs
from moodmill.session import start_session
from moodmill.sources.tables import SCHEMAS
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables_root, tmp_path_factory):
    """Return a directory containing the smallest tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = pq.read_table(tables_root / "sf0.001" / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in awkward.ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def medium_dir(tables_root):
    """Return a directory of tables large enough to train a model."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def cleaner(spark, data_dir):
    return inputs.cleaner(spark, data_dir)


@pytest.fixture(scope="session")
def processed(spark, medium_dir, cleaner):
    return inputs.processed_splits(spark, medium_dir, text_cleaner=cleaner)


@pytest.fixture(scope="session")
def model_dir(processed):
    return inputs.train_fallback_classifier(processed)
