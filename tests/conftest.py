"""Shared fixtures: one local Spark session, the test-table folders and DuckDB views."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TABLES = ["movie_catalog", "movie_ratings", "rating_events", "members", "signup_requests",
          "preference_patches", "user_vectors", "movie_vectors", "rec_requests", "session_log"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from reelrank.session import build_session

    ck = tempfile.mkdtemp(prefix="reelrank-ck-")
    s = build_session("local[4]", 4, checkpoint_dir=ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck_for(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_medium(medium):
    return duck_for(medium)
