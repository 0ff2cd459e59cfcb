"""ALS invariants, save/load round trips and factor export round trips."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F
from reelrank.plans import inputs


def test_export_text_round_trip(spark, small):
    from reelrank.operators import factors as fx
    f = inputs.movie_factors(spark, small)
    txt = f.select("id", fx.features_text(F.col("features")).alias("features"))
    back = fx.load_factors(txt, "movie").select("id", F.col("features").alias("b"))
    j = f.join(back, "id").filter(F.col("features") != F.col("b"))
    assert j.count() == 0 and back.count() == f.count()
