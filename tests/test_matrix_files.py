from __future__ import annotations

from pathlib import Path

import pandas as pd

from riskloom.operators.features import FeatureFrame
from riskloom.plans.matrix import MAX_UNCOMPRESSED_VALUES_SETTING, ModelData
from riskloom.sources.outputs import get_published_path, read_features
from tests.support.frames import read_published_csv, setting


def test_large_matrix_is_gzipped_without_precision_loss(spark, tmp_path):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "int(id % 4 > 0) AS is_train", "id AS sk_id_curr", "id % 2 AS target"
    )
    feature_exprs = {f"x{n}": f"sk_id_curr % {n}" for n in (3, 5, 7)}
    data = ModelData.prepare(FeatureFrame.compute(df, feature_exprs, df.columns))
    data.publish_matrices(f"{tmp_path}/plain")
    with setting(spark, MAX_UNCOMPRESSED_VALUES_SETTING, "5999"):
        data.publish_matrices(f"{tmp_path}/large")
    for name in ("train_matrix", "test_matrix"):
        csv_files, gzip_files = (
            sorted(
                Path(get_published_path(spark, f"{tmp_path}/{subdir}/{name}")).glob(
                    pattern
                )
            )
            for subdir, pattern in (("plain", "*.csv"), ("large", "*.csv.gz"))
        )
        assert 2 * sum(file.stat().st_size for file in gzip_files) < sum(
            file.stat().st_size for file in csv_files
        )
        actual = pd.concat(
            [pd.read_csv(file, float_precision="round_trip") for file in gzip_files],
            ignore_index=True,
        )
        pd.testing.assert_frame_equal(
            actual,
            read_published_csv(spark, tmp_path / "plain" / name),
            check_exact=True,
        )
        assert read_features(spark, f"{tmp_path}/large/{name}").frame.count() == len(
            actual
        )
