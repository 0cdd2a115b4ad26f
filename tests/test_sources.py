"""Round trips of the readers and writers: CSV export, staged tables, dimension loading, model store."""

import numpy as np
import pytest

from innsight.operators import features as feat
from innsight.operators import forecast as fc
from innsight.sources.models import ModelStore
from innsight.sources.stages import StageStore, export_csv, write_stage
from innsight.sources.tables import read_csv, read_parquet, rename_positional


def test_csv_export_round_trip_keeps_text_exact(spark, tmp_path):
    # Made-up rows with commas, quotes, trailing spaces, accents and nulls.
    rows = [(1, "AGENCIA, EN LINEA", 'say "hi"', 1.5), (2, "Agencia en Línea ", None, None), (3, "", "x", -2.0), (4, "Line one\nline two", "\r\n,\"", 0.0)]
    schema = "id bigint, name string, note string, fare double"
    df = spark.createDataFrame(rows, schema)
    path = export_csv(df, str(tmp_path / "export"))
    back = read_csv(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == (1, "AGENCIA, EN LINEA", 'say "hi"', 1.5)
    assert got[1] == (2, "Agencia en Línea ", None, None)
    assert got[2] == (3, "", "x", -2.0)
    assert got[3] == (4, "Line one\nline two", "\r\n,\"", 0.0) and len(got) == 4
    files = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1 and files[0].read_text(encoding="utf-8").splitlines()[0] == "id,name,note,fare"


def test_stage_store_and_write_stage(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "x")
    store = StageStore(spark, str(tmp_path / "stages"))
    assert store.load("run1", "a") is None
    first = store.stage("run1", "a", lambda: df)
    again = store.stage("run1", "a", lambda: spark.range(0))
    assert sorted(r.x for r in again.collect()) == sorted(r.x for r in first.collect()) == list(range(5))
    write_stage(df, str(tmp_path / "plain"))
    with pytest.raises(Exception):
        write_stage(df, str(tmp_path / "plain"))


def test_empty_table_is_refused(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], "a bigint").write.parquet(path)
    with pytest.raises(ValueError, match="has no rows"):
        read_parquet(spark, path, require_rows=True, name="enriched reservations")
    assert read_parquet(spark, path).count() == 0


def test_rename_positional_checks_column_count(spark):
    df = spark.createDataFrame([(1, "a", "b")], "c1 bigint, c2 string, c3 string")
    assert rename_positional(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    with pytest.raises(ValueError, match="expected 2 columns"):
        rename_positional(df, ["x", "y"], "channels")


def test_model_store_keeps_earlier_versions(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(float(rng.random()), rng.random((15, 10)).tolist(), "train") for _ in range(200)]
    windows = spark.createDataFrame(rows, "label double, inputs array<array<double>>, split string")
    stats = spark.createDataFrame([(1, "guests", 0, 0.0, 10.0)],
                                  "property_id bigint, feature string, position int, min_value double, max_value double")
    store = ModelStore(spark, str(tmp_path / "models"))
    m1, n1, r1 = fc.fit_forecaster(windows, reg_param=1e-3)
    v1 = store.save(m1, stats, n1, r1)
    m2, n2, r2 = fc.fit_forecaster(windows, reg_param=1.0)
    v2 = store.save(m2, stats, n2, r2)
    assert v1 != v2 and store.latest() == v2
    loaded, scaler, version = store.load(v1)
    assert version == v1 and np.allclose(loaded.coefficients.toArray(), m1.coefficients.toArray())
    assert scaler.count() == 1
    assert {r.model_version for r in store.versions().collect()} == {v1, v2}


def test_dimension_files_named_by_position(spark, tmp_path):
    from innsight.sources.tables import read_dimension
    folder = tmp_path / "dims"
    spark.createDataFrame([(1, "A", "Uno")], "a bigint, b string, c string").write.parquet(str(folder / "channels.parquet"))
    spark.createDataFrame([(1, "A")], "a bigint, b string").write.parquet(str(folder / "statuses.parquet"))
    assert read_dimension(spark, str(folder), "channel").columns == ["channel_id", "channel_code", "channel_name"]
    with pytest.raises(ValueError, match="statuses"):
        read_dimension(spark, str(folder), "status")


def test_prepare_training_set_returns_consistent_parts(spark):
    import datetime as dt
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), 5 + i % 4, 3, 2 + i % 4) for i in range(40)]
    occ = spark.createDataFrame(rows, "property_id bigint, stay_date date, guests bigint, adults bigint, minors bigint")
    windows, stats, features = feat.prepare_training_set(occ)
    assert windows.count() == 25 and stats.count() == 10 and features.count() == 40
