"""Tests for published tables, schema validation and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import fact, create_df, write_tables
from tests.comparison import assert_rows
from varve.operators.checks import ConstraintError, unique_key_check
from varve.sources.files import Location
from varve.sources.published import NotPublishedError
from varve.sources.scratch import materialize, get_checkpoint_dir
from varve.sources.tables import FACTS, SchemaError


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


def create_yearly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "year int, label string")


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(NotPublishedError):
        table.read()


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, table):
    original_df = table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])
    assert len(table.obsolete_loads()) == 1


def test_failed_check_does_not_publish(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(ConstraintError, match="must be a key"):
        table.replace(
            spark.range(3).union(spark.range(1)), checks=[unique_key_check("id")]
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_failed_write_does_not_publish(spark, table):
    table.replace(spark.range(2))
    failing_col = F.when(F.col("id") == 5, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.append(spark.range(9).select(failing_col.alias("id")))
    assert_rows(table.read(), [(0,), (1,)])


def test_replace_partition_overwrites_only_target_partition(spark, table):
    table.replace(
        create_yearly_df(spark, (2020, "a"), (2021, "b")), partition_by="year"
    )
    for label in ("c", "d"):
        table.replace_partition(create_yearly_df(spark, (2021, label)), "year", 2021)
    assert_rows(table.read(), [(2020, "a"), (2021, "d")])
    with pytest.raises(NotPublishedError):
        table.read_partition("year", 2022)


def test_empty_loads_preserve_schema(spark, table):
    empty_df = create_yearly_df(spark)
    assert table.replace(empty_df, partition_by="year").dtypes == empty_df.dtypes
    table.replace_partition(empty_df, "year", 2021)
    assert_rows(table.read_partition("year", 2021), [])


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert_rows(table.read(), [(0, None), (1, "new")])
    with pytest.raises(TypeError):
        table.append(spark.range(1).select(F.col("id").cast("string")))


def test_conflicting_concurrent_write_does_not_publish(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1), checks=[lambda _: table.replace(spark.range(5, 6))]
        )
    assert_rows(table.read(), [(5,)])


def test_missing_column_fails_schema_validation(spark, tmp_path):
    create_df(spark, FACTS, [fact("a", 2020)]).drop("measure_1").write.parquet(
        str(tmp_path / f"{FACTS.name}.parquet")
    )
    with pytest.raises(SchemaError, match="measure_1"):
        FACTS.read(spark, str(tmp_path), verify=True)


def test_reads_from_first_directory_containing_table(spark, tmp_path, warehouse):
    raw_dir = write_tables(tmp_path / "raw", {FACTS: [fact("raw", 2020)]})
    search_path = f"{warehouse.path},{raw_dir}"
    assert FACTS.read(spark, search_path).first().customer_id == "raw"
    warehouse.table(FACTS.name).replace(
        create_df(spark, FACTS, [fact("published", 2020)])
    )
    assert FACTS.read(spark, search_path).first().customer_id == "published"
    with pytest.raises(NotPublishedError):
        FACTS.read(spark, str(tmp_path / "nowhere"))


def test_text_files_are_never_overwritten(spark, tmp_path):
    directory = Location(spark, str(tmp_path))
    directory.add_text_file("note", "é")
    with pytest.raises(FileExistsError):
        directory.add_text_file("note", "other")
    assert directory.names() == ["note"]
    assert (directory / "note").read_text() == "é"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(get_checkpoint_dir(spark)).name in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
