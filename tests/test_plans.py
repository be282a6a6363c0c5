"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from millpond.commands import COMMANDS
from millpond.datasets.carbon import CarbonIntensity
from millpond.datasets.gas import filter_by_watchlist
from millpond.operators.frames import repartition_small_scan
from millpond.operators.keyed import join_lookup
from millpond.operators.numbering import with_batch_number
from millpond.sources.landing import LandingZone
from millpond.storage.scratch import materialize


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(job_name):
        result_df = COMMANDS[job_name](spark, sample.path)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "charge_connectors",
        "charge_opening_hours",
        "carbon_strict_vs_lax",
        "recursive_flatten_long",
    ],
)
def test_json_transforms_avoid_python_udfs_and_keyed_shuffles(plan_of, name):
    assert not re.search(
        "EvalPython|MapInArrow|hashpartitioning|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "charger_capacity_by_town",
        "trade_barriers_by_sector",
        "catalogue_duplicate_resources",
    ],
)
def test_filters_do_not_reparse_json(plan_of, name):
    assert not re.search("^Condition : .*from_json", plan_of(name), re.MULTILINE)


def test_latest_run_and_source_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of("charger_register_reconciliation"))
    )
    assert pushed_filters.count("EqualTo(fetched_at") == 2
    assert "EqualTo(source_name,city_charge_points)" in pushed_filters


def test_gas_balance_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("gas_daily_balance")
    assert "(indicator_name,Physical Flow)" in re.search("PushedFilters: .*", plan)[0]
    assert "remarks" not in plan
    assert "partial_max" in plan and "Window" not in plan


def test_source_freshness_prunes_payload_columns(plan_of):
    assert not re.search("ReadSchema: .*(body|content)", plan_of("source_freshness"))


def test_preview_uses_top_n_without_shuffle(plan_of):
    plan = plan_of("table_preview")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_spatial_join_uses_only_equi_joins(plan_of):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of("chargers_in_built_up_areas")
    )


def test_repartitions_only_scans_with_too_few_splits(spark, set_conf):
    cores = spark.sparkContext.defaultParallelism
    scan_df = materialize(spark.range(10_000 * cores, numPartitions=1))
    assert repartition_small_scan(scan_df).rdd.getNumPartitions() == cores
    set_conf("spark.sql.files.maxPartitionBytes", "4k")
    many_splits_df = scan_df.select("id")
    assert repartition_small_scan(many_splits_df) is many_splits_df


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_lookup(df, df.groupBy("point_key").count(), ["point_key"]),
        lambda df: filter_by_watchlist(
            df, materialize(df.selectExpr("point_key AS point_direction").distinct())
        ),
    ],
    ids=["summary", "watchlist"],
)
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, set_conf, capsys, join
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id",
        "'' AS operator_key",
        "IF(id % 10 = 0, string(id), 'hub') AS point_key",
        "'' AS direction_key",
    )
    joined_df = join(skewed_df)
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_batch_sort_uses_more_tasks_than_batches(spark, sample, set_conf):
    result_df = COMMANDS["partitioned_batch_write"](spark, sample.path)
    set_conf("spark.sql.shuffle.partitions", "60")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_ids, batch_ids = (
        result_df.selectExpr("spark_partition_id() AS task", "batch_id")
        .toArrow()
        .columns
    )
    assert len(partition_ids.unique()) == 60 > len(batch_ids.unique())


def test_carbon_bodies_are_parsed_before_any_join(
    spark, sample, lake, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    carbon = CarbonIntensity(LandingZone(spark, sample.path), lake)
    carbon.rows_of(carbon.runs()).explain()
    assert not re.search("Join|hashpartitioning", capsys.readouterr().out)


def test_batch_numbering_shuffles_full_rows_once(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    batched_df = with_batch_number(
        spark.range(1_000).selectExpr("id * 3 AS id", "'wide' AS text"),
        ["id"],
        7,
        size=30,
    )
    batched_df.explain()
    main_plan = capsys.readouterr().out.partition("+- Subquery")[0]
    assert main_plan.count("Exchange") == 1 and "Join" not in main_plan
    rows = batched_df.selectExpr("id", "batch_number", "spark_partition_id()").collect()
    assert all(
        batch == key // 90 + 1 and partition_id == (batch - 1) // 5
        for key, batch, partition_id in rows
    )


def test_landing_zone_does_not_modify_session_config(spark, sample):
    session = spark.newSession()
    original_conf = session.conf.getAll
    LandingZone(session, sample.path)
    assert session.conf.getAll == original_conf
