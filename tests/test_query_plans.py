"""Query plan scalability tests: predicate pushdown, scan counts and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, collect_sorted_rows
from tillwise.errors import ModelError
from tillwise.functions import frames
from tillwise.operators import kmeans, similarity
from tillwise.operators.cleaning import clean_lines, clean_purchases
from tillwise.operators.features import customer_totals
from tillwise.operators.points import OrderedPoints
from tillwise.operators.popularity import get_segment_top_products
from tillwise.queries import evaluation, features, ledger, recommendations
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_totals_and_top_products_scan_ledger_once_with_filter_pushdown(
    spark, small_shop_dir, plan_of
):
    shop = ShopTables(spark, small_shop_dir)
    for df in (
        customer_totals(clean_lines(shop.ledger())),
        get_segment_top_products(clean_purchases(shop.ledger()), shop.segments()),
    ):
        plan = plan_of(df)
        assert plan.count("invoice_lines.parquet") == 1
        assert "IsNotNull(customer_id)" in plan and "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "query",
    [
        ledger.audit_report,
        features.features_by_month,
        recommendations.hybrid_recommendations,
        evaluation.compare_recommenders,
    ],
)
def test_queries_avoid_cross_joins_and_row_wise_python_udfs(
    spark, small_shop_dir, plan_of, query
):
    plan = plan_of(query(spark, small_shop_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(9000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    )
    lookup_df = session.range(5000).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = frames.join_skewed(skewed_df, lookup_df, "key", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 0.3 * 9000
    )


@pytest.mark.parametrize(
    "wrapped", ["{}", "array(named_struct('note', {}))", "map(1, {})"]
)
def test_few_rows_with_long_strings_are_not_broadcastable(spark, wrapped):
    def build_lookup(length):
        return spark.range(100).selectExpr(
            "id", wrapped.format(f"repeat(string(id % 10), {length})") + " AS text"
        )

    assert frames.is_broadcastable(build_lookup(10)) and not frames.is_broadcastable(
        build_lookup(frames.BROADCAST_BYTES // 100)
    )


def test_customer_history_filters_customers_before_shuffle(
    spark, small_shop_dir, plan_of
):
    plan = plan_of(ledger.customer_history(spark, small_shop_dir))
    assert plan.index("+- Exchange") < plan.index("BroadcastHashJoin")


def test_collect_at_most_rejects_oversized_model(spark):
    with pytest.raises(ModelError, match="more than 3 clusters"):
        frames.collect_at_most(spark.range(4), 3, "clusters")


def test_cache_eviction_between_passes_does_not_change_centroids(
    shop_points, monkeypatch
):
    expected = kmeans.fit_kmeans(shop_points, [6])
    original_total = OrderedPoints.total

    def total_after_eviction(points, measure):
        points.vectors.unpersist(blocking=True)
        return original_total(points, measure)

    monkeypatch.setattr(OrderedPoints, "total", total_after_eviction)
    assert kmeans.fit_kmeans(shop_points, [6]) == expected


@pytest.mark.parametrize(("lanes", "passes"), [(1, 1), (3, 2)])
def test_stripes_accumulate_into_tiles_without_extra_shuffles(
    spark, monkeypatch, plan_of, lanes, passes
):
    purchases_df = spark.range(400).selectExpr(
        "id DIV 4 AS customer_id", "string(id % 11) AS stock_code", "id AS quantity"
    )
    unstriped = similarity.item_similarity(purchases_df).pairs().toArrow()
    monkeypatch.setattr(similarity, "SLAB_ENTRIES", 40)
    monkeypatch.setattr(similarity, "lane_count", lambda *_: lanes)
    striped = similarity.item_similarity(purchases_df)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(striped.tiles), re.MULTILINE))
        == 1 + passes
    )
    assert_same_table(striped.pairs().toArrow(), unstriped)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    keys_df = frames.create_local_df(
        spark, [(None,), *((key,) for key in range(100, 600))], "key int"
    )
    matched_rows = set(
        collect_sorted_rows(frames.bloom_filter_by(df, keys_df, ["key"]))
    )
    assert set(collect_sorted_rows(keys_df)) <= matched_rows and len(matched_rows) < 510
