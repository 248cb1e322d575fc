from collections import Counter

from pyspark.sql.functions import lit

from staycast.llm import tables
from staycast.llm.components import component_roots
from staycast.sources import storage
from staycast.sources.tables import create_small_df


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [(1, "a", 1), (1, "b", 3), (1, "b", 2), (2, None, 4), (None, "c", 5)]
    df = create_small_df(spark, rows, "doc_id long, text string, row long")
    assert sorted(tables.deduplicate_by_id(df).collect()) == [(1, "b", 2), (2, None, 4)]


def test_join_hint_broadcasts_only_within_row_limit(spark, monkeypatch, plan_of):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 10)
    plans = [
        plan_of(
            spark.range(99).join(tables.with_join_hint(spark.range(num_rows)), "id")
        )
        for num_rows in (10, 11)
    ]
    assert ["BroadcastExchange" in plan for plan in plans] == [True, False]


def test_tiling_splits_skewed_key_and_joins_each_pair_once(spark):
    left_df = spark.range(90).selectExpr("if(id < 80, 0, id) AS key", "id AS a")
    right_df = spark.range(45).selectExpr("if(id < 40, 0, id + 40) AS key", "id AS b")

    left_df, right_df = tables.tile(left_df, right_df, "key", lit(1 / 16), lit(1 / 16))

    joined_rows = left_df.join(right_df, "tile").select("tile", "a", "b").collect()
    assert (
        len(joined_rows) == len({(row.a, row.b) for row in joined_rows}) == 80 * 40 + 5
    )
    assert max(Counter(row.tile for row in joined_rows).values()) < 2 * 16 * 16


def test_stored_result_cleans_up_intermediate_tables(spark):
    storage_dir = f"{storage.get_shared_folder(spark)}/staycast"
    existing_names = set(storage.list_names(spark, storage_dir))

    result_df = tables.stored_result(
        lambda df: tables.materialize(tables.materialize(df))
    )(spark.range(3))

    assert result_df.count() == 3
    assert len(set(storage.list_names(spark, storage_dir)) - existing_names) == 1


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = [(17 * i) % 41 for i in range(41)]
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (200, 100),
        (300, 300),
    ]
    roots = component_roots(create_small_df(spark, edges, "a long, b long")).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 41)] + [
        (node, 100) for node in (*range(101, 150), 200)
    ]
