"""Tests for the built-in queries and the corpus pipeline, on the sample corpus and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_sql
from tillwise.functions.frames import create_local_df
from tillwise.llm import queries

SQL_BY_QUERY = {
    queries.line_dedup: queries.TEXTS_WITHOUT_SIMILAR_LINES_SQL,
    queries.benchmark_decontamination: queries.BENCHMARK_OVERLAP_SQL,
    queries.minhash_near_dedup: queries.NEAR_DUPLICATE_GROUPS_SQL,
}


def chat_digests(spark, data_dir):
    return queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))


SAMPLE_QUERIES = (
    queries.quality_classifier,
    queries.toxicity_classifier,
    queries.source_mixing,
    queries.sharding,
)
OTHER_QUERIES = (
    corpus_pipeline.run,
    chat_digests,
    queries.embedding_near_dedup,
    queries.substring_dedup,
)
ALL_QUERIES = (*OTHER_QUERIES, *SQL_BY_QUERY, *SAMPLE_QUERIES)


def submit_queries(spark, query_fns, data_dir):
    """Return a future for each query. Small queries mostly wait, so they run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in query_fns
        }


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def small_results(spark, small_shop_dir):
    return submit_queries(spark, SQL_BY_QUERY, small_shop_dir)


@pytest.fixture(scope="module")
def sample_results(spark, sample_shop_dir):
    return submit_queries(spark, (*SAMPLE_QUERIES, chat_digests), sample_shop_dir)


@pytest.fixture(scope="module")
def empty_results(spark, small_shop_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
        pq.write_table(
            pq.read_table(f"{small_shop_dir}/{name}.parquet").slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return submit_queries(spark, ALL_QUERIES, str(data_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(small_results, small_shop_dir, query):
    assert_same_table(
        small_results[query].result(), run_sql(SQL_BY_QUERY[query], small_shop_dir)
    )


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(empty_results, query):
    assert len(empty_results[query].result()) == 0


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_classifier, "quality"), (queries.toxicity_classifier, "toxic")],
)
def test_held_out_accuracy(sample_results, sample_shop_dir, query, label):
    scored = sample_results[query].result().to_pandas()
    assert (
        len(scored) == len(table(sample_shop_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    test_set = scored[scored.held_out].merge(table(sample_shop_dir, "labels"))
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(test_set[label]).mean().min() >= 0.7
    )


def test_training_labels_exclude_held_out_documents(spark, sample_shop_dir):
    training_rows = queries.training_labels(spark, sample_shop_dir).collect()
    assert training_rows and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_rows
    )


def test_source_mixing_meets_token_budget(sample_results, sample_shop_dir):
    mix = (
        sample_results[queries.source_mixing]
        .result()
        .to_pandas()
        .merge(table(sample_shop_dir, "documents"))
    )
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    assert (
        source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_sharding_reports_text_size_and_checksum(sample_results, sample_shop_dir):
    sharded = (
        sample_results[queries.sharding]
        .result()
        .to_pandas()
        .merge(table(sample_shop_dir, "documents"))
    )
    assert sharded["size"].tolist() == [len(text.encode()) + 1 for text in sharded.text]
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
    assert set(sharded.grown_shard[sharded.grown_shard != sharded.shard]) == {16}


def test_chat_digests_match_input_turns(sample_results, sample_shop_dir):
    actual = sample_results[chat_digests].result().to_pandas().set_index("conv_id")
    for conv_id, turns in (
        table(sample_shop_dir, "conversations").sort_values("turn").groupby("conv_id")
    ):
        transcript, assistant_text = "".join(
            turns.role + "\n" + turns.text + "\n"
        ), "".join(turns.text[turns.role == "assistant"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert actual.loc[conv_id].tolist()[:4] == [
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        ]


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, small_shop_dir, tmp_path
):
    sample_df = queries.read_table(spark, small_shop_dir, "documents")
    edge_case_df = create_local_df(
        spark,
        [(-1, None, None, None, None), (None, "", "en", "src0", 0)],
        sample_df.schema.toDDL(),
    )
    docs_df, ids_by_stage = (
        with_conflicting_columns(
            sample_df.union(edge_case_df).union(sample_df.where("doc_id < 5"))
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_shop_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.drop("shard", "slot").columns == [
            *sample_df.columns,
            *CONFLICTING_COLUMNS,
        ]
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_by_stage.values()
    )

    labels = table(small_shop_dir, "labels")
    texts = table(small_shop_dir, "documents").set_index("doc_id").text
    contaminated = run_sql(
        f"SELECT doc_id FROM ({queries.BENCHMARK_OVERLAP_SQL}) WHERE contaminated",
        small_shop_dir,
    )
    assert (labels.doc_id.isin(filtered_ids) == labels.quality).mean() > 0.95
    assert (
        set(deduped_ids) < set(filtered_ids)
        and texts.reindex(deduped_ids).dropna().is_unique
    )
    assert (
        set(decontaminated_ids)
        == set(deduped_ids) - set(contaminated["doc_id"].to_pylist())
        != set(deduped_ids)
    )
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        decontaminated_ids
    )
    assert sorted(sharded_ids, key=str) == sorted(
        mixed_ids, key=str
    ) and preserves_conflicting_columns(docs_df.collect())
