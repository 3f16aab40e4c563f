"""Predefined `query(spark, data_dir)` queries over a corpus directory, with equivalent DuckDB SQL where possible.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations`, each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.chat import ChatTemplate, format_conversations
from tillwise.llm.corpus import checkpoint_and_free_shuffles
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.embedding_dedup import find_embedding_duplicate_groups
from tillwise.llm.line_dedup import remove_similar_lines
from tillwise.llm.minhash import find_near_duplicate_groups
from tillwise.llm.mixing import cyclic_weights, plan_mix, with_copies, word_count
from tillwise.llm.quality import fit_quality_model
from tillwise.llm.sharding import assign_shards, shard_for_key
from tillwise.llm.span_dedup import remove_repeated_spans
from tillwise.llm.toxicity import fit_toxicity_model

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose token Jaccard similarity to an earlier line in the corpus is at least 0.8."""
    deduped_df = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and group within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.98, within="label"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur earlier in the corpus from each document."""
    deduped_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "removed_bytes", "removed_spans")


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse conversations, returning digests of their turns and of the text included in the loss."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.unescaped(F.array_join(loss_texts, "")),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    matched_word_count = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        matched_word_count.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    sizes_df = checkpoint_and_free_shuffles(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_mix(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sizes_df, plan, MIX_BUDGET).select(
        "doc_id", "size", "source_size", "target", sampled_word_count, "source"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model without the held-out labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    return _predict_labels(documents, model.score(), MIN_QUALITY)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model without the held-out labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, training_labels(spark, data_dir))
    return _predict_labels(documents, model.score(), MIN_TOXICITY)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents transitively, at Jaccard similarity >= 0.8 over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    ).drop("version")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards, plus its shard after resharding to 17."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(metadata_df, SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), SHARDS + 1)
    )


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

TEXTS_WITHOUT_SIMILAR_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id, line_no) AS place, line,
           list_distinct(regexp_extract_all(lower(line), '[^ \t\r]+')) AS tokens
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
),
holders AS (SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines),
repeats AS (
    SELECT DISTINCT a.place FROM holders a JOIN holders b ON a.token = b.token AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
judged AS (SELECT *, place IN (SELECT place FROM repeats) AS removed FROM lines)
SELECT doc_id,
       CASE WHEN count(place) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text,
       count(place) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
         FROM runs JOIN windows USING (size, run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1) + 1))]) AS shingles
    FROM texts
),
holders AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""
