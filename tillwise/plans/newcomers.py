"""Generate recommendations for customers added since the segments were stored, without retraining."""

from pyspark.sql import DataFrame

from tillwise.functions.frames import join_skewed
from tillwise.functions.lines import is_purchase
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.popularity import PurchaseHistory, interactions
from tillwise.operators.recommend import hybrid_recommendations, with_descriptions
from tillwise.operators.scoring import SegmentModel
from tillwise.sources.workspace import materialize


def recommend_to_new_customers(
    raw_ledger: DataFrame,
    model: SegmentModel,
    history: PurchaseHistory,
    segments: DataFrame,
) -> DataFrame:
    """Assign a segment and recommend products to each customer in `raw_ledger` who is not in `segments`.

    Baskets come from `raw_ledger`; similarities, per-segment rankings and descriptions come from `history`.
    """
    known_customers = segments.select("customer_id")
    lines = materialize(
        join_skewed(
            clean_lines(raw_ledger),
            known_customers,
            "customer_id",
            "left_anti",
            keys_from=raw_ledger,
        )
    )
    new_customers = materialize(
        model.score_lines(lines).select("customer_id", "cluster_id")
    )
    baskets = interactions(lines.filter(is_purchase()))
    ranked = hybrid_recommendations(
        history.interactions, segments, customers=new_customers, baskets=baskets
    )
    enriched = with_descriptions(ranked, history).join(new_customers, "customer_id")
    return enriched.select(
        "customer_id", "cluster_id", "rank_no", "stock_code", "description", "score"
    )
