"""Queries for customer features, feature scaling and PCA projection."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import features, scaling
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.points import CustomerVectors
from tillwise.operators.projection import fit_plane, segment_positions
from tillwise.queries.ledger import CLEAN_TRANSACTIONS_SQL, PURCHASES_SQL
from tillwise.schema import FEATURES
from tillwise.sources.model_store import load_model
from tillwise.sources.shop import ShopTables

FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
DAY_AFTER_LAST_PURCHASE = (
    "max(invoice_date) FILTER (kind = 'purchase') OVER () + INTERVAL 1 DAY"
)


def load_ledger_features(
    spark: SparkSession, data_dir: str
) -> features.CustomerFeatures:
    """Build the current customer features from the ledger."""
    return features.build_features(clean_lines(ShopTables(spark, data_dir).ledger()))


def load_customer_vectors(spark: SparkSession, data_dir: str) -> CustomerVectors:
    """Fit a scaler on the current features and return the scaled customer vectors."""
    current_features = load_ledger_features(spark, data_dir)
    return scaling.fit_scaler(current_features).points(current_features)


def features_as_of_sql(lines_sql: str) -> str:
    """Build SQL for the features per `as_of` and customer, from cleaned lines with an `as_of` column."""
    return f"""
    SELECT as_of, customer_id, floor(epoch(as_of - last_time) / 86400)::BIGINT AS recency, frequency, monetary,
           monetary / frequency AS aov, product_variety, coalesce(back / nullif(units, 0), 0) AS return_ratio,
           coalesce(invoiced, 0) / frequency AS avg_qty_per_order,
           floor(epoch(last_time - first_time) / 86400)::BIGINT AS active_span
    FROM (SELECT as_of, customer_id, min(invoice_date) FILTER (bought) AS first_time,
                 max(invoice_date) FILTER (bought) AS last_time, count(DISTINCT invoice) FILTER (bought) AS frequency,
                 coalesce(fsum(line_total) FILTER (bought), 0) AS monetary,
                 count(DISTINCT stock_code) FILTER (bought) AS product_variety, sum(quantity) FILTER (bought) AS units,
                 sum(quantity) FILTER (bought AND invoice IS NOT NULL) AS invoiced,
                 sum(abs(quantity)) FILTER (NOT bought) AS back
          FROM (SELECT *, kind = 'purchase' AS bought FROM ({lines_sql})) GROUP BY ALL)
    WHERE frequency > 0 AND last_time IS NOT NULL"""


def features_sql(lines_sql: str, as_of: str = DAY_AFTER_LAST_PURCHASE) -> str:
    """Build SQL for customer features from cleaned lines, by default as of one day after the last purchase overall."""
    return f"SELECT * EXCLUDE (as_of) FROM ({features_as_of_sql(f'SELECT *, {as_of} AS as_of FROM ({lines_sql})')})"


def feature_values_sql(table_sql: str) -> str:
    """Build SQL that unpivots a table's feature columns into rows of `feature` and `value`."""
    double_casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)
    return f"FROM (SELECT * REPLACE ({double_casts}) FROM ({table_sql})) UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS_SQL}))"


def scaled_values_sql(table_sql: str, parameters_sql: str) -> str:
    """Build SQL that extends `feature_values_sql` with each feature's scaling parameters and the `scaled` value."""
    return f"""
    SELECT *, least(greatest(value, lower_bound), upper_bound) AS clamped,
           (CASE WHEN use_log THEN ln(1 + clamped) ELSE clamped END - mean_value) / scale_value AS scaled
    FROM ({feature_values_sql(table_sql)}) JOIN ({parameters_sql}) USING (feature)"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight behavioural features for each customer."""
    return load_ledger_features(spark, data_dir).table


CUSTOMER_FEATURES_SQL = features_sql(CLEAN_TRANSACTIONS_SQL)


def features_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's features."""
    return features.features_by_month(clean_lines(ShopTables(spark, data_dir).ledger()))


FEATURES_BY_MONTH_SQL = features_as_of_sql(f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL})
JOIN (SELECT DISTINCT date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS as_of FROM ({PURCHASES_SQL}))
  ON invoice_date < as_of""")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler and return each feature's clipping bounds, log-transform flag, mean and scale."""
    return scaling.fit_scaler(load_ledger_features(spark, data_dir)).to_table(spark)


SCALING_PARAMETERS_SQL = f"""
WITH feature_values AS ({feature_values_sql(CUSTOMER_FEATURES_SQL)}),
bounds AS (SELECT feature, quantile_cont(value, 0.01) AS lower_bound, quantile_cont(value, 0.99) AS upper_bound
           FROM feature_values GROUP BY ALL),
clamped AS (SELECT *, least(greatest(value, lower_bound), upper_bound) AS x
            FROM feature_values JOIN bounds USING (feature)),
shapes AS (SELECT feature, CASE WHEN min(x) < max(x) AND count(*) > 2 THEN skewness(x) ELSE 0 END AS skew
           FROM clamped GROUP BY feature),
logged AS (SELECT *, CASE WHEN abs(skew) > 1 THEN ln(1 + x) ELSE x END AS y FROM clamped JOIN shapes USING (feature))
SELECT feature, list_position({list(FEATURES)}, feature)::BIGINT AS feature_no, lower_bound, upper_bound, skew,
       abs(skew) > 1 AS use_log, avg(y) AS mean_value,
       CASE WHEN min(y) < max(y) THEN stddev_pop(y) ELSE 1 END AS scale_value,
       (SELECT max(invoice_date) + INTERVAL 1 DAY FROM ({PURCHASES_SQL})) AS reference_date
FROM logged GROUP BY feature, lower_bound, upper_bound, skew"""


def clip_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's clipping bounds in a single pass using a quantile sketch."""
    return scaling.estimate_clip_bounds(load_ledger_features(spark, data_dir).table)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's clipped, log-transformed and standardized features."""
    current_features = load_ledger_features(spark, data_dir)
    return scaling.fit_scaler(current_features).transform(current_features.table)


SCALED_VALUES_SQL = scaled_values_sql(CUSTOMER_FEATURES_SQL, SCALING_PARAMETERS_SQL)
SCALED_FEATURES_SQL = f"""
SELECT customer_id, {", ".join(f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM ({SCALED_VALUES_SQL}) GROUP BY ALL"""


def scaled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and range of each scaled feature."""
    return scaling.summarize_scaled_features(scaled_features(spark, data_dir))


SCALED_SUMMARY_SQL = f"""
SELECT feature, count(*) AS customers, round(avg(scaled), 1) + 0 AS scaled_mean,
       round(stddev_samp(scaled), 1) AS scaled_stddev, min(scaled) AS scaled_min, max(scaled) AS scaled_max
FROM ({SCALED_VALUES_SQL}) GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of the current features against the saved model's scaler, to indicate when to retrain."""
    return scaling.compute_feature_drift(
        customer_features(spark, data_dir), load_model(spark, data_dir).scaler
    )


FEATURE_DRIFT_SQL = f"""
SELECT feature, count(*) AS customers, count(*) FILTER (round(value, 6) < lower_bound) AS below_lower,
       count(*) FILTER (round(value, 6) > upper_bound) AS above_upper,
       avg(scaled) AS scaled_mean, stddev_samp(scaled) AS scaled_stddev
FROM ({scaled_values_sql(CUSTOMER_FEATURES_SQL, "FROM model_features")}) GROUP BY ALL"""


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components of the customer features and their explained variance ratios."""
    return fit_plane(load_customer_vectors(spark, data_dir)).to_table(spark)


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's PCA coordinates and stored segment."""
    vectors = load_customer_vectors(spark, data_dir)
    coordinates = (
        fit_plane(vectors).project(vectors.table).select("customer_id", "pc1", "pc2")
    )
    return coordinates.join(
        ShopTables(spark, data_dir).segments(), "customer_id", "left"
    )


def pca_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's centroid in the same PCA space."""
    return segment_positions(
        pca_coordinates(spark, data_dir).dropna(subset="cluster_id")
    )
