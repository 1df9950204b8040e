"""DuckDB reference queries for :mod:`ledgerwind.plans.forecasts`, over views named after the input tables."""

_USABLE_SCORES = "(SELECT * FROM intensification_forecasts WHERE label IN (0, 1) AND isfinite(score))"


def _rank_sum_auc_sql(scores_sql: str, group_keys: str) -> str:
    return f"""
SELECT {group_keys}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
    FROM {scores_sql}
)
GROUP BY {group_keys}
"""


AREA_UNDER_ROC = _rank_sum_auc_sql(_USABLE_SCORES, "model_name")

SEASONAL_AREA_UNDER_ROC = _rank_sum_auc_sql(
    f"(SELECT *, year(issued_at)::INT AS season FROM {_USABLE_SCORES})",
    "model_name, season",
)

ONE_VS_REST_AREA_UNDER_ROC = _rank_sum_auc_sql(
    """(
        SELECT model_name, class_code, score, (label = class_code)::INT AS label
        FROM (
            SELECT model_name, label, unnest(probability) AS score,
                (generate_subscripts(probability, 1) - 1)::INT AS class_code
            FROM status_forecasts
            WHERE label IS NOT NULL
        )
        WHERE isfinite(score)
    )""",
    "model_name, class_code",
)

REGRESSION_METRICS = f"""
SELECT model_name, count(*) AS forecasts, sqrt(avg((score - label) ** 2)) AS rmse,
    1 - avg((score - label) ** 2) / nullif(var_pop(label), 0) AS r2
FROM {_USABLE_SCORES}
GROUP BY model_name
"""

ROC_CURVE = f"""
SELECT DISTINCT model_name, score AS threshold,
    count(*) FILTER (label = 1) OVER from_top AS true_positives,
    count(*) FILTER (label = 0) OVER from_top AS false_positives,
    true_positives / nullif(count(*) FILTER (label = 1) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (label = 0) OVER (PARTITION BY model_name), 0) AS fpr,
    true_positives / (true_positives + false_positives) AS ppv
FROM {_USABLE_SCORES}
WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
"""

CHEAPEST_THRESHOLDS = f"""
SELECT model_name, miss_cost, * EXCLUDE (model_name, miss_cost), miss_cost * true_positives - false_positives AS saving
FROM (SELECT *, unnest([1, 3, 10]) AS miss_cost FROM ({ROC_CURVE}))
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY saving DESC, threshold DESC) = 1
"""

CALIBRATION = f"""
SELECT model_name, least(floor(chance * 10), 9)::INT AS bin_no, count(*) AS forecasts, avg(chance) AS mean_chance,
    avg(label) AS observed_rate, avg((chance - label) ** 2) AS brier
FROM (SELECT *, least(greatest(score, 0), 1) AS chance FROM {_USABLE_SCORES})
GROUP BY 1, 2
"""

ACCURACY = """
SELECT model_name, count(*) AS forecasts, count(label = prediction) AS judged,
    count(*) FILTER (label = prediction) AS correct, correct / nullif(judged, 0) AS accuracy,
    max(judged_with_label) / nullif(judged, 0) AS majority_share
FROM (
    SELECT *, count(label = prediction) OVER (PARTITION BY model_name, label) AS judged_with_label
    FROM status_forecasts
)
GROUP BY model_name
"""

CONFUSION_MATRIX = """
SELECT model_name, label, prediction, count(*) AS forecasts,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, prediction) AS share_of_prediction
FROM status_forecasts
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_ACCURACY = """
SELECT model_name, date_trunc('month', issued_at)::DATE AS month_start, count(*) AS forecasts,
    count(label = prediction) AS judged, count(*) FILTER (label = prediction) AS correct,
    correct / nullif(judged, 0) AS accuracy
FROM (SELECT DISTINCT ON (forecast_id) * FROM status_forecasts)
GROUP BY 1, 2
"""
