"""Independent SQL statements of the training set and features, for DuckDB.

The test oracle of :func:`marginlens.operators.models.training_data` and
:func:`marginlens.operators.models.prepare_features`.
"""

from __future__ import annotations

from marginlens.operators.fact_sql import STORED_FACT_SQL, ratio_sql
from marginlens.operators.reports_sql import DETERIORATION_LABELS_SQL

TRAINING_DATA_SQL = f"""
WITH f AS ({STORED_FACT_SQL}),
     l AS ({DETERIORATION_LABELS_SQL})
SELECT f.account_id, f.month, f.revenue, f.profit, f.support_cost,
       {ratio_sql('f.profit', 'f.revenue')} AS margin,
       u.active_users, u.api_calls, l.deteriorating_label
FROM f
LEFT JOIN usage_metrics u ON f.account_id = u.account_id AND f.month = u.usage_month
LEFT JOIN l ON f.account_id = l.account_id
"""

PREPARE_FEATURES_SQL = f"""
SELECT account_id, month,
       coalesce(CAST(revenue AS DOUBLE), 0.0) AS revenue,
       coalesce(CAST(profit AS DOUBLE), 0.0) AS profit,
       coalesce(CAST(support_cost AS DOUBLE), 0.0) AS support_cost,
       coalesce(CAST(margin AS DOUBLE), 0.0) AS margin,
       coalesce(CAST(active_users AS DOUBLE), 0.0) AS active_users,
       coalesce(CAST(api_calls AS DOUBLE), 0.0) AS api_calls,
       CAST(deteriorating_label AS INTEGER) AS label
FROM ({TRAINING_DATA_SQL}) t
WHERE deteriorating_label IS NOT NULL
"""
