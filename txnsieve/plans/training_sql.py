"""DuckDB statements for the queries of :mod:`txnsieve.plans.training`."""

from txnsieve.plans.common_sql import (
    FIELDS,
    FINITE_CTE,
    RECORDS_CTE,
    type_predictions_sql,
    two_means_outliers_sql,
)

_INDEXED_LABELS_CTE = """
numbered AS (
    SELECT field_name, label, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index
    FROM finite UNPIVOT (label FOR field_name IN (merchant, txn_type, txn_location))
    GROUP BY field_name, label
)"""

_STANDARDIZED_CTE = """
standardized AS (
    SELECT *, CASE WHEN min(amount) OVER () = max(amount) OVER () THEN 0
                   ELSE (amount - avg(amount) OVER ()) / stddev_pop(amount) OVER () END AS z
    FROM finite
)"""

LABEL_INDEXES = f"WITH {FINITE_CTE}, {_INDEXED_LABELS_CTE} SELECT * FROM numbered"

FEATURE_SLOTS = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}, {_INDEXED_LABELS_CTE},
slots AS (
    SELECT field_name, label, row_number() OVER (
               ORDER BY list_position(['merchant', 'txn_type', 'txn_location'], field_name), label_index
           )::INT AS slot
    FROM numbered
)
SELECT msg_partition, msg_offset, (SELECT count(*) + 1 FROM slots)::INT AS vector_size, amount::DOUBLE AS amount,
       (SELECT slot FROM slots WHERE field_name = 'merchant' AND label = merchant) AS merchant_slot,
       (SELECT slot FROM slots WHERE field_name = 'txn_type' AND label = txn_type) AS type_slot,
       (SELECT slot FROM slots WHERE field_name = 'txn_location' AND label = txn_location) AS location_slot
FROM with_amount"""

Z_SCORES = (
    f"WITH {FINITE_CTE}, {_STANDARDIZED_CTE} SELECT row_no, amount, z FROM standardized"
)

HOLDOUT_ERRORS = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}, scored AS {type_predictions_sql("with_amount")}
SELECT txn_type, count(*) AS n_rows, any_value(prediction) AS prediction, sqrt(avg(residual ** 2)) AS rmse,
       (SELECT sqrt(avg(residual ** 2)) FROM scored) AS overall_rmse
FROM scored GROUP BY txn_type"""

AMOUNT_OUTLIERS = f"""
WITH {FINITE_CTE}, {_STANDARDIZED_CTE}
SELECT row_no, {FIELDS}, cluster_no, distance, threshold FROM {two_means_outliers_sql("standardized", "z", (25, 75), 5)}"""
