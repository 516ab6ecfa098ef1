"""Reference DuckDB SQL defining the expected results of the risk queries. Each constant is named after its query."""

LOGIN_FAIL_ALERTS = """
SELECT user_id, lag(seq) OVER attempts AS first_seq, seq AS second_seq,
       lag(epoch_s) OVER attempts AS first_epoch_s, epoch_s AS second_epoch_s
FROM login_log WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
WINDOW attempts AS (PARTITION BY user_id ORDER BY epoch_s, seq)
QUALIFY outcome = 'fail' AND lag(outcome) OVER attempts = 'fail' AND second_epoch_s - first_epoch_s <= 2
"""

SHARED_IP_ACCOUNT_GROUPS = """
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY ip) AS partner
    FROM login_log WHERE outcome = 'success' AND user_id IS NOT NULL AND ip <> ''
), links AS (
    SELECT user_id, partner FROM sign_ins UNION SELECT partner, user_id FROM sign_ins
), labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM sign_ins
    UNION ALL
    SELECT partner, min(changed.group_id)
    FROM labels AS changed JOIN links USING (user_id) JOIN recurring.labels AS known ON known.user_id = partner
    WHERE changed.group_id < known.group_id GROUP BY partner
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

ORDER_PAY_TIMEOUTS = """
SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS created_epoch_s,
       min(epoch_s) FILTER (event_type = 'pay') AS paid_epoch_s,
       CASE WHEN created_epoch_s IS NULL THEN 'no_create'
            WHEN paid_epoch_s IS NULL THEN 'timeout'
            WHEN paid_epoch_s < created_epoch_s THEN 'paid_before_create'
            WHEN paid_epoch_s - created_epoch_s <= 900 THEN 'paid'
            ELSE 'paid_late' END AS outcome
FROM order_log WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
"""

PAYMENT_RECEIPT_RECONCILIATION = """
SELECT CASE WHEN is_payment AND is_receipt THEN 'matched' WHEN is_payment THEN 'no_receipt' ELSE 'no_payment' END
           AS outcome,
       coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, p.epoch_s AS paid_epoch_s, pay_channel,
       r.epoch_s AS receipt_epoch_s
FROM (SELECT DISTINCT *, true AS is_payment FROM order_log WHERE event_type = 'pay') AS p
FULL JOIN (SELECT DISTINCT *, true AS is_receipt FROM receipt_log) AS r
    ON p.tx_id = r.tx_id AND p.tx_id <> '' AND abs(p.epoch_s - r.epoch_s) <= 5
"""
