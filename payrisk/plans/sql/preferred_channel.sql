-- needs: silver
, pref AS (
  SELECT user_id, channel AS preferred_channel, n AS channel_transactions FROM (
    SELECT user_id, channel, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, channel) AS rk
    FROM (SELECT user_id, channel, count(*) AS n FROM silver_txn
          WHERE user_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL)) WHERE rk = 1
)
SELECT * FROM pref
