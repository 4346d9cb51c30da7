WITH lags AS (
    SELECT source_type, lower(trim(channel, ' ')) AS channel, count(*) AS n,
        list_sort(list((loaded_at::DATE - transaction_date)::INT)) AS sorted
    FROM processed_txns
    WHERE transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT source_type, channel, n AS row_count,
    sorted[(50 * n + 99) // 100] AS median_lag, sorted[(95 * n + 99) // 100] AS p95_lag,
    sorted[(99 * n + 99) // 100] AS p99_lag, sorted[n] AS max_lag,
    len([d FOR d IN sorted IF d > 7]) AS late_rows, len([d FOR d IN sorted IF d < 0]) AS future_rows
FROM lags
