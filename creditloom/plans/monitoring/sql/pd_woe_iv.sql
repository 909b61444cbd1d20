-- Weight of evidence by decile of the default score.
WITH outcomes AS (
    SELECT default_flag, pd_score AS value FROM scored_loans
    WHERE default_flag IN (0, 1) AND pd_score BETWEEN 0 AND 1
), sorted AS (
    SELECT list(value ORDER BY value) AS ascending, count(*) - 1 AS last FROM outcomes GROUP BY ALL
), edges AS (
    SELECT list_sort(list(DISTINCT below + last * tenth % 10 / 10 * (above - below))) AS edges
    FROM (
        SELECT *, ascending[last * tenth // 10 + 1] AS below, ascending[(last * tenth + 9) // 10 + 1] AS above
        FROM (SELECT *, unnest(generate_series(0, 10)) AS tenth FROM sorted)
    )
    GROUP BY ALL
), bins AS (
    SELECT greatest(len(list_filter(edges, lambda edge: edge < value)), 1)::INT AS bin_no, edges,
        count(*) FILTER (default_flag = 1) AS n_defaults, count(*) FILTER (default_flag = 0) AS n_good,
        n_defaults / nullif(sum(n_defaults) OVER (), 0) AS bad, n_good / nullif(sum(n_good) OVER (), 0) AS good
    FROM (SELECT *, (SELECT edges FROM edges) AS edges FROM outcomes) GROUP BY 1, 2
)
SELECT bin_no, edges[bin_no] AS lower_edge, edges[least(bin_no + 1, len(edges))] AS upper_edge, n_defaults, n_good,
    ln((good + 1e-6) / (bad + 1e-6)) AS woe, (good - bad) * woe AS iv_part, sum(iv_part) OVER () AS information_value
FROM bins
