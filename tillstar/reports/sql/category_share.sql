-- uses: revenue_by_category
SELECT *, net_amount / nullif(sum(net_amount) OVER (), 0) AS share FROM revenue_by_category
