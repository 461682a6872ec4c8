SELECT unnest([1, 2, 3]) AS run, unnest([max(load_date) - 7, max(load_date) - 1, max(load_date)]) AS run_day
FROM raw_sales
