SELECT count(*) AS rows, count(*) FILTER (WHERE dcoilwtico IS NULL) AS null_prices,
       median(dcoilwtico) AS median_price,
       CASE WHEN median(dcoilwtico) IS NULL THEN count(*) FILTER (WHERE dcoilwtico IS NULL) ELSE 0 END AS filled_nulls_after
FROM oil_prices
