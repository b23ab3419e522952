-- uses: category_values
SELECT feed, column_name, value AS bad_value, count(*) AS n_records FROM category_values WHERE is_bad GROUP BY ALL
