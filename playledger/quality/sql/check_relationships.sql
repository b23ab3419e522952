-- uses: foreign_key_values
SELECT feed, column_name, value AS missing_value, count(*) AS n_records
FROM foreign_key_values WHERE is_orphan GROUP BY ALL
