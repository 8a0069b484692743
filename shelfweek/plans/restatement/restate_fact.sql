-- uses: restate_fact_currency
SELECT * EXCLUDE (currency_id) FROM restate_fact_currency
