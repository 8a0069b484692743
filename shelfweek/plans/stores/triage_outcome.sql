-- uses: triage_stores
WITH counts AS (
    SELECT
        country,
        count(status) AS candidates,
        count(*) FILTER (status = 'unknown_chain') AS unknown_chain,
        count(*) FILTER (status = 'new') AS new_stores,
        count(*) FILTER (status = 'resolved') AS resolved
    FROM (SELECT DISTINCT country FROM store_listing)
    LEFT JOIN triage_stores USING (country)
    GROUP BY country
)
SELECT
    *,
    CASE
        WHEN candidates = 0 THEN 'nothing_unmapped'
        WHEN unknown_chain > 0 THEN 'unknown_chain'
        WHEN new_stores > 0 THEN 'stores_to_register'
        ELSE 'all_resolved'
    END AS outcome
FROM counts
