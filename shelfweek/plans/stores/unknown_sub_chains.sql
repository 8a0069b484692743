-- uses: triage_stores
SELECT country, sub_chain, count(*) AS stores, coalesce(any_value(mention), 'absent') AS reason
FROM triage_stores
LEFT JOIN (SELECT DISTINCT country, sub_chain, 'incomplete' AS mention FROM chain_catalog) USING (country, sub_chain)
WHERE status = 'unknown_chain'
GROUP BY country, sub_chain
