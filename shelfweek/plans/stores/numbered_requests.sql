-- The first request for each store, numbered in sheet order, once for each target with its highest IDs.
-- uses: id_high_water
WITH firsts AS (
    SELECT * FROM onboarding_sheet
    WHERE chain_id IS NOT NULL AND store_code IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY chain_id, store_code)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_no) AS place FROM firsts
)
SELECT * FROM (SELECT *, unnest([1, 2, 3]) AS target_no FROM numbered) JOIN id_high_water USING (target_no)
