WITH ranged AS (SELECT * FROM candidate_history WHERE updated_at IS NOT NULL),
{rank}
SELECT CAST(customer_id AS VARCHAR) || chr(9) || recommends AS line FROM lists
