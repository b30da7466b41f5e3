WITH ranged AS (SELECT * FROM candidate_history WHERE updated_at IS NOT NULL),
{rank}
SELECT customer_id, recommends FROM lists
