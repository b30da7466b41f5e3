SELECT site_id, user_id, status, CAST(position AS INTEGER) AS position,
       CAST(TRY_CAST(trim(element, ' ') AS BIGINT) AS BIGINT) AS item_id
FROM (SELECT site_id, user_id, status, unnest(parts) AS element, unnest(range(1, len(parts) + 1)) AS position
      FROM (SELECT *, string_split(recommends, ',') AS parts FROM serving WHERE recommends IS NOT NULL))
WHERE regexp_full_match(trim(element, ' '), '[0-9]+') AND TRY_CAST(trim(element, ' ') AS BIGINT) > 0
