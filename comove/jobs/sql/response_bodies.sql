-- Each distinct response with its observations, and whether it is well formed.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS reply
    FROM (SELECT DISTINCT * FROM indicator_responses)
), listed AS (
    SELECT *, json_extract(reply, '$.observations[*]') AS observations FROM parsed
)
SELECT
    * EXCLUDE (reply),
    coalesce(
        json_type(reply, '$.observations') = 'ARRAY'
        AND len(list_filter(observations, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0,
        false
    ) AS is_sound
FROM listed
